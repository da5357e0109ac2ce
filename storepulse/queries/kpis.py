"""Queries that build the KPI tables and dashboard, by stage or end to end."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.charts import combine_charts
from storepulse.plans import publish, refresh
from storepulse.plans.folders import OutputFolder, RawFolder
from storepulse.plans.steps import run_concurrently
from storepulse.settings import CollectionSettings
from storepulse.sources.jsonl import write_lines
from storepulse.sources.scratch import scratch_path
from storepulse.sources.tables import APP_REVIEWS, RAW_APPS, RAW_REVIEWS


def app_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish per-app KPIs: volume, rating, engagement, review length, polarization and velocity."""
    out = OutputFolder(scratch_path(spark, "kpis"))
    publish.publish_app_kpis(APP_REVIEWS.read(spark, tables_dir), out)
    return out.read_app_kpis(spark)


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the daily review count and average rating."""
    out = OutputFolder(scratch_path(spark, "kpis"))
    publish.publish_daily_kpis(APP_REVIEWS.read(spark, tables_dir), out)
    return out.read_daily_kpis(spark)


def dashboard_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the dashboard's five top-ten leaderboards."""
    out = OutputFolder(scratch_path(spark, "dashboard"))
    publish.publish_app_kpis(APP_REVIEWS.read(spark, tables_dir), out)
    publish.publish_leaderboards(spark, out)
    return out.read_leaderboards(spark)


def daily_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the dashboard's daily rating time series."""
    out = OutputFolder(scratch_path(spark, "dashboard"))
    publish.publish_daily_kpis(APP_REVIEWS.read(spark, tables_dir), out)
    publish.publish_rating_trend(spark, out)
    return out.read_rating_trend(spark)


def rebuild_kpis_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore the raw files from their line tables, and rebuild the clean tables and KPIs from them."""
    raw = RawFolder(scratch_path(spark, "raw"))
    out = OutputFolder(scratch_path(spark, "rebuilt"))
    run_concurrently(
        spark,
        lambda: write_lines(RAW_APPS.read(spark, tables_dir), raw.apps),
        lambda: write_lines(RAW_REVIEWS.read(spark, tables_dir), raw.reviews),
    )
    refresh.rebuild_kpis(spark, raw, out)
    return out.read_app_kpis(spark)


def full_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collection, cleaning, KPI and dashboard stages, and return all six chart datasets."""
    raw = RawFolder(scratch_path(spark, "raw"))
    out = OutputFolder(scratch_path(spark, "refreshed"))
    refresh.full_refresh(spark, tables_dir, raw, out, CollectionSettings())
    return combine_charts(out.read_leaderboards(spark), out.read_rating_trend(spark))
