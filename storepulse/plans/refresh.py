"""Orchestration of the pipeline stages.

Each stage reads only the previous stage's output and overwrites its own. After a failure, rerun
from the beginning or from the failed stage; neither produces duplicates.
"""

from pyspark.sql import SparkSession

from storepulse.plans.clean import clean
from storepulse.plans.collect import CollectionReport, collect
from storepulse.plans.folders import OutputFolder, RawFolder
from storepulse.plans.publish import publish_charts, publish_kpis
from storepulse.settings import CollectionSettings
from storepulse.sources.tables import APP_LISTINGS, REVIEW_PAGES, SEARCH_HITS


def collect_from_tables(
    spark: SparkSession, tables_dir: str, raw: RawFolder, settings: CollectionSettings
) -> CollectionReport:
    """Run the collection stage on the input tables in ``tables_dir``."""
    hits = SEARCH_HITS.read(spark, tables_dir) if settings.only_app_id is None else None
    return collect(
        hits,
        APP_LISTINGS.read(spark, tables_dir),
        REVIEW_PAGES.read(spark, tables_dir),
        raw,
        settings,
    )


def rebuild_kpis(
    spark: SparkSession, raw: RawFolder, out: OutputFolder, strict: bool = False
) -> None:
    """Rebuild the clean tables and both KPI tables from the raw files."""
    clean(spark, raw, out, strict)
    publish_kpis(out.read_reviews(spark), out)


def full_refresh(
    spark: SparkSession,
    tables_dir: str,
    raw: RawFolder,
    out: OutputFolder,
    settings: CollectionSettings,
) -> CollectionReport:
    """Run all four stages, from app store responses to chart datasets."""
    report = collect_from_tables(spark, tables_dir, raw, settings)
    rebuild_kpis(spark, raw, out, strict=True)
    publish_charts(spark, out)
    return report
