"""Stages 3 and 4: publish the KPI tables and the chart datasets derived from them."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.charts import leaderboards, rating_trend
from storepulse.operators.cleaning import REVIEW_COLUMNS
from storepulse.operators.kpis import app_kpis, daily_kpis, app_name_sort_order
from storepulse.operators.reviews import prepare_reviews
from storepulse.plans.folders import OutputFolder
from storepulse.plans.steps import run_concurrently
from storepulse.settings import LEADERBOARD_SIZE, LOW_RATING_MAX
from storepulse.sources.csv_files import read_csv_by_header, write_csv
from storepulse.sources.kpi_exports import read_app_kpi_export, read_daily_kpi_export


def read_review_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read review CSV files with varying column layouts as input for ``publish_kpis``."""
    return read_csv_by_header(spark, path, REVIEW_COLUMNS, ordered=True)


def export_app_kpis(kpis: DataFrame, out: OutputFolder) -> None:
    """Overwrite the app KPI table, then export it to CSV sorted by name and id."""
    write_csv(
        out.write_table(kpis, "app_kpis").orderBy(*app_name_sort_order()),
        out.export("app_kpis"),
    )


def export_daily_kpis(kpis: DataFrame, out: OutputFolder) -> None:
    """Overwrite the daily KPI CSV, sorted by date."""
    write_csv(kpis.orderBy("date"), out.export("daily_kpis"))


def publish_app_kpis(
    reviews: DataFrame, out: OutputFolder, low_rating_max: int = LOW_RATING_MAX
) -> None:
    """Compute and export the app KPIs."""
    export_app_kpis(app_kpis(prepare_reviews(reviews), low_rating_max), out)


def publish_daily_kpis(reviews: DataFrame, out: OutputFolder) -> None:
    """Compute and export the daily KPIs."""
    export_daily_kpis(daily_kpis(prepare_reviews(reviews)), out)


def publish_kpis(
    reviews: DataFrame, out: OutputFolder, low_rating_max: int = LOW_RATING_MAX
) -> None:
    """Overwrite both KPI tables. ``reviews`` may use either the stored or the clean schema."""
    run_concurrently(
        reviews.sparkSession,
        lambda: publish_app_kpis(reviews, out, low_rating_max),
        lambda: publish_daily_kpis(reviews, out),
    )


def publish_leaderboards(
    spark: SparkSession, out: OutputFolder, size: int = LEADERBOARD_SIZE
) -> None:
    """Rank the published KPIs and overwrite the five leaderboards, partitioned by chart."""
    rankings = leaderboards(read_app_kpi_export(spark, out.export("app_kpis")), size)
    write_csv(
        rankings.sortWithinPartitions("chart", "rank"),
        out.export("leaderboards"),
        partition_by="chart",
    )


def publish_rating_trend(spark: SparkSession, out: OutputFolder) -> None:
    """Rebuild the rating trend from the published daily KPIs, sorted by date."""
    trend = rating_trend(read_daily_kpi_export(spark, out.export("daily_kpis")))
    write_csv(trend.orderBy("point_no"), out.export("rating_trend"))


def publish_charts(
    spark: SparkSession, out: OutputFolder, size: int = LEADERBOARD_SIZE
) -> None:
    """Overwrite all six chart datasets."""
    run_concurrently(
        spark,
        lambda: publish_leaderboards(spark, out, size),
        lambda: publish_rating_trend(spark, out),
    )
