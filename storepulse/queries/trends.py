"""Time series queries for review volume and ratings."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import change_points, listings, trends
from storepulse.sources.tables import APP_LISTINGS, APP_REVIEWS


def app_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each app's review activity span and longest gap between reviews."""
    return trends.app_activity_span(APP_REVIEWS.read(spark, tables_dir))


def app_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each app's monthly volume, rating and engagement with a month-over-month comparison."""
    return trends.app_monthly_kpis(APP_REVIEWS.read(spark, tables_dir))


def daily_kpis_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the gap-filled daily series with 7-day and 28-day moving averages."""
    return trends.build_daily_calendar(APP_REVIEWS.read(spark, tables_dir))


def app_rolling_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each app's 30-day rolling rating and cumulative rating as of each active day."""
    return trends.app_rolling_rating(APP_REVIEWS.read(spark, tables_dir))


def app_rating_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the slope of each app's rating trend, in stars per year."""
    return trends.app_rating_slope(APP_REVIEWS.read(spark, tables_dir))


def rating_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect days when an app's rating fell at least one star below its recent baseline."""
    return trends.detect_rating_drops(APP_REVIEWS.read(spark, tables_dir))


def version_rating_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each app version's ratings with those of the previous version."""
    return trends.version_rating_impact(APP_REVIEWS.read(spark, tables_dir))


def rating_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect each app's rating change point: the date of a sustained level shift."""
    return change_points.rating_change_points(APP_REVIEWS.read(spark, tables_dir))


def rating_trend_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose the monthly change in overall rating into per-app rating and mix effects."""
    return trends.rating_trend_drivers(APP_REVIEWS.read(spark, tables_dir))


def store_rating_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute new ratings per day and their implied mean between each app's consecutive listing snapshots."""
    return listings.store_rating_growth(APP_LISTINGS.read(spark, tables_dir))
