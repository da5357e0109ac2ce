"""Queries that maintain stored tables through incremental loads."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans.derived_tables import write_listing_history
from storepulse.plans.folders import OutputFolder
from storepulse.plans.incremental_kpis import (
    IncrementalAppKpis,
    IncrementalDailyKpis,
    split_loads_by_collection_month,
)
from storepulse.plans.review_stores import CurrentReviews, MonthlyReviews
from storepulse.sources.scratch import scratch_path
from storepulse.sources.tables import APP_LISTINGS, APP_REVIEWS, REVIEW_PAGES


def upsert_fetched_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert newly fetched reviews into the current reviews table, which has one row per review."""
    current_reviews = CurrentReviews(spark, scratch_path(spark, "current"))
    current_reviews.start_from(APP_REVIEWS.read(spark, tables_dir))
    current_reviews.merge(REVIEW_PAGES.read(spark, tables_dir), "fetch")
    return current_reviews.read("fetch")


def app_listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each app's title, developer, genre and price history with validity periods (SCD Type 2)."""
    return write_listing_history(
        APP_LISTINGS.read(spark, tables_dir),
        OutputFolder(scratch_path(spark, "history")),
    )


def incremental_app_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the app KPIs, then apply each of the last two monthly loads incrementally."""
    kpis = IncrementalAppKpis(spark, scratch_path(spark, "incremental"))
    for load_id, load in split_loads_by_collection_month(
        APP_REVIEWS.read(spark, tables_dir), months=2
    ).items():
        kpis.apply(load, load_id)
    return kpis.read()


def restate_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the latest monthly load to the published daily KPIs and return the days that changed."""
    kpis = IncrementalDailyKpis(spark, scratch_path(spark, "restated"))
    loads = split_loads_by_collection_month(
        APP_REVIEWS.read(spark, tables_dir), months=1
    )
    for load_id, load in loads.items():
        kpis.apply(load, load_id)
    return kpis.changes_since(list(loads)[-1])


def monthly_review_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all reviews partitioned by month, overwrite the latest partition and summarize each partition."""
    reviews = APP_REVIEWS.read(spark, tables_dir)
    store = MonthlyReviews(spark, scratch_path(spark, "monthly"))
    store.write(reviews)
    if months := store.months():
        store.replace_month(reviews, months[-1])
    return store.contents()
