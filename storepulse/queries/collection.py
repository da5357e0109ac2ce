"""Queries for ingesting apps and reviews from app store responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import collection, pages, searches
from storepulse.operators.cleaning import APP_COLUMNS
from storepulse.plans.collect import land_apps, land_reviews
from storepulse.plans.folders import RawFolder
from storepulse.plans.refresh import collect_from_tables
from storepulse.settings import MAX_REVIEWS_PER_APP, SEED_APP_ID, CollectionSettings
from storepulse.sources.scratch import scratch_path
from storepulse.sources.tables import (
    APP_LISTINGS,
    APP_REVIEWS,
    REVIEW_PAGES,
    SEARCH_HITS,
)

_DEFAULT_SETTINGS = CollectionSettings()
_COLLECTED_REVIEW_COLUMNS = (
    "appId",
    "arrival_no",
    "reviewId",
    "userName",
    "score",
    "content",
    "thumbsUpCount",
    "at",
)


def _read_collection_inputs(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [
        table.read(spark, tables_dir)
        for table in (SEARCH_HITS, APP_LISTINGS, REVIEW_PAGES)
    ]


def ingest_raw_reviews(
    spark: SparkSession,
    tables_dir: str,
    settings: CollectionSettings = _DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest each listed candidate app's reviews, up to the per-app cap, into the raw reviews file."""
    hits, listings, review_pages = _read_collection_inputs(spark, tables_dir)
    raw = RawFolder(scratch_path(spark, "raw"))
    candidates = collection.get_candidate_listing_status(hits, listings, settings)
    land_reviews(candidates, review_pages, raw, settings.max_reviews_per_app)
    return raw.read_reviews(spark).select(*_COLLECTED_REVIEW_COLUMNS)


def ingest_raw_apps(
    spark: SparkSession,
    tables_dir: str,
    settings: CollectionSettings = _DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest each candidate app's latest listing, with all fields, into the raw apps file."""
    hits = SEARCH_HITS.read(spark, tables_dir)
    listings = APP_LISTINGS.read(spark, tables_dir)
    raw = RawFolder(scratch_path(spark, "raw"))
    land_apps(
        collection.get_candidate_listing_status(hits, listings, settings), listings, raw
    )
    return raw.read_apps(spark).select(
        *APP_COLUMNS,
        "descriptionHTML",
        F.array_size("histogram").alias("histogram_size"),
        F.array_size("categories").alias("category_count"),
        F.array_size("screenshots").alias("screenshot_count"),
    )


def single_app_scope(
    spark: SparkSession, tables_dir: str, app_id: str = SEED_APP_ID
) -> DataFrame:
    """Collect a single app and all its reviews, ignoring searches and the review cap."""
    raw = RawFolder(scratch_path(spark, "raw"))
    collect_from_tables(spark, tables_dir, raw, CollectionSettings.single_app(app_id))
    return raw.read_reviews(spark).select(*_COLLECTED_REVIEW_COLUMNS)


def collect_by_phrase(
    spark: SparkSession, tables_dir: str, phrase: str | None = None
) -> DataFrame:
    """Collect the apps from each phrase's latest search and report each candidate's outcome."""
    raw = RawFolder(scratch_path(spark, "raw"))
    settings = CollectionSettings(by_phrase=True, phrase=phrase)
    collect_from_tables(spark, tables_dir, raw, settings)
    candidates = searches.get_candidates_per_phrase(
        SEARCH_HITS.read(spark, tables_dir), settings
    )
    return collection.phrase_outcomes(
        candidates, raw.read_apps(spark), raw.read_reviews(spark)
    )


def candidate_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ordered candidate apps for each search."""
    return searches.get_candidates_per_search(
        SEARCH_HITS.read(spark, tables_dir), _DEFAULT_SETTINGS
    )


def candidate_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the apps added, removed or retained between each phrase's last two searches."""
    return searches.candidate_churn(SEARCH_HITS.read(spark, tables_dir))


def review_page_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each fetched page's acceptance status and its app's cumulative review count."""
    return pages.compute_page_progress(REVIEW_PAGES.read(spark, tables_dir))


def cap_reviews_per_app(
    spark: SparkSession, tables_dir: str, cap: int | None = MAX_REVIEWS_PER_APP
) -> DataFrame:
    """Limit the stored reviews to the first ``cap`` per app."""
    capped = collection.cap_reviews_per_app(APP_REVIEWS.read(spark, tables_dir), cap)
    return capped.select("seq", "app_id", "arrival_no", "review_id", "score")


def ingest_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the candidates whose listing or reviews could not be collected."""
    return collection.collection_failures(
        *_read_collection_inputs(spark, tables_dir), _DEFAULT_SETTINGS
    )


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return summary counts for a collection run."""
    return collection.collection_summary(
        *_read_collection_inputs(spark, tables_dir), _DEFAULT_SETTINGS
    )


def review_cap_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the rating bias introduced by the per-app review cap."""
    return collection.review_cap_bias(APP_REVIEWS.read(spark, tables_dir))


def collection_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the collection lag of each month's reviews."""
    return collection.collection_lag(APP_REVIEWS.read(spark, tables_dir))
