"""Approximate aggregation and sampling queries."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import estimates
from storepulse.plans.derived_tables import write_reviewer_sketches
from storepulse.plans.folders import OutputFolder
from storepulse.sources.scratch import scratch_path
from storepulse.sources.tables import APP_REVIEWS


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewer names per app, per month and overall from stored sketches."""
    out = OutputFolder(scratch_path(spark, "sketches"))
    return estimates.estimate_distinct_reviewers(
        write_reviewer_sketches(APP_REVIEWS.read(spark, tables_dir), out)
    )


def approx_engagement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of thumbs-up count and review length, per app and overall."""
    return estimates.compute_engagement_quantiles(APP_REVIEWS.read(spark, tables_dir))


def approx_frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the most frequent bigrams in low-rated reviews."""
    return estimates.find_frequent_complaint_phrases(
        APP_REVIEWS.read(spark, tables_dir)
    )


def sample_reviews_per_app(
    spark: SparkSession, tables_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a reproducible, weighted random sample of each app's reviews."""
    reviews = APP_REVIEWS.read(spark, tables_dir).select("seq", "app_id", "score")
    return estimates.sample_reviews_per_app(reviews, size, seed)
