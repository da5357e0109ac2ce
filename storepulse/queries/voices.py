"""Queries on review content, user engagement and developer replies."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import engagement, terms
from storepulse.sources.tables import APP_LISTINGS, APP_REVIEWS


def most_helpful_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each app's top three critical and top three positive reviews by thumbs-up count."""
    return engagement.most_helpful_reviews(APP_REVIEWS.read(spark, tables_dir))


def developer_reply_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each developer's review reply rate and response time."""
    return engagement.developer_reply_kpis(
        APP_REVIEWS.read(spark, tables_dir), APP_LISTINGS.read(spark, tables_dir)
    )


def review_edit_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize star rating transitions for edited reviews."""
    return engagement.review_edit_transitions(APP_REVIEWS.read(spark, tables_dir))


def complaint_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the most distinctive terms in each app's low-rated reviews."""
    return terms.complaint_terms(APP_REVIEWS.read(spark, tables_dir))
