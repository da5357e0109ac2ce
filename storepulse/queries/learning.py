"""Queries that train and apply machine learning models on reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.models import (
    adjusted_ratings,
    forecast,
    product_features,
    segments,
    topics,
)
from storepulse.models.review_models import HelpfulnessModel, LowRatingModel
from storepulse.plans import training
from storepulse.sources.scratch import scratch_path
from storepulse.sources.tables import APP_REVIEWS


def reviewer_adjusted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute app ratings adjusted for reviewer bias."""
    return adjusted_ratings.reviewer_adjusted_ratings(
        APP_REVIEWS.read(spark, tables_dir)
    )


def low_rating_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability of a low rating from the text of each recently collected review."""
    run = training.train(
        LowRatingModel,
        APP_REVIEWS.read(spark, tables_dir),
        scratch_path(spark, "models"),
    )
    return run.recent.select(
        "seq", "score", F.col("predicted").alias("low_probability")
    )


def impute_missing_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute star ratings for reviews without a valid score."""
    return training.impute_missing_scores(
        APP_REVIEWS.read(spark, tables_dir), scratch_path(spark, "models")
    )


def review_helpfulness_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the log-scaled thumbs-up count of each recently collected review."""
    run = training.train(
        HelpfulnessModel,
        APP_REVIEWS.read(spark, tables_dir),
        scratch_path(spark, "models"),
    )
    return run.recent.select("seq", "actual", "predicted")


def app_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster apps into five segments by volume, rating, polarization, engagement and review detail."""
    return segments.app_segments(APP_REVIEWS.read(spark, tables_dir))


def review_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each app's weekly review volume for the latest four weeks."""
    return forecast.review_volume_forecast(APP_REVIEWS.read(spark, tables_dir))


def review_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract review topics and compute each app's share and rating per topic."""
    return topics.review_topics(APP_REVIEWS.read(spark, tables_dir))


def feature_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute review sentiment per app and product feature."""
    return product_features.feature_sentiment(APP_REVIEWS.read(spark, tables_dir))
