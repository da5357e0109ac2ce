"""Streaming queries, each run until all available files in its input table are processed."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans.folders import RawFolder
from storepulse.sources.scratch import scratch_path
from storepulse.sources.tables import APP_LISTINGS, RAW_APPS, REVIEW_PAGES
from storepulse.streaming.alerts import LowRatingAlerts, ReviewBursts
from storepulse.streaming.chained import land_and_clean
from storepulse.streaming.collection import AppCatalog, CrawlState, ReviewLanding
from storepulse.streaming.job import StreamJob
from storepulse.streaming.kpis import DailyKpis, VolumeLeaderboard
from storepulse.streaming.reviews import (
    CleanJsonlReviews,
    CleanReviews,
    DistinctReviews,
)


def _run_stream_job(
    job_cls: type[StreamJob], spark: SparkSession, tables_dir: str, **inputs: DataFrame
) -> DataFrame:
    return job_cls(spark, scratch_path(spark, "stream"), **inputs).catch_up(
        job_cls.source.stream(spark, tables_dir)
    )


def incremental_review_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append review pages to the raw reviews as they arrive."""
    return _run_stream_job(ReviewLanding, spark, tables_dir).select(
        "appId",
        "page_id",
        "page_no",
        "pos",
        "reviewId",
        "userName",
        "score",
        "content",
        "thumbsUpCount",
        "at",
    )


def stream_clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw review lines as they arrive."""
    return _run_stream_job(
        CleanReviews, spark, tables_dir, app_lines=RAW_APPS.read(spark, tables_dir)
    )


def stream_land_and_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land incoming review pages as raw JSONL, and clean those files as they appear."""
    cleaning_job = CleanJsonlReviews(
        spark,
        scratch_path(spark, "stream"),
        listings=APP_LISTINGS.read(spark, tables_dir),
    )
    land_and_clean(
        REVIEW_PAGES.stream(spark, tables_dir),
        RawFolder(scratch_path(spark, "raw")),
        cleaning_job,
    )
    return cleaning_job.read()


def stream_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the daily KPIs as reviews arrive."""
    return _run_stream_job(DailyKpis, spark, tables_dir)


def stream_volume_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain a live leaderboard of the top ten apps by review volume."""
    return _run_stream_job(VolumeLeaderboard, spark, tables_dir)


def stream_distinct_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the review stream, emitting each review version exactly once."""
    return _run_stream_job(DistinctReviews, spark, tables_dir)


def stream_crawl_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each app's crawl state, handling out-of-order pages."""
    return _run_stream_job(CrawlState, spark, tables_dir)


def stream_low_rating_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert when an app has a high share of low ratings in a one-day sliding window."""
    return _run_stream_job(LowRatingAlerts, spark, tables_dir)


def stream_review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect continuous bursts of low ratings."""
    return _run_stream_job(ReviewBursts, spark, tables_dir)


def stream_app_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain each app's latest listing, handling out-of-order fetches."""
    return _run_stream_job(AppCatalog, spark, tables_dir)
