"""Review engagement metrics: upvotes, developer replies and edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numbers import percent
from storepulse.functions.ratings import is_low, is_rated, thumbs_up
from storepulse.functions.text import fingerprint, strip
from storepulse.functions.times import parse_time, seconds_between
from storepulse.operators.groups import (
    get_latest_rows,
    top_k_per_key,
    compute_upper_median,
)
from storepulse.operators.listings import get_latest_listings
from storepulse.operators.skew import HotKeys
from storepulse.settings import HIGH_RATING_MIN
from storepulse.sources.scratch import materialize, materialize_with_metrics


def most_helpful_reviews(reviews: DataFrame, top_k: int = 3) -> DataFrame:
    """Return each app's most upvoted ``critical`` and ``positive`` reviews, using their latest versions."""
    keyed_reviews = reviews.filter(
        F.isnotnull("app_id") & F.isnotnull("review_id")
    ).select(
        "app_id",
        "review_id",
        "collected_at",
        "seq",
        "score",
        thumbs_up().alias("thumbs_up_count"),
        "content_text",
    )
    sentiment = F.when(is_low(), "critical").when(
        F.col("score") >= HIGH_RATING_MIN, "positive"
    )
    candidates = (
        get_latest_rows(keyed_reviews, ["app_id", "review_id"], ["collected_at", "seq"])
        .withColumn("side", sentiment)
        .filter(is_rated() & F.isnotnull("side") & (strip(F.col("content_text")) != ""))
    )
    return top_k_per_key(
        candidates, ["app_id", "side"], [F.desc("thumbs_up_count"), "seq"], top_k
    ).select(
        "app_id",
        "side",
        "rank",
        "review_id",
        "score",
        "thumbs_up_count",
        "content_text",
    )


def developer_reply_kpis(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each developer's overall and low-rating reply rates and exact median time to reply."""
    has_reply = F.isnotnull("replied_at")
    written_at = F.col("written_at")
    wait_seconds = F.when(
        F.col("replied_at") >= written_at,
        seconds_between(written_at, F.col("replied_at")),
    )
    conditions = {
        "reviews": F.lit(True),
        "replies": has_reply,
        "low": is_low(),
        "low_replies": is_low() & has_reply,
    }
    app_histogram, metrics = materialize_with_metrics(
        reviews.filter(F.isnotnull("app_id"))
        .withColumn("written_at", F.when(has_reply, parse_time(F.col("at_text"))))
        .groupBy("app_id", wait_seconds.alias("wait"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        ),
        rows=F.count("*"),
    )
    developers = get_latest_listings(listings, "developer").filter(
        F.isnotnull("developer")
    )
    developer_histogram = materialize(
        HotKeys.of(app_histogram, "app_id", at_most=metrics["rows"])
        .join(app_histogram, developers, spread_by="wait")
        .groupBy("developer", "wait")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )
    medians = compute_upper_median(
        developer_histogram.filter(F.isnotnull("wait")), "developer", "wait", "reviews"
    )
    return (
        developer_histogram.groupBy("developer")
        .agg(
            F.sum("reviews").alias("reviews_count"),
            percent(F.sum("replies"), F.sum("reviews")).alias("reply_pct"),
            percent(F.sum("low_replies"), F.sum("low")).alias("low_reply_pct"),
        )
        .join(
            medians.withColumnRenamed("wait", "median_wait_seconds"),
            "developer",
            "left",
        )
    )


def review_edit_transitions(reviews: DataFrame) -> DataFrame:
    """Count review edits per score transition, including how many followed a developer reply."""
    versions = reviews.filter(F.isnotnull("review_id") & is_rated()).select(
        "review_id",
        "collected_at",
        "seq",
        "score",
        fingerprint(F.col("content_text")).alias("text"),
        F.isnotnull("replied_at").alias("has_reply"),
    )
    is_edit = (F.col("previous.score") != F.col("score")) | ~F.col(
        "previous.text"
    ).eqNullSafe(F.col("text"))
    return (
        HotKeys.of(versions, "review_id")
        .in_order(versions, "collected_at", "seq")
        .last_before(previous=F.struct("score", "text", "has_reply"))
        .rows.filter(F.isnotnull("previous") & is_edit)
        .groupBy(
            F.col("previous.score").alias("from_score"),
            F.col("score").alias("to_score"),
        )
        .agg(
            F.count("*").alias("edits"),
            F.count_distinct("review_id").alias("reviews"),
            F.count_if(F.col("previous.has_reply")).alias("after_reply"),
        )
    )
