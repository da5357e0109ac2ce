"""Statistics computed from compact, mergeable summaries: sketches, histograms and samples."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.ratings import has_reviewer_name, thumbs_up
from storepulse.functions.text import marker_as_null, strip
from storepulse.functions.times import format_month, parse_time
from storepulse.operators.groups import get_window_group_limit_threshold, top_k_per_key
from storepulse.operators.skew import HotKeys
from storepulse.operators.terms import extract_complaint_bigrams

PERCENTILES = (50, 90, 99)

_MERGE_BUCKETS = 256


def reviewer_sketches(reviews: DataFrame, log2_size: int = 13) -> DataFrame:
    """Build a theta sketch of reviewer names per app and month.

    A sketch retains the ``2 ** log2_size`` smallest hashes. At the default size it takes at most
    64 KB, is exact up to 8,192 names and has about 1% error beyond that. It depends only on the
    set of names, not on input order or duplicates.
    """
    return (
        reviews.filter(has_reviewer_name())
        .groupBy("app_id", format_month(parse_time(F.col("at_text"))).alias("month"))
        .agg(
            F.count("*").alias("reviews_count"),
            F.theta_sketch_agg("user_name", log2_size).alias("sketch"),
        )
    )


def estimate_distinct_reviewers(sketches: DataFrame, log2_size: int = 13) -> DataFrame:
    """Merge sketches to estimate distinct reviewers at the ``app``, ``month`` and ``all`` levels."""
    level = (
        F.when(F.grouping("app_id") == 0, "app")
        .when(F.grouping("month") == 0, "month")
        .otherwise("all")
    )
    reviewer_count = F.theta_sketch_estimate(F.theta_union_agg("sketch", log2_size))
    return (
        sketches.groupingSets([["app_id"], ["month"], []], "app_id", "month")
        .agg(
            level.alias("level"),
            F.sum("reviews_count").alias("reviews_count"),
            reviewer_count.alias("reviewers"),
        )
        .select("level", "app_id", "month", "reviews_count", "reviewers")
    )


def compute_engagement_quantiles(reviews: DataFrame) -> DataFrame:
    """Compute percentiles of ``thumbs_up`` and review ``length`` at the ``app`` and ``all`` levels.

    Both measures are small, low-cardinality integers, so a histogram is no larger than a quantile
    sketch, merges in parallel regardless of skew, and is exact.
    """
    length = F.coalesce(
        F.length(strip(marker_as_null(F.col("content_text")))), F.lit(0)
    )
    histograms = (
        reviews.select(
            "app_id",
            thumbs_up().alias("thumbs_up"),
            length.cast("bigint").alias("length"),
        )
        .unpivot("app_id", ["thumbs_up", "length"], "measure", "value")
        .groupingSets(
            [["measure", "value", "app_id"], ["measure", "value"]],
            "measure",
            "value",
            "app_id",
        )
        .agg(
            F.when(F.grouping("app_id") == 0, "app").otherwise("all").alias("level"),
            F.count("*").alias("reviews"),
        )
    )
    window = Window.partitionBy("level", "app_id", "measure")
    cumulative_counts = histograms.withColumns(
        {
            "up_to": F.sum("reviews").over(window.orderBy("value")),
            "total": F.sum("reviews").over(window),
        }
    )
    quantiles = (
        F.min(
            F.when(100 * F.col("up_to") >= percentile * F.col("total"), F.col("value"))
        ).alias(f"p{percentile}")
        for percentile in PERCENTILES
    )
    return cumulative_counts.groupBy("level", "app_id", "measure").agg(
        F.sum("reviews").alias("reviews_count"),
        *quantiles,
        F.max("value").alias("max_value"),
    )


def find_frequent_complaint_phrases(
    reviews: DataFrame, min_share: float = 0.002, error: float = 0.00025
) -> DataFrame:
    """Find bigrams that make up at least ``min_share`` of all bigram occurrences in low-rated reviews.

    Uses a single-pass frequent-items sketch, so the long tail is never shuffled. There are no false
    negatives. Counts are accurate to within ``error`` times the total, and bigrams with a share as
    low as ``min_share - 2 * error`` may also be returned.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("error must be above 0 and below half of min_share")
    capacity = math.ceil(3 / error)
    max_results = math.ceil(1 / (min_share - 2 * error))
    # Merge the per-task sketches in buckets first, so no single task has to merge all of them.
    bucket_sketches = (
        extract_complaint_bigrams(reviews)
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(phrase, {capacity})").alias("sketch"),
            F.count("*").alias("occurrences"),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {min(max_results, capacity)})"
    )
    # Group by a constant key: on empty input, a global aggregate would try to merge zero sketches.
    return (
        bucket_sketches.groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("occurrences").alias("total_occurrences"))
        .select(F.inline("top").alias("phrase", "occurrences"), "total_occurrences")
        .filter(
            F.col("occurrences") >= (min_share - error) * F.col("total_occurrences")
        )
    )


def sample_reviews_per_app(
    reviews: DataFrame, size: int = 50, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` rows per app, with ``weight`` as the number of rows each represents.

    Rows are selected by a hash of ``seq`` and ``seed``, so the sample is independent of input partitioning.
    A small ``size`` is applied before the shuffle; for a larger one, hot apps are split into hash ranges.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1, got {size}")
    # Wrap app_id in a struct to make the key null-safe.
    hashed = reviews.withColumns(
        {"_app": F.struct("app_id"), "_lot": F.xxhash64(F.lit(seed), "seq")}
    )
    if size <= get_window_group_limit_threshold(reviews):
        hot_apps = HotKeys(("_app",))
        sampled = top_k_per_key(hashed, ["_app"], ["_lot", "seq"], size)
    else:
        hot_apps = HotKeys.of(hashed, "_app")
        ranked = (
            hot_apps.in_order(hashed, "_lot", "seq").sum_before(_earlier=F.lit(1)).rows
        )
        sampled = ranked.filter(F.col("_earlier") < size)
    weight = F.count("*") / F.least(F.count("*"), F.lit(size))
    weights = hashed.groupBy("_app").agg(weight.alias("weight"))
    return hot_apps.join(sampled, weights, spread_by="seq").select(
        *reviews.columns, "weight"
    )
