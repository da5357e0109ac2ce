"""Candidate selection and outcomes for collection runs, and the effect of review caps and lag on metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numbers import percent
from storepulse.functions.times import SECONDS_PER_HOUR, format_month, seconds_between
from storepulse.operators.groups import (
    get_window_group_limit_threshold,
    top_k_per_key,
    compute_upper_median,
)
from storepulse.operators.pages import compute_crawl_states, page_outlines
from storepulse.operators.reviews import dated_reviews, aggregate_review_totals
from storepulse.operators.searches import (
    get_candidates_per_phrase,
    create_single_app_df,
    filter_top_hits,
)
from storepulse.operators.skew import HotKeys
from storepulse.settings import MAX_REVIEWS_PER_APP, CollectionSettings
from storepulse.sources.scratch import materialize

_SEQ_RANGE_BITS = 24


def get_candidate_listing_status(
    hits: DataFrame | None, listings: DataFrame, settings: CollectionSettings
) -> DataFrame:
    """Return each candidate ``app_id`` for a run and whether the store returned its listing (``is_listed``).

    ``hits`` is ignored when ``settings.only_app_id`` is set.
    """
    if settings.only_app_id is not None:
        candidates = create_single_app_df(listings.sparkSession, settings.only_app_id)
    elif settings.uses_phrases:
        candidates = get_candidates_per_phrase(hits, settings).select(
            F.col("appId").alias("app_id")
        )
    else:
        candidates = filter_top_hits(hits, settings.max_hits).select("app_id")
        if settings.seed_app_id is not None:
            candidates = candidates.union(
                create_single_app_df(listings.sparkSession, settings.seed_app_id)
            )
    listed_apps = (
        listings.select("app_id").distinct().withColumn("is_listed", F.lit(True))
    )
    return (
        candidates.distinct()
        .join(listed_apps, "app_id", "left")
        .fillna({"is_listed": False})
    )


def phrase_outcomes(
    candidates: DataFrame, landed_apps: DataFrame, landed_reviews: DataFrame
) -> DataFrame:
    """Enrich ``get_candidates_per_phrase`` rows with listing status, title and review count from the raw files."""
    review_counts = landed_reviews.groupBy("appId").agg(
        F.count("*").alias("reviews_written")
    )
    app_outcomes = landed_apps.select(
        "appId", F.lit(True).alias("listed"), "title"
    ).join(review_counts, "appId", "left")
    return (
        HotKeys.of(candidates, "appId")
        .join(candidates, app_outcomes, spread_by="phrase", how="left")
        .select(*candidates.columns, "listed", "title", "reviews_written")
        .fillna({"listed": False, "reviews_written": 0})
    )


def _get_candidate_outcomes(
    hits: DataFrame, listings: DataFrame, pages: DataFrame, settings: CollectionSettings
) -> DataFrame:
    """Return one row per candidate; ``stage`` is the step that failed, or null if none did."""
    is_listed = F.col("is_listed")
    crawl_states = compute_crawl_states(
        page_outlines(pages), settings.max_reviews_per_app
    )
    return (
        get_candidate_listing_status(hits, listings, settings)
        .join(crawl_states, "app_id", "left")
        .select(
            F.col("app_id").alias("appId"),
            F.when(~is_listed, "metadata")
            .when(F.col("state") == "failed", "reviews")
            .alias("stage"),
            F.when(is_listed, F.col("page_no")).alias("page_no"),
            F.when(is_listed, F.col("error_text")).alias("error_text"),
            F.coalesce(F.when(is_listed, F.col("reviews_accepted")), F.lit(0)).alias(
                "reviews_kept"
            ),
        )
    )


def collection_failures(
    hits: DataFrame, listings: DataFrame, pages: DataFrame, settings: CollectionSettings
) -> DataFrame:
    """Return the candidates to retry: those with a missing listing or a failed review crawl."""
    return _get_candidate_outcomes(hits, listings, pages, settings).filter(
        F.isnotnull("stage")
    )


def collection_summary(
    hits: DataFrame, listings: DataFrame, pages: DataFrame, settings: CollectionSettings
) -> DataFrame:
    """Aggregate a run's totals into a single row without reading any review text."""
    reviews_kept = F.col("reviews_kept")
    zero = F.lit(0)
    return _get_candidate_outcomes(hits, listings, pages, settings).agg(
        F.count("*").alias("candidates"),
        F.count_if(~F.col("stage").eqNullSafe("metadata")).alias("apps_written"),
        F.coalesce(F.sum(reviews_kept), zero).alias("reviews_written"),
        F.coalesce(F.sum(F.when(F.isnull("stage"), reviews_kept)), zero).alias(
            "reviews_without_error"
        ),
    )


def cap_reviews_per_app(
    reviews: DataFrame, cap: int | None = MAX_REVIEWS_PER_APP
) -> DataFrame:
    """Keep each app's first ``cap`` rows by ``seq`` (all rows if ``None``), numbered by ``arrival_no``."""
    if cap is not None and cap <= get_window_group_limit_threshold(reviews):
        # Each scan task emits up to ``cap`` rows for a hot app, so take the top k per ``seq`` range first.
        seq_range = F.shiftright("seq", _SEQ_RANGE_BITS)
        partial_top_k = top_k_per_key(
            reviews, ["app_id", seq_range], ["seq"], cap, rank="arrival_no"
        )
        return top_k_per_key(partial_top_k, ["app_id"], ["seq"], cap, rank="arrival_no")
    ordered = HotKeys.of(reviews, "app_id").in_order(reviews, "seq")
    numbered = ordered.sum_before(arrival_no=F.lit(1)).rows.withColumn(
        "arrival_no", F.col("arrival_no") + 1
    )
    return numbered if cap is None else numbered.filter(F.col("arrival_no") <= cap)


def review_cap_bias(
    reviews: DataFrame, caps: Sequence[int] = (50, 200, MAX_REVIEWS_PER_APP)
) -> DataFrame:
    """Compare the capped and overall average ratings for each cap and each app that exceeds it."""
    capped_reviews = (
        cap_reviews_per_app(reviews, max(caps))
        .withColumn("cap", F.explode(F.lit(list(caps))))
        .filter(F.col("arrival_no") <= F.col("cap"))
    )
    avg_rating = F.col("score_sum") / F.col("reviews_count")
    capped_ratings = aggregate_review_totals(capped_reviews, "app_id", "cap").select(
        "app_id", "cap", avg_rating.alias("capped_avg_rating")
    )
    return (
        capped_ratings.join(aggregate_review_totals(reviews, "app_id"), "app_id")
        .filter(F.col("reviews_count") > F.col("cap"))
        .select(
            "app_id",
            "cap",
            "reviews_count",
            avg_rating.alias("avg_rating"),
            "capped_avg_rating",
            (F.col("capped_avg_rating") - avg_rating).alias("bias"),
        )
    )


def collection_lag(
    reviews: DataFrame, day_thresholds: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Summarize the lag to first collection by review month, to show when that month's KPIs are reliable.

    Repeat collections of the same review version are ignored. Negative lags are clamped to zero.
    """
    fallback_key = F.when(F.isnull("review_id"), F.col("seq"))
    lag_seconds = F.greatest(
        seconds_between(F.col("at"), F.col("first_collected_at")), F.lit(0)
    )
    lag_histogram = materialize(
        dated_reviews(reviews)
        .groupBy("review_id", fallback_key, "at")
        .agg(F.min("collected_at").alias("first_collected_at"))
        .groupBy(
            format_month(F.col("at")).alias("month"),
            F.floor(lag_seconds / SECONDS_PER_HOUR).alias("hours"),
        )
        .agg(F.count("*").alias("reviews"))
    )

    def percent_within(days: int) -> Column:
        on_time_count = F.sum(
            F.when(F.col("hours") < 24 * days, F.col("reviews")).otherwise(0)
        )
        return percent(on_time_count, F.sum("reviews")).alias(f"within_{days}d_pct")

    medians = compute_upper_median(
        lag_histogram, "month", "hours", "reviews"
    ).withColumnRenamed("hours", "median_lag_hours")
    return (
        lag_histogram.groupBy("month")
        .agg(
            F.sum("reviews").alias("reviews"),
            *map(percent_within, day_thresholds),
            F.max("hours").alias("max_lag_hours"),
        )
        .join(medians, "month")
    )
