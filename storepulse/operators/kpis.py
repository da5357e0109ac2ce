"""The two KPI tables: one row per app and one row per day.

Both come from summaries that can be merged. A full rebuild, a new load and a stream therefore
share one definition of every figure.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.numbers import to_wide_decimal, percent, round_half_even
from storepulse.functions.ratings import (
    is_low,
    kpi_average_rating,
    score_sum,
    total_thumbs_up,
    vote_sum,
)
from storepulse.functions.times import format_date, days_between
from storepulse.settings import LOW_RATING_MAX

APP_KPI_SCHEMA = """app_id string, app_name string, reviews_count bigint, avg_rating double, low_rating_pct double,
    first_review_date string, last_review_date string, total_thumbs_up bigint, avg_thumbs_up double,
    median_thumbs_up bigint, avg_review_length double, empty_review_pct double, rating_std_dev double,
    review_velocity double"""
APP_SUMMARY_SCHEMA = """app_id string, app_name string, thumbs_up bigint, reviews bigint, scored bigint,
    score_sum double, score_squares double, low bigint, length_sum bigint, empty bigint, first_seq bigint,
    first_at timestamp_ntz, last_at timestamp_ntz"""
DAILY_KPI_SCHEMA = "date string, daily_reviews bigint, daily_avg_rating double"

_ADDITIVE_COLUMNS = (
    "reviews",
    "scored",
    "score_sum",
    "score_squares",
    "low",
    "length_sum",
    "empty",
)


def app_name_sort_order() -> list[Column]:
    """The order of the app KPI table, and the last word on ties in every leaderboard."""
    return [F.asc_nulls_last("app_name"), F.asc_nulls_last("app_id")]


def first_app_name(order: str) -> Column:
    """Aggregate: the first ``app_name`` by the column ``order`` that is not null."""
    return F.min_by("app_name", F.when(F.isnotnull("app_name"), F.col(order)))


def summarize_apps(
    prepared: DataFrame, low_rating_max: int = LOW_RATING_MAX
) -> DataFrame:
    """Reduce prepared reviews to one row per app, name and vote count.

    Grouping by votes gives the histogram behind the exact median. Grouping by name leaves only
    fixed-width aggregates, so this is a hash aggregation that shrinks a hot app inside every
    scan task, before anything is shuffled.
    """
    return prepared.groupBy(
        "app_id", "app_name", F.col("thumbsUpCount").alias("thumbs_up")
    ).agg(
        F.count("*").alias("reviews"),
        F.count("score").alias("scored"),
        score_sum().alias("score_sum"),
        F.sum(F.col("score") * F.col("score")).alias("score_squares"),
        F.count_if(is_low(low_rating_max)).alias("low"),
        F.sum("content_length").alias("length_sum"),
        F.count_if(F.col("content_length") == 0).alias("empty"),
        F.min("seq").alias("first_seq"),
        F.min("at_dt").alias("first_at"),
        F.max("at_dt").alias("last_at"),
    )


def merge_app_summaries(summaries: DataFrame) -> DataFrame:
    """Combine the summary rows of several loads into those of all their reviews."""
    return summaries.groupBy("app_id", "app_name", "thumbs_up").agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        F.min("first_seq").alias("first_seq"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def app_kpis_from_summary(summary: DataFrame) -> DataFrame:
    """The app KPI table.

    An unscored review counts as 0 stars in ``avg_rating`` but is left out of ``rating_std_dev``,
    the population deviation. ``median_thumbs_up`` is the upper median. ``review_velocity`` is
    reviews per whole day between the first and the last one, and 0 if none is dated. A vote total
    beyond 64 bits is null.
    """
    app = Window.partitionBy("app_id")
    in_upper_half = 2 * F.sum("reviews").over(app.orderBy("thumbs_up")) > F.sum(
        "reviews"
    ).over(app)
    totals = (
        summary.withColumn("in_upper_half", in_upper_half)
        .groupBy("app_id")
        .agg(
            first_app_name("first_seq").alias("app_name"),
            *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
            vote_sum(to_wide_decimal(F.col("thumbs_up")) * F.col("reviews")).alias(
                "votes"
            ),
            F.min(F.when(F.col("in_upper_half"), F.col("thumbs_up"))).alias(
                "median_thumbs_up"
            ),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    reviews = F.col("reviews")
    scored = F.col("scored")
    first_at = F.col("first_at")
    last_at = F.col("last_at")
    spread = F.greatest(
        scored * F.col("score_squares") - F.col("score_sum") * F.col("score_sum"),
        F.lit(0.0),
    )
    deviation = F.coalesce(F.try_divide(F.sqrt(spread), scored), F.lit(0.0))
    velocity = F.when(first_at.isNull(), 0.0).otherwise(
        reviews / F.greatest(days_between(first_at, last_at), F.lit(1))
    )
    return totals.select(
        "app_id",
        "app_name",
        reviews.alias("reviews_count"),
        kpi_average_rating("score_sum", reviews).alias("avg_rating"),
        round_half_even(percent("low", reviews), 2).alias("low_rating_pct"),
        format_date(first_at).alias("first_review_date"),
        format_date(last_at).alias("last_review_date"),
        total_thumbs_up(F.col("votes")),
        round_half_even(F.col("votes").cast("double") / reviews, 2).alias(
            "avg_thumbs_up"
        ),
        "median_thumbs_up",
        round_half_even(F.col("length_sum") / reviews, 1).alias("avg_review_length"),
        round_half_even(percent("empty", reviews), 2).alias("empty_review_pct"),
        round_half_even(deviation, 3).alias("rating_std_dev"),
        round_half_even(velocity, 2).alias("review_velocity"),
    )


def app_kpis(prepared: DataFrame, low_rating_max: int = LOW_RATING_MAX) -> DataFrame:
    """Volume, rating, engagement, review length, polarization and velocity of every reviewed app."""
    return app_kpis_from_summary(summarize_apps(prepared, low_rating_max))


def summarize_days(prepared: DataFrame) -> DataFrame:
    """Review count and score sum per day, over all apps. Undated reviews are left out."""
    days = prepared.groupBy(F.col("at_dt").cast("date").alias("day")).agg(
        F.count("at_dt").alias("daily_reviews"), score_sum().alias("score_sum")
    )
    # Dropping the undated group by its count keeps the time parse out of a second, pushed-down filter.
    return days.filter(F.col("daily_reviews") > 0).select(
        format_date(F.col("day")).alias("date"), "daily_reviews", "score_sum"
    )


def with_daily_rating(summary: DataFrame) -> DataFrame:
    """Add ``daily_avg_rating`` to day summaries."""
    return summary.withColumn(
        "daily_avg_rating", kpi_average_rating("score_sum", "daily_reviews")
    )


def daily_kpis(prepared: DataFrame) -> DataFrame:
    """Review count and average rating of every day that has a review. Works on streams too."""
    return with_daily_rating(summarize_days(prepared)).drop("score_sum")
