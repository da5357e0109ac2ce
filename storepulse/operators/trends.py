"""Review volume and rating trends over time.

Reviews are aggregated by day, month or release before applying window functions, so window
partition size is bounded by the number of periods rather than by an app's review count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storepulse.functions.numbers import to_wide_decimal, percent
from storepulse.functions.ratings import total_thumbs_up
from storepulse.functions.text import marker_as_null
from storepulse.functions.times import days_between, format_month, parse_time
from storepulse.operators.reviews import (
    dated_reviews,
    rated_reviews,
    aggregate_review_totals,
)
from storepulse.sources.scratch import materialize, materialize_with_metrics

_RELEASE_VERSION_PATTERN = r"\A[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"


def _mean_score() -> Column:
    return F.col("score_sum") / F.col("reviews_count")


def _app_day_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-app range window, with inclusive offsets in calendar days from the current row."""
    return (
        Window.partitionBy("app_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(start_offset, end_offset)
    )


def app_activity_span(reviews: DataFrame) -> DataFrame:
    """Compute each app's review activity span and longest gap between reviews, in whole 24-hour periods."""
    daily_activity = (
        reviews.select(
            marker_as_null(F.col("app_id")).alias("app_id"),
            parse_time(F.col("at_text")).alias("at"),
        )
        .groupBy("app_id", F.col("at").cast("date").alias("date"))
        .agg(
            F.count("at").alias("reviews"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
    )
    # Intraday gaps are under 24 hours, so only gaps between active days affect the result.
    prev_review_at = F.lag("last_at").over(Window.partitionBy("app_id").orderBy("date"))
    gap = days_between(F.coalesce(prev_review_at, "first_at"), F.col("first_at"))
    return (
        daily_activity.withColumn("gap", gap)
        .groupBy("app_id")
        .agg(
            F.sum("reviews").alias("dated_reviews"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            days_between(F.min("first_at"), F.max("last_at")).alias("days_active"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def aggregate_monthly_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate review totals by app and ``month``, represented as the first day of the month."""
    return aggregate_review_totals(
        dated_reviews(reviews).withColumn("month", F.trunc("date", "month")),
        "app_id",
        "month",
    )


def app_monthly_kpis(reviews: DataFrame) -> DataFrame:
    """Compute monthly volume, rating and votes per app, with the previous calendar month's volume and rating."""
    month_window = Window.partitionBy("app_id").orderBy("month")
    is_consecutive_month = F.lag("month").over(month_window) == F.add_months(
        "month", -1
    )

    def get_prev_month_value(value: Column) -> Column:
        return F.when(is_consecutive_month, F.lag(value).over(month_window))

    return aggregate_monthly_totals(reviews).select(
        "app_id",
        format_month(F.col("month")).alias("month"),
        "reviews_count",
        _mean_score().alias("avg_rating"),
        percent("low_reviews", "reviews_count").alias("low_rating_pct"),
        total_thumbs_up(F.col("votes")),
        F.coalesce(get_prev_month_value(F.col("reviews_count")), F.lit(0)).alias(
            "prev_reviews_count"
        ),
        get_prev_month_value(_mean_score()).alias("prev_avg_rating"),
    )


def build_daily_calendar(
    reviews: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Return every date from the first review to the last, with rolling volume and rating per window size in days."""
    daily_totals, date_bounds = materialize_with_metrics(
        aggregate_review_totals(dated_reviews(reviews), "date").select(
            "date", "reviews_count", "score_sum"
        ),
        start=F.coalesce(F.min(F.unix_date("date")), F.lit(0)),
        end=F.coalesce(F.max(F.unix_date("date")) + 1, F.lit(0)),
    )
    calendar = reviews.sparkSession.range(**date_bounds).select(
        F.date_from_unix_date("id").alias("date")
    )
    # Explode each active day into one row per date whose trailing window includes it, including its own date.
    exploded_totals = daily_totals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
    )

    def rolling_sum(column: str, window_size: int) -> Column:
        return F.sum(F.when(F.col("age") < window_size, F.col(column)).otherwise(0))

    rolling_metrics = []
    for window_size in window_sizes:
        count = rolling_sum("reviews_count", window_size)
        rating = F.try_divide(rolling_sum("score_sum", window_size), count)
        rolling_metrics += [
            count.alias(f"reviews_{window_size}d"),
            rating.alias(f"avg_rating_{window_size}d"),
        ]
    return (
        calendar.join(
            exploded_totals.withColumn("date", F.date_add("date", "age")),
            "date",
            "left",
        )
        .groupBy("date")
        .agg(rolling_sum("reviews_count", 1).alias("daily_reviews"), *rolling_metrics)
    )


def app_rolling_rating(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Compute each app's rolling rating over the trailing ``days`` and its cumulative rating, per active day."""
    windows = {
        f"{days}d": _app_day_window(1 - days, 0),
        "to_date": _app_day_window(Window.unboundedPreceding, 0),
    }
    metrics = []
    for suffix, window in windows.items():
        count = F.sum("reviews_count").over(window)
        rating = F.sum("score_sum").over(window) / count
        metrics += [
            count.alias(f"reviews_{suffix}"),
            rating.alias(f"avg_rating_{suffix}"),
        ]
    return aggregate_review_totals(dated_reviews(reviews), "app_id", "date").select(
        "app_id", "date", F.col("reviews_count").alias("daily_reviews"), *metrics
    )


def app_rating_slope(reviews: DataFrame) -> DataFrame:
    """Compute each app's least-squares rating slope in stars per year, using exact sums and dividing last."""
    day = to_wide_decimal(F.unix_date("date"))
    count = to_wide_decimal(F.col("reviews_count"))
    score_sum = to_wide_decimal(F.col("score_sum"))
    n = F.sum(count)
    sum_x = F.sum(count * day)
    sum_y = F.sum(score_sum)
    covariance = n * F.sum(score_sum * day) - sum_x * sum_y
    variance = n * F.sum(count * day * day) - sum_x * sum_x
    return (
        aggregate_review_totals(dated_reviews(rated_reviews(reviews)), "app_id", "date")
        .groupBy("app_id")
        .agg(
            F.sum("reviews_count").alias("rated_reviews"),
            F.count("*").alias("active_days"),
            (F.sum("score_sum") / F.sum("reviews_count")).alias("mean_score"),
            (
                365 * F.try_divide(covariance.cast("double"), variance.cast("double"))
            ).alias("stars_per_year"),
        )
        .filter(F.col("active_days") >= 2)
    )


def detect_rating_drops(
    reviews: DataFrame, baseline_days: int = 90, min_reviews: int = 5
) -> DataFrame:
    """Find days when an app's mean rating is at least one star below its mean over the prior ``baseline_days``."""
    baseline_window = _app_day_window(-baseline_days, -1)
    daily_totals = aggregate_review_totals(
        dated_reviews(rated_reviews(reviews)), "app_id", "date"
    ).withColumns(
        {
            "base_reviews": F.sum("reviews_count").over(baseline_window),
            "base_sum": F.sum("score_sum").over(baseline_window),
        }
    )
    day_n, day_sum, base_n, base_sum = map(
        F.col, ("reviews_count", "score_sum", "base_reviews", "base_sum")
    )
    # Cross-multiply base_sum / base_n - day_sum / day_n >= 1 so rounding cannot exclude a drop of exactly one star.
    has_dropped = to_wide_decimal(base_sum) * to_wide_decimal(day_n) >= to_wide_decimal(
        day_sum + day_n
    ) * to_wide_decimal(base_n)
    return daily_totals.filter(
        (day_n >= min_reviews) & (base_n >= min_reviews) & has_dropped
    ).select(
        "app_id",
        "date",
        day_n.alias("day_reviews"),
        _mean_score().alias("day_mean"),
        "base_reviews",
        (base_sum / base_n).alias("base_mean"),
    )


def version_rating_impact(reviews: DataFrame) -> DataFrame:
    """Compare each release's ratings with the previous release, ordering versions numerically (4.9.3 < 4.10.0)."""
    releases = aggregate_review_totals(
        rated_reviews(reviews), "app_id", "app_version"
    ).filter(F.col("app_version").rlike(_RELEASE_VERSION_PATTERN))
    version_parts = F.split("app_version", r"\.").cast("array<int>")
    release_window = Window.partitionBy("app_id").orderBy(version_parts, "app_version")
    return releases.select(
        "app_id",
        "app_version",
        F.col("reviews_count").alias("rated_reviews"),
        _mean_score().alias("mean_score"),
        percent("low_reviews", "reviews_count").alias("low_rating_pct"),
        F.lag("app_version").over(release_window).alias("prev_version"),
        F.lag(_mean_score()).over(release_window).alias("prev_mean_score"),
    )


def rating_trend_drivers(reviews: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in the overall rating into per-app contributions.

    ``rating_effect`` is due to the change in the app's own rating. ``mix_effect`` is the change in its
    review share, weighted by its rating's deviation from the overall mean. A month's effects sum to
    ``overall_change``. If an app has no reviews in one of the two months, its share for that month
    is 0 and its rating is taken from the other month.
    """
    monthly_totals = materialize(
        aggregate_monthly_totals(reviews).select(
            "app_id", "month", "reviews_count", "score_sum"
        )
    )

    def compare_with_prev_month(*keys: str) -> DataFrame:
        def aggregate_at_lag(lag: int, alias: str) -> Column:
            count, score_sum = (
                F.sum(F.when(F.col("lag") == lag, F.col(c)))
                for c in ("reviews_count", "score_sum")
            )
            return F.struct(
                count.alias("count"), (score_sum / count).alias("rating")
            ).alias(alias)

        exploded_totals = monthly_totals.withColumn("lag", F.explode(F.lit([0, 1])))
        grouped = exploded_totals.groupBy(
            *keys, F.add_months("month", "lag").alias("month")
        )
        return grouped.agg(aggregate_at_lag(1, "earlier"), aggregate_at_lag(0, "later"))

    overall = compare_with_prev_month().toDF("month", "all_earlier", "all_later")
    comparable_months = overall.filter(
        F.isnotnull("all_earlier.count") & F.isnotnull("all_later.count")
    )
    prev_rating = F.coalesce("earlier.rating", "later.rating")
    rating = F.coalesce("later.rating", "earlier.rating")
    prev_share, share = (
        F.zeroifnull(f"{period}.count") / F.col(f"all_{period}.count")
        for period in ("earlier", "later")
    )
    prev_overall_rating = F.col("all_earlier.rating")
    overall_rating = F.col("all_later.rating")
    return (
        compare_with_prev_month("app_id")
        .join(F.broadcast(comparable_months), "month")
        .select(
            format_month(F.col("month")).alias("month"),
            "app_id",
            ((prev_share + share) / 2 * (rating - prev_rating)).alias("rating_effect"),
            (
                (share - prev_share)
                * (
                    (prev_rating + rating) / 2
                    - (prev_overall_rating + overall_rating) / 2
                )
            ).alias("mix_effect"),
            (overall_rating - prev_overall_rating).alias("overall_change"),
        )
    )
