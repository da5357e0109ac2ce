"""Forecast weekly review volume per app with exponential smoothing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.reviews import dated_reviews
from storepulse.sources.scratch import materialize_with_metrics

# Candidate decay factors: the weight of a week relative to the next. One is selected by backtesting.
DECAYS = (0.3, 0.5, 0.7, 0.8, 0.9, 0.95)


def _forecast(decay: float, origin: int) -> Column:
    """Aggregate an app's daily counts into a weekly forecast, using only the weeks before ``origin``."""
    age = F.when(F.col("week") < origin, origin - 1 - F.col("week"))
    # Weeks without reviews have no rows but still count as zeros, starting from the app's first review.
    total_weight = (1 - F.pow(decay, F.max(age) + 1)) / (1 - decay)
    rate = F.sum(F.col("reviews") * F.pow(decay, age)) / total_weight
    # The median, not the mean, minimizes absolute error. This approximates the Poisson median.
    return F.floor(rate + 1 / 3).cast("double")


def _count_reviews_in_week(week: int) -> Column:
    return F.sum(F.when(F.col("week") == week, F.col("reviews")).otherwise(0))


def _select_best_decay(history: DataFrame, horizon: int) -> float:
    """Return the decay with the lowest absolute error in a backtest on the last ``horizon`` weeks of history."""
    errors = (
        sum(
            F.abs(_forecast(decay, -horizon) - _count_reviews_in_week(week))
            for week in range(-horizon, 0)
        ).alias(f"error_{i}")
        for i, decay in enumerate(DECAYS)
    )
    total_errors = (
        history.groupBy("app_id").agg(*errors).drop("app_id").groupBy().sum().first()
    )
    return min(
        zip(total_errors, DECAYS, strict=True),
        key=lambda candidate: candidate[0] or 0.0,
    )[1]


def review_volume_forecast(reviews: DataFrame, horizon: int = 4) -> DataFrame:
    """Hold out the last ``horizon`` weeks and return each app's forecast for them alongside the actual counts.

    Reviews dated after the latest collection time are invalid and are ignored.
    """
    max_collected_at = reviews.agg(F.max("collected_at")).scalar()
    daily_df, metrics = materialize_with_metrics(
        dated_reviews(reviews.filter(F.isnotnull("app_id")))
        .filter(F.col("at") <= max_collected_at)
        .groupBy("app_id", F.unix_date("date").alias("day"))
        .agg(F.count("*").alias("reviews")),
        last_day=F.coalesce(F.max("day"), F.lit(0)),
    )
    holdout_start_day = metrics["last_day"] - 7 * horizon + 1
    daily_df = daily_df.withColumn(
        "week", F.floor((F.col("day") - holdout_start_day) / 7)
    )
    decay = _select_best_decay(daily_df.filter(F.col("week") < 0), horizon)
    return (
        daily_df.groupBy("app_id")
        .agg(
            _forecast(decay, 0).alias("forecast"),
            F.array(*map(_count_reviews_in_week, range(horizon))).alias("actuals"),
        )
        .filter(F.isnotnull("forecast"))
        .select(
            "app_id",
            "forecast",
            F.posexplode("actuals").alias("week", "actual_reviews"),
        )
        .select(
            "app_id", (F.col("week") + 1).alias("week_no"), "actual_reviews", "forecast"
        )
    )
