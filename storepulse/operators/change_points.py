"""Change point detection for sustained shifts in app ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.groups import top_k_per_key
from storepulse.operators.reviews import dated_reviews, rated_reviews
from storepulse.sources.scratch import materialize

_PARTS_PER_SIDE = 3
_MAX_DAY_WEIGHT_TO_MEDIAN_RATIO = 3


def rating_change_points(
    reviews: DataFrame,
    min_reviews: int = 20,
    min_days: int = 10,
    min_z_score: float = 3.5,
) -> DataFrame:
    """Find the start date of each app's most significant sustained rating shift, if any.

    An active day is a candidate split if both periods (before it, and from it onward) have at least
    ``min_reviews`` reviews and ``min_days`` active days. Daily weights are capped at three times the
    app's median daily review count, so a spike cannot dominate a period. ``z_score`` is the difference
    between the two weighted means in standard errors; the threshold is high to account for multiple
    comparisons. The shift must also be sustained: each third of either period has to be closer to
    its own period's mean than to the other's.
    """
    running_totals = materialize(_running_totals(reviews))
    before, total = F.col("before"), F.col("whole")
    weight_after = total["weight"] - before["weight"]
    mean_before = F.try_divide(before["stars"], before["weight"])
    mean_after = (total["stars"] - before["stars"]) / weight_after
    variance = total["squares"] / total["weight"] - F.pow(
        total["stars"] / total["weight"], 2
    )
    std_error = F.sqrt(
        F.greatest(variance, F.lit(0.0))
        * (F.try_divide(F.lit(1), before["weight"]) + 1 / weight_after)
    )
    splits = running_totals.select(
        "app_id",
        F.col("date").alias("change_date"),
        before["reviews"].alias("reviews_before"),
        mean_before.alias("mean_before"),
        (total["reviews"] - before["reviews"]).alias("reviews_after"),
        mean_after.alias("mean_after"),
        F.try_divide(mean_after - mean_before, std_error).alias("z_score"),
        before["days"].alias("days_before"),
        (total["days"] - before["days"]).alias("days_after"),
    )
    significant_splits = splits.filter(
        (F.least("reviews_before", "reviews_after") >= min_reviews)
        & (F.least("days_before", "days_after") >= max(min_days, _PARTS_PER_SIDE))
        & (F.abs("z_score") >= min_z_score)
    )
    best_splits = top_k_per_key(
        _filter_sustained_splits(significant_splits, running_totals),
        ["app_id"],
        [F.abs("z_score").desc(), "change_date"],
        1,
    )
    return best_splits.drop("days_before", "days_after", "rank")


def _running_totals(reviews: DataFrame) -> DataFrame:
    """Compute weighted totals per app and active day: ``before`` it, ``through`` it and all-time (``whole``)."""
    app_window = Window.partitionBy("app_id")
    weight = F.least(
        "reviews",
        _MAX_DAY_WEIGHT_TO_MEDIAN_RATIO * F.median("reviews").over(app_window),
    )
    daily_stats = (
        dated_reviews(rated_reviews(reviews))
        .groupBy("app_id", "date")
        .agg(
            F.count("*").alias("reviews"),
            F.sum("score").alias("stars"),
            F.sum(F.pow("score", 2)).alias("squares"),
        )
        .withColumns({"weight": weight, "days": F.lit(1)})
        .withColumns(
            {
                name: F.col(name) * F.col("weight") / F.col("reviews")
                for name in ("stars", "squares")
            }
        )
    )
    date_window = app_window.orderBy("date")
    windows = {
        "before": date_window.rowsBetween(Window.unboundedPreceding, -1),
        "through": date_window,
        "whole": app_window,
    }
    measures = ("days", "reviews", "weight", "stars", "squares")
    totals = (
        F.struct(
            *(
                F.coalesce(F.sum(column).over(window), F.lit(0)).alias(column)
                for column in measures
            )
        ).alias(name)
        for name, window in windows.items()
    )
    return daily_stats.select("app_id", "date", *totals)


def _filter_sustained_splits(splits: DataFrame, running_totals: DataFrame) -> DataFrame:
    """Keep splits where every sub-period's mean is on its own period's side of the midpoint of the two means."""
    part = F.col("part")
    is_after = part > _PARTS_PER_SIDE
    days_to_part_end = F.when(
        is_after,
        F.col("days_before")
        + F.floor(F.col("days_after") * (part - _PARTS_PER_SIDE) / _PARTS_PER_SIDE),
    ).otherwise(F.floor(F.col("days_before") * part / _PARTS_PER_SIDE))
    part_ends = (
        splits.withColumn(
            "part", F.explode(F.sequence(F.lit(1), F.lit(2 * _PARTS_PER_SIDE)))
        )
        .withColumn("days", days_to_part_end)
        .join(running_totals.select("app_id", "through.*"), ["app_id", "days"])
    )
    split_window = Window.partitionBy("app_id", "change_date").orderBy("part")
    stars, weight = (
        F.col(name) - F.lag(name, default=0.0).over(split_window)
        for name in ("stars", "weight")
    )
    signed_deviation = (
        stars / weight - (F.col("mean_before") + F.col("mean_after")) / 2
    ) * F.signum("z_score")
    return (
        part_ends.withColumn("holds", (signed_deviation > 0) == is_after)
        .groupBy(*splits.columns)
        .agg(F.bool_and("holds").alias("lasts"))
        .filter("lasts")
        .drop("lasts")
    )
