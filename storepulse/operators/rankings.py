"""Where apps stand among each other. No report here sorts all apps in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numbers import percent
from storepulse.functions.ratings import kpi_average_rating, score_sum
from storepulse.functions.text import marker_as_null
from storepulse.functions.times import format_month
from storepulse.operators.groups import top_k_per_key
from storepulse.operators.kpis import first_app_name
from storepulse.operators.listings import get_latest_listings
from storepulse.operators.reviews import rated_reviews, aggregate_review_totals
from storepulse.operators.skew import HotKeys
from storepulse.operators.trends import aggregate_monthly_totals
from storepulse.settings import LEADERBOARD_SIZE
from storepulse.sources.scratch import materialize, materialize_with_metrics


def rank_best_and_worst_apps(
    reviews: DataFrame, size: int = LEADERBOARD_SIZE, min_reviews: int = 20
) -> DataFrame:
    """The ``best`` and ``worst`` apps by published rating; of two equals, the more reviewed comes first."""
    app_id, app_name = (
        marker_as_null(F.col(name)).alias(name) for name in ("app_id", "app_name")
    )
    # Grouping by name first keeps the pass over the reviews a hash aggregation.
    apps = (
        reviews.groupBy(app_id, app_name)
        .agg(
            F.count("*").alias("reviews"),
            score_sum().alias("score_sum"),
            F.min("seq").alias("first_seq"),
        )
        .groupBy("app_id")
        .agg(
            first_app_name("first_seq").alias("app_name"),
            F.sum("reviews").alias("reviews_count"),
            kpi_average_rating(F.sum("score_sum"), F.sum("reviews")).alias(
                "avg_rating"
            ),
        )
        .filter(F.isnotnull("app_id") & (F.col("reviews_count") >= min_reviews))
    )
    sides = apps.withColumn("side", F.explode(F.lit(["best", "worst"])))
    by_rating = F.when(F.col("side") == "best", -F.col("avg_rating")).otherwise(
        F.col("avg_rating")
    )
    ranked = top_k_per_key(
        sides, ["side"], [by_rating, F.desc("reviews_count"), "app_id"], size
    )
    return ranked.select("side", "rank", *apps.columns)


def compute_monthly_rank_changes(
    reviews: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Each month's most reviewed apps, with their share of the month and their rank a month earlier.

    The earlier rank may be anywhere in the field. It is found by counting the apps ahead of each
    leader, which costs ``size`` comparisons per app and month instead of a ranking of all apps.
    """
    known = reviews.filter(F.isnotnull("app_id"))
    counts = materialize(
        aggregate_monthly_totals(known).select("month", "app_id", "reviews_count")
    )
    standing = F.struct((-F.col("reviews_count")).alias("volume"), "app_id")
    leaders = top_k_per_key(counts, ["month"], [standing], size)
    month_before = leaders.select(F.add_months("month", -1).alias("month"), "app_id")
    next_leaders = (
        counts.join(month_before, ["month", "app_id"], "left_semi")
        .groupBy("month")
        .agg(F.collect_list(standing).alias("next_leaders"))
    )
    # One row per calendar month with at most ``size`` entries, whatever the data's size.
    earlier_ranks = (
        counts.join(F.broadcast(next_leaders), "month")
        .select(
            "month",
            standing.alias("standing"),
            F.explode("next_leaders").alias("leader"),
        )
        .groupBy(
            F.add_months("month", 1).alias("month"),
            F.col("leader.app_id").alias("app_id"),
        )
        .agg(F.count_if(F.col("standing") <= F.col("leader")).alias("prev_rank"))
    )
    months = counts.groupBy("month").agg(F.sum("reviews_count").alias("month_reviews"))
    return (
        leaders.join(months, "month")
        .join(earlier_ranks, ["month", "app_id"], "left")
        .select(
            format_month(F.col("month")).alias("month"),
            "rank",
            "app_id",
            "reviews_count",
            percent("reviews_count", "month_reviews").alias("share_pct"),
            "prev_rank",
        )
    )


def genre_leaderboards(
    reviews: DataFrame,
    listings: DataFrame,
    size: int = LEADERBOARD_SIZE,
    prior_reviews: int = 20,
) -> DataFrame:
    """Each genre's best apps, rated as if every app had ``prior_reviews`` more reviews at the genre's mean."""
    apps, measured = materialize_with_metrics(
        aggregate_review_totals(rated_reviews(reviews), "app_id")
        .select("app_id", F.col("reviews_count").alias("rated_reviews"), "score_sum")
        .join(
            get_latest_listings(listings, "genre", "title").filter(
                F.isnotnull("genre")
            ),
            "app_id",
        ),
        rows=F.count("*"),
    )
    count = F.col("rated_reviews")
    total = F.col("score_sum")
    genre_count = F.col("genre_reviews").cast("double")
    # A single division of whole numbers, so that equal ratings tie instead of differing in the last bit.
    weighted = (total * genre_count + prior_reviews * F.col("genre_sum")) / (
        (count + prior_reviews) * genre_count
    )
    rated = (
        HotKeys.of(apps, "genre", at_most=measured["rows"])
        .with_totals(
            apps, spread_by="app_id", genre_reviews=F.sum(count), genre_sum=F.sum(total)
        )
        .withColumns({"mean_score": total / count, "weighted_rating": weighted})
    )
    return top_k_per_key(
        rated, ["genre"], [F.desc("weighted_rating"), count.desc(), "app_id"], size
    ).select(
        "genre",
        "rank",
        "app_id",
        "title",
        "rated_reviews",
        "mean_score",
        "weighted_rating",
    )


def compute_app_percentiles(reviews: DataFrame) -> DataFrame:
    """For each app, the percentage of apps with at most its volume, rating and engagement."""
    count = F.col("reviews_count")
    measures = {
        "volume_pctl": "reviews_count",
        "rating_pctl": "avg_rating",
        "engagement_pctl": "avg_thumbs_up",
    }
    apps, measured = materialize_with_metrics(
        aggregate_review_totals(reviews.filter(F.isnotnull("app_id")), "app_id").select(
            "app_id",
            count,
            (F.col("score_sum") / count).alias("avg_rating"),
            (F.col("votes").cast("double") / count).alias("avg_thumbs_up"),
        ),
        rows=F.count("*"),
    )
    values = apps.unpivot(
        "app_id",
        [F.col(name).cast("double") for name in measures.values()],
        "measure",
        "value",
    )
    histogram = values.groupBy("measure", "value").agg(F.count("*").alias("apps"))
    share = percent(F.col("apps_below") + F.col("apps"), F.lit(measured["rows"]))
    shares = (
        HotKeys.of(histogram, "measure", at_most=measured["rows"])
        .in_order(histogram, "value")
        .sum_before(apps_below=F.col("apps"))
        .rows.select("measure", "value", share.alias("share"))
    )
    placed = HotKeys.of(values, "measure", "value", at_most=measured["rows"]).join(
        values, shares, spread_by="app_id"
    )

    def pick(column: str, measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    return (
        placed.groupBy("app_id")
        .agg(
            *(pick("value", measure).alias(measure) for measure in measures.values()),
            *(pick("share", measure).alias(name) for name, measure in measures.items()),
        )
        .withColumn("reviews_count", count.cast("bigint"))
    )
