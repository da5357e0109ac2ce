"""Review metrics by listing dimension: genre, developer, category, install band and price.

Reviews are pre-aggregated per app before being joined to listings, so these joins are one-to-one
and hot apps cause no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numbers import (
    to_wide_decimal,
    finite_or_null,
    parse_integer,
    percent,
    strip_number_formatting,
)
from storepulse.functions.ratings import STARS, is_rated, score_sum, total_thumbs_up
from storepulse.operators.listings import get_latest_listings
from storepulse.operators.reviews import (
    dated_reviews,
    rated_reviews,
    aggregate_review_totals,
)
from storepulse.operators.skew import HotKeys


def _volume_and_rating_aggs() -> list[Column]:
    return [
        F.coalesce(F.sum("reviews_count"), F.lit(0)).alias("reviews_count"),
        (F.sum("score_sum") / F.sum("reviews_count")).alias("avg_rating"),
    ]


def genre_developer_rollup(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Roll up review metrics by genre and developer, by genre, and for the whole market."""
    level = (
        F.when(F.grouping("genre") == 1, "all")
        .when(F.grouping("developer") == 1, "genre")
        .otherwise("developer")
    )
    metrics = (
        aggregate_review_totals(reviews, "app_id")
        .join(get_latest_listings(listings, "genre", "developer"), "app_id", "left")
        .rollup("genre", "developer")
        .agg(
            level.alias("level"),
            F.count("app_id").alias("apps"),
            *_volume_and_rating_aggs(),
            percent(F.sum("low_reviews"), F.sum("reviews_count")).alias(
                "low_rating_pct"
            ),
            total_thumbs_up(F.sum("votes")),
        )
    )
    return metrics.select(
        "level", *(name for name in metrics.columns if name != "level")
    )


def category_kpis(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute app count, review count and rating per category. An app counts once in each of its categories."""
    category_names = F.array_distinct(F.array_compact("categories.category_name"))
    return (
        get_latest_listings(listings.withColumn("names", category_names), "names")
        .join(aggregate_review_totals(reviews, "app_id"), "app_id", "left")
        .withColumn("category_name", F.explode("names"))
        .groupBy("category_name")
        .agg(
            F.count("*").alias("apps"),
            F.count("reviews_count").alias("reviewed_apps"),
            *_volume_and_rating_aggs(),
        )
    )


def install_band_benchmarks(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute store score, review volume and review rating for free and paid apps in each install band."""
    price = finite_or_null(F.col("price"))
    pricing = F.when(price == 0, "free").when(price > 0, "paid").otherwise("unknown")
    min_installs = parse_integer(strip_number_formatting(F.col("installs")))
    return (
        get_latest_listings(listings, "installs", "price", "score")
        .join(aggregate_review_totals(reviews, "app_id"), "app_id", "left")
        .groupBy(min_installs.alias("min_installs"), pricing.alias("pricing"))
        .agg(
            F.count("*").alias("apps"),
            F.avg(F.when(is_rated(), F.col("score"))).alias("mean_store_score"),
            *_volume_and_rating_aggs(),
        )
    )


def star_mix_vs_store(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare each app's collected rating distribution with the store histogram, ignoring incomplete histograms."""
    star_counts = (
        rated_reviews(reviews)
        .groupBy("app_id")
        .agg(
            F.array(*(F.count_if(F.col("score") == stars) for stars in STARS)).alias(
                "counts"
            ),
            F.count("*").alias("rated"),
        )
    )
    histogram = F.col("histogram")
    total = F.aggregate(
        histogram, to_wide_decimal(F.lit(0)), lambda acc, count: acc + count
    ).cast("double")
    is_valid = (
        (F.array_size(histogram) == len(STARS))
        & F.forall(histogram, lambda count: count >= 0)
        & (total > 0)
    )
    store_histograms = (
        get_latest_listings(listings, "histogram")
        .filter(is_valid)
        .withColumn("store_total", total)
    )
    store_count = F.get(histogram, "place")
    return (
        star_counts.join(store_histograms, "app_id", "left")
        .select("*", F.posexplode("counts").alias("place", "reviews_count"))
        .select(
            "app_id",
            (F.col("place") + 1).alias("stars"),
            "reviews_count",
            percent("reviews_count", "rated").alias("review_pct"),
            store_count.alias("store_count"),
            percent(store_count, "store_total").alias("store_pct"),
        )
    )


def compute_ratings_by_effective_price(
    reviews: DataFrame, listings: DataFrame
) -> DataFrame:
    """Aggregate each app's reviews by the listing price in effect when they were written.

    This is an as-of join. Listings and reviews are unioned into one timeline per app, and each
    review takes the price of the latest preceding listing, so no review matches two listings.
    """
    listing_events = listings.select(
        "app_id",
        F.col("fetched_at").alias("at"),
        F.lit(False).alias("is_review"),
        F.col("listing_id").alias("seq"),
        F.struct("price").alias("listing"),
    )
    review_events = dated_reviews(reviews).select(
        "app_id", "at", F.lit(True).alias("is_review"), "seq", "score"
    )
    timeline = listing_events.unionByName(
        review_events, allowMissingColumns=True
    ).filter(F.isnotnull("app_id"))
    return (
        HotKeys.of(listings.select("app_id").union(reviews.select("app_id")), "app_id")
        .in_order(timeline, "at", "is_review", "seq")
        .last_before(in_force=F.col("listing"))
        .rows.filter("is_review")
        .groupBy("app_id", F.col("in_force.price").alias("price"))
        .agg(
            F.count("*").alias("reviews_count"),
            (score_sum() / F.count("*")).alias("avg_rating"),
            F.min("at").cast("date").alias("first_date"),
            F.max("at").cast("date").alias("last_date"),
        )
    )
