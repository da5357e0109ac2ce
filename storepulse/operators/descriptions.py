"""Parse listing descriptions and compare their advertised features against reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.markup import extract_list_items, html_to_text
from storepulse.functions.numbers import percent
from storepulse.functions.text import words
from storepulse.operators.listings import get_latest_listings
from storepulse.operators.phrases import explode_ngrams, apply_bloom_filter
from storepulse.operators.reviews import rated_reviews, aggregate_review_totals
from storepulse.operators.skew import HotKeys
from storepulse.sources.files import repartition_small_scan
from storepulse.sources.scratch import materialize, materialize_with_metrics

# Up to this many bullets, a substring search per bullet is cheaper than joining on the review's n-grams.
_BULLET_COUNT_THRESHOLD = 32
_PREFIX_WORDS = 2


def listing_descriptions(listings: DataFrame) -> DataFrame:
    """Return each app's latest description as plain text, with word and bullet counts."""
    html = F.coalesce("description_html", F.lit(""))
    return (
        get_latest_listings(listings, "description_html")
        .withColumn("description", html_to_text(html))
        .select(
            "app_id",
            "description",
            F.size(words(F.col("description"))).alias("words"),
            F.size(extract_list_items(html)).alias("bullets"),
        )
    )


def advertised_feature_ratings(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """For each bullet in an app's description, aggregate the rated reviews that contain it as a phrase.

    ``score_gap`` is their mean score minus the app's overall mean; a negative gap means the feature
    underperforms. Bullets with no matching reviews are kept with zero mentions.

    For apps with few bullets, each review is searched for every bullet. For longer lists, it is
    only checked against bullets whose prefix it contains.
    """

    def normalize_text(text: Column) -> Column:
        return F.array_join(words(text), " ")

    def pad_with_spaces(text: Column | str) -> Column:
        return F.concat(F.lit(" "), text, F.lit(" "))

    bullets = F.array_remove(
        F.array_distinct(
            F.transform(extract_list_items(F.col("description_html")), normalize_text)
        ),
        "",
    )
    feature_lists, metrics = materialize_with_metrics(
        get_latest_listings(listings, "description_html").select(
            "app_id", bullets.alias("features")
        ),
        longest=F.max(F.size("features")),
    )
    rated = rated_reviews(reviews).select(
        "seq", "app_id", "score", "thumbs_up_count", "content_text"
    )
    review_texts = repartition_small_scan(rated)
    hot_apps = HotKeys.of(rated, "app_id")
    candidates = hot_apps.join(
        review_texts,
        feature_lists.filter(F.size("features").between(1, _BULLET_COUNT_THRESHOLD)),
        spread_by="seq",
    )
    if (metrics["longest"] or 0) > _BULLET_COUNT_THRESHOLD:
        long_lists = feature_lists.filter(F.size("features") > _BULLET_COUNT_THRESHOLD)
        long_list_reviews = materialize(
            hot_apps.join(
                review_texts,
                long_lists.select("app_id"),
                spread_by="seq",
                how="left_semi",
            )
        )
        candidates = candidates.unionByName(
            _match_feature_prefixes(long_list_reviews, _explode_features(long_lists))
        )
    mentions = (
        candidates.withColumn(
            "wording", pad_with_spaces(normalize_text(F.col("content_text")))
        )
        .withColumn("feature", F.explode("features"))
        .filter(F.contains("wording", pad_with_spaces("feature")))
    )
    mean_score = F.col("score_sum") / F.col("reviews_count")
    app_means = aggregate_review_totals(rated, "app_id").select(
        "app_id", mean_score.alias("app_mean")
    )
    return (
        _explode_features(feature_lists)
        .join(app_means, "app_id", "left")
        .join(
            aggregate_review_totals(mentions, "app_id", "feature"),
            ["app_id", "feature"],
            "left",
        )
        .select(
            "app_id",
            "feature",
            F.coalesce("reviews_count", F.lit(0)).alias("mentions"),
            mean_score.alias("mean_score"),
            percent("low_reviews", "reviews_count").alias("low_rating_pct"),
            (mean_score - F.col("app_mean")).alias("score_gap"),
        )
    )


def _explode_features(feature_lists: DataFrame) -> DataFrame:
    return feature_lists.select("app_id", F.explode("features").alias("feature"))


def _match_feature_prefixes(
    reviews: DataFrame, advertised_features: DataFrame
) -> DataFrame:
    """Return reviews containing the prefix of any of their app's features, with the matching ``features``."""
    prefix_hash = F.xxhash64("app_id", F.substring_index("feature", " ", _PREFIX_WORDS))
    features_by_prefix = advertised_features.withColumn("opening", prefix_hash)

    def extract_candidate_prefixes(review_texts: DataFrame) -> DataFrame:
        tokenized = review_texts.select(
            "seq", "app_id", words(F.col("content_text")).alias("words")
        )
        ngram_hashes = explode_ngrams(tokenized, _PREFIX_WORDS).select(
            "seq", F.xxhash64("app_id", "phrase").alias("opening")
        )
        return apply_bloom_filter(ngram_hashes, features_by_prefix, "opening")

    # Many features can share a prefix, so deduplicate each review's n-grams to limit join fan-out.
    prefix_matches = (
        HotKeys.of(reviews, "opening", expand=extract_candidate_prefixes)
        .join(
            extract_candidate_prefixes(reviews).distinct(),
            features_by_prefix,
            spread_by="seq",
        )
        .groupBy("seq", "app_id")
        .agg(F.collect_set("feature").alias("features"))
    )
    return reviews.join(prefix_matches, ["seq", "app_id"])
