"""Review themes: clusters of product features that are mentioned together.

Reviews are too short for a per-document topic model to be stable. Instead, a single pass builds a
co-occurrence graph of consecutively mentioned features, and its communities become the themes. The
number of themes is inferred from the data, and the result is deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numbers import percent
from storepulse.functions.ratings import is_rated
from storepulse.models.product_features import find_features, find_mentions
from storepulse.operators.communities import detect_communities
from storepulse.operators.groups import top_k_per_key
from storepulse.operators.skew import HotKeys
from storepulse.sources.scratch import materialize_with_metrics

_FEATURES_PER_LABEL = 5
_BROADCAST_THEME_BYTES = 8 * 2**20


def review_topics(reviews: DataFrame) -> DataFrame:
    """Compute the review count, share and mean score per app and theme. Each app's shares sum to 100.

    A review is assigned its most mentioned theme, with ties broken by earliest mention. Reviews that
    mention no feature, such as "great", have a null ``topic``. ``theme`` lists the theme's most
    discussed features, and ``topic`` is the first of them.
    """
    features = find_features(reviews)
    mentions, metrics = materialize_with_metrics(
        find_mentions(reviews, features).select(
            "seq", F.col("mentions.feature").alias("features")
        ),
        count=F.sum(F.size("features")),
    )
    exploded_mentions = mentions.select(
        "seq", F.posexplode("features").alias("place", "feature")
    )
    dominant_themes = (
        _with_themes(
            exploded_mentions,
            _cluster_features_into_themes(features, mentions),
            metrics["count"] or 0,
        )
        .groupBy("seq", "theme")
        .agg(F.struct(-F.count("*"), F.min("place")).alias("claim"))
        .groupBy("seq")
        .agg(F.min_by("theme", "claim").alias("theme"))
    )
    # Wrap app_id in a struct to make the key null-safe.
    theme_stats, metrics = materialize_with_metrics(
        reviews.join(dominant_themes, "seq", "left")
        .groupBy(F.struct("app_id").alias("app"), "theme")
        .agg(
            F.count("*").alias("reviews_count"),
            F.avg(F.when(is_rated(), F.col("score"))).alias("mean_score"),
        ),
        rows=F.count("*"),
    )
    hot_apps = HotKeys.of(theme_stats, "app", at_most=metrics["rows"])
    return hot_apps.with_totals(
        theme_stats, spread_by="theme", app_reviews=F.sum("reviews_count")
    ).select(
        "app.app_id",
        F.substring_index("theme", ",", 1).alias("topic"),
        "theme",
        "reviews_count",
        percent("reviews_count", "app_reviews").alias("share_pct"),
        "mean_score",
    )


def _with_themes(
    mentions: DataFrame, themes: DataFrame, mentions_count: int
) -> DataFrame:
    """Join each mention to the ``theme`` of its ``feature``."""
    themes, metrics = materialize_with_metrics(
        themes, size=F.sum(F.octet_length(F.concat("feature", "theme")))
    )
    # Broadcast explicitly: Spark may only detect that a salted table is small after it starts shuffling the mentions.
    if (metrics["size"] or 0) <= _BROADCAST_THEME_BYTES:
        return mentions.join(F.broadcast(themes), "feature")
    return HotKeys.of(mentions, "feature", at_most=mentions_count).join(
        mentions, themes, spread_by="seq"
    )


def _cluster_features_into_themes(
    features: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Assign each ``feature`` a ``theme``, based on how often features are mentioned consecutively."""
    adjacent = F.arrays_zip("features", F.slice("features", 2, F.size("features")))
    edges = mentions.select(F.inline(adjacent).alias("node", "neighbour")).filter(
        F.col("node") != F.col("neighbour")
    )
    nodes = features.withColumnRenamed("feature", "node")
    members, metrics = materialize_with_metrics(
        detect_communities(nodes, edges.withColumn("weight", F.lit(1))).join(
            nodes, "node"
        ),
        rows=F.count("*"),
    )
    ranked_features = F.array_sort(F.collect_list(F.struct("rank", "node")))["node"]
    labels = (
        top_k_per_key(
            members, ["community"], [F.desc("verdicts"), "node"], _FEATURES_PER_LABEL
        )
        .groupBy("community")
        .agg(F.array_join(ranked_features, ", ").alias("theme"))
    )
    labelled = HotKeys.of(members, "community", at_most=metrics["rows"]).join(
        members, labels, spread_by="node"
    )
    return labelled.select(F.col("node").alias("feature"), "theme")
