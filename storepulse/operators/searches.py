"""Select candidate apps for collection from search hits and track changes in their search rank."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.numbers import percent
from storepulse.functions.text import folded
from storepulse.functions.times import format_month
from storepulse.operators.groups import top_k_per_key
from storepulse.operators.skew import HotKeys
from storepulse.settings import MAX_HITS, CollectionSettings
from storepulse.sources.scratch import materialize, materialize_with_metrics


def create_single_app_df(spark: SparkSession, app_id: str) -> DataFrame:
    """Create a single-row DataFrame containing ``app_id``."""
    return spark.sql("VALUES (:app_id) AS apps (app_id)", args={"app_id": app_id})


def filter_top_hits(hits: DataFrame, max_hits: int = MAX_HITS) -> DataFrame:
    """Keep hits ranked within ``max_hits`` that have a non-null ``app_id``. Hits are not re-ranked to fill gaps."""
    return hits.filter((F.col("hit_rank") <= max_hits) & F.col("app_id").isNotNull())


def materialize_search_members(
    hits: DataFrame, max_hits: int = MAX_HITS
) -> tuple[DataFrame, int]:
    """Materialize the distinct ``(search_id, app_id)`` pairs in the top hits and return them with their count."""
    distinct_pairs = (
        filter_top_hits(hits, max_hits).select("search_id", "app_id").distinct()
    )
    members, metrics = materialize_with_metrics(distinct_pairs, rows=F.count("*"))
    return members, metrics["rows"]


def get_candidates_per_search(
    hits: DataFrame, settings: CollectionSettings
) -> DataFrame:
    """Return each search's distinct apps in order of first appearance, prepending the seed app if it is missing."""
    entries = filter_top_hits(hits, settings.max_hits).select(
        "search_id", "app_id", "hit_rank"
    )
    if settings.seed_app_id is not None:
        # Add the seed app to every search with a null rank. min() ignores nulls, so an actual rank takes precedence.
        entries = entries.union(
            hits.select("search_id", F.lit(settings.seed_app_id), F.lit(None))
        )
    apps = entries.groupBy("search_id", "app_id").agg(
        F.min("hit_rank").alias("first_rank")
    )
    position = F.row_number().over(
        Window.partitionBy("search_id").orderBy(F.asc_nulls_first("first_rank"))
    )
    return apps.select(
        "search_id",
        position.cast("bigint").alias("position"),
        F.col("app_id").alias("appId"),
        "first_rank",
    )


def get_latest_searches(hits: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest ``count`` searches per normalized ``phrase``, ranked by ``age`` (1 is the most recent)."""
    searches = (
        hits.groupBy("search_id")
        .agg(F.min_by(F.struct("phrase", "searched_at"), "hit_rank").alias("first_hit"))
        .select(
            "search_id",
            folded(F.col("first_hit.phrase")).alias("phrase"),
            "first_hit.searched_at",
        )
    )
    return top_k_per_key(
        searches,
        ["phrase"],
        [F.desc("searched_at"), F.desc("search_id")],
        count,
        rank="age",
    )


def get_candidates_per_phrase(
    hits: DataFrame, settings: CollectionSettings
) -> DataFrame:
    """Return the ordered candidates from each phrase's latest search, restricted to ``settings.phrase`` if set.

    If the configured phrase has no searches, the seed app is its only candidate and ``search_id`` is null.
    """
    searches = get_latest_searches(hits).select("phrase", "search_id")
    if settings.phrase is not None:
        fallback = hits.sparkSession.range(1).select(
            folded(F.lit(settings.phrase)).alias("phrase")
        )
        matched = searches.filter(F.col("phrase") == folded(F.lit(settings.phrase)))
        searches = (
            matched.unionByName(fallback, allowMissingColumns=True)
            .orderBy(F.desc("search_id"))
            .limit(1)
        )
    searches = materialize(searches)
    candidates = get_candidates_per_search(
        hits.join(searches, "search_id", "left_semi"), settings
    )
    return (
        searches.join(candidates, "search_id", "left")
        .select(
            "phrase",
            "search_id",
            F.coalesce("position", F.lit(1)).alias("position"),
            F.coalesce("appId", F.lit(settings.seed_app_id)).alias("appId"),
        )
        .filter(F.isnotnull("appId"))
    )


def candidate_churn(hits: DataFrame, max_hits: int = MAX_HITS) -> DataFrame:
    """Classify apps as ``entered``, ``left`` or ``stayed`` between the latest two searches for each phrase."""
    latest_searches = (
        get_latest_searches(hits, 2)
        .withColumn("searches", F.count("*").over(Window.partitionBy("phrase")))
        .filter(F.col("searches") == 2)
        .select("search_id", "phrase", "age")
    )
    ranks = (
        filter_top_hits(hits, max_hits)
        .groupBy("search_id", "app_id")
        .agg(F.min("hit_rank").alias("hit_rank"))
        .join(latest_searches, "search_id")
        .groupBy("phrase", "app_id")
        .agg(
            F.min(F.when(F.col("age") == 2, F.col("hit_rank"))).alias("old_rank"),
            F.min(F.when(F.col("age") == 1, F.col("hit_rank"))).alias("new_rank"),
        )
    )
    change_type = (
        F.when(F.isnull("old_rank"), "entered")
        .when(F.isnull("new_rank"), "left")
        .otherwise("stayed")
    )
    return ranks.withColumn("change", change_type)


def search_visibility(hits: DataFrame, max_hits: int = MAX_HITS) -> DataFrame:
    """Compute monthly search visibility metrics for each app.

    Hits are scored by reciprocal rank. ``share_of_voice_pct`` is the app's share of the month's total score.
    """
    best_hits = top_k_per_key(
        filter_top_hits(hits, max_hits), ["search_id", "app_id"], ["hit_rank"], 1
    )
    apps, metrics = materialize_with_metrics(
        best_hits.groupBy(
            format_month(F.col("searched_at")).alias("month"), "app_id"
        ).agg(
            F.count("*").alias("searches"),
            F.count_distinct(folded(F.col("phrase"))).alias("phrases"),
            F.min("hit_rank").alias("best_rank"),
            F.sum(1 / F.greatest("hit_rank", F.lit(1))).alias("worth"),
        ),
        rows=F.count("*"),
    )
    return (
        HotKeys.of(apps, "month", at_most=metrics["rows"])
        .with_totals(apps, spread_by="app_id", month_worth=F.sum("worth"))
        .withColumn("share_of_voice_pct", percent("worth", "month_worth"))
        .drop("worth", "month_worth")
    )
