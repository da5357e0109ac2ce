"""Identify competing apps by search co-occurrence and shared reviewers.

Both reports generate pairs only within bounded lists (a search's top hits or a reviewer's apps),
so the work per list is constant regardless of app popularity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.ratings import has_reviewer_name
from storepulse.operators.groups import explode_pairs, top_k_per_key
from storepulse.operators.reviews import rated_reviews
from storepulse.operators.searches import materialize_search_members
from storepulse.operators.skew import HotKeys, max_group_rows
from storepulse.settings import MAX_HITS


def find_search_competitors(
    hits: DataFrame, per_app: int = 5, max_hits: int = MAX_HITS
) -> DataFrame:
    """Rank each app's top competitors by ``overlap``, the Jaccard similarity of the searches they appear in.

    Shuffles each search's app list, which is much smaller than its pairs. An app's partition key,
    ``home``, is the first search it appears in, and each list is replicated once per distinct key of
    its apps. This co-locates all of an app's searches in one task, which counts and ranks its competitors.
    Apps too frequent for one task get a null key; their pairs are aggregated map-side and then shuffled.
    """
    members, member_count = materialize_search_members(hits, max_hits)
    # Each member is paired with up to max_hits others, and up to max_hits apps share a partition key.
    members_per_task = max(1, max_group_rows(hits.sparkSession) // max(1, max_hits))
    fits_in_task = F.col("searches") * max_hits <= members_per_task
    # Include each app's search count in the list to avoid a join on the much larger pair table.
    app_lists = (
        HotKeys.of(members, "app_id", at_most=member_count)
        .with_totals(
            members,
            spread_by="search_id",
            searches=F.count("*"),
            first_search=F.min("search_id"),
        )
        .withColumn("home", F.when(fits_in_task, F.col("first_search")))
        .groupBy("search_id")
        .agg(F.collect_list(F.struct("app_id", "searches", "home")).alias("apps"))
    )

    def flag_non_local(app: Column) -> Column:
        non_local = ~app["home"].eqNullSafe(F.col("home"))
        return F.struct(
            non_local.alias("is_guest"),
            app["app_id"].alias("app_id"),
            app["searches"].alias("searches"),
        )

    replicated = app_lists.withColumn("home", F.explode(F.array_distinct("apps.home")))
    replicated = replicated.withColumn(
        "apps", F.sort_array(F.transform("apps", flag_non_local))
    )
    colocated = replicated.filter(F.isnotnull("home")).repartition(
        member_count // members_per_task + 1, "home"
    )
    skewed = replicated.filter(F.isnull("home"))
    return _rank_competitors(colocated, per_app, "home").union(
        _rank_competitors(skewed, per_app)
    )


def _rank_competitors(
    app_lists: DataFrame, per_app: int, *partition_cols: str
) -> DataFrame:
    """Rank competitors for the ``apps`` not flagged ``is_guest``. Each list must be sorted with flagged apps last.

    If ``app_lists`` is already partitioned by ``partition_cols``, no pairs are shuffled.
    """
    shared_count = F.count("*")
    pairs = (
        explode_pairs(app_lists, "apps", *partition_cols)
        .filter(~F.col("first.is_guest"))
        .groupBy(
            *partition_cols,
            F.col("first.app_id").alias("app_a"),
            F.col("second.app_id").alias("app_b"),
            F.col("second.is_guest").alias("b_is_guest"),
        )
        .agg(
            shared_count.alias("shared_searches"),
            (
                shared_count
                / (
                    F.max(F.col("first.searches") + F.col("second.searches"))
                    - shared_count
                )
            ).alias("overlap"),
        )
    )

    def make_pair(app_col: str, competitor_col: str) -> Column:
        return F.struct(
            F.col(app_col).alias("app_id"), F.col(competitor_col).alias("rival_id")
        )

    forward = make_pair("app_a", "app_b")
    reverse = make_pair("app_b", "app_a")
    directed_pairs = F.when(F.col("b_is_guest"), F.array(forward)).otherwise(
        F.array(forward, reverse)
    )
    competitors = pairs.select(
        *partition_cols, F.inline(directed_pairs), "shared_searches", "overlap"
    )
    sort_order = [F.desc("overlap"), F.desc("shared_searches"), "rival_id"]
    ranked = top_k_per_key(
        competitors, [*partition_cols, "app_id"], sort_order, per_app
    )
    return ranked.select("app_id", "rank", "rival_id", "shared_searches", "overlap")


def shared_reviewer_apps(
    reviews: DataFrame, max_apps_per_person: int = 50, min_shared: int = 2
) -> DataFrame:
    """Count the shared reviewers of each app pair and how many of them rated each app higher.

    Display names that reviewed more than ``max_apps_per_person`` apps are excluded: they are assumed
    to belong to multiple users and so do not reflect an individual preference.
    """
    latest_scores = (
        rated_reviews(reviews)
        .filter(has_reviewer_name())
        .groupBy("user_name", "app_id")
        .agg(F.max_by("score", "seq").alias("score"))
    )
    # Cap each list at the limit plus one, which is enough to detect a common name and bounds the list size.
    reviewer_apps = (
        top_k_per_key(latest_scores, ["user_name"], ["app_id"], max_apps_per_person + 1)
        .groupBy("user_name")
        .agg(F.sort_array(F.collect_list(F.struct("app_id", "score"))).alias("apps"))
        .filter(F.size("apps").between(2, max_apps_per_person))
    )
    return (
        explode_pairs(reviewer_apps, "apps")
        .groupBy(
            F.col("first.app_id").alias("app_a"), F.col("second.app_id").alias("app_b")
        )
        .agg(
            F.count("*").alias("shared_reviewers"),
            F.count_if(F.col("first.score") > F.col("second.score")).alias("prefer_a"),
            F.count_if(F.col("first.score") < F.col("second.score")).alias("prefer_b"),
        )
        .filter(F.col("shared_reviewers") >= min_shared)
    )
