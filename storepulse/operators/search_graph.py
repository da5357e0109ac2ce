"""Algorithms on the bipartite graph of searches and the apps they returned.

Both jobs traverse from apps to searches and back, which avoids generating app pairs per search.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.equilibrium import solve_equilibrium
from storepulse.operators.searches import (
    create_single_app_df,
    materialize_search_members,
    filter_top_hits,
)
from storepulse.operators.skew import HotKeys
from storepulse.settings import MAX_HITS, SEED_APP_ID
from storepulse.sources.scratch import materialize_with_metrics


def compute_seed_app_distances(
    hits: DataFrame, seed_app_id: str = SEED_APP_ID, max_hits: int = MAX_HITS
) -> DataFrame:
    """Compute each app's shortest distance from the seed app, one hop per shared search, and its predecessor.

    Runs a breadth-first search until the frontier is empty. Unreachable apps have null ``hops``.
    """
    edges, edge_count = materialize_search_members(hits, max_hits)
    hot_apps = HotKeys.of(edges, "app_id", at_most=edge_count)
    levels = [
        create_single_app_df(hits.sparkSession, seed_app_id).withColumn(
            "via_app_id", F.lit(None).cast("string")
        )
    ]
    while True:
        searches = (
            hot_apps.join(
                edges,
                levels[-1].select("app_id"),
                spread_by="search_id",
                how="left_semi",
            )
            .groupBy("search_id")
            .agg(F.min("app_id").alias("via_app_id"))
        )
        neighbours = (
            edges.join(searches, "search_id")
            .groupBy("app_id")
            .agg(F.min("via_app_id").alias("via_app_id"))
        )
        # A visited neighbour can only be in the current or previous level.
        unvisited = neighbours.join(
            reduce(DataFrame.union, levels[-2:]), "app_id", "left_anti"
        )
        frontier, metrics = materialize_with_metrics(unvisited, rows=F.count("*"))
        if not metrics["rows"]:
            break
        levels.append(frontier)
    visited = reduce(
        DataFrame.union,
        (level.withColumn("hops", F.lit(hops)) for hops, level in enumerate(levels)),
    )
    return (
        visited.unionByName(edges.select("app_id"), allowMissingColumns=True)
        .groupBy("app_id")
        .agg(F.min("hops").alias("hops"), F.min("via_app_id").alias("via_app_id"))
    )


def compute_search_centrality(
    hits: DataFrame,
    max_hits: int = 10,
    damping: float = 0.85,
    relative_error: float = 1e-3,
) -> DataFrame:
    """Compute each app's PageRank in the search graph.

    With probability ``damping`` the random walk picks one of the current app's searches and then one
    of that search's apps; otherwise it teleports to a random app.
    """
    members = (
        filter_top_hits(hits, max_hits)
        .select(F.col("search_id").alias("hub"), "app_id")
        .distinct()
    )
    gain = damping / F.count("*").over(Window.partitionBy("hub"))
    edges, metrics = materialize_with_metrics(
        members.withColumns({"weight": F.lit(1.0), "gain": gain}), rows=F.count("*")
    )
    # Solve for each app's visits per search. A bound on every equation's relative residual also bounds
    # each value's relative error; normalizing the scores to sum to 1 can double that error.
    apps = (
        edges.groupBy("app_id")
        .agg(F.count("*").alias("diagonal"))
        .withColumns({"target": F.lit(1.0), "tolerance": F.lit(relative_error / 2.5)})
    )
    visits = F.col("diagonal") * F.col("value")
    solution = solve_equilibrium(apps, edges, metrics["rows"])
    total_visits = solution.agg(F.sum(visits)).scalar()
    return solution.select(
        "app_id",
        F.col("diagonal").alias("searches"),
        (visits / total_visits).alias("centrality"),
    )
