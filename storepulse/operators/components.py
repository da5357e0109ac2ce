"""Connected components by randomised contraction.

Each iteration maps every node to a nearby node with a low hash and contracts the edges onto those
targets. The graph is expected to shrink by a constant factor per iteration regardless of topology, so
even a long chain takes O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). A two-hop lookahead also collapses a star graph in one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.skew import HotKeys
from storepulse.sources.scratch import materialize, materialize_with_metrics


def aggregate_by_component(
    nodes: DataFrame, links: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per connected component and add them to each of the distinct ``nodes``.

    ``links`` has the columns ``key`` and ``link``. Two nodes are neighbours if they share a ``link``.
    """
    components = connected_components(
        _build_star_edges(links.select(F.col(key).alias("node"), "link"))
    )
    labelled_nodes, metrics = materialize_with_metrics(
        nodes.join(components.withColumnRenamed("node", key), key, "left").withColumn(
            "component", F.coalesce("component", key)
        ),
        rows=F.count("*"),
    )
    hot_components = HotKeys.of(labelled_nodes, "component", at_most=metrics["rows"])
    return hot_components.with_totals(
        labelled_nodes, spread_by=key, **aggregates
    ).select(*nodes.columns, *aggregates)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` in the undirected edges ``(node, neighbour)``."""
    contractions = []
    edges, edge_count = _simplify_edges(edges)
    while edge_count:
        adjacency = edges.select(
            F.inline(F.array(_edge("node", "neighbour"), _edge("neighbour", "node")))
        )
        hot_nodes = HotKeys.of(adjacency, "node", at_most=edge_count)
        targets = materialize(
            _choose_contraction_targets(adjacency, hot_nodes, seed=len(contractions))
        )
        contractions.append((targets, edge_count))
        edges, edge_count = _simplify_edges(_contract_edges(edges, targets, hot_nodes))

    components = edges.select("node", F.col("node").alias("component")).limit(0)
    for targets, edge_count in reversed(contractions):
        target_components = components.withColumnRenamed("node", "target")
        components = (
            HotKeys.of(targets, "target", at_most=edge_count + 1)
            .join(targets, target_components, spread_by="node", how="left")
            .select("node", F.coalesce("component", "target").alias("component"))
        )
    return components


def _edge(node: str, neighbour: str) -> Column:
    return F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))


def _build_star_edges(links: DataFrame) -> DataFrame:
    """Connect each link's nodes to its smallest node, giving a clique's connectivity with one edge per node."""
    members, metrics = materialize_with_metrics(links.distinct(), rows=F.count("*"))
    hot_links = HotKeys.of(members, "link", at_most=metrics["rows"])
    return hot_links.with_totals(
        members, spread_by="node", neighbour=F.min("node")
    ).select("node", "neighbour")


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Remove self-loops and duplicates, and return the materialized edges and their count."""
    non_loops = edges.filter(F.col("node") != F.col("neighbour"))
    ordered = non_loops.select(
        F.least("node", "neighbour"), F.greatest("node", "neighbour")
    ).toDF("node", "neighbour")
    distinct_edges, metrics = materialize_with_metrics(
        ordered.distinct(), rows=F.count("*")
    )
    return distinct_edges, metrics["rows"]


def _choose_contraction_targets(
    adjacency: DataFrame, hot_nodes: HotKeys, seed: int
) -> DataFrame:
    """Map each node to a ``target``: its min-hash neighbour or that node's own, whichever has the lower hash."""
    sort_key = F.struct(
        F.xxhash64("neighbour", F.lit(seed)).alias("hash"),
        F.col("neighbour").alias("node"),
    )
    min_neighbours = adjacency.groupBy("node").agg(F.min(sort_key).alias("pick"))
    first_hops = min_neighbours.select(
        F.col("node").alias("mover"), F.col("pick").alias("own_pick"), "pick.node"
    )
    return hot_nodes.join(first_hops, min_neighbours, spread_by="mover").select(
        F.col("mover").alias("node"),
        F.least("own_pick", "pick")["node"].alias("target"),
    )


def _contract_edges(
    edges: DataFrame, targets: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace both endpoints of each edge with their targets. Each pass relabels one endpoint and swaps the two."""
    edges = edges.withColumn("edge", F.xxhash64("node", "neighbour"))
    for _ in range(2):
        joined = hot_nodes.join(edges, targets, spread_by="edge")
        edges = joined.select(
            F.col("neighbour").alias("node"), F.col("target").alias("neighbour"), "edge"
        )
    return edges
