"""Community detection on a weighted graph, using parallel merges that increase modularity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.components import connected_components
from storepulse.operators.skew import HotKeys
from storepulse.sources.scratch import materialize, materialize_with_metrics


def detect_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``community`` label, given undirected edges ``(node, neighbour, weight)``.

    In each iteration, every community merges with the neighbour that gives the largest positive
    modularity gain (Newman), if any. The number of merging communities at least halves each time,
    so few iterations are needed. Isolated nodes form singleton communities.
    """
    members = nodes.select("node", F.col("node").alias("community"))
    edges = edges.select("node", "neighbour", "weight")
    adjacency = edges.union(edges.select("neighbour", "node", "weight"))
    while True:
        adjacency, edge_metrics = materialize_with_metrics(
            adjacency.groupBy("node", "neighbour").agg(
                F.sum("weight").cast("double").alias("weight")
            ),
            rows=F.count("*"),
            weight=F.sum("weight"),
        )
        hot_nodes = HotKeys.of(adjacency, "node", at_most=edge_metrics["rows"])
        merges, merge_metrics = materialize_with_metrics(
            _find_best_merges(adjacency, hot_nodes, edge_metrics["weight"] or 0.0),
            rows=F.count("*"),
        )
        if not merge_metrics["rows"]:
            return members
        components = materialize(connected_components(merges))
        new_label = F.coalesce("component", "node")
        # Relabel one endpoint per pass, swapping the endpoints each time.
        adjacency = adjacency.withColumn("edge", F.xxhash64("node", "neighbour"))
        for _ in range(2):
            joined = hot_nodes.join(adjacency, components, spread_by="edge", how="left")
            adjacency = joined.select(
                F.col("neighbour").alias("node"),
                new_label.alias("neighbour"),
                "weight",
                "edge",
            )
        assignments = members.toDF("member", "node")
        joined = HotKeys.of(assignments, "node").join(
            assignments, components, spread_by="member", how="left"
        )
        members = materialize(
            joined.select(F.col("member").alias("node"), new_label.alias("community"))
        )


def _find_best_merges(
    adjacency: DataFrame, hot_nodes: HotKeys, total_weight: float
) -> DataFrame:
    """Find the ``neighbour`` with the largest positive modularity gain for each ``node`` that has one."""
    degrees = adjacency.groupBy("node").agg(F.sum("weight").alias("degree"))
    with_degree = hot_nodes.join(
        adjacency.filter(F.col("node") != F.col("neighbour")),
        degrees,
        spread_by="neighbour",
    )
    reversed_edges = with_degree.select("neighbour", "node", "weight", "degree").toDF(
        "node", "neighbour", "weight", "other"
    )
    gain = F.col("weight") * total_weight - F.col("degree") * F.col("other")
    return (
        hot_nodes.join(reversed_edges, degrees, spread_by="neighbour")
        .filter(gain > 0)
        .groupBy("node")
        .agg(F.max(F.struct(gain, "neighbour"))["neighbour"].alias("neighbour"))
    )
