"""Linear solver for per-app values coupled through shared searches or shared reviewers.

Search centrality and reviewer-adjusted ratings both reduce to a sparse, symmetric linear system.
Fixed-point iteration would take dozens of passes over the edges; conjugate gradient takes about
ten. With the Chronopoulos and Gear (1989) variant, each iteration is a single Spark action that
returns three scalars to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.skew import HotKeys
from storepulse.sources.scratch import materialize_with_metrics

MAX_ITERATIONS = 500


def solve_equilibrium(apps: DataFrame, edges: DataFrame, edge_count: int) -> DataFrame:
    """Return ``apps`` with a ``value`` column that satisfies, within each app's ``tolerance``,

        diagonal * value = target + sum over its edges of (weight * gain * hub total)

    where a hub's total is the sum of ``weight * value`` over the hub's edges.

    Args:
        apps: one row per ``app_id`` with ``diagonal``, ``target`` and ``tolerance``. The diagonal
            must dominate the edge terms, which makes the solution unique.
        edges: materialized, distinct ``(app_id, hub)`` rows with ``weight`` and the hub's ``gain``.
        edge_count: the number of edges.
    """
    hot_apps = HotKeys.of(edges, "app_id", at_most=edge_count)
    hot_hubs = HotKeys.of(edges, "hub", at_most=edge_count)
    residual = F.col("residual")
    weight = F.col("weight")
    preconditioned_residual = residual / F.col("diagonal")

    def with_matvec(state: DataFrame) -> DataFrame:
        """Add ``response``, the product of the system matrix and the preconditioned residual."""
        messages = hot_apps.join(
            edges,
            state.select("app_id", preconditioned_residual.alias("nudge")),
            spread_by="hub",
        )
        terms = hot_hubs.with_totals(
            messages, spread_by="app_id", hub_total=F.sum(weight * F.col("nudge"))
        ).select(
            "app_id", (-weight * F.col("gain") * F.col("hub_total")).alias("response")
        )
        # Aggregate each app's state row together with its edge terms to avoid a join.
        state_aggs = (
            F.max(name).alias(name)
            for name in state.columns
            if name not in ("app_id", "response")
        )
        return (
            state.withColumn("response", residual)
            .unionByName(terms, allowMissingColumns=True)
            .groupBy("app_id")
            .agg(*state_aggs, F.sum("response").alias("response"))
        )

    zero = F.lit(0.0)
    state = apps.withColumns(
        {"value": zero, "residual": F.col("target"), "direction": zero, "effect": zero}
    )
    prev_squared_norm = alpha = None
    for _ in range(MAX_ITERATIONS):
        state, metrics = materialize_with_metrics(
            with_matvec(state),
            unsettled=F.count_if(F.abs(residual) > F.col("tolerance")),
            size=F.sum(residual * preconditioned_residual),
            curvature=F.sum(F.col("response") * preconditioned_residual),
        )
        if not metrics["unsettled"]:
            return state.select(*apps.columns, "value")
        squared_norm = metrics["size"]
        beta = squared_norm / prev_squared_norm if alpha else 0.0
        alpha = squared_norm / (
            metrics["curvature"] - (beta * squared_norm / alpha if alpha else 0.0)
        )
        prev_squared_norm = squared_norm
        direction = preconditioned_residual + beta * F.col("direction")
        direction_matvec = F.col("response") + beta * F.col("effect")
        state = state.withColumns(
            {
                "value": F.col("value") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
                "direction": direction,
                "effect": direction_matvec,
            }
        )
    raise ArithmeticError(f"the values did not settle within {MAX_ITERATIONS} passes")
