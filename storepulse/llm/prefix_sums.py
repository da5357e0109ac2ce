"""Compute running totals over a whole table without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.sources.scratch import materialize


def prefix_sums(df: DataFrame, order_by: Sequence[Column], amount: Column) -> DataFrame:
    """Compute the running total of ``amount``, ordered by ``order_by`` (ascending, nulls last).

    Rows are range-partitioned by the sort keys. Each partition computes a local running total and adds
    the totals of the preceding partitions. Only those totals, one row per shuffle partition, are broadcast.
    Ties are broken by amount and then by input order, so rows with equal keys can span partitions.

    Returns:
        ``row`` (the input row as a struct), ``amount`` (null as 0), ``amount_before``,
        ``rows_before`` and ``total``.
    """
    sort_keys = {f"key_{i}": key for i, key in enumerate(order_by)}
    # Materialize first, or sampling the range bounds would recompute the input.
    keyed_df = materialize(
        df.select(
            F.struct("*").alias("row"),
            *(key.alias(name) for name, key in sort_keys.items()),
            F.coalesce(amount.cast("bigint"), F.lit(0)).alias("amount"),
            F.monotonically_increasing_id().alias("arrival"),
        )
    )
    sort_order = [F.asc_nulls_last(name) for name in (*sort_keys, "amount", "arrival")]
    # Materialize so that every consumer and every retry sees the same sampled range bounds.
    partitioned_df = materialize(
        keyed_df.repartitionByRange(*sort_order).withColumn(
            "range", F.spark_partition_id()
        )
    )

    running_frame = (Window.unboundedPreceding, Window.currentRow)
    global_window = Window.orderBy("range").rowsBetween(*running_frame)
    totals_df = partitioned_df.groupBy("range").agg(
        F.sum("amount").alias("amount"), F.count("*").alias("rows")
    )
    offsets_df = totals_df.select(
        "range",
        (F.sum("amount").over(global_window) - F.col("amount")).alias("amount_carried"),
        (F.sum("rows").over(global_window) - F.col("rows")).alias("rows_carried"),
        F.sum("amount").over(Window.partitionBy()).alias("total"),
    )
    local_window = (
        Window.partitionBy("range").orderBy(*sort_order).rowsBetween(*running_frame)
    )
    local_sums_df = partitioned_df.withColumns(
        {
            "amount_so_far": F.sum("amount").over(local_window),
            "nth": F.row_number().over(local_window),
        }
    )
    return local_sums_df.join(F.broadcast(offsets_df), "range").select(
        "row",
        "amount",
        (F.col("amount_carried") + F.col("amount_so_far") - F.col("amount")).alias(
            "amount_before"
        ),
        (F.col("rows_carried") + F.col("nth") - 1).alias("rows_before"),
        "total",
    )
