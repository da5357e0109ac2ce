"""Joins and running aggregates that stay parallel on skewed data.

``HotKeys.of`` estimates the row count per key once. Keys that fit in one task need no special
handling, so unskewed data uses a regular join and a regular window. Hot keys are split across tasks
by salting for joins and by range partitioning on the sort order for running aggregates. Results are
identical in both cases.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from storepulse.sources.scratch import materialize, materialize_with_metrics

MAX_GROUP_ROWS_SETTING = "spark.storepulse.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

_SAMPLED_ROWS_PER_SPLIT = 200
_HOT_KEY_COUNT_THRESHOLD = 100


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that have too many rows for one task. Null is treated as a regular key value.

    Attributes:
        table: one ``(_hot_key, _parts)`` row per hot key, or ``None`` if there are none. Small
            results are held in memory and larger ones are materialized. In both cases Spark has
            size statistics and broadcasts the table only if it is small.
        parts: the total number of task-sized splits across all hot keys.
    """

    keys: tuple[str, ...]
    table: DataFrame | None = None
    parts: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        *keys: str,
        at_most: int | None = None,
        expand: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "HotKeys":
        """Detect hot keys in a single scan of the key columns.

        ``at_most`` is a known upper bound on rows per key, such as the row count. The scan is skipped if
        it is within the per-task limit. ``expand`` is an optional one-to-many transformation: hot keys
        are then estimated for ``expand(df)``, but only the sampled rows are expanded.
        """
        max_rows = max_group_rows(df.sparkSession)
        if at_most is not None and at_most <= max_rows:
            return cls(keys)
        # Sample to avoid a full shuffle. Key sizes only affect the execution strategy, never the result.
        samples_per_split = min(max_rows, _SAMPLED_ROWS_PER_SPLIT)
        fraction = samples_per_split / max_rows
        sampled = (
            expand(df.sample(fraction, seed=0))
            if expand
            else df.select(*keys).sample(fraction, seed=0)
        )
        split_counts = sampled.groupBy(*keys).agg(
            F.ceil(F.count("*") / samples_per_split).alias("_parts")
        )
        hot_keys = split_counts.filter(F.col("_parts") > 1).select(
            F.struct(*keys).alias("_hot_key"), "_parts"
        )
        head = hot_keys.limit(_HOT_KEY_COUNT_THRESHOLD + 1).toArrow()
        if not head.num_rows:
            return cls(keys)
        if head.num_rows <= _HOT_KEY_COUNT_THRESHOLD:
            return cls(
                keys,
                df.sparkSession.createDataFrame(head, hot_keys.schema),
                sum(head["_parts"].to_pylist()),
            )
        table, metrics = materialize_with_metrics(hot_keys, parts=F.sum("_parts"))
        return cls(keys, table, metrics["parts"])

    def join(
        self, rows: DataFrame, lookup: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Perform a many-to-one join from ``rows`` to ``lookup``, salting the hot keys.

        A hot key's rows are salted by the hash of ``spread_by``, a column that varies within the key,
        and its lookup row is replicated once per salt. ``how`` must not preserve unmatched lookup rows.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted join cannot be of type {how!r}")
        if self.table is None:
            return rows.join(lookup, list(self.keys), how)
        num_salts = F.coalesce("_parts", F.lit(1))
        salted = self._joined(rows, "left").select(
            rows["*"], F.pmod(F.xxhash64(spread_by), num_salts).alias("_salt")
        )
        salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
        replicated = self._joined(lookup, "left").select(lookup["*"], salts)
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")

    def with_totals(
        self, rows: DataFrame, spread_by: str, **aggregates: Column
    ) -> DataFrame:
        """Add the per-key ``aggregates`` to every row. Keys must not be null."""
        if self.table is None:
            window = Window.partitionBy(*self.keys)
            return rows.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        totals = rows.groupBy(*self.keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return self.join(rows, totals, spread_by)

    def in_order(self, rows: DataFrame, *order: str) -> "OrderedRows":
        """Prepare each key's rows for running aggregates. ``order`` must be unique within a key."""
        if self.table is None:
            return OrderedRows(rows, self.keys, order, is_split=False)
        num_blocks = min(
            self.parts,
            max(2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
        )
        partitioned = self._joined(rows, "left_semi").repartitionByRange(
            num_blocks, *self.keys, *order
        )
        # Range boundaries are sampled, so materialize the blocks to keep them stable across reads and retries.
        hot_rows = materialize(partitioned.withColumn("_block", F.spark_partition_id()))
        regular_rows = self._joined(rows, "left_anti").withColumn(
            "_block", F.lit(None).cast("int")
        )
        return OrderedRows(
            regular_rows.unionByName(hot_rows), self.keys, order, is_split=True
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self.table, F.struct(*self.keys) == F.col("_hot_key"), how)


@dataclass(frozen=True)
class OrderedRows:
    """Ordered rows that support running aggregates over all preceding rows of a key, regardless of its size.

    A hot key's rows are split into consecutive blocks. Each block evaluates its own window and combines
    it with the carry-over from preceding blocks, which requires only one summary row per block.
    """

    _frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_split: bool

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._frame.drop("_block")

    def sum_before(self, **values: Column) -> "OrderedRows":
        """Add the running sum of each value over the preceding rows, or 0 if there are none."""
        zero = F.lit(0)
        return self._look_back(
            values,
            F.sum,
            F.sum,
            lambda *sums: sum(F.coalesce(part, zero) for part in sums),
        )

    def last_before(self, **values: Column) -> "OrderedRows":
        """Add the last non-null value of each expression over the preceding rows."""

        def get_last_non_null(value: Column) -> Column:
            return F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order)))

        return self._look_back(
            values,
            lambda value: F.last(value, ignorenulls=True),
            get_last_non_null,
            F.coalesce,
        )

    def _look_back(
        self,
        values: dict[str, Column],
        window_fn: Callable[[Column], Column],
        block_agg_fn: Callable[[Column], Column],
        merge_fn: Callable[..., Column],
    ) -> "OrderedRows":
        """Apply ``window_fn`` over the preceding rows of each key.

        ``block_agg_fn`` aggregates a block and ``merge_fn`` merges in the carry-over from preceding blocks.
        """

        def build_window(
            partition_by: Sequence[str], order_by: Sequence[str]
        ) -> WindowSpec:
            return (
                Window.partitionBy(*partition_by)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )

        if not self.is_split:
            key_window = build_window(self.keys, self.order)
            new_columns = {
                name: merge_fn(window_fn(value).over(key_window))
                for name, value in values.items()
            }
            return replace(self, _frame=self._frame.withColumns(new_columns))

        block_keys = [*self.keys, "_block"]
        block_window = build_window(block_keys, self.order)
        carry_window = build_window(self.keys, ["_block"])
        carry_over = (
            self._frame.filter(F.col("_block").isNotNull())
            .groupBy(*block_keys)
            .agg(*(block_agg_fn(value).alias(name) for name, value in values.items()))
            .select(
                F.struct(*block_keys).alias("_carried_to"),
                F.struct(
                    *(
                        window_fn(F.col(name)).over(carry_window).alias(name)
                        for name in values
                    )
                ).alias("_carried"),
            )
        )
        new_columns = {
            name: merge_fn(window_fn(value).over(block_window), F.col("_carried")[name])
            for name, value in values.items()
        }
        joined = self._frame.join(
            materialize(carry_over),
            F.struct(*block_keys) == F.col("_carried_to"),
            "left",
        )
        return replace(
            self, _frame=joined.withColumns(new_columns).drop("_carried_to", "_carried")
        )
