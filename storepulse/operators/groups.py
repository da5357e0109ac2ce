"""Operators for groups of any size, including deduplication, top-k and exact medians."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MEDIAN_BUCKET_BITS = 12


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Each task shuffles only one row per key."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose join key occurs in ``right``, treating nulls as equal."""
    right_keys = right.select(F.struct(*keys).alias("_wanted")).distinct()
    return left.join(right_keys, F.struct(*keys) == F.col("_wanted"), "left_semi")


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order_by``, numbered from 1 in the column ``rank``.

    Spark limits each task to ``k`` rows per key before the shuffle, so hot keys stay small.
    This only applies for ``k`` up to ``get_window_group_limit_threshold``.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank) <= k).withColumn(rank, F.col(rank).cast("bigint"))


def get_window_group_limit_threshold(df: DataFrame) -> int:
    """Return the largest ``k`` for which ``top_k_per_key`` applies the limit before the shuffle."""
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def global_top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows overall with their ``rank``. The limit is applied before ranking."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def compute_upper_median(
    histogram: DataFrame, key: str, value: str, count: str
) -> DataFrame:
    """Compute each key's upper median: the integer ``value`` at zero-based index ``n // 2`` of ``n`` sorted values.

    ``histogram`` has one row per key and value. The median is first narrowed to a bucket of 4,096
    consecutive values and then located within it, so no task sorts all of a key's distinct values.
    """
    bucketed = histogram.withColumn("_bucket", F.shiftright(value, _MEDIAN_BUCKET_BITS))

    def find_median_row(
        df: DataFrame, partition_by: Sequence[str], order_by: str
    ) -> DataFrame:
        preceding_count = F.sum(count).over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col(count)
        with_offset = df.withColumn("_place", F.col("_place") - preceding_count)
        return with_offset.filter(
            (F.col("_place") >= 0) & (F.col("_place") < F.col(count))
        )

    buckets = (
        bucketed.groupBy(key, "_bucket")
        .agg(F.sum(count).alias(count))
        .withColumn(
            "_place", F.shiftright(F.sum(count).over(Window.partitionBy(key)), 1)
        )
    )
    median_buckets = find_median_row(buckets, [key], "_bucket").drop(count)
    return find_median_row(
        bucketed.join(median_buckets, [key, "_bucket"]), [key, "_bucket"], value
    ).select(key, value)


def explode_pairs(df: DataFrame, array_col: str, *extra_cols: str) -> DataFrame:
    """Explode each sorted array in ``array_col`` into unordered ``(first, second)`` pairs, keeping ``extra_cols``.

    Use only for arrays with a small, fixed maximum length, such as the top hits of one search,
    so that the output grows linearly with the input.
    """
    elements = F.col(array_col)
    exploded = df.select(
        *extra_cols, elements, F.posexplode(elements).alias("_place", "first")
    )
    remaining_elements = F.slice(elements, F.col("_place") + 2, F.size(elements))
    return exploded.select(
        *extra_cols, "first", F.explode(remaining_elements).alias("second")
    )
