"""Contiguous shards of near-equal byte size, from global prefix sums. Only built-in functions run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.prefix_sums import prefix_sums


def stored_bytes(text: Column | str, overhead: int) -> Column:
    """What a text takes up in a shard: its UTF-8 bytes (none if null) plus a fixed ``overhead``."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + overhead


def assign_shards(
    rows: DataFrame, shards: int, size: Column, order: Sequence[Column]
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (the row's place in its shard, gapless from 0).

    The rows are laid end to end in ``order`` and that line is cut at equal distances. A row belongs
    to the shard that holds its middle, so no shard misses the mean by more than the largest row.
    To keep copies next to each other, order by a hash of the text. Every column of ``rows`` is
    shuffled, so leave out the texts if only the assignment is wanted.

    A null or negative size counts as 0. Null keys come last. Tied and repeated rows each get a slot
    of their own. A row larger than a shard is never split, and shards beside it may stay empty, as
    they do when there are fewer rows than shards. An empty table gives no rows. Input columns
    named ``shard`` or ``slot`` are replaced; all others are kept.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    summed = prefix_sums(rows, order, F.greatest(size, F.lit(0)))
    twice_middle = (2 * F.col("amount_before") + F.col("amount")).cast("decimal(20,0)")
    cut = F.call_function(
        "div", twice_middle * shards, F.greatest(2 * F.col("total"), F.lit(1))
    )
    placed = summed.select(
        "row", "rows_before", F.least(cut, F.lit(shards - 1)).cast("int").alias("shard")
    )

    one_per_shard = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    slot = F.col("rows_before") - F.col("first_row")
    completed = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        placed.join(F.broadcast(one_per_shard), "shard")
        .select(completed.alias("row"))
        .select("row.*")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet to a new ``path``, with a folder ``shard=<number>`` each.

    The rows are not shuffled again. A large shard is written by many tasks, each file in slot order.
    """
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
