"""Tests that shards are contiguous and balanced, and match a sequential reference implementation."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storepulse.llm import queries
from storepulse.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import read_stored_rows, with_conflicting_columns
from tests.support import (
    frame,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_sharded_df(spark, rows, num_shards):
    return assign_shards(
        frame(spark, "key int, bytes int", rows),
        num_shards,
        F.col("bytes"),
        [F.col("key")],
    )


def test_corpus_shards_match_sequential_reference(spark, corpus_dir):
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    total_bytes = sum(len(text) + 16 for _, text in texts)
    offset = 0
    rows_per_shard = Counter()
    expected = []
    for doc_id, text in texts:
        size = len(text) + 16
        shard = (2 * offset + size) * 40 // (2 * total_bytes)
        expected.append(
            (
                doc_id,
                size,
                zlib.crc32(text),
                "bytes",
                shard,
                rows_per_shard[shard],
                None,
            )
        )
        rows_per_shard[shard] += 1
        offset += size
    with session_settings(spark, NO_COALESCE_CONFIG):
        result = queries.balanced_shards(spark, str(corpus_dir))
        assert collect_sorted_rows(result) == expected
    assert "Python" not in get_physical_plan(result)


def test_assigns_shard_by_row_midpoint(spark):
    result = make_sharded_df(spark, [(1, 10), (2, 70), (3, 10), (4, 10)], 4)
    assert collect_sorted_rows(result, "key", "shard", "slot") == [
        (1, 0, 0),
        (2, 1, 0),
        (3, 3, 0),
        (4, 3, 1),
    ]


def test_balances_rows_with_identical_sort_keys(spark):
    with session_settings(spark, NO_COALESCE_CONFIG):
        result = make_sharded_df(spark, [(1, 5)] * 300, 3)
        assert collect_sorted_rows(result, "shard", "slot") == [
            (shard, slot) for shard in range(3) for slot in range(100)
        ]


def test_null_keys_sort_last_and_null_or_negative_sizes_count_as_zero(spark):
    result = make_sharded_df(spark, [(None, 4), (1, None), (2, -9), (3, 4)], 2)
    assert collect_sorted_rows(result, "key", "shard", "slot") == [
        (1, 0, 0),
        (2, 0, 1),
        (3, 0, 2),
        (None, 1, 0),
    ]
    assert collect_sorted_rows(
        make_sharded_df(spark, [(1, 0), (2, 0)], 2), "shard", "slot"
    ) == [(0, 0), (0, 1)]


def test_overwrites_existing_shard_column_and_preserves_other_columns(spark):
    input_df = with_conflicting_columns(frame(spark, "key int, bytes int", [(1, 1)]))
    result = assign_shards(input_df, 1, F.col("bytes"), [F.col("key")])
    assert result.first().asDict() == {
        **input_df.first().asDict(),
        "shard": 0,
        "slot": 0,
    }


def test_write_partitions_by_shard_and_sorts_by_slot(spark, tmp_path):
    write_shards(
        make_sharded_df(spark, [(key, 1) for key in reversed(range(6))], 2),
        str(tmp_path / "shards"),
    )
    assert [
        row.key
        for row in spark.read.parquet(str(tmp_path / "shards" / "shard=1")).collect()
    ] == [3, 4, 5]


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="shards"):
        make_sharded_df(spark, [], 0)
