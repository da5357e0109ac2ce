"""Tests for StoredTable, the table that jobs update incrementally."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from storepulse.sources.stored_table import StoredTable
from tests.support import frame, get_physical_plan, collect_sorted_rows

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["key"], max_deltas=3)


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, SCHEMA, values)


def test_new_table_is_empty(table):
    assert (table.read().dtypes, table.read().count()) == (
        [("key", "string"), ("value", "int")],
        0,
    )


def test_upsert_replaces_all_rows_with_matching_keys(table, rows):
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)), "start")
    table.upsert(rows(("a", 5), (None, 6), ("c", 7)), "next")
    assert collect_sorted_rows(table.read()) == [
        ("a", 5),
        ("b", 3),
        ("c", 7),
        (None, 6),
    ]
    assert collect_sorted_rows(table.read(before="next")) == [
        ("a", 1),
        ("a", 2),
        ("b", 3),
        (None, 4),
    ]


def test_latest_delta_is_read_in_full_without_extra_anti_join(table, rows):
    table.replace(rows(("a", 1), ("b", 2), ("c", 3), (None, 4)), "start")
    table.upsert(
        rows(("a", 5), ("a", 5), ("c", 0), ("", None), (None, 6)),
        "next",
        remove_if=F.col("value") == 0,
    )
    expected = [("", None), ("a", 5), ("a", 5), ("b", 2), (None, 6)]
    assert collect_sorted_rows(table.read()) == expected
    assert get_physical_plan(table.read()).count("Join type: LeftAnti") == 1
    table.upsert(rows(), "empty")
    assert collect_sorted_rows(table.read()) == expected


def test_deleted_keys_stay_deleted_until_reinserted(table, rows):
    table.upsert(rows(("a", 1), ("b", 1)), "add")
    table.upsert(rows(("a", 0), ("b", 0)), "remove", remove_if=F.col("value") == 0)
    table.upsert(rows(("b", 2)), "add-again")
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_upserts_are_compacted_into_one_directory(table, rows):
    for i in range(4):
        table.upsert(rows((f"key {i % 3}", i)), f"load-{i}")
    assert collect_sorted_rows(table.read()) == [
        ("key 0", 3),
        ("key 1", 1),
        ("key 2", 2),
    ]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 1
    assert table.has("load-0")


def test_small_upserts_preserve_deletes_without_rewriting_large_base(
    spark, table, rows
):
    table.replace(
        spark.range(50_000).selectExpr("string(id) AS key", "hash(id) AS value"),
        "start",
    )
    base_files = set(table.read().inputFiles())
    for i in range(8):
        table.upsert(rows((str(i), i % 2)), f"load-{i}", remove_if=F.col("value") == 0)
    assert base_files < set(table.read().inputFiles())
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3
    assert collect_sorted_rows(table.read().filter("int(key) < 8")) == [
        (key, 1) for key in "1357"
    ]


def test_failed_write_leaves_table_unchanged(table, rows, tmp_path):
    table.replace(rows(("a", 1)), "start")
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            rows(("a", 2)).withColumn("value", F.raise_error("stop").cast("int")),
            "next",
        )
    # Simulate a crash mid-commit: data files exist but the _SUCCESS marker is missing.
    uncommitted_dir = tmp_path / "table" / "0000000000" / "0000000001-from-0000000001"
    rows(("a", 3)).withColumn("_removed", F.lit(False)).write.mode("append").parquet(
        str(uncommitted_dir)
    )
    (uncommitted_dir / "_SUCCESS").unlink()

    assert (collect_sorted_rows(table.read()), table.has("next")) == ([("a", 1)], False)
    table.upsert(rows(("a", 4)), "next")
    assert collect_sorted_rows(table.read()) == [("a", 4)]


def test_append_is_idempotent_per_label(spark, tmp_path, rows):
    log_table = StoredTable(spark, str(tmp_path / "log"), SCHEMA)
    for label in ("one", "one", "two"):
        log_table.append(rows(("a", 1)), label)
    assert collect_sorted_rows(log_table.read()) == [("a", 1), ("a", 1)]


@pytest.mark.parametrize("label", ["../elsewhere", ".."])
def test_rejects_path_traversal_in_label(table, rows, label):
    with pytest.raises(ValueError, match="label"):
        table.replace(rows(("a", 1)), label)
