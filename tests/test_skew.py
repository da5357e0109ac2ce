"""Test that hot keys are distributed across tasks without changing results."""

import random
from collections import Counter
from statistics import median_high

import pytest
from pyspark.sql import functions as F

from storepulse.operators.groups import compute_upper_median
from storepulse.operators.skew import MAX_GROUP_ROWS_SETTING, HotKeys
from tests.support import assert_same_rows, frame, collect_sorted_rows, session_settings

SCHEMA = "key string, place int, value int"


def make_skewed_rows(num_keys):
    rng = random.Random(7)
    key_pool = (
        ["hot"] * num_keys
        + [None] * (num_keys // 2)
        + [f"key {i}" for i in range(num_keys)]
    )
    rows = [
        (rng.choice(key_pool), position, rng.choice([None] * 30 + [1, 5]))
        for position in range(num_keys * 20)
    ]
    return [*rng.sample(rows, len(rows)), ("alone", -1, 2)]


def test_no_hot_keys_below_threshold(spark):
    assert HotKeys.of(frame(spark, SCHEMA, make_skewed_rows(10)), "key").table is None


def test_detects_hot_key_among_small_groups_at_default_threshold(spark):
    df = spark.range(3_000_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 999).alias("key")
    )
    hot_keys = HotKeys.of(df, "key")
    assert collect_sorted_rows(hot_keys.table, "_hot_key.key") == [(-1,)]
    assert hot_keys.parts in (5, 6)


def test_hot_key_detection_expands_only_sampled_rows(spark):
    input_row_counts = []

    def explode_keys(df):
        input_row_counts.append(df.count())
        return df.select(F.explode(F.array(F.lit(-1), F.lit(-1), "id")).alias("key"))

    hot_keys = HotKeys.of(spark.range(500_000), "key", expand=explode_keys)
    assert collect_sorted_rows(hot_keys.table, "_hot_key.key") == [(-1,)]
    assert hot_keys.parts in (5, 6)
    assert sum(input_row_counts) < 1_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, crowded, how):
    df = frame(spark, SCHEMA, make_skewed_rows(10))
    lookup_df = frame(
        spark,
        "key string, name string",
        [("hot", "H"), ("key 1", None), ("alone", "A"), (None, "N")],
    )
    salted_join_df = HotKeys.of(df, "key").join(
        df, lookup_df, spread_by="place", how=how
    )
    assert collect_sorted_rows(salted_join_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("keys", [10, 150])
def test_running_aggregates_carry_across_block_boundaries(spark, crowded, keys):
    rows = make_skewed_rows(keys)
    running_sums = Counter()
    last_values = {}
    expected = []
    for key, position, value in sorted(rows, key=lambda row: row[1]):
        expected.append((key, position, value, running_sums[key], last_values.get(key)))
        if value is not None:
            running_sums[key] += value
            last_values[key] = value
    df = frame(spark, SCHEMA, rows)
    ordered = HotKeys.of(df, "key").in_order(df, "place")
    assert ordered.is_split
    assert_same_rows(
        collect_sorted_rows(
            ordered.sum_before(total=F.col("value"))
            .last_before(last=F.col("value"))
            .rows
        ),
        expected,
    )


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key"), "id"
    )
    settings = {
        MAX_GROUP_ROWS_SETTING: "100",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "1000",
    }
    with session_settings(spark, settings):
        hot_keys = HotKeys.of(df, "key")
        for result_df in (
            hot_keys.with_totals(df, spread_by="id", total=F.sum("id")),
            hot_keys.in_order(df, "id").sum_before(total=F.col("id")).rows,
        ):
            partition_sizes = Counter(
                partition_id
                for partition_id, _ in collect_sorted_rows(
                    result_df.select(F.spark_partition_id(), "total")
                )
            )
            assert max(partition_sizes.values()) < 3_000


def test_upper_median_is_exact_across_buckets(spark):
    rng = random.Random(3)
    groups = {
        f"group {size}": [
            rng.choice([0, 4095, 4096, rng.randrange(-(10**5), 10**6)])
            for _ in range(size)
        ]
        for size in range(1, 60)
    }
    value_counts = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    medians_df = compute_upper_median(
        frame(spark, "key string, value bigint, n bigint", value_counts),
        "key",
        "value",
        "n",
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: median_high(values) for key, values in groups.items()
    }
