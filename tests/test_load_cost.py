"""Tests that a small incremental load reads, writes and lists only a fraction of a large existing table."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from unittest.mock import patch

from storepulse.plans.review_stores import CurrentReviews
from storepulse.sources import stored_table
from storepulse.sources.stored_table import StoredTable
from storepulse.sources.tables import APP_REVIEWS, REVIEW_PAGES
from storepulse.streaming.alerts import ReviewBursts
from storepulse.streaming.collection import CrawlState
from tests.support import (
    START,
    StreamJobHarness,
    make_arrow_table,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    make_stored_reviews,
    write_table,
)

BACKLOG_SIZE = 20_000


@contextmanager
def rows_moved():
    """Count the rows that stored tables scan and write, and capture the physical plan of each write."""
    row_counts = Counter()
    plans = []
    original_scan = StoredTable._scan
    original_write = StoredTable._write

    def counting_scan(table, *args):
        df = original_scan(table, *args)
        row_counts["read"] += df.count()
        return df

    def counting_write(table, df, *args):
        row_counts["written"] += df.count()
        plans.append(get_physical_plan(df))
        original_write(table, df, *args)

    with patch.multiple(StoredTable, _scan=counting_scan, _write=counting_write):
        yield row_counts, plans


def test_merge_scans_few_stored_reviews_and_prunes_text_columns(spark, tmp_path):
    current = CurrentReviews(spark, str(tmp_path))
    current.start_from(
        make_stored_reviews(
            spark, ({"review_id": str(n), "score": 1} for n in range(BACKLOG_SIZE))
        )
    )
    fetched_pages = [
        {
            "page_id": 1,
            "reviews": [{"review_id": "7", "score": 1}, {"review_id": "8", "score": 2}],
        }
    ]
    with rows_moved() as (row_counts, plans):
        current.merge(frame(spark, REVIEW_PAGES.schema, fetched_pages), "tiny")
    assert 2 <= row_counts["read"] < 50 and row_counts["written"] == 2
    assert (
        "ReadSchema: struct<review_id:string,fingerprint:binary,_removed:boolean,_bucket:int>"
        in plans[-1]
    )
    assert collect_sorted_rows(
        current.read("tiny").filter("action <> 'kept'"), "action"
    ) == [("unchanged",), ("updated",)]


def test_initial_load_scans_source_once_for_rows_with_and_without_id(spark, tmp_path):
    reviews = ({"seq": n, "review_id": str(n) if n % 10 else None} for n in range(100))
    write_table(tmp_path, APP_REVIEWS, reviews)
    current = CurrentReviews(spark, str(tmp_path))
    with rows_moved() as (_, plans):
        current.start_from(APP_REVIEWS.read(spark, str(tmp_path)))
    read_schemas = re.findall(r"ReadSchema: (.*)", "".join(plans))
    assert len([schema for schema in read_schemas if "_removed" not in schema]) == 1
    assert (current.read("start").count(), current.without_id.read().count()) == (
        90,
        10,
    )


def test_new_page_updates_crawl_state_without_full_scan(spark, tmp_path):
    def make_pages(apps, page_no):
        rows = (
            {
                "page_id": page_no,
                "app_id": str(app),
                "page_no": page_no,
                "next_token": "next",
            }
            for app in apps
        )
        return make_arrow_table(
            REVIEW_PAGES.schema, ({**row, "reviews": [{}]} for row in rows)
        )

    harness = StreamJobHarness(spark, tmp_path, CrawlState)
    harness.deliver(make_pages(range(BACKLOG_SIZE), 1))
    with rows_moved() as (row_counts, _):
        harness.deliver(make_pages([7], 2), read=False)
    assert 2 <= row_counts["read"] < 50 and row_counts["written"] == 2
    assert collect_sorted_rows(
        harness.job().read().filter("pages_accepted > 1"), "app_id"
    ) == [("7",)]


def test_new_review_rewrites_only_affected_burst(spark, tmp_path):
    def make_low_review(app, hours):
        return {
            "app_id": str(app),
            "score": 1,
            "at_text": str(START + timedelta(hours=hours)),
        }

    harness = StreamJobHarness(spark, tmp_path, ReviewBursts, min_reviews=2)
    harness.deliver(
        make_arrow_table(
            APP_REVIEWS.schema,
            (make_low_review(n // 20, n % 20 * 4) for n in range(BACKLOG_SIZE)),
        )
    )
    with rows_moved() as (row_counts, _):
        harness.deliver(
            make_arrow_table(APP_REVIEWS.schema, [make_low_review(7, 8)]), read=False
        )
    assert 20 <= row_counts["read"] < 100 and row_counts["written"] == 2
    assert collect_sorted_rows(harness.job().read(), "app_id", "low_reviews") == [
        ("7", 2)
    ]


def test_parquet_scan_skips_unneeded_buckets(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "key bigint", ["key"])
    table.replace(spark.range(0, 400_000, 1, 1).toDF("key"), "backlog")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pruned_df = table.read_near(spark.range(1).toDF("key"))
        assert (0,) in pruned_df.collect()
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_append_does_not_list_full_table_history(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint", shelf_size=6)
    batch_df = spark.range(0, 1, 1, 1)
    for batch_id in range(38):
        table.append(batch_df, f"batch-{batch_id}")
    listed_paths = []
    original_matching_paths = stored_table.matching_paths

    def matching_paths_spy(*args):
        listed_paths.extend(paths := original_matching_paths(*args))
        return paths

    with patch.object(stored_table, "matching_paths", matching_paths_spy):
        table.append(batch_df, "batch-3")
        table.append(batch_df, "batch-38")
    assert len(listed_paths) <= 12
    assert table.read().count() == 39
