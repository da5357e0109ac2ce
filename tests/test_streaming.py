"""Test that streaming results match batch results regardless of input order, batching and restarts."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from storepulse.plans.folders import RawFolder
from storepulse.queries import render_sql
from storepulse.sources.tables import (
    APP_LISTINGS,
    APP_REVIEWS,
    RAW_APPS,
    RAW_REVIEWS,
    REVIEW_PAGES,
)
from storepulse.streaming.alerts import LowRatingAlerts, ReviewBursts
from storepulse.streaming.chained import land_and_clean
from storepulse.streaming.collection import AppCatalog, CrawlState, ReviewLanding
from storepulse.streaming.job import TableStreamJob
from storepulse.streaming.kpis import DailyKpis, VolumeLeaderboard
from storepulse.streaming.reviews import (
    CleanJsonlReviews,
    CleanReviews,
    DistinctReviews,
)
from tests.support import (
    StreamJobHarness,
    make_arrow_table,
    assert_matches_sql,
    make_raw_lines,
    collect_sorted_rows,
    stop_after_write,
)

LANDED_COLUMNS = [
    "appId",
    "page_id",
    "page_no",
    "pos",
    "reviewId",
    "userName",
    "score",
    "content",
    "thumbsUpCount",
    "at",
]
JOBS = [
    *(ReviewLanding, CrawlState, AppCatalog, CleanReviews, DistinctReviews),
    *(DailyKpis, VolumeLeaderboard, LowRatingAlerts, ReviewBursts),
]


def reviews(*rows):
    columns = ("app_id", "score", "at_text")
    return make_arrow_table(
        APP_REVIEWS.schema,
        (dict(zip(columns, row, strict=True), seq=1) for row in rows),
    )


@pytest.mark.parametrize("kind", JOBS, ids=lambda job_class: job_class.name)
def test_stream_matches_batch_with_out_of_order_input_and_replay(
    spark, awkward_dir, tmp_path, kind
):
    job_kwargs = (
        {"app_lines": RAW_APPS.read(spark, str(awkward_dir))}
        if kind is CleanReviews
        else {}
    )
    harness = StreamJobHarness(spark, tmp_path, kind, **job_kwargs)
    source_table = pq.read_table(awkward_dir / f"{kind.source.name}.parquet")
    shuffled_indices = random.Random(5).sample(
        range(len(source_table)), len(source_table)
    )
    first_batch, second_batch, third_batch = (
        source_table.take(shuffled_indices[i::3]) for i in range(3)
    )

    harness.deliver(first_batch)
    # The second batch is written but not committed to the checkpoint, so it is replayed on restart.
    if issubclass(kind, TableStreamJob):
        with pytest.raises(StreamingQueryException), stop_after_write("batch-1"):
            harness.deliver(second_batch)
    else:
        harness.deliver(second_batch)
        for commit_file in (
            tmp_path / "job" / "_checkpoints" / kind.name / "commits"
        ).glob("*1*"):
            commit_file.unlink()
    result_df = harness.deliver(third_batch)

    if kind is ReviewLanding:
        assert_matches_sql(
            result_df.select(LANDED_COLUMNS),
            render_sql("incremental_review_landing"),
            awkward_dir,
        )
    else:
        assert_matches_sql(result_df, render_sql(f"stream_{kind.name}"), awkward_dir)


def test_late_positive_reviews_retract_alerts(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, LowRatingAlerts)
    assert harness.deliver(reviews(*[("a", 1, "2024-03-10 02:30:00")] * 5)).count() == 4
    active_alerts_df = harness.deliver(reviews(*[("a", 5, "2024-03-10 06:00:00")] * 5))
    assert collect_sorted_rows(active_alerts_df) == [
        ("a", datetime(2024, 3, 9, 6), 5, 5)
    ]


def test_late_review_merges_two_bursts(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ReviewBursts)
    assert (
        harness.deliver(
            reviews(
                *[("a", 1, f"2024-03-10 0{hour}:00:00") for hour in (0, 0, 0, 6, 6, 6)]
            )
        ).count()
        == 2
    )
    merged_bursts_df = harness.deliver(
        reviews(("a", 2, "2024-03-10 03:00:00"), ("a", 1, "2024-03-10 09:00:01"))
    )
    assert collect_sorted_rows(merged_bursts_df) == [
        ("a", datetime(2024, 3, 10), datetime(2024, 3, 10, 6), 7, 0)
    ]


def test_app_reenters_leaderboard_with_cumulative_count(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, VolumeLeaderboard, size=1)
    review_a = ("a", 5, None)
    review_b = ("b", 1, None)
    assert collect_sorted_rows(
        harness.deliver(
            reviews(review_a, review_a), reviews(review_b, review_b, review_b)
        )
    ) == [(1, "b", None, 3, 1.0)]
    assert collect_sorted_rows(harness.deliver(reviews(review_a, review_a))) == [
        (1, "a", None, 4, 5.0)
    ]


def test_malformed_lines_are_quarantined_without_failing_stream(spark, tmp_path):
    # The malformed line is synthetic test data.
    lines = [
        {"seq": seq, "line_text": text}
        for seq, text in enumerate(['{"cut', "", '{"appId": "a"}'])
    ]
    harness = StreamJobHarness(
        spark,
        tmp_path,
        CleanReviews,
        app_lines=make_raw_lines(spark, ['{"appId": "a", "title": "A"}']),
    )
    assert collect_sorted_rows(
        harness.deliver(make_arrow_table(RAW_REVIEWS.schema, lines)), "seq", "app_name"
    ) == [(2, "A")]
    assert collect_sorted_rows(harness.job().rejects.read()) == [
        (0, "malformed", '{"cut')
    ]


def test_chained_landing_and_cleaning_streams_recover_after_crash(
    spark, awkward_dir, tmp_path
):
    pages = pq.read_table(awkward_dir / "review_pages.parquet")
    input_dir = tmp_path / "arrivals"
    cleaning_job = CleanJsonlReviews(
        spark,
        str(tmp_path / "out"),
        listings=APP_LISTINGS.read(spark, str(awkward_dir)),
    )
    input_dir.mkdir()

    def ingest_batch(batch_index, trigger_interval=None):
        pq.write_table(
            pages.take(list(range(batch_index, len(pages), 3))),
            input_dir / f"{batch_index}.parquet",
        )
        land_and_clean(
            REVIEW_PAGES.stream_files(spark, str(input_dir)),
            RawFolder(str(tmp_path)),
            cleaning_job,
            trigger_interval,
        )

    ingest_batch(0)
    with pytest.raises(StreamingQueryException), stop_after_write("batch-1"):
        ingest_batch(1, trigger_interval="100 milliseconds")
    assert not spark.streams.active
    ingest_batch(2)
    assert_matches_sql(
        cleaning_job.read(), render_sql("stream_land_and_clean"), awkward_dir
    )


def test_cleaning_stream_runs_standalone_on_jsonl_directory(spark, tmp_path):
    # The malformed line is synthetic test data.
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.jsonl").write_bytes(
        b'{"appId": "a", "score": "4"}\r\n\n{"cut\r\n'
    )
    cleaning_job = CleanJsonlReviews(
        spark, str(tmp_path), make_raw_lines(spark, ['{"appId": "a", "title": "A"}'])
    )
    cleaned_df = cleaning_job.catch_up(cleaning_job.follow(str(tmp_path / "raw")))
    assert collect_sorted_rows(cleaned_df, "page_id", "app_name", "score") == [
        (None, "A", 4)
    ]
    assert collect_sorted_rows(cleaning_job.rejects.read(), "line_text") == [('{"cut',)]
