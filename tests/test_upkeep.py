"""Test that incrementally maintained tables are unaffected by load order, replays and crashes."""

import pytest
from pyspark.sql import functions as F

from storepulse.plans.incremental_kpis import IncrementalAppKpis, IncrementalDailyKpis
from storepulse.plans.review_stores import CurrentReviews, MonthlyReviews
from storepulse.queries import render_sql
from storepulse.sources.tables import APP_REVIEWS, REVIEW_PAGES
from tests.support import (
    Stopped,
    assert_matches_sql,
    frame,
    collect_sorted_rows,
    session_settings,
    stop_after_write,
    make_stored_reviews,
)


@pytest.fixture
def reviews(spark, awkward_dir):
    return APP_REVIEWS.read(spark, str(awkward_dir))


@pytest.mark.parametrize(
    ("kind", "name"),
    [(IncrementalAppKpis, "app_kpis"), (IncrementalDailyKpis, "daily_kpis")],
)
def test_load_is_applied_exactly_once_when_retried_after_other_loads(
    spark, reviews, awkward_dir, tmp_path, kind, name
):
    loads = {
        f"load-{bucket}": reviews.filter(F.pmod(F.xxhash64("seq"), F.lit(3)) == bucket)
        for bucket in range(3)
    }
    with pytest.raises(Stopped), stop_after_write("load-2"):
        kind(spark, str(tmp_path)).apply(loads["load-2"], "load-2")
    table = kind(spark, str(tmp_path))
    for load_id in ("load-0", "load-0", "load-1", "load-2"):
        table.apply(loads[load_id], load_id)
    assert_matches_sql(table.read(), render_sql(name), awkward_dir)


def test_merging_same_pages_is_idempotent(spark, reviews, awkward_dir, tmp_path):
    pages_df = REVIEW_PAGES.read(spark, str(awkward_dir))
    store = CurrentReviews(spark, str(tmp_path))
    store.start_from(reviews)
    assert (
        store.without_id.read().count()
        == reviews.filter("review_id IS NULL").count()
        > 0
    )
    store.merge(pages_df, "first")
    merged_rows = collect_sorted_rows(store.read("first").drop("action"))
    store.merge(pages_df, "again")
    assert collect_sorted_rows(store.read("again").drop("action")) == merged_rows
    assert set(collect_sorted_rows(store.read("again"), "action")) == {
        ("kept",),
        ("unchanged",),
    }


def test_replaying_old_load_does_not_overwrite_newer_data(spark, tmp_path):
    def make_review_page(score):
        return frame(
            spark,
            REVIEW_PAGES.schema,
            [{"page_id": score, "reviews": [{"review_id": "r", "score": score}]}],
        )

    store = CurrentReviews(spark, str(tmp_path))
    for load_id, score in (("old", 2), ("new", 3), ("old", 2)):
        store.start_from(make_stored_reviews(spark, [{"review_id": "r", "score": 1}]))
        store.merge(make_review_page(score), load_id)
    assert collect_sorted_rows(store.read("new"), "score", "action") == [(3, "updated")]


def test_null_id_rows_are_quarantined_exactly_once_across_crashes(spark, tmp_path):
    null_id_row = {"seq": 1, "score": 1}
    reviews_df = make_stored_reviews(
        spark,
        [
            null_id_row,
            null_id_row,
            {},
            *({"review_id": "", "score": score} for score in (2, 3)),
        ],
    )
    page = {
        "page_id": 1,
        "reviews": [{"score": 4}, None, {"review_id": "r", "score": 5}],
    }
    store = CurrentReviews(spark, str(tmp_path))
    loads = {
        "start": lambda: store.start_from(reviews_df),
        "fetch": lambda: store.merge(
            frame(spark, REVIEW_PAGES.schema, [page, page]), "fetch"
        ),
    }
    for load_id, run_load in loads.items():
        with pytest.raises(Stopped), stop_after_write(load_id):
            run_load()
        run_load()
        run_load()
    assert collect_sorted_rows(store.without_id.read(), "score") == [
        (1,),
        (1,),
        (4,),
        (4,),
        (None,),
        (None,),
        (None,),
    ]
    assert collect_sorted_rows(store.read("fetch"), "review_id", "score", "action") == [
        ("", 3, "kept"),
        ("r", 5, "inserted"),
    ]


def test_month_partition_is_overwritten_and_read_independently(
    spark, reviews, tmp_path
):
    def get_other_partition_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.rglob("part-*")
            if "2024-03" not in file.parent.name
        }

    store = MonthlyReviews(spark, str(tmp_path))
    store.write(reviews)
    assert collect_sorted_rows(
        store.read().drop("review_month")
    ) == collect_sorted_rows(reviews)
    mtimes_before = get_other_partition_mtimes()
    march_count = store.read("2024-03").count()

    store.replace_month(reviews.withColumn("score", F.lit(3).cast("bigint")), "2024-03")
    assert get_other_partition_mtimes() == mtimes_before
    assert collect_sorted_rows(store.read("2024-03"), "score") == [(3,)] * march_count


def test_review_moved_to_another_month_is_not_duplicated(spark, tmp_path):
    store = MonthlyReviews(spark, str(tmp_path))
    store.write(make_stored_reviews(spark, [{"at_text": "2024-03-31 12:00:00"}]))
    for month in ("2024-03", "2024-04"):
        store.replace_month(
            make_stored_reviews(spark, [{"at_text": "2024-04-01 12:00:00"}]), month
        )
    assert collect_sorted_rows(store.read(), "review_month") == [("2024-04",)]
    with pytest.raises(ValueError, match="yyyy-MM"):
        store.replace_month(store.read(), "2024-04/../..")


def test_replace_month_supports_self_overwrite_and_preserves_data_on_failure(
    spark, tmp_path
):
    store = MonthlyReviews(spark, str(tmp_path))
    store.write(
        make_stored_reviews(
            spark,
            [{"at_text": "2024-03-31 12:00:00", "score": score} for score in (1, 9)],
        )
    )
    # With AQE disabled, the input is read after the old files are deleted, as happens when an executor is lost.
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        store.replace_month(store.read().filter("score <= 5"), "2024-03")
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            store.replace_month(
                store.read().withColumn("score", F.expr("score div 0")), "2024-03"
            )
    assert collect_sorted_rows(store.read(), "score") == [(1,)]
