"""Tests for KPIs and chart datasets, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from storepulse.operators.charts import leaderboards, rating_trend
from storepulse.operators.kpis import DAILY_KPI_SCHEMA, app_kpis
from storepulse.operators.reviews import prepare_reviews
from storepulse.plans.folders import OutputFolder
from storepulse.plans.publish import (
    publish_app_kpis,
    publish_kpis,
    publish_leaderboards,
    read_review_exports,
)
from storepulse.sources.csv_files import write_csv
from tests.support import (
    read_part_files,
    frame,
    collect_sorted_rows,
    make_stored_reviews,
)

# reviewId and userName are omitted to check that missing columns are tolerated.
SCHEMA = "seq bigint, app_id string, app_name string, score bigint, content string, thumbsUpCount bigint, at string"
REVIEWS = [
    (1, "a", None, 5, "  good\n", 0, "2024-01-01 20:00:00"),
    (2, "a", "Alpha", 1, "N/A", 3, "2024-01-04 08:00:00"),
    (3, "a", "Aardvark", None, "\U0001f44d\U0001f3fd", None, "not a date"),
    (4, "a", "Alpha", 2, "bad", 10, "2024-01-01 21:00:00"),
    (5, "b", "beta", 4, "ok", 1, "2024-01-01 23:00:00"),
    (6, "b", "beta", 4, "   ", 2, "2024-01-02 01:00:00"),
    (7, "c", "Zed", None, "x", 0, None),
    (8, None, None, 3, "orphan", 0, "2024-01-04 00:00:00"),
]
APP_KPI_CSV = """\
app_id,app_name,reviews_count,avg_rating,low_rating_pct,first_review_date,last_review_date,total_thumbs_up,\
avg_thumbs_up,median_thumbs_up,avg_review_length,empty_review_pct,rating_std_dev,review_velocity
a,Alpha,4,2.0,50.0,2024-01-01,2024-01-04,13,3.25,3,2.2,25.0,1.7,2.0
c,Zed,1,0.0,0.0,,,0,0.0,0,1.0,0.0,0.0,0.0
b,beta,2,4.0,0.0,2024-01-01,2024-01-02,3,1.5,2,1.0,50.0,0.0,2.0
,,1,3.0,0.0,2024-01-04,2024-01-04,0,0.0,0,6.0,0.0,0.0,1.0
"""
DAILY_KPI_CSV = "date,daily_reviews,daily_avg_rating\n2024-01-01,3,3.6667\n2024-01-02,1,4.0\n2024-01-04,2,2.0\n"


@pytest.mark.parametrize("through_csv", [False, True])
def test_kpi_exports_match_expected_csv_exactly(spark, tmp_path, through_csv):
    reviews = frame(spark, SCHEMA, REVIEWS)
    out = OutputFolder(str(tmp_path))
    if through_csv:
        write_csv(reviews.drop("seq"), out.export("reviews"))
        reviews = read_review_exports(spark, out.export("reviews"))
    publish_kpis(reviews, out)
    assert read_part_files(out.export("app_kpis")) == APP_KPI_CSV
    assert read_part_files(out.export("daily_kpis")) == DAILY_KPI_CSV


def test_daily_export_is_header_only_without_dated_reviews(spark, tmp_path):
    out = OutputFolder(str(tmp_path))
    publish_kpis(frame(spark, "app_id string", [("a",)]), out)
    assert (
        read_part_files(out.export("daily_kpis"))
        == "date,daily_reviews,daily_avg_rating\n"
    )
    assert collect_sorted_rows(
        out.read_app_kpis(spark), "app_id", "reviews_count", "empty_review_pct"
    ) == [("a", 1, 100.0)]


def test_low_rating_threshold_is_configurable(spark):
    prepared = prepare_reviews(
        make_stored_reviews(spark, [{"score": score} for score in (1, 2, 3, 4)])
    )
    assert collect_sorted_rows(
        app_kpis(prepared, low_rating_max=3), "low_rating_pct"
    ) == [(75.0,)]


def test_leaderboards_break_ties_by_previous_leaderboard_order(spark):
    schema = """app_id string, app_name string, reviews_count bigint, avg_rating double, avg_thumbs_up double,
        avg_review_length double, rating_std_dev double, review_velocity double"""
    apps = [
        ("a", "lower", 5, 4.0, 1.0, 9.0, 0.0, 2.0),
        ("b", "Upper", 5, None, 1.0, 9.0, 0.0, 2.0),
        ("c", None, 9, 3.0, 0.0, 9.0, 1.0, 2.0),
        (None, None, 5, 2.0, 2.0, 1.0, 0.0, 2.0),
    ]
    rows = collect_sorted_rows(
        leaderboards(frame(spark, schema, apps), size=3),
        "chart",
        "rank",
        "label",
        "value",
        "caption",
    )
    assert {
        chart: [row[2] for row in rows if row[0] == chart] for chart, *_ in rows
    } == {
        "volume": ["c", "Upper", "lower"],
        "engagement": ["", "Upper", "lower"],
        "detail": ["Upper", "lower", "c"],
        "polarization": ["c", "Upper", "lower"],
        "velocity": ["c", "Upper", "lower"],
    }
    assert ("volume", 2, "Upper", 0.0, "5 reviews") in rows


def test_app_without_name_or_id_is_published_with_empty_label(spark, tmp_path):
    out = OutputFolder(str(tmp_path))
    publish_app_kpis(make_stored_reviews(spark, [{"score": 4}]), out)
    publish_leaderboards(spark, out)
    assert (
        collect_sorted_rows(out.read_leaderboards(spark), "app_id", "label")
        == [(None, "")] * 5
    )


def test_rating_trend_drops_blank_dates_and_fills_null_ratings_with_zero(spark):
    daily_rows = [
        ("2024-01-03", 1, None),
        (None, 1, 5.0),
        (" ", 1, 5.0),
        ("2024-01-01", 1, 4.0),
    ]
    trend = rating_trend(frame(spark, DAILY_KPI_SCHEMA, daily_rows))
    assert collect_sorted_rows(trend) == [
        (date(2024, 1, 1), 1, 4.0),
        (date(2024, 1, 3), 2, 0.0),
    ]
