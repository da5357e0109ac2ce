"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from storepulse.operators import kpis, pages, trends
from storepulse.operators.cleaning import review_fields
from storepulse.operators.raw_lines import records
from storepulse.operators.reviews import prepare_reviews
from storepulse.queries import all_queries
from storepulse.sources.tables import APP_REVIEWS, RAW_REVIEWS, REVIEW_PAGES
from tests.support import get_physical_plan


@pytest.fixture
def tables_dir(data_dir):
    return str(data_dir / "sf0.001")


def get_scanned_columns(plan):
    return re.findall(r"ReadSchema: struct<(.*)>", plan)


def test_app_kpis_use_partial_hash_aggregation_before_shuffle(spark, tables_dir):
    plan = get_physical_plan(
        kpis.app_kpis(prepare_reviews(APP_REVIEWS.read(spark, tables_dir)))
    )
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert [node for node in nodes if node != "Project"][:3] == [
        "Scan",
        "HashAggregate",
        "Exchange",
    ]
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, 2)
    assert "user_name" not in get_scanned_columns(plan)[0]


def test_daily_kpis_read_two_columns(spark, tables_dir):
    plan = get_physical_plan(
        kpis.daily_kpis(prepare_reviews(APP_REVIEWS.read(spark, tables_dir)))
    )
    assert get_scanned_columns(plan) == ["score:bigint,at_text:string"]


def test_page_progress_prunes_nested_review_text(spark, tables_dir):
    plan = get_physical_plan(
        pages.compute_page_progress(REVIEW_PAGES.read(spark, tables_dir))
    )
    assert "reviews:array<struct<score:bigint>>" in get_scanned_columns(plan)[0]


def test_raw_lines_are_parsed_once(spark, tables_dir):
    cleaned = (
        records(RAW_REVIEWS.read(spark, tables_dir))
        .select(*review_fields())
        .filter("score > 0")
    )
    assert get_physical_plan(cleaned).count("parseJson") == 1


def test_filters_are_pushed_down_and_timestamps_are_parsed_once(spark, tables_dir):
    plan = get_physical_plan(
        trends.app_rating_slope(APP_REVIEWS.read(spark, tables_dir))
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(score,1\)", plan)
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "name",
    [
        "cap_reviews_per_app",
        "sample_reviews_per_app",
        "most_helpful_reviews",
        "shared_reviewer_apps",
        "best_worst_apps",
    ],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, tables_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(all_queries()[name](spark, tables_dir)),
    )
