"""Test that complaint terms are independent of partitioning and that few rows are shuffled."""

import pytest

from storepulse.operators.terms import complaint_terms
from storepulse.queries import render_sql
from storepulse.sources.tables import APP_REVIEWS
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    shuffled_rows,
    write_table,
)

# These review texts are synthetic test data.
LONG_TEXT = " ".join(f"word{letter}" for letter in "abcdefghijklmnopqrstuvwxyz")
EDGE_CASE_TEXTS = [
    None,
    "",
    " 12 !",
    "Crash, crash: CRASH",
    "l'écran gèle: crash",
    "crash\nslow",
    "the app is slow",
]


@pytest.fixture
def reviews(spark, tmp_path):
    def write_and_read_reviews(rows):
        records = (
            {"app_id": app_id, "score": score, "content_text": text}
            for app_id, score, text in rows
        )
        write_table(tmp_path, APP_REVIEWS, records)
        return APP_REVIEWS.read(spark, str(tmp_path))

    return write_and_read_reviews


def test_tokens_are_not_shuffled_for_small_apps(reviews):
    terms_df = complaint_terms(
        reviews((f"app {n}", 1, LONG_TEXT) for n in range(2_000)),
        per_app=1,
        min_low_reviews=1,
    )
    assert 0 < shuffled_rows(terms_df) < 4 * 2_000


@pytest.mark.parametrize("apps", [1, 20])
def test_review_texts_are_not_shuffled_for_large_apps(reviews, apps):
    terms_df = complaint_terms(
        reviews((f"app {n % apps}", 1, LONG_TEXT) for n in range(10_000))
    )
    assert 0 < shuffled_rows(terms_df) < 2_000


def test_terms_with_lift_at_most_one_do_not_displace_higher_lift_terms(reviews):
    rows = (
        [("a", 1, f"{LONG_TEXT} zigzag")] * 5
        + [("a", 1, LONG_TEXT)] * 4
        + [("a", 5, LONG_TEXT)] * 9
    )
    assert collect_sorted_rows(complaint_terms(reviews(rows)), "rank", "term") == [
        (1, "zigzag")
    ]


@pytest.mark.parametrize("spread", [False, True])
def test_edge_case_and_duplicate_reviews_match_sql_for_small_and_large_apps(
    reviews, tmp_path, request, spread
):
    if spread:
        request.getfixturevalue("crowded")
    edge_cases = [
        (score, text) for score in (1, 1, 2, 0, None) for text in EDGE_CASE_TEXTS
    ] + [(5, "slow"), (3, None)]
    rows = [
        (app_id, *review)
        for app_id in [None, "", "a", "A", " a", *["large"] * 1_500]
        for review in edge_cases
    ]
    terms_df = complaint_terms(reviews([*rows, *[("no text", 1, None)] * 5]))
    assert terms_df.select("app_id").distinct().count() == 5
    assert_matches_sql(terms_df, render_sql("complaint_terms"), tmp_path)
