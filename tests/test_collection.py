"""Test the collection rules: candidate selection, page acceptance and the per-app review cap."""

from datetime import datetime

import pytest

from storepulse.operators.collection import cap_reviews_per_app, collection_failures
from storepulse.operators.pages import compute_crawl_states, page_outlines
from storepulse.operators.searches import get_candidates_per_search
from storepulse.plans.collect import CollectionReport, collect
from storepulse.plans.folders import RawFolder
from storepulse.settings import CollectionSettings
from storepulse.sources.tables import APP_LISTINGS, REVIEW_PAGES, SEARCH_HITS
from tests.support import frame, collect_sorted_rows, make_stored_reviews


def make_page(page_id, app_id, page_no, review_ids, token="next", error=None):
    reviews = [{"review_id": review_id, "app_id": "stale"} for review_id in review_ids]
    return (page_id, app_id, page_no, reviews, token, error, None)


PAGES = [
    *(
        make_page(1, "gap", 1, "ab"),
        make_page(2, "gap", 2, ""),
        make_page(3, "gap", 3, "cd"),
    ),
    *(make_page(4, "short", 1, "ab", token=""), make_page(5, "short", 2, "cd")),
    *(
        make_page(6, "broken", 1, "ab", token="resume here"),
        make_page(7, "broken", 2, "cd", error="timeout"),
    ),
    *(
        make_page(8, "retried", 1, "x", error="timeout"),
        make_page(9, "retried", 1, "ab"),
        make_page(9, "retried", 1, "ab"),
    ),
    *(make_page(10, "retried", 7, "cd"), make_page(11, "unlisted", 1, "ab")),
]
APPS = ["gap", "short", "broken", "retried"]


@pytest.fixture
def answers(spark):
    hits = [
        {"search_id": 1, "hit_rank": rank, "app_id": app}
        for rank, app in enumerate([*APPS, "unlisted"], 1)
    ]
    listings = [
        {"listing_id": listing_id, "app_id": app} for listing_id, app in enumerate(APPS)
    ]
    tables = ((SEARCH_HITS, hits), (APP_LISTINGS, listings), (REVIEW_PAGES, PAGES))
    return [frame(spark, table.schema, rows) for table, rows in tables]


def collected(spark, raw):
    reviews = collect_sorted_rows(
        raw.read_reviews(spark), "appId", "arrival_no", "reviewId"
    )
    return {
        app: "".join(row[2] for row in reviews if row[0] == app) for app, *_ in reviews
    }


@pytest.mark.parametrize(
    ("found", "expected"),
    [("bab", "sba"), ("bsa", "bsa"), ([None], "s"), ("abcs", "sabc")],
)
def test_seed_app_is_prepended_only_if_missing_from_top_hits(spark, found, expected):
    hits = [
        {"search_id": 1, "hit_rank": rank, "app_id": app}
        for rank, app in enumerate(found, 1)
    ]
    settings = CollectionSettings(max_hits=3, seed_app_id="s")
    candidates = get_candidates_per_search(
        frame(spark, SEARCH_HITS.schema, hits), settings
    )
    assert collect_sorted_rows(candidates, "position", "appId") == list(
        enumerate(expected, 1)
    )


def test_pagination_stops_at_empty_failed_or_last_page(spark, answers, tmp_path):
    raw = RawFolder(str(tmp_path))
    assert collect(
        *answers, raw, CollectionSettings(seed_app_id=None)
    ) == CollectionReport(5, 4, 10)
    assert collected(spark, raw) == {
        "gap": "ab",
        "short": "ab",
        "broken": "ab",
        "retried": "abcd",
    }


def test_rerun_overwrites_previous_output(spark, answers, tmp_path):
    raw = RawFolder(str(tmp_path))
    collect(
        *answers,
        raw,
        CollectionSettings(max_hits=1, seed_app_id="retried", max_reviews_per_app=3)
    )
    assert collected(spark, raw) == {"gap": "ab", "retried": "abc"}
    assert collect(
        None, *answers[1:], raw, CollectionSettings.single_app("retried")
    ) == CollectionReport(1, 1, 4)
    assert collected(spark, raw) == {"retried": "abcd"}
    assert collect_sorted_rows(raw.read_apps(spark), "appId") == [("retried",)]


def test_failures_report_stage_and_page_to_retry(answers):
    assert collect_sorted_rows(
        collection_failures(*answers, CollectionSettings(seed_app_id=None))
    ) == [
        ("broken", "reviews", 2, "timeout", 2),
        ("unlisted", "metadata", None, None, 0),
    ]


def test_only_open_or_failed_crawls_keep_resume_token(answers):
    states = compute_crawl_states(page_outlines(answers[2]), cap=3)
    assert collect_sorted_rows(
        states, "app_id", "state", "pages_accepted", "reviews_accepted", "resume_token"
    ) == [
        ("broken", "failed", 1, 2, "resume here"),
        ("gap", "done", 1, 2, None),
        ("retried", "capped", 2, 3, None),
        ("short", "done", 1, 2, None),
        ("unlisted", "open", 1, 2, "next"),
    ]


@pytest.mark.parametrize(("cap", "kept"), [(0, 0), (2, 2), (1001, 1001), (None, 1100)])
def test_capped_reviews_are_numbered_from_one_per_app(spark, crowded, cap, kept):
    reviews = make_stored_reviews(
        spark, [{"app_id": app} for _ in range(1100) for app in ("a", None)]
    )
    expected = [
        (app, arrival_no, 2 * arrival_no - (app == "a"))
        for app in ("a", None)
        for arrival_no in range(1, kept + 1)
    ]
    assert (
        collect_sorted_rows(
            cap_reviews_per_app(reviews, cap), "app_id", "arrival_no", "seq"
        )
        == expected
    )


def test_negative_limits_are_rejected():
    with pytest.raises(ValueError, match="max_reviews_per_app"):
        CollectionSettings(max_reviews_per_app=-1)


@pytest.mark.parametrize(
    ("phrase", "apps"),
    [(" NOTES", ["gap", "retried"]), ("never searched", ["retried"])],
)
def test_phrase_filter_collects_latest_search_hits_and_seed_app(
    spark, answers, tmp_path, phrase, apps
):
    searches = [
        (1, "Notes", 1, "gap", 2),
        (2, "notes", 1, "short", 1),
        (3, "pens", 1, "broken", 3),
    ]
    hits = frame(
        spark,
        SEARCH_HITS.schema,
        ((*hit, datetime(2024, 1, day)) for *hit, day in searches),
    )
    raw = RawFolder(str(tmp_path))
    report = collect(
        hits,
        *answers[1:],
        raw,
        CollectionSettings(seed_app_id="retried", phrase=phrase)
    )
    assert (report.candidates, list(collected(spark, raw))) == (len(apps), apps)
