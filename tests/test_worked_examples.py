"""Test reports against small, hand-computed examples covering ties, null groups and window boundaries."""

from datetime import date, datetime, timedelta

import pytest

from storepulse.queries import all_queries
from storepulse.settings import SEED_APP_ID
from storepulse.sources.tables import (
    APP_LISTINGS,
    APP_REVIEWS,
    RAW_APPS,
    RAW_REVIEWS,
    REVIEW_PAGES,
    SEARCH_HITS,
)
from tests.support import START, assert_same_rows, collect_sorted_rows, write_table


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given rows and assert its full result. Row IDs and timestamps default to input order."""

    def run(
        query_name,
        expected,
        reviews=(),
        listings=(),
        hits=(),
        pages=(),
        app_lines=(),
        review_lines=(),
    ):
        def add_defaults(rows, id_col, ts_col):
            return (
                {id_col: n, ts_col: START + timedelta(seconds=n), **row}
                for n, row in enumerate(rows, start=1)
            )

        write_table(tmp_path, APP_REVIEWS, add_defaults(reviews, "seq", "collected_at"))
        write_table(
            tmp_path, APP_LISTINGS, add_defaults(listings, "listing_id", "fetched_at")
        )
        write_table(
            tmp_path, REVIEW_PAGES, add_defaults(pages, "page_id", "fetched_at")
        )
        write_table(tmp_path, SEARCH_HITS, hits)
        for table, lines in ((RAW_APPS, app_lines), (RAW_REVIEWS, review_lines)):
            write_table(
                tmp_path,
                table,
                (
                    {"seq": seq, "line_text": line}
                    for seq, line in enumerate(lines, start=1)
                ),
            )
        assert_same_rows(
            collect_sorted_rows(all_queries()[query_name](spark, str(tmp_path))),
            expected,
        )

    return run


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def scored(app_id, *scores, day=None, **others):
    return [
        {
            "app_id": app_id,
            "score": score,
            "at_text": day and f"{day} 12:00:00",
            **others,
        }
        for score in scores
    ]


def search(search_id, phrase, day, apps_by_rank):
    """Build the hit rows for one search run on the given ``day`` of 2024. ``apps_by_rank`` maps rank to app ID."""
    base_row = {
        "search_id": search_id,
        "phrase": phrase,
        "searched_at": START + timedelta(days=day - 1),
    }
    return [
        {**base_row, "hit_rank": rank, "app_id": app_id}
        for rank, app_id in apps_by_rank.items()
    ]


def make_page(app_id, page_no, size, token="next", **others):
    return {
        "app_id": app_id,
        "page_no": page_no,
        "reviews": [{"score": 5}] * size,
        "next_token": token,
        **others,
    }


def test_best_and_worst_apps_break_ties_by_volume_then_id(check):
    reviews = (
        scored("b", *[4] * 20)
        + scored("a", *[4] * 20)
        + scored("big", *[4] * 21)
        + scored("few", *[5] * 19)
    )
    reviews += (
        scored("low", *[5] * 10, *[None] * 10)
        + scored(None, *[5] * 20)
        + scored("N/A", *[5] * 20)
    )
    tied = [("big", None, 21, 4.0), ("a", None, 20, 4.0), ("b", None, 20, 4.0)]
    low = [("low", None, 20, 2.5)]
    ranked = {"best": tied + low, "worst": low + tied}
    check(
        "best_worst_apps",
        [(side, n, *app) for side in ranked for n, app in enumerate(ranked[side], 1)],
        reviews,
    )


def test_page_progress_uses_retry_and_skips_pages_after_pagination_ends(check):
    pages = [
        make_page("a", 1, 9, error_text="timeout"),
        make_page("a", 1, 2),
        make_page("a", 5, 3, ""),
        make_page("a", 6, 4),
    ]
    pages += [
        make_page("b", 1, 0),
        make_page("b", 2, 1),
        make_page("c", 1, 7, error_text=""),
    ]
    expected = [
        ("a", 1, 2, "more", 2, 2),
        ("a", 5, 3, "last", 3, 5),
        ("a", 6, 4, "skipped", 4, 5),
    ]
    expected += [
        ("b", 1, 5, "empty", 0, 0),
        ("b", 2, 6, "skipped", 1, 0),
        ("c", 1, 7, "failed", 7, 0),
    ]
    check("review_page_progress", expected, pages=pages)


def test_ingest_summary_ignores_errors_after_review_cap(check):
    hits = search(
        1,
        "notes",
        1,
        {1: "capped", 2: "broken", 3: "broken", 4: None, 40: "unlisted", 41: "deep"},
    )
    pages = [
        make_page("capped", 1, 1001),
        make_page("capped", 2, 0, error_text="late"),
        make_page("unlisted", 1, 5),
    ]
    pages += [
        make_page("broken", 1, 7),
        make_page("broken", 2, 3, error_text="timeout"),
        make_page("deep", 1, 5),
    ]
    listings = table("app_id", ["capped"], ["broken"], ["broken"], ["deep"])
    check(
        "ingest_summary",
        [(4, 2, 1007, 1000)],
        listings=listings,
        hits=hits,
        pages=pages,
    )


def test_collect_by_phrase_reports_app_under_each_matching_phrase(check):
    hits = search(1, "Notes ", 2, {1: "a", 2: SEED_APP_ID, 3: "a"}) + search(
        2, "notes", 1, {1: "old"}
    )
    hits += search(3, "pens", 1, {7: "a"})
    expected = [
        ("notes", 1, 1, "a", True, "New", 2),
        ("notes", 1, 2, SEED_APP_ID, False, None, 0),
    ]
    expected += [
        ("pens", 3, 1, SEED_APP_ID, False, None, 0),
        ("pens", 3, 2, "a", True, "New", 2),
    ]
    listings = table("app_id title", ("a", "Old"), ("a", "New"), ("old", "Gone"))
    check(
        "collect_by_phrase",
        expected,
        listings=listings,
        hits=hits,
        pages=[make_page("a", 1, 2), make_page(SEED_APP_ID, 1, 2)],
    )


def test_activity_span_counts_full_elapsed_days_not_calendar_days(check):
    times = [
        datetime(2024, 1, 1, 23),
        datetime(2024, 1, 2, 1),
        datetime(2024, 1, 5, 0, 59, 59),
    ]
    reviews = table("app_id at_text", *(("a", str(time)) for time in times))
    reviews += table("app_id at_text", (None, str(START)), ("None", "x"), ("b", ""))
    expected = [
        ("a", 3, times[0], times[2], 3, 2),
        ("b", 0, None, None, None, None),
        (None, 1, START, START, 0, 0),
    ]
    check("app_activity_span", expected, reviews)


def test_latest_collection_month_restates_only_affected_days(check):
    late = {"collected_at": datetime(2024, 2, 1)}
    reviews = scored("a", 4, day="2024-01-01") + scored("a", 5, day="2024-01-02")
    reviews += scored(None, None, 2, day="2024-01-02", **late) + scored(
        "a", 1, day="2024-01-03", **late
    )
    expected = [
        ("2024-01-01", 1, 4.0, 1, 4.0, "untouched"),
        ("2024-01-02", 3, 2.3333, 1, 5.0, "restated"),
    ]
    check(
        "restate_daily_kpis",
        [*expected, ("2024-01-03", 1, 1.0, None, None, "new")],
        reviews,
    )


def test_churn_compares_last_two_searches_and_breaks_ties_by_id(check):
    hits = search(9, "notes", 1, {1: "ancient"}) + search(
        1, " NOTES", 2, {1: "a", 2: "b", 3: "a", 41: "c"}
    )
    hits += search(2, "notes", 2, {1: None, 5: "a", 40: "c", 41: "b"}) + search(
        3, "once", 2, {1: "a"}
    )
    expected = [
        ("notes", "a", 1, 5, "stayed"),
        ("notes", "b", 2, None, "left"),
        ("notes", "c", None, 40, "entered"),
    ]
    check("candidate_churn", expected, hits=hits)


def test_complaint_terms_require_five_low_rated_reviews_and_lift_above_one(check):
    reviews = scored("a", 1, 1, 2, 2, content_text="The Crash, crash: slow lag rare")
    reviews += scored("a", 1, content_text="the crash slow lag") + scored(
        "a", 3, content_text="the slow"
    )
    reviews += scored("a", 4, 4, 5, 5, content_text="the") + scored(
        "a", 0, None, content_text="rare"
    )
    expected = [
        ("a", 1, "crash", 5, 0, 6.0),
        ("a", 2, "lag", 5, 0, 6.0),
        ("a", 3, "slow", 5, 1, 3.0),
    ]
    check("complaint_terms", expected, reviews)


def test_reply_before_review_counts_toward_reply_rate_but_not_latency(check):
    def make_replied_reviews(app_id, score, seconds):
        return scored(
            app_id,
            score,
            day="2024-01-01",
            replied_at=START + timedelta(hours=12, seconds=seconds),
        )

    reviews = (
        make_replied_reviews("a", 1, 0)
        + make_replied_reviews("b", 5, 60.9)
        + make_replied_reviews("a", None, -0.5)
        + scored("a", 2)
        + scored("c", 5)
    )
    listings = table(
        "app_id developer",
        ("a", "Old"),
        ("a", "Dev"),
        ("b", "Dev"),
        ("c", "dev"),
        ("d", None),
    )
    expected = [("Dev", 4, 75.0, 50.0, 60), ("dev", 1, 0.0, None, None)]
    check("developer_reply_kpis", expected, reviews + scored("d", 1), listings)


def test_most_helpful_reviews_use_only_latest_review_version(check):
    versions = [
        ("edited", 1, 99, "bad"),
        ("edited", 5, 1, "fixed"),
        ("emptied", 1, 99, "bad"),
        ("emptied", 1, 99, " "),
    ]
    versions += [
        ("w", 2, 7, "w"),
        ("x", 1, 7, "x"),
        ("y", 1, None, "y"),
        ("z", 1, 0, "z"),
        ("neutral", 3, 99, "n"),
    ]
    reviews = table(
        "review_id score thumbs_up_count content_text app_id",
        *((*row, "a") for row in versions),
    )
    critical = [(1, "w", 2, 7, "w"), (2, "x", 1, 7, "x"), (3, "y", 1, 0, "y")]
    expected = [
        ("a", "positive", 1, "edited", 5, 1, "fixed"),
        *(("a", "critical", *row) for row in critical),
    ]
    check("most_helpful_reviews", expected, reviews)


def test_single_five_star_review_does_not_rank_app_first_in_genre(check):
    reviews = (
        scored("lucky", 5, None, 9)
        + scored("good", *[4] * 20)
        + scored("poor", *[2] * 20, 1)
        + scored("x", 5)
    )
    listings = table(
        "app_id genre title",
        ("lucky", "G", "L"),
        ("good", "G", None),
        ("poor", "G", "P"),
    )
    listings.append({"app_id": "x"})
    ranked = [(1, "good", None, 20, 4.0, 140 / 40), (2, "lucky", "L", 1, 5.0, 65 / 21)]
    ranked.append((3, "poor", "P", 21, 41 / 21, 101 / 41))
    check("genre_leaderboards", [("G", *row) for row in ranked], reviews, listings)


def test_cap_bias_includes_only_apps_exceeding_cap(check):
    reviews = scored("a", *[5] * 50, *[1] * 49, None) + scored("exactly", *[3] * 50)
    check("review_cap_bias", [("a", 50, 100, 2.99, 5.0, 2.01)], reviews)


def test_collection_lag_uses_first_collection_and_exclusive_upper_bounds(check):
    def make_reviews(review_id, hours):
        return scored(
            "a",
            5,
            day="2024-01-01",
            review_id=review_id,
            collected_at=START + timedelta(hours=12 + hours),
        )

    reviews = (
        make_reviews("r", 23.9)
        + make_reviews("r", 999)
        + make_reviews("early", -5)
        + make_reviews(None, 24)
    )
    check(
        "collection_lag",
        [("2024-01", 4, 50.0, 75.0, 100.0, 168, 24)],
        reviews + make_reviews(None, 168),
    )


def test_visibility_uses_best_rank_per_app_and_search(check):
    hits = search(1, "notes", 1, {1: "a", 2: "b", 3: "a"}) + search(
        2, "Notes", 31, {2: "a", 3: None, 41: "b"}
    )
    expected = [
        ("2024-01", "a", 2, 1, 1, 75.0),
        ("2024-01", "b", 1, 1, 2, 25.0),
        ("2024-02", "b", 1, 1, 40, 100.0),
    ]
    check("search_visibility", expected, hits=hits + search(3, "pens", 32, {40: "b"}))


def test_monthly_kpis_compare_only_consecutive_months(check):
    reviews = scored(None, 2, None, day="2023-12-31", thumbs_up_count=3) + scored(
        None, 5, day="2024-01-01"
    )
    expected = [
        (None, "2023-12", 2, 1.0, 50.0, 6, 0, None),
        (None, "2024-01", 1, 5.0, 0.0, 0, 2, 1.0),
    ]
    expected.append((None, "2024-03", 1, 4.0, 0.0, 0, 0, None))
    check("app_monthly_kpis", expected, reviews + scored(None, 4, day="2024-03-01"))


def test_weekly_window_excludes_reviews_after_seven_days(check):
    expected = [
        (date(2024, 1, day), 2 * (day == 1), 2, 2.0, 2, 2.0) for day in range(1, 8)
    ]
    expected += [
        (date(2024, 1, 8), 0, 0, None, 2, 2.0),
        (date(2024, 1, 9), 1, 1, 5.0, 3, 3.0),
    ]
    check(
        "daily_kpis_calendar",
        expected,
        scored("a", 4, None, day="2024-01-01") + scored(None, 5, day="2024-01-09"),
    )


def test_rolling_rating_excludes_reviews_after_thirty_days(check):
    reviews = [
        row
        for day, score in ((1, 5), (30, 3), (31, 1))
        for row in scored(None, score, day=date(2024, 1, day))
    ]
    kpis_by_day = {1: (1, 5.0, 1, 5.0), 30: (2, 4.0, 2, 4.0), 31: (2, 2.0, 3, 3.0)}
    check(
        "app_rolling_rating",
        [(None, date(2024, 1, day), 1, *kpis) for day, kpis in kpis_by_day.items()],
        reviews,
    )


def test_rating_slope_requires_two_distinct_days(check):
    reviews = scored("a", 1, 3, 7, day="2024-01-01") + scored("a", 4, day="2024-01-11")
    check(
        "app_rating_slope",
        [("a", 3, 2, 8 / 3, 73.0)],
        reviews + scored("b", 1, 5, day="2024-01-01"),
    )


def test_versions_sort_numerically_then_lexicographically(check):
    versions = {"4.10.0": 1, "4.9.3": 5, "4.09.3": 3, "4.9": 2, None: 2}
    reviews = [
        row
        for version, score in versions.items()
        for row in scored("a", score, app_version=version)
    ]
    expected = [
        ("a", "4.09.3", 1, 3.0, 0.0, None, None),
        ("a", "4.9.3", 1, 5.0, 0.0, "4.09.3", 3.0),
    ]
    check(
        "version_rating_impact",
        [*expected, ("a", "4.10.0", 1, 1.0, 100.0, "4.9.3", 5.0)],
        reviews,
    )


def test_edit_transitions_count_score_or_text_changes_and_ignore_duplicates(check):
    versions = [
        (1, None, None),
        (1, None, START),
        (5, None, None),
        (5, "", None),
        (9, "x", None),
        (5, "y", None),
    ]
    reviews = table(
        "score content_text replied_at review_id",
        *((*row, "r") for row in versions),
        (2, "", None, None),
    )
    check("review_edit_transitions", [(1, 5, 1, 1, 1), (5, 5, 2, 1, 0)], reviews)


def test_rows_with_null_review_id_are_not_deduplicated(check):
    reviews = (
        scored(None, 1, 5, review_id="r")
        + scored(None, 4, None)
        + scored("a", 2, review_id="r")
    )
    check(
        "duplicate_kpi_impact",
        [("a", 1, 1, 0.0, 2.0, 2.0), (None, 4, 3, 25.0, 2.5, 3.0)],
        reviews,
    )


def test_orphan_app_id_matches_variant_with_most_listings(check):
    reviews = table("app_id", ["ab"], [" aB "], [" aB "], [None], [" "], ["zz"])
    expected = [
        (" aB ", 2, 2, "ab"),
        (None, 1, 4, None),
        (" ", 1, 5, None),
        ("zz", 1, 6, None),
    ]
    check(
        "orphan_app_ids",
        expected,
        reviews,
        table("app_id", ["AB"], ["ab"], ["ab"], [None], [""]),
    )


def test_rollup_distinguishes_null_developer_from_subtotal(check):
    reviews = scored("a", 5, 1, thumbs_up_count=2) + scored("b", None) + scored(None, 2)
    expected = [
        ("developer", "G", "D", 1, 2, 3.0, 50.0, 4),
        ("developer", "G", None, 1, 1, 0.0, 0.0, 0),
    ]
    expected += [
        (level, None, None, 0, 1, 2.0, 100.0, 0) for level in ("developer", "genre")
    ]
    expected += [
        ("genre", "G", None, 2, 3, 2.0, 100 / 3, 4),
        ("all", None, None, 2, 4, 2.0, 50.0, 4),
    ]
    listings = table("app_id genre developer", ("a", "G", "D"), ("b", "G", None))
    check("genre_developer_rollup", expected, reviews, listings)


def test_category_kpis_count_app_once_per_category(check):
    tags = {"a": ["Tools", "Tools", None], "b": ["Tools", "Art"]}
    listings = [
        {"app_id": app, "categories": [{"category_name": name} for name in tags[app]]}
        for app in tags
    ]
    check(
        "category_kpis",
        [("Art", 1, 0, 0, None), ("Tools", 2, 1, 2, 2.5)],
        scored("a", 5, None),
        listings,
    )


def test_install_bands_are_parsed_from_display_strings(check):
    rows = [
        ("a", " 1,000+", 0.0, 4.0),
        ("b", "1000", 0.0, 0.0),
        ("c", "many", -1.0, None),
        ("d", "5+", 0.5, 5.0),
    ]
    expected = [
        (1000, "free", 2, 4.0, 2, 1.5),
        (None, "unknown", 1, None, 0, None),
        (5, "paid", 1, 5.0, 0, None),
    ]
    check(
        "install_band_benchmarks",
        expected,
        scored("b", 3, None),
        table("app_id installs price score", *rows),
    )


def test_incomplete_histogram_yields_null_store_metrics(check):
    expected = [
        ("a", 1, 1, 25.0, 0, 0.0),
        ("a", 5, 3, 75.0, 7, 70.0),
        *(("a", n, 0, 0.0, 1, 10.0) for n in (2, 3, 4)),
    ]
    expected += [
        ("b", stars, int(stars == 2), 100.0 * (stars == 2), None, None)
        for stars in range(1, 6)
    ]
    listings = table("app_id histogram", ("a", [0, 1, 1, 1, 7]), ("b", [1, 2, 3, 4]))
    check(
        "star_mix_vs_store",
        expected,
        scored("a", 1, 5, 5, 5, None, 6) + scored("b", 2),
        listings,
    )


def test_tied_apps_share_the_higher_percentile(check):
    reviews = scored("a", 4) + scored("b", 4, 4) + scored("c", 5, thumbs_up_count=1)
    reviews += scored("d", None) + scored(None, 5)
    expected = [
        ("a", 1, 4.0, 0.0, 75.0, 75.0, 75.0),
        ("b", 2, 4.0, 0.0, 100.0, 75.0, 75.0),
    ]
    expected += [
        ("c", 1, 5.0, 1.0, 75.0, 100.0, 100.0),
        ("d", 1, 0.0, 0.0, 75.0, 25.0, 75.0),
    ]
    check("app_kpi_percentiles", expected, reviews)


def test_search_rivals_are_ranked_by_jaccard_similarity(check):
    hits = search(1, "p", 1, {1: "a", 2: "b", 3: "c", 4: "a"}) + search(
        2, "p", 1, {1: "a", 2: "b", 41: "c"}
    )
    expected = [
        ("a", 1, "b", 2, 1.0),
        ("a", 2, "c", 1, 0.5),
        ("b", 1, "a", 2, 1.0),
        ("b", 2, "c", 1, 0.5),
    ]
    expected += [("c", 1, "a", 1, 0.5), ("c", 2, "b", 1, 0.5)]
    check("app_search_rivals", expected, hits=hits + search(3, "p", 1, {1: "alone"}))


def test_rating_growth_skips_null_counts_and_ignores_daylight_saving(check):
    times = [
        datetime(2024, 3, 10),
        datetime(2024, 3, 10, 6),
        datetime(2024, 3, 10, 12),
        datetime(2024, 3, 12, 12),
    ]
    snapshots = [(times[0], 99, 1.0), (times[0], 10, 4.0), (times[1], None, 3.0)]
    snapshots += [(times[2], 20, 3.0), (times[3], 19, 3.0)]
    listings = table(
        "fetched_at ratings score app_id",
        *((*row, "a") for row in snapshots),
        (START, 5, 5.0, "lone"),
    )
    expected = [
        ("a", times[0], times[2], 10, 20.0, 2.0),
        ("a", times[2], times[3], -1, -0.5, None),
    ]
    check("store_rating_growth", expected, listings=listings)


def test_new_app_contributes_only_mix_effect_to_overall_rating(check):
    reviews = (
        scored("a", 4, day="2024-01-31")
        + scored("a", 5, day="2024-02-01")
        + scored(None, 1, day="2024-02-29")
    )
    expected = [("2024-02", "a", 0.75, -0.5, -1.0), ("2024-02", None, 0.0, -1.25, -1.0)]
    check("rating_trend_drivers", expected, reviews + scored("a", 3, day="2024-04-01"))


def test_app_name_lookup_uses_last_record_even_without_title(check):
    apps = [
        '{"appId": "a", "title": "Old"}',
        '{"appId": "A", "title": ""}',
        '{"appId": "a"}',
        '{"appId": ""}',
    ]
    check(
        "app_name_lookup",
        [("a", None, 3, 2), ("A", "", 2, 1)],
        app_lines=[*apps, '{"appId": 1}', "{}"],
    )


def test_string_id_takes_precedence_over_numeric_id_for_app_name(check):
    apps = [
        '{"appId": "123", "title": "Text"}',
        '{"appId": 123, "title": "Number"}',
        '{"appId": 7, "title": "Seven"}',
    ]
    expected = [(1, "123", "Text", *[None] * 6), (2, "7", "Seven", *[None] * 6)]
    for query_name in ("clean_reviews", "stream_clean_reviews"):
        check(
            query_name,
            expected,
            app_lines=apps,
            review_lines=['{"appId": "123"}', '{"appId": 7}'],
        )


def test_csv_roundtrip_flags_rows_changed_by_parser(check):
    def make_row(content, *metrics):
        return None, None, None, None, None, content, None, None, *metrics

    lines = [
        '{"content": "say \\"hi\\"\\u0000!"}',
        '{"content": "fine"}',
        '{"content": "fine"}',
    ]
    expected = [
        make_row('say "hi"\0!', 1, 0, True),
        make_row('say "hi"!', 0, 1, True),
        make_row("fine", 2, 2, False),
    ]
    check("clean_csv_roundtrip", expected, review_lines=lines)


def test_app_kpis_keep_ids_distinct_and_handle_vote_overflow(check):
    def make_unrated_row(app_id, count, *vote_stats):
        return (
            app_id,
            None,
            count,
            0.0,
            0.0,
            None,
            None,
            *vote_stats,
            0.0,
            100.0,
            0.0,
            0.0,
        )

    reviews = table("app_id thumbs_up_count", ('a"', 2**63 - 1), ('a"', 1), ('a"\0', 3))
    check(
        "app_kpis",
        [
            make_unrated_row('a"', 2, None, 2.0**62, 2**63 - 1),
            make_unrated_row('a"\0', 1, 3, 3.0, 3),
        ],
        reviews,
    )


def test_vote_total_is_null_on_overflow_in_every_report(check):
    reviews = scored("a", 1, 1, 1, day="2024-01-01", thumbs_up_count=2**62)
    noon = START + timedelta(hours=12)
    check("app_monthly_kpis", [("a", "2024-01", 3, 1.0, 100.0, None, 0, None)], reviews)
    check("stream_review_bursts", [("a", noon, noon, 3, None)], reviews)
    expected_rollup = [
        (level, None, None, 2, 4, 1.0, 100.0, None)
        for level in ("developer", "genre", "all")
    ]
    check(
        "genre_developer_rollup",
        expected_rollup,
        reviews + scored("b", 1, thumbs_up_count=1),
    )
