"""Boundary tests for report logic, using hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from storepulse.operators import (
    descriptions,
    listings,
    market,
    quality,
    rankings,
    rivals,
    trends,
)
from storepulse.operators.change_points import rating_change_points
from storepulse.operators.raw_lines import records
from storepulse.sources.tables import APP_LISTINGS
from tests.support import (
    frame,
    make_raw_lines,
    collect_sorted_rows,
    session_settings,
    shuffled_rows,
    make_stored_reviews,
)


def make_reviews_for_day(day, *scores, app_id="a"):
    return [
        {"app_id": app_id, "score": score, "at_text": f"{day} 12:00:00"}
        for score in scores
    ]


def fetches(spark, *rows):
    listing_rows = (
        {"listing_id": listing_id, "app_id": "a", **row}
        for listing_id, row in enumerate(rows)
    )
    return frame(spark, APP_LISTINGS.schema, listing_rows)


def test_drop_of_exactly_one_star_triggers_alert(spark):
    # In double precision, 2.3 - 1.3 is slightly less than 1.
    rows = make_reviews_for_day("2024-01-01", 3, 3, 3, *[2] * 7) + make_reviews_for_day(
        "2024-03-31", 2, 2, 2, *[1] * 7
    )
    rows += make_reviews_for_day(
        "2024-01-01", *[5] * 5, app_id="too old"
    ) + make_reviews_for_day("2024-04-01", *[1] * 5, app_id="too old")
    alerts_df = trends.detect_rating_drops(make_stored_reviews(spark, rows))
    assert collect_sorted_rows(alerts_df) == [
        ("a", date(2024, 3, 31), 10, 1.3, 10, 2.3)
    ]


def test_change_points_detect_sustained_shift_and_exclude_stable_apps(spark):
    rows = []
    for day in range(1, 29):
        rows += make_reviews_for_day(
            f"2024-02-{day:02}", *((4, 5) if day < 12 else (1, 2))
        )
        rows += make_reviews_for_day(
            f"2024-02-{day:02}", 1, 5, app_id="mixed"
        ) + make_reviews_for_day(f"2024-02-{day:02}", 5, 5, app_id="even")
    change_points_df = rating_change_points(make_stored_reviews(spark, rows)).drop(
        "z_score"
    )
    assert collect_sorted_rows(change_points_df) == [
        ("a", date(2024, 2, 12), 22, 4.5, 34, 1.5)
    ]


@pytest.mark.parametrize("start", [12, 100, 150, 186])
def test_change_points_ignore_spikes_and_temporary_dips(spark, start):
    rows = []
    for day_offset in range(200):
        day = date(2024, 1, 1) + timedelta(days=day_offset)
        days_since_start = day_offset - start
        rows += make_reviews_for_day(
            day, *([1] * 40 if days_since_start == 0 else (4, 5)), app_id="spike"
        )
        rows += make_reviews_for_day(
            day, *([1] * 6 if 0 <= days_since_start < 7 else (4, 5)), app_id="dip"
        )
        rows += make_reviews_for_day(
            day,
            *(
                [5] * 400
                if days_since_start == 9
                else (2, 3) if days_since_start >= 0 else (4, 5)
            ),
            app_id="shift",
        )
    change_points_df = rating_change_points(make_stored_reviews(spark, rows))
    assert collect_sorted_rows(change_points_df, "app_id", "change_date") == [
        ("shift", date(2024, 1, 1) + timedelta(days=start))
    ]


def test_review_uses_latest_price_as_of_review_time(spark):
    noon = datetime(2024, 1, 2, 12)
    prices_df = fetches(
        spark,
        {"fetched_at": noon, "price": 1.0},
        {"fetched_at": noon, "price": 2.0},
        {"fetched_at": datetime(2024, 1, 3, 12, 0, 0, 1), "price": None},
    )
    rows = [
        row
        for day in (1, 2, 3, 4)
        for row in make_reviews_for_day(f"2024-01-0{day}", day)
    ]
    assert collect_sorted_rows(
        market.compute_ratings_by_effective_price(
            make_stored_reviews(spark, rows), prices_df
        )
    ) == [
        ("a", 2.0, 2, 2.5, date(2024, 1, 2), date(2024, 1, 3)),
        ("a", None, 2, 2.5, date(2024, 1, 1), date(2024, 1, 4)),
    ]


def test_reverting_to_earlier_values_creates_new_listing_version(spark):
    days = [datetime(2024, 1, day) for day in (1, 2, 3, 4)]
    listing_rows = (
        {"fetched_at": day, "title": title}
        for day, title in zip(days, [None, None, "New", None], strict=True)
    )
    history_df = listings.listing_history(fetches(spark, *listing_rows))
    assert collect_sorted_rows(
        history_df, "version_no", "title", "valid_from", "valid_to", "fetches"
    ) == [
        (1, None, days[0], days[2], 2),
        (2, "New", days[2], days[3], 1),
        (3, None, days[3], None, 1),
    ]


def test_previous_rank_can_exceed_leaderboard_size(spark):
    app_ids_by_day = {"2024-01-05": "aaabbcc", "2024-02-05": "cca", "2024-04-05": "c"}
    rows = [
        row
        for day, app_ids in app_ids_by_day.items()
        for app_id in app_ids
        for row in make_reviews_for_day(day, 5, app_id=app_id)
    ]
    rank_changes_df = rankings.compute_monthly_rank_changes(
        make_stored_reviews(spark, rows), size=1
    )
    assert collect_sorted_rows(rank_changes_df, "month", "app_id", "prev_rank") == [
        ("2024-01", "a", None),
        ("2024-02", "c", 3),
        ("2024-04", "c", None),
    ]


def test_shared_reviewers_exclude_user_names_over_app_limit(spark):
    user_scores = {
        "Ann": {"a": 5, "b": 1},
        "Bo": {"a": 3, "b": 3},
        "Common": {"a": 1, "b": 5, "c": 5},
    }
    rows = [
        {"user_name": name, "app_id": app_id, "score": score}
        for name in user_scores
        for app_id, score in user_scores[name].items()
    ]
    pairs_df = rivals.shared_reviewer_apps(
        make_stored_reviews(spark, rows), max_apps_per_person=2
    )
    assert collect_sorted_rows(pairs_df) == [("a", "b", 2, 1, 0)]


def test_profile_reports_first_line_where_each_field_is_absent(spark):
    lines = ["", '{"a": 1}', '{"a": "1", "b.c": null}', '{"b.c": {"a": 1}}', "{}"]
    assert collect_sorted_rows(
        quality.profile_fields(records(make_raw_lines(spark, lines)))
    ) == [
        ("a", "absent", 2, 50.0, 4),
        ("a", "number", 1, 25.0, 2),
        ("a", "string", 1, 25.0, 3),
        ("b.c", "absent", 2, 50.0, 2),
        ("b.c", "null", 1, 25.0, 3),
        ("b.c", "object", 1, 25.0, 4),
    ]


def test_advertised_features_are_matched_as_whole_words(spark):
    listings_df = fetches(
        spark,
        {
            "description_html": "<b>No</b>tes &amp; 1 < 2<ul><li>Dark&nbsp;theme<li>port</li></ul>"
        },
    )
    assert collect_sorted_rows(descriptions.listing_descriptions(listings_df)) == [
        ("a", "Notes & 1 < 2 Dark theme port", 4, 2)
    ]
    scores_by_text = {"The DARK-theme hurts": 1, "export works": 5}
    reviews_df = make_stored_reviews(
        spark,
        [
            {"app_id": "a", "content_text": text, "score": scores_by_text[text]}
            for text in scores_by_text
        ],
    )
    assert collect_sorted_rows(
        descriptions.advertised_feature_ratings(reviews_df, listings_df)
    ) == [
        ("a", "dark theme", 1, 1.0, 100.0, -2.0),
        ("a", "port", 0, None, None, None),
    ]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("It&#8217;s a caf&eacute; &apos;app&#x27;", ("It’s a café 'app'", 5, 0)),
        (
            "&amp;lt; &#x1F44D;&#146;&#0;&#xD800; AT&T; &no; &",
            ("&lt; \U0001f44d’\ufffd\ufffd AT&T; &no; &", 4, 0),
        ),
        (
            "<li><p>Dark</p>theme</li> or <li>Sync<ul><li>fast</ul></li><li> </li>",
            ("Dark theme or Sync fast", 5, 3),
        ),
        (
            "a<!-- <li>hidden -->b <STYLE>li {}</style><script>if (a<b) c</script>c<!-- open",
            ("ab c", 2, 0),
        ),
        (
            "1<sup>st</sup> note<wbr/>book <MARK>hi</MARK>gh<section>end</section>",
            ("1st notebook high end", 4, 0),
        ),
        (
            '<li title=\'a > b\'><a href="?x=>y" b=c>Sync</a><img alt = "->"><p id="open>now</li>',
            ("Sync now", 2, 1),
        ),
        pytest.param(
            "<p" + ' a="b"' * 20_000 + ">text", ("text", 1, 0), id="many attributes"
        ),
    ],
)
def test_description_text_matches_browser_rendering(spark, markup, expected):
    descriptions_df = descriptions.listing_descriptions(
        fetches(spark, {"description_html": markup})
    )
    assert collect_sorted_rows(descriptions_df, "description", "words", "bullets") == [
        expected
    ]


def test_feature_mentions_require_full_phrase_match(spark):
    listings_df = fetches(
        spark,
        {
            "description_html": "<li><p>Dark theme for maps</p></li><li>Dark theme editor"
        },
    )
    scores_by_text = {
        "the dark theme for maps, a dark theme for maps": 2,
        "dark theme for the editor": 4,
    }
    rows = [
        {"app_id": app_id, "content_text": text, "score": scores_by_text[text]}
        for text in scores_by_text
        for app_id in "ab"
    ]
    ratings_df = descriptions.advertised_feature_ratings(
        make_stored_reviews(spark, rows), listings_df
    )
    assert collect_sorted_rows(ratings_df, "feature", "mentions") == [
        ("dark theme editor", 0),
        ("dark theme for maps", 1),
    ]


@pytest.mark.parametrize("unmentioned", [0, 30, 31])
def test_feature_ratings_do_not_shuffle_review_tokens(spark, unmentioned):
    unmentioned_bullets = [
        "dark theme " + "x" * length for length in range(1, unmentioned + 1)
    ]
    markup = "".join(
        f"<li>{bullet}" for bullet in ["dark theme", *unmentioned_bullets, "sync"]
    )
    listings_df = fetches(
        spark,
        {"description_html": markup},
        {"app_id": "b", "description_html": "<li>Sync"},
    )
    # These review texts are synthetic test data.
    filler_text = " ".join(
        first + second for first in "abcdefghijklmno" for second in "abcdefghijklmno"
    )
    scores_by_text = {
        f"Sync, dark theme and sync {filler_text}": 1,
        f"{filler_text} dark themes sync": 5,
    }
    rows = [
        {"app_id": app_id, "content_text": text, "score": scores_by_text[text]}
        for text in scores_by_text
        for app_id in "ab"
    ] * 50
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ratings_df = descriptions.advertised_feature_ratings(
            make_stored_reviews(spark, rows), listings_df
        )
        assert 0 < shuffled_rows(ratings_df) < 2_000
    assert collect_sorted_rows(ratings_df) == [
        ("a", "dark theme", 50, 1.0, 100.0, -2.0),
        *(("a", bullet, 0, None, None, None) for bullet in unmentioned_bullets),
        ("a", "sync", 100, 3.0, 50.0, 0.0),
        ("b", "sync", 100, 3.0, 50.0, 0.0),
    ]
