"""Test that search competitors are independent of partitioning and that most app pairs are never shuffled."""

import random
from collections import defaultdict

import pytest

from storepulse.operators.rivals import find_search_competitors
from storepulse.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.support import (
    assert_same_rows,
    frame,
    collect_sorted_rows,
    session_settings,
    shuffled_rows,
)

HITS_SCHEMA = "search_id bigint, hit_rank bigint, app_id string"


def brute_force_competitors(hits, max_hits):
    searches_by_app = defaultdict(set)
    for search_id, rank, app_id in hits:
        if app_id is not None and rank is not None and rank <= max_hits:
            searches_by_app[app_id].add(search_id)
    for app_id, searches in searches_by_app.items():
        overlaps = [
            (
                other_id,
                len(searches & other_searches),
                len(searches & other_searches) / len(searches | other_searches),
            )
            for other_id, other_searches in searches_by_app.items()
            if searches & other_searches
        ]
        competitors = sorted(
            (row for row in overlaps if row[0] != app_id),
            key=lambda row: (-row[2], -row[1], row[0]),
        )
        yield from (
            (app_id, rank, *row) for rank, row in enumerate(competitors[:5], start=1)
        )


def test_shuffles_app_lists_instead_of_pairs(spark):
    hits = [
        (search_id, rank, f"app {10 * search_id + rank}")
        for search_id in range(20)
        for rank in range(1, 41)
    ]
    assert (
        0
        < shuffled_rows(find_search_competitors(frame(spark, HITS_SCHEMA, hits)))
        < 2 * len(hits)
    )


def test_popular_app_searches_are_not_shuffled_to_one_partition(spark):
    hits = [
        (search_id, rank, f"app {rank}") for search_id in range(500) for rank in (1, 2)
    ]
    competitors_df = find_search_competitors(frame(spark, HITS_SCHEMA, hits))
    assert collect_sorted_rows(competitors_df) == [
        ("app 1", 1, "app 2", 500, 1.0),
        ("app 2", 1, "app 1", 500, 1.0),
    ]
    final_plan = (
        competitors_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        "isFinalPlan=true" in final_plan and "hashpartitioning(home" not in final_plan
    )


@pytest.mark.parametrize(
    "max_group_rows",
    [3, 200, 200_000],
    ids=["all popular", "some popular", "none popular"],
)
def test_edge_case_hits_match_brute_force_across_hot_key_thresholds(
    spark, max_group_rows
):
    rng = random.Random(0)
    app_ids = (
        ["everywhere"] * 12
        + ["often"] * 6
        + [None, "", " a", "a", "A", "é", *(f"app {n}" for n in range(30))]
    )
    hits = [
        (search_id, rank, rng.choice(app_ids))
        for search_id in [None, *range(-3, 30)]
        for rank in [None, *range(1, 9)]
    ]
    hits += hits[::5] + [(None, 0, "only without a search id"), (99, 1, "alone")]
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: str(max_group_rows)}):
        competitors = collect_sorted_rows(
            find_search_competitors(frame(spark, HITS_SCHEMA, hits), max_hits=6)
        )
    assert_same_rows(competitors, brute_force_competitors(hits, max_hits=6))
