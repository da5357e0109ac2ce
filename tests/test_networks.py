"""Tests for the iterative jobs against brute-force reference implementations."""

import random

import numpy as np
import pytest

from storepulse.models.adjusted_ratings import reviewer_adjusted_ratings
from storepulse.operators.components import connected_components
from storepulse.operators.search_graph import (
    compute_search_centrality,
    compute_seed_app_distances,
)
from storepulse.settings import ANONYMOUS_USER_NAME
from storepulse.sources.tables import APP_REVIEWS, SEARCH_HITS
from tests.support import frame, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward with hot keys"])
def tables_dir(request):
    if request.param == "sample":
        return str(request.getfixturevalue("data_dir") / "sf0.01")
    request.getfixturevalue("crowded")
    return str(request.getfixturevalue("awkward_dir"))


def build_value_index(values):
    return {value: index for index, value in enumerate(sorted(set(values)))}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(11)
    edges = [(node, node + 1) for node in range(500)] + [
        (1000, node) for node in range(1001, 1200)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2400, 2800)) for _ in range(400)
    ]
    expected = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = expected[src] | expected[dst]
        expected |= dict.fromkeys(merged, merged)

    actual = {}
    for node, component in collect_sorted_rows(
        connected_components(frame(spark, "node int, neighbour int", edges))
    ):
        actual.setdefault(component, set()).add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_seed_app_distances_cover_all_reachable_apps(spark):
    searches = ["sa", "sb", "bc", "ac", "cd", "de", "xy"]
    hits = [
        {"search_id": search_id, "hit_rank": rank, "app_id": app}
        for search_id, apps in enumerate(searches)
        for rank, app in enumerate(apps, 1)
    ]
    assert collect_sorted_rows(
        compute_seed_app_distances(frame(spark, SEARCH_HITS.schema, hits), "s")
    ) == [
        *(("a", 1, "s"), ("b", 1, "s"), ("c", 2, "a"), ("d", 3, "c"), ("e", 4, "d")),
        *(("s", 0, None), ("x", None, None), ("y", None, None)),
    ]


def test_centrality_matches_random_walk_stationary_distribution(spark, tables_dir):
    hits = SEARCH_HITS.read(spark, tables_dir)
    edges = set(
        collect_sorted_rows(
            hits.filter("hit_rank <= 10 AND app_id IS NOT NULL"), "app_id", "search_id"
        )
    )
    app_index = build_value_index(app for app, _ in edges)
    search_index = build_value_index(search for _, search in edges)
    incidence = np.zeros((len(app_index), len(search_index)))
    for app, search in edges:
        incidence[app_index[app], search_index[search]] = 1
    transition = (incidence / incidence.sum(axis=1, keepdims=True)) @ (
        incidence / incidence.sum(axis=0)
    ).T
    expected = np.linalg.solve(
        np.eye(len(app_index)) - 0.85 * transition.T,
        np.full(len(app_index), 0.15 / len(app_index)),
    )

    app_ids, search_counts, centrality = zip(
        *collect_sorted_rows(compute_search_centrality(hits)), strict=True
    )
    assert (list(app_ids), list(search_counts)) == (
        list(app_index),
        incidence.sum(axis=1).tolist(),
    )
    assert centrality == pytest.approx(expected, rel=1e-3)
    assert sum(centrality) == pytest.approx(1)


def test_adjusted_ratings_match_closed_form_ridge_solution(spark, tables_dir):
    reviews = APP_REVIEWS.read(spark, tables_dir)
    rows = collect_sorted_rows(
        reviews.filter("app_id IS NOT NULL AND score BETWEEN 1 AND 5"),
        "app_id",
        "user_name",
        "score",
    )
    app_index = build_value_index(app for app, _, _ in rows)
    user_index = build_value_index(
        name for _, name, _ in rows if name not in (None, "", ANONYMOUS_USER_NAME)
    )
    global_mean = np.mean([score for _, _, score in rows])
    normal_matrix = 5 * np.eye(len(app_index) + len(user_index))
    rhs = np.zeros(len(app_index) + len(user_index))
    for app, name, score in rows:
        effect_indices = (
            [app_index[app], len(app_index) + user_index[name]]
            if name in user_index
            else [app_index[app]]
        )
        normal_matrix[np.ix_(effect_indices, effect_indices)] += 1
        rhs[effect_indices] += score - global_mean
    expected = global_mean + np.linalg.solve(normal_matrix, rhs)[: len(app_index)]

    adjusted = dict(
        collect_sorted_rows(
            reviewer_adjusted_ratings(reviews), "app_id", "adjusted_rating"
        )
    )
    assert list(adjusted) == list(app_index)
    assert list(adjusted.values()) == pytest.approx(expected, abs=5e-5)
