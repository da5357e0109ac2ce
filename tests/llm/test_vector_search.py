"""Test exact and approximate vector search against brute-force results."""

import numpy as np
import pytest

from storepulse.llm import queries
from storepulse.llm.impact_search import ImpactIndex, top_inner_products
from storepulse.llm.multi_index import (
    BinaryCoder,
    HashingSettings,
    MultiIndex,
    nearest_neighbours,
    radius_for_recall,
)
from storepulse.llm.vector_search import GridSettings, Vectors
from tests.llm.corpus import read_stored_rows
from tests.support import assert_matches_sql, frame, collect_sorted_rows

SMALL_GRID = GridSettings(shard_values=200, block_values=40)
parametrize_searches = pytest.mark.parametrize(
    "search", [nearest_neighbours, top_inner_products]
)


def table(spark, rows):
    return frame(spark, "vec_id bigint, embedding array<bigint>", rows)


def test_exact_search_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_top_scores(spark, str(corpus_dir)),
        queries.EXACT_TOP_SCORES_SQL,
        corpus_dir,
    )


def test_hashed_search_reaches_90_percent_recall_with_exact_scores(spark, corpus_dir):
    stored_rows = read_stored_rows(corpus_dir, "embeddings", "vec_id", "embedding")
    arrays = {vec_id: np.array(vector or [], float) for vec_id, vector in stored_rows}
    vectors = {
        vec_id: vector
        for vec_id, vector in arrays.items()
        if np.isfinite(vector).all() and vector.any()
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    result = collect_sorted_rows(queries.hashed_neighbours(spark, str(corpus_dir)))
    hits = 0
    assert [row[:2] for row in result] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    for query_id in query_ids:
        scores = {
            candidate_id: sum(vector * vectors[query_id])
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        }
        retrieved = {
            vec_id: score
            for row_query_id, _, vec_id, score in result
            if row_query_id == query_id
        }
        ranking = sorted(
            scores,
            key=lambda candidate_id, scores=scores: (
                -scores[candidate_id],
                candidate_id,
            ),
        )
        assert retrieved == pytest.approx(
            {vec_id: scores[vec_id] for vec_id in retrieved}, abs=1e-12
        )
        assert list(retrieved) == [vec_id for vec_id in ranking if vec_id in retrieved]
        hits += len(retrieved.keys() & ranking[:20])
    assert hits >= 0.9 * len(result)


@pytest.mark.parametrize("count", [1, 300, 5000])
def test_probing_retrieves_all_codes_within_hamming_radius(count):
    rng = np.random.default_rng(count)
    query = rng.random(128) < 0.5
    codes = query ^ (rng.random((count, 128)) < rng.random((count, 1)))
    index = MultiIndex(codes)
    for radius in (*range(70), 127, 128, 136):
        assert (
            index.within(query, radius).tolist()
            == np.flatnonzero((codes != query).sum(axis=1) <= radius).tolist()
        )


def test_learned_rotation_is_orthogonal_and_quantises_better_than_random():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(8, 63)).repeat(100, axis=0) + 0.2 * rng.normal(
        size=(800, 63)
    )
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    coder = BinaryCoder.fit(sample, 1.0, 64, seed=0)
    points = np.column_stack([sample, np.zeros(800)]) - coder.centre
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    assert np.allclose(coder.rotation @ coder.rotation.T, np.eye(64))
    assert (
        np.abs(points @ coder.rotation).sum()
        > 1.1 * np.abs(points @ random_rotation).sum()
    )


def test_radius_meets_target_recall_over_all_rows_and_shrinks_as_index_grows(spark):
    vectors = np.random.default_rng(2).normal(size=(30_000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    coder = BinaryCoder.fit(vectors[:300], 1.0, 128, seed=0)
    query_vectors = vectors[:40]
    radii = []
    for rows in (vectors[:300], vectors):
        index = Vectors(
            frame(
                spark, "vec_id bigint, vector array<double>", enumerate(rows.tolist())
            ),
            *rows.shape,
        )
        radii.append(
            radius_for_recall(
                index, coder, np.arange(40), query_vectors, k=10, recall=0.9
            )
        )
        true_neighbours = np.argsort(-query_vectors @ rows.T)[:, 1:11]
        distances = (
            coder.row_codes(rows)[true_neighbours]
            != coder.query_codes(query_vectors)[:, None]
        ).sum(axis=2)
        assert np.mean(distances < radii[-1]) <= 0.9 <= np.mean(distances <= radii[-1])
    assert radii[1] < 0.7 * radii[0]


@pytest.mark.parametrize("scale", [2.0**-100, 2.0**100], ids=["tiny", "huge"])
def test_neighbours_are_unchanged_when_squares_overflow_or_underflow_float32(
    spark, scale
):
    def find_neighbours(vectors):
        embeddings = frame(
            spark, "vec_id bigint, embedding array<float>", enumerate(vectors.tolist())
        )
        neighbours = nearest_neighbours(
            embeddings, embeddings.filter("vec_id < 20"), 5, HashingSettings(recall=0.5)
        )
        return collect_sorted_rows(neighbours, "query_id", "rank", "vec_id")

    vectors = np.random.default_rng(3).normal(size=(300, 8))
    assert find_neighbours(vectors * scale) == find_neighbours(vectors)


@pytest.mark.parametrize("largest", [1, 100, 10**8])
def test_pruning_never_drops_true_top_k_rows(largest):
    vectors = np.random.default_rng(largest).integers(-largest, largest + 1, (2000, 24))
    index, rescored_count = ImpactIndex(vectors), 0
    for query_id, query in enumerate(vectors[:60]):
        true_scores = np.where(np.arange(2000) == query_id, -(2**62), vectors @ query)
        candidates, scores = index.possible_members(query, 5, query_id)
        assert set(np.flatnonzero(true_scores >= np.sort(true_scores)[-5])) <= set(
            candidates
        )
        assert (scores == true_scores[candidates]).all()
        rescored_count += len(candidates)
    assert rescored_count < 0.15 * 60 * 2000


def test_sharded_exact_search_matches_brute_force_and_hashed_search_returns_k_rows(
    spark,
):
    vectors = np.random.default_rng(1).integers(1, 4, (200, 4)) * [1, -1, 1, 1]
    embeddings = table(spark, enumerate(vectors.tolist()))
    query_vectors = embeddings.filter("vec_id < 30")
    scores = (vectors @ vectors.T).tolist()
    expected = [
        (query_id, rank, vec_id, scores[query_id][vec_id])
        for query_id in range(30)
        for rank, (_, vec_id) in enumerate(
            sorted((-scores[query_id][n], n) for n in range(200) if n != query_id)[:9],
            start=1,
        )
    ]
    assert (
        collect_sorted_rows(
            top_inner_products(embeddings, query_vectors, 9, SMALL_GRID)
        )
        == expected
    )
    low_recall_result = nearest_neighbours(
        embeddings, query_vectors, 9, HashingSettings(recall=0.01), SMALL_GRID
    )
    assert collect_sorted_rows(low_recall_result, "query_id", "rank") == [
        row[:2] for row in expected
    ]


@parametrize_searches
def test_search_handles_nulls_duplicates_ragged_vectors_and_empty_inputs(spark, search):
    embeddings = table(
        spark,
        [
            (1, [1, 2]),
            (2, [3]),
            (2, [3]),
            (3, [0, 1]),
            (3, [5, 5]),
            (None, [9, 9]),
            (4, [1, None]),
        ],
    )
    assert collect_sorted_rows(
        search(embeddings, embeddings.filter("vec_id = 1"), 5)
    ) == [(1, 1, 2, 3), (1, 2, 3, 2)]
    assert (
        collect_sorted_rows(
            search(embeddings.filter("vec_id = 1"), embeddings.filter("vec_id = 1"), 5)
        )
        == []
    )
    assert (
        collect_sorted_rows(search(embeddings.limit(0), embeddings, 5))
        == collect_sorted_rows(search(embeddings, embeddings.limit(0), 5))
        == []
    )


def test_zero_vectors_score_zero_and_overflowing_vectors_are_excluded(spark):
    embeddings = table(
        spark, [(1, [-1]), (2, []), (3, [0]), (4, [2**62]), (5, [2**31 - 1])]
    )
    actual = collect_sorted_rows(
        top_inner_products(embeddings, embeddings.filter("vec_id IN (1, 4)"), 5)
    )
    assert actual == [(1, 1, 2, 0), (1, 2, 3, 0), (1, 3, 5, 1 - 2**31)]
