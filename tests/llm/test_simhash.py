"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

from random import Random

import numpy as np
import pytest
import xxhash

from storepulse.llm import queries, simhash
from storepulse.llm.gray_join import choose_prefix_bands, find_spanning_edges
from storepulse.llm.gray_tree import Patterns, build_tree, search_tree
from tests.llm.corpus import generate_text, read_stored_rows, with_conflicting_columns
from tests.support import frame, collect_sorted_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(codes, max_distance):
    return [
        (a, b)
        for a in codes
        for b in codes
        if a < b and ((codes[a] ^ codes[b]) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_fingerprints(count):
    """Generate distinct signed fingerprints, mostly by flipping 1-5 uniformly chosen bits of an earlier one."""
    rng, codes = Random(3), [0, 2**64 - 1]
    while len(codes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        codes.append(
            rng.choice(codes) ^ flip_mask if rng.random() < 0.9 else rng.getrandbits(64)
        )
    return np.unique(np.array(codes, np.uint64).view(np.int64))


def test_corpus_groups_match_brute_force(spark, corpus_dir):
    codes = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    }
    components = reference_connected_components(
        codes, find_pairs_within_distance(codes, 3)
    )
    expected = [
        (doc_id, f"{code:016x}", components[doc_id]) for doc_id, code in codes.items()
    ]
    assert (
        collect_sorted_rows(queries.simhash_groups(spark, str(corpus_dir))) == expected
    )


@pytest.mark.parametrize(
    ("distance", "lead_bands", "block_size"),
    [(3, 1, 2**15), (3, 1, 16), (3, 3, 64), (4, 2, 64), (0, 1, 16)],
)
def test_spanning_edges_preserve_components_across_index_layouts(
    spark, distance, lead_bands, block_size
):
    codes = {code: code for code in make_clustered_fingerprints(400).tolist()}
    edges = collect_sorted_rows(
        find_spanning_edges(
            frame(spark, "fingerprint bigint", zip(codes)),
            distance,
            lead_bands,
            block_size,
        )
    )
    assert reference_connected_components(
        codes, edges
    ) == reference_connected_components(
        codes, find_pairs_within_distance(codes, distance)
    )


@pytest.mark.parametrize(
    ("documents", "lead_bands"),
    [(0, 1), (10**7, 1), (10**9, 2), (10**11, 3), (10**12, 3)],
)
def test_prefix_bands_scale_with_corpus_to_bound_bucket_size(documents, lead_bands):
    assert choose_prefix_bands(documents, max_distance=3) == lead_bands
    assert documents / 2 ** (64 * lead_bands // (3 + lead_bands)) < 1000
    assert (
        choose_prefix_bands(documents, max_distance=0)
        == choose_prefix_bands(documents, max_distance=63)
        == 1
    )


def test_tree_stores_each_bit_once_per_path_and_search_matches_brute_force():
    codes = make_clustered_fingerprints(700)
    leaves = Patterns.of_codes(codes, np.zeros(len(codes), np.int64))
    tree = build_tree(leaves)
    path_masks = [
        level.mask[np.arange(len(codes)) >> height]
        for height, level in enumerate(reversed(tree))
    ]
    assert (sum(map(np.bitwise_count, path_masks)) == 64).all()
    assert np.bitwise_count(path_masks[0]).mean() < 32
    matches = search_tree(tree, leaves, 3, own_leaves=True)
    pairs = [pair for query, leaf in matches for pair in zip(leaf, query, strict=True)]
    assert sorted(pairs) == find_pairs_within_distance(
        dict(enumerate(codes.tolist())), 3
    )


def test_grouping_preserves_rows_with_null_and_duplicate_ids(spark):
    rows = [(None, "a"), (7, "A"), (7, "a"), (None, "b"), (9, None), (8, "")]
    docs = frame(spark, "doc_id bigint, text string", rows)
    groups = collect_sorted_rows(
        simhash.find_near_duplicate_groups(docs), "doc_id", "component_id"
    )
    assert groups == [(7, 7), (7, 7), (8, 8), (9, 8), (None, 7), (None, None)]


@pytest.mark.parametrize("broadcast_ids", [0, 1000])
def test_deduplication_keeps_exactly_one_row_per_group(
    spark, crowded, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(simhash, "_MAX_BROADCAST_IDS", broadcast_ids)
    text = generate_text(Random(1), 5000)
    unique_rows = [
        (1, text),
        (30, "same id"),
        (30, "another text"),
        (40, "twice"),
        (50, None),
        (None, "no id"),
    ]
    duplicate_rows = [
        *((n, f"{text} {n}") for n in range(2, 20)),
        (30, text),
        (40, "twice"),
        (51, ""),
        (None, text),
        unique_rows[-1],
    ]
    docs, expected = (
        with_conflicting_columns(frame(spark, "doc_id bigint, text string", rows))
        for rows in (duplicate_rows + unique_rows, unique_rows)
    )
    assert collect_sorted_rows(
        simhash.drop_near_duplicates(docs)
    ) == collect_sorted_rows(expected)
