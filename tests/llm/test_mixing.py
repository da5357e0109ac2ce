"""Tests that per-source targets follow capped water-filling and that copy counts meet those targets."""

from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from storepulse.llm import mixing, queries
from storepulse.llm.mixing import MixSettings, mix, with_copy_counts
from tests.llm.corpus import read_stored_rows, with_conflicting_columns
from tests.support import frame, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, words int"


def make_docs(spark, **counts_by_source):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return frame(
        spark, SCHEMA, ((doc_id, source, 10) for doc_id, source in enumerate(sources))
    )


def summarize_mix(docs_df, mix_settings):
    sampled_words = F.sum(F.col("copies") * F.col("words"))
    return collect_sorted_rows(
        with_copy_counts(docs_df, mix_settings, F.col("words"))
        .groupBy("source", "target")
        .agg(sampled_words)
    )


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        fill_level = (
            Fraction(3, 2) * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(uncapped_weights.values())
        sources_over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if weight * fill_level > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return targets | {
                source: weight * fill_level
                for source, weight in uncapped_weights.items()
            }
        for source in sources_over_cap:
            targets[source] = 2 * source_sizes[source]
            del uncapped_weights[source]


def test_source_mix_meets_reference_targets(spark, corpus_dir):
    word_counts = defaultdict(dict)
    for doc_id, source, text in read_stored_rows(
        corpus_dir, "documents", "doc_id", "source", "text"
    ):
        word_counts[source][doc_id] = len((text or "").encode().split())
    targets = compute_expected_targets(
        {source: sum(doc_sizes.values()) for source, doc_sizes in word_counts.items()}
    )
    result = {
        row.doc_id: row for row in queries.source_mix(spark, str(corpus_dir)).collect()
    }
    assert len(result) == sum(map(len, word_counts.values()))
    for source, doc_sizes in word_counts.items():
        for doc_id, size in doc_sizes.items():
            assert result[doc_id][1:4] == (
                size,
                sum(doc_sizes.values()),
                pytest.approx(float(targets[source])),
            )
            assert result[doc_id].taken in (0, size, 2 * size)
        assert (
            abs(sum(result[doc_id].taken for doc_id in doc_sizes) - targets[source])
            <= max(doc_sizes.values()) / 2
        )


def test_redistributed_budget_can_cap_another_source(spark):
    mix_settings = MixSettings({"a": 1, "b": 1, "c": 1}, budget=1.0, max_epochs=2)
    assert summarize_mix(make_docs(spark, a=5, b=20, c=75), mix_settings) == [
        ("a", 100, 100),
        ("b", 400, 400),
        ("c", 500, 500),
    ]


def test_caps_oversized_budget_and_excludes_unlisted_sources(spark):
    mix_settings = MixSettings({"a": 3}, budget=9.0, max_epochs=1.5)
    assert summarize_mix(make_docs(spark, a=10, b=10), mix_settings) == [
        ("a", 150, 150),
        ("b", 0, 0),
    ]


def test_sampling_depends_on_seed_not_physical_plan(spark, crowded, monkeypatch):
    def sample_rows(df, seed):
        return collect_sorted_rows(
            mix(df, MixSettings([1], budget=0.5, seed=seed), F.col("words"))
        )

    docs_df = make_docs(spark, hot=90, cold=30)
    baseline_rows = sample_rows(docs_df, 1)
    assert sample_rows(docs_df, 2) != baseline_rows
    monkeypatch.setattr(mixing, "_MAX_BROADCAST_BYTES", 0)
    assert sample_rows(docs_df.repartition(7), 1) == baseline_rows


def test_mix_preserves_nulls_duplicates_and_all_columns(spark):
    docs_df = with_conflicting_columns(
        frame(
            spark,
            SCHEMA,
            [(None, None, 5), (None, None, 5), (1, "a", 10), (2, "a", None)],
        )
    )
    mixed_df = mix(docs_df, MixSettings({None: 1, "a": 1}, budget=2.0), F.col("words"))
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(docs_df.union(docs_df))


@pytest.mark.parametrize("weights", [[], [-1], {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixSettings(weights)
