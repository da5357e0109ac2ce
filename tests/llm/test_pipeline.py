"""Tests that each pipeline stage transforms its own input correctly and that empty input gives empty output."""

import posixpath
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storepulse.llm import pieces, queries
from storepulse.llm.pii_patterns import find_pattern_spans
from storepulse.sources.files import matching_paths
from storepulse.sources.scratch import materialize, scratch_path
from tests.support import Stopped, collect_sorted_rows


def test_each_stage_handles_edge_case_rows(spark, odd_corpus_dir):
    source_df = queries.read_table(spark, str(odd_corpus_dir), "documents")
    null_id_df = source_df.filter("doc_id = 6").withColumn(
        "doc_id", F.lit(None).cast("bigint")
    )
    docs_df = source_df.union(source_df.filter("doc_id < 9")).union(null_id_df)
    snapshots = [collect_sorted_rows(docs_df, "doc_id", "text", "n_chars")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(odd_corpus_dir)))
        assert docs_df.dtypes == source_df.dtypes
        snapshots.append(collect_sorted_rows(docs_df, "doc_id", "text", "n_chars"))
    input_rows, non_toxic, deduplicated, redacted, mixed = snapshots

    assert non_toxic == [row for row in input_rows if "numbskull" not in (row[1] or "")]
    assert len({text or "" for _, text, _ in deduplicated}) == len(deduplicated)
    assert [row[0] for row in deduplicated if row[0] < 120] == [
        -5,
        *(n for n in range(120) if n % 4 != 1 and n != 3),
    ]
    assert sum(20_000 > len(text or "") > 10_000 for _, text, _ in deduplicated) == 1

    (changed_row,) = (
        after
        for before, after in zip(deduplicated, redacted, strict=True)
        if before != after
    )
    assert changed_row[1:] == (
        text := "Mail <EMAIL>, call <PHONE>, pay <CARD> from <IP>. Ask Dr. <NAME>.",
        len(text),
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(odd_corpus_dir))
    assert collect_sorted_rows(encoded_df.select("doc_id", F.size("ids") > 0)) == [
        (doc_id, bool(text)) for doc_id, text, _ in mixed
    ]


def test_end_to_end_run_redacts_all_pii_patterns(spark, data_dir):
    encoded_df = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    texts = collect_sorted_rows(
        encoded_df.select(pieces.decode("ids", queries.load_piece_model()))
    )
    assert len(texts) > 150 and not any(find_pattern_spans(text) for (text,) in texts)
    assert any("<EMAIL>" in text for (text,) in texts)


def test_run_cleans_up_intermediate_results_and_preserves_session_config(
    spark, odd_corpus_dir, monkeypatch
):
    def list_scratch_dirs():
        return set(
            matching_paths(spark, f"{posixpath.dirname(scratch_path(spark, 'any'))}/*")
        )

    def run_counting_stage(session, docs_df, _):
        scratch_dir_counts.append(len(list_scratch_dirs() - initial_dirs))
        return materialize(docs_df.filter("doc_id < 5"))

    session = spark.newSession()
    initial_dirs = list_scratch_dirs()
    scratch_dir_counts = []
    initial_config = session.conf.getAll
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*[("counting", run_counting_stage)] * 3, corpus_pipeline.STAGES[-1]],
    )
    encoded_df = corpus_pipeline.run(session, str(odd_corpus_dir))
    assert (
        scratch_dir_counts,
        len(list_scratch_dirs() - initial_dirs),
        encoded_df.count(),
    ) == ([0, 1, 1], 1, 6)
    assert session.conf.getAll == initial_config


def test_interrupted_run_resumes_from_last_completed_stage(
    spark, odd_corpus_dir, empty_corpus_dir, tmp_path, monkeypatch
):
    def make_filter_stage(limit):
        def run_stage(_session, docs_df, _input_dir):
            started_stages.append(limit)
            if started_stages == [9, 6, 3]:
                raise Stopped
            return docs_df.filter(F.col("doc_id") < limit)

        return f"below_{limit}", run_stage

    def run_and_collect_ids(input_dir):
        return collect_sorted_rows(
            corpus_pipeline.run(spark, str(input_dir), keep_stages=str(tmp_path)),
            "doc_id",
        )

    started_stages = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage(9), make_filter_stage(6), make_filter_stage(3)],
    )
    with pytest.raises(Stopped):
        run_and_collect_ids(odd_corpus_dir)
    (checkpoint_dir,) = tmp_path.iterdir()
    (checkpoint_dir / "below_3" / "0").mkdir(parents=True)
    (checkpoint_dir / "below_3" / "0" / "part-0.parquet").write_text(
        "made-up remains of an unfinished write"
    )

    assert (
        run_and_collect_ids(odd_corpus_dir)
        == run_and_collect_ids(odd_corpus_dir)
        == [(-5,), (0,), (1,), (2,)]
    )
    assert started_stages == [9, 6, 3, 3]
    assert run_and_collect_ids(empty_corpus_dir) == [] and started_stages[4:] == [
        9,
        6,
        3,
    ]


@pytest.mark.parametrize(
    "query",
    [
        *(
            queries.balanced_shards,
            queries.quality_scores,
            queries.simhash_groups,
            queries.hashed_neighbours,
        ),
        *(
            queries.exact_top_scores,
            queries.toxicity_scores,
            queries.personal_data_spans,
        ),
        *(queries.sentencepiece_digests, queries.source_mix, corpus_pipeline.run),
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert collect_sorted_rows(query(spark, str(empty_corpus_dir))) == []
