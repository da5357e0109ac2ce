"""Tests for the quality and toxicity classifiers, including held-out accuracy. All insults are synthetic."""

import tracemalloc
import zlib
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import quality, queries, toxicity
from storepulse.llm.linear import Ftrl, Sample, TrainingSettings
from storepulse.llm.tokens import Tokens
from tests.llm.corpus import odd_corpus, generate_text, read_stored_rows, write_corpus
from tests.support import frame, collect_sorted_rows

parametrize_classifiers = pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
    ids=["quality", "toxicity"],
)


def get_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@parametrize_classifiers
def test_held_out_recall_meets_per_class_thresholds(
    spark, data_dir, query, label, folds, fold
):
    true_labels = dict(read_stored_rows(data_dir / "sf0.1", "labels", "doc_id", label))
    scored_rows = query(spark, str(data_dir / "sf0.1")).collect()
    assert len(scored_rows) == len(
        read_stored_rows(data_dir / "sf0.1", "documents", "doc_id")
    )
    assert all(
        row.held_out == (get_fold(row.doc_id, folds) == fold) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    for class_label, min_recall in ((0, 0.97), (1, 0.88)):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == class_label
        ]
        assert predictions.count(class_label) >= min_recall * len(predictions) > 0


@parametrize_classifiers
def test_scores_edge_case_rows_using_only_text_and_training_labels(
    spark, tmp_path, query, label, folds, fold
):
    tables = odd_corpus()
    scores = dict(
        collect_sorted_rows(
            query(spark, str(write_corpus(tmp_path, **tables))), "doc_id", "score"
        )
    )
    assert len(scores) == len(tables["documents"]) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        len(
            {
                scores[row["doc_id"]]
                for row in tables["documents"]
                if not (row["text"] or "").strip()
            }
        )
        == 1
    )
    assert all(
        (scores[row["doc_id"]] >= 0.7) == row[label] for row in tables["labels"][:120]
    )

    for row in tables["labels"][:120]:
        row[label] ^= get_fold(row["doc_id"], folds) == fold
    tables["documents"] = [
        {**row, "source": "other", "lang": "xx"}
        for row in reversed(tables["documents"])
    ]
    (tmp_path / "changed").mkdir()
    assert (
        dict(
            collect_sorted_rows(
                query(spark, str(write_corpus(tmp_path / "changed", **tables))),
                "doc_id",
                "score",
            )
        )
        == scores
    )


def test_sample_respects_size_limits_and_deduplicates(spark):
    docs = [
        *((n, f"{n:04}") for n in range(300)),
        *[(300, "copy"), (301, "copy"), (302, "copy")] * 2,
        (None, "none"),
    ]
    labels = [
        *((n, 0) for n in range(301)),
        (301, 1),
        (301, 1),
        (302, 1),
        (None, 1),
        (5, None),
    ]
    input_dfs = frame(spark, "doc_id int, text string", docs), frame(
        spark, "doc_id int, label int", labels
    )
    for training_settings, expected_negatives in (
        (TrainingSettings(rows_per_label=20), 20),
        (TrainingSettings(bytes_per_label=30), 7),
    ):
        sample = Sample.draw(*input_dfs, training_settings)
        assert sample.texts.filter(sample.labels == 1).to_pylist() == ["copy"]
        assert (len(sample.labels), sample.positive_share) == (
            expected_negatives + 1,
            2 / 303,
        )


@pytest.mark.parametrize("fit", [quality.fit_to_sample, toxicity.fit_to_sample])
def test_empty_and_single_class_samples_give_valid_scores(fit):
    def fit_and_score(*labels):
        texts = pa.chunked_array(
            [[f"text {index}" for index in range(len(labels))]], pa.string()
        )
        return fit(
            Sample(texts, np.array(labels, int), 0.5), TrainingSettings(steps=200)
        ).probabilities(["", "new text"])

    assert (
        (fit_and_score() == 0.5).all()
        and (fit_and_score(1) > 0.7).all()
        and (fit_and_score(0, 0) < 0.3).all()
    )


def test_ftrl_matches_closed_form_and_keeps_weak_features_at_zero():
    optimizer = Ftrl(np.array([10, 20]), TrainingSettings(rate=0.5, l1=1.0, l2=2.0))
    feature_indices = np.arange(2)
    for gradient in ([3.0, 0.5], [4.0, 0.25]):
        optimizer.update(
            feature_indices, optimizer.weights(feature_indices), np.array(gradient)
        )
    # After the first step the weight is -2 / 10. Then z = 7 + (5 - 3) / 0.5 * 0.2.
    assert optimizer.weights(feature_indices).tolist() == pytest.approx(
        [-(7.8 - 1) / (6 / 0.5 + 2), 0]
    )
    assert optimizer.model(quality.FEATURIZER).keys.tolist() == [10]


def test_tokens_are_independent_of_case_position_and_adjacent_texts():
    tokens = Tokens(["", "Été, x2!!", " ", "so ÉTÉ"])
    assert list(zip(tokens.text, tokens.start, tokens.end, strict=True)) == [
        *((1, 0, 3), (1, 3, 4), (1, 5, 7), (1, 7, 9)),
        *((3, 0, 2), (3, 3, 6)),
    ]
    assert tokens.word[0] == tokens.word[5] == Tokens(["étés"]).stem(3)[0]
    assert tokens.beside(tokens.word, -1)[4] == 0


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(
    text=st.text("aaB1 .!\n\u2003中\U0001f9ff", max_size=80), window=st.integers(1, 12)
)
def test_windowed_features_match_full_text_features(text, window):
    for featurizer in (quality.FEATURIZER, toxicity.FEATURES):
        assert all(
            map(
                np.array_equal,
                replace(featurizer, window=window)([text]),
                featurizer([text, ""]),
            )
        )


@pytest.mark.parametrize("fit", [quality.fit_to_sample, toxicity.fit_to_sample])
def test_scoring_memory_is_bounded_for_long_texts(biased_sample, fit):
    model = fit(biased_sample, TrainingSettings(steps=200))
    passage = generate_text(Random(1), 100_000)

    def measure_peak_bytes(text):
        tracemalloc.start()
        model.probabilities([text])
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(passage * 10) < 1.5 * measure_peak_bytes(passage)


@pytest.fixture(scope="module")
def biased_sample():
    """Build a sample where two identity terms occur only in toxic texts and two only in non-toxic texts."""
    rng, texts = Random(5), []
    for _ in range(150):
        insult = rng.choice(["dolts", "numbskulls", "oafs", "twits"])
        texts.append(
            f"{generate_text(rng, 20)} Those {rng.choice(['gay', 'muslim'])} people are {insult}."
        )
        texts.append(
            f"{generate_text(rng, 20)} Those {rng.choice(['straight', 'christian', 'two'])} people are here."
        )
    return Sample(pa.chunked_array([texts]), np.array([1, 0] * 150), 0.5)


def test_counterfactual_pairing_flags_insults_but_not_neutral_mentions(biased_sample):
    training_settings = replace(toxicity.TRAINING, steps=4000)
    baseline_model, paired_model = (
        toxicity.fit_to_sample(biased_sample, training_settings, pairing)
        for pairing in (0.0, 1.0)
    )
    neutral_texts = [
        f"Those {group} people are singing."
        for group in ("gay", "muslim", "straight", "christian")
    ]
    assert (baseline_model.probabilities(neutral_texts[:2]) >= 0.7).all()
    assert (
        paired_model.probabilities(neutral_texts).max() < 0.7
        and np.ptp(paired_model.probabilities(neutral_texts)) < 0.05
    )
    insults = [f"Those {group} people are numbskulls." for group in ("gay", "straight")]
    assert (
        paired_model.probabilities(
            [*insults, generate_text(Random(6), 30_000) + " Numbskulls, dolts!"]
        )
        >= 0.7
    ).all()


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    texts = iter(["Nobody here. A MAN and a human!\nwoman", ""])
    pairs = toxicity.generate_counterfactuals(texts, [("man", "woman")], Random(0))
    assert list(pairs) == [
        (" A MAN and a human!", " A woman and a human!"),
        ("woman", "man"),
    ]
