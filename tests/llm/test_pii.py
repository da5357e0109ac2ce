"""Tests that PII patterns match reference regexes and that the CRF labels consistently. All PII is synthetic."""

import hashlib
import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import queries
from storepulse.llm.pii import PiiTagger
from storepulse.llm.pii_graph import TAGGED_KINDS, MentionGraph
from storepulse.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from storepulse.llm.skip_chain import Graph, SkipChainCrf
from storepulse.llm.surrogates import generate_annotated_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_stored_rows
from tests.support import frame, collect_sorted_rows

FILLER = f" {generate_text(Random(0), 2000)} "


def reference_pii_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate):
        return (
            sum(
                sum(divmod(digit << index % 2, 10))
                for index, digit in enumerate(reversed(extract_digits(candidate)))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            (
                r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
                if "@" in text
                else "@"
            ),
            bool,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 13 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    return PiiTagger.fit(
        queries.read_table(spark, str(data_dir / "sf0.01"), "documents")
    )


def find_pii(tagger, text):
    return [(kind, text[start:end]) for kind, start, end in tagger.tag([text])[0]]


def test_corpus_output_includes_all_pattern_spans(spark, corpus_dir):
    result = collect_sorted_rows(queries.personal_data_spans(spark, str(corpus_dir)))
    for row, (doc_id, text) in zip(
        result, read_stored_rows(corpus_dir, "documents", "doc_id", "text"), strict=True
    ):
        spans = reference_pii_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row[6].startswith(serialized_spans)


@settings(deadline=None, derandomize=True, database=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+- (é1",
                "a.b",
                "256",
                "007.",
                "1.2.3.4",
                "4111111111111111",
                "+1202555",
            ]
        )
    )
)
def test_linear_scans_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == reference_pii_spans("".join(parts))


def test_long_near_matches_produce_no_spans():
    assert (
        find_pattern_spans(f"{'a' * 10**6}@ {'7' * 10**6}.1.1.1 +1{' ' * 10**6}") == []
    )


def test_held_out_precision_and_recall_meet_thresholds(tagger):
    examples = generate_annotated_texts([], 400, seed=99)
    predictions = tagger.tag([text for text, _ in examples])
    predicted_spans = {
        (index, span)
        for index, spans in enumerate(predictions)
        for span in spans
        if span.kind in TAGGED_KINDS
    }
    true_spans = {
        (index, span) for index, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted_spans & true_spans) >= 0.97 * len(predicted_spans) and len(
        predicted_spans & true_spans
    ) >= 0.85 * len(true_spans)


def test_documents_without_pii_are_not_tagged(tagger, data_dir):
    texts = [
        text
        for (text,) in read_stored_rows(data_dir / "sf0.1", "documents", "text")
        if not find_pattern_spans(text)
    ]
    assert not any(
        spans
        for start in range(0, len(texts), 100)
        for spans in tagger.tag(texts[start : start + 100])
    )


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions(tagger):
    text_without_cue = (
        f"We met Okoro there.{FILLER}{'we saw Okoro and ' * 50}the Okoros."
    )
    text = f"{text_without_cue}{FILLER}Then Dr. Okoro left."
    assert find_pii(tagger, text_without_cue) == []
    assert find_pii(tagger, text) == [
        *[("name", "Okoro")] * 51,
        ("name", "Okoros"),
        ("name", "Okoro"),
    ]
    linear_chain_crf = replace(
        tagger.crf,
        edge_weights=tagger.crf.edge_weights * np.array([1, 1, 0, 0])[:, None, None],
    )
    assert find_pii(replace(tagger, crf=linear_chain_crf), text) == [("name", "Okoro")]


def test_edges_do_not_cross_document_boundaries(tagger):
    texts = ["Dr. Okoro", "we saw it Quillon", "we met Okoro there"]
    assert tagger.tag(texts) == [[("name", 4, 9)], [], []]
    assert not any(len(left) for left, _ in MentionGraph(texts, [[]] * 3).graph.edges)


def test_infers_names_from_personal_emails_but_not_role_addresses(tagger):
    text = f"Mail tavish.brennock@mail.example or support@mail.example.{FILLER}Then Brennock will ask Support."
    assert find_pii(tagger, text)[2:] == [("name", "Brennock")]


def test_marginals_are_exact_on_tree_and_approximate_on_cyclic_graph():
    rng = np.random.default_rng(0)
    crf = SkipChainCrf(np.arange(4), rng.normal(size=(3, 5)), -rng.random((2, 3, 3)))
    chain_edges = (np.array([0, 1, 2]), np.array([1, 2, 3]))
    empty_edges = (np.zeros(0, int), np.zeros(0, int))
    for skip_edges, tolerance in (
        (empty_edges, 1e-9),
        ((np.array([0]), np.array([3])), 1e-2),
    ):
        graph = Graph(np.arange(4)[None], np.ones((1, 4)), [chain_edges], [skip_edges])
        unnormalized_marginals = np.zeros((3, 4))
        for labels in map(np.array, product(range(3), repeat=4)):
            weighted_edges = zip(crf.edge_weights, graph.edges, strict=True)
            edge_score = sum(
                weights[labels[left], labels[right]].sum()
                for weights, (left, right) in weighted_edges
            )
            unnormalized_marginals[labels, range(4)] += np.exp(
                crf.node_weights[labels, range(4)].sum() + edge_score
            )
        assert (
            np.abs(
                crf.marginals(graph)
                - unnormalized_marginals / unnormalized_marginals.sum(axis=0)
            ).max()
            < tolerance
        )


def test_redaction_merges_overlapping_spans_and_preserves_edge_case_texts(
    spark, tagger
):
    pii_text = "\U0001f9ff My name is Alice Smith, see 192.0.2.1@x.example and 192.0.2.1 4111111111111111."
    texts_df = frame(
        spark,
        "number int, text string",
        enumerate([pii_text, pii_text, *EDGE_CASE_TEXTS]),
    )
    redacted = [
        text
        for _, text in collect_sorted_rows(
            texts_df.select("number", tagger.redacted("text"))
        )
    ]
    assert redacted == [
        *["\U0001f9ff My name is <NAME>, see <EMAIL> and <IP> <CARD>."] * 2,
        *EDGE_CASE_TEXTS,
    ]
