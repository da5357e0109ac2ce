"""Detect and redact personally identifiable information (PII).

Regular expressions detect fixed-format PII. A skip-chain conditional random field (CRF) adds names,
handles, ID numbers and street addresses: one unambiguous mention, such as "Dr. Okoro" or an email
address containing the name, propagates its label to mentions without context elsewhere in the
document. Tagging runs in the scan stage and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.pii_graph import LABELS, TAGGED_KINDS, MentionGraph, select_features
from storepulse.llm.pii_patterns import Span, find_pattern_spans
from storepulse.llm.sampling import prefilter_bottom_k
from storepulse.llm.skip_chain import SkipChainCrf
from storepulse.llm.surrogates import generate_annotated_texts
from storepulse.llm.texts import map_texts, text_or_empty

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_TEXTS_PER_BATCH = 100


@dataclass(frozen=True)
class TaggerTrainingSettings:
    """Settings for training a tagger.

    Attributes:
        background_texts, background_text_bytes: the number of corpus texts to sample, and the maximum size of each.
        texts: the number of synthetic training texts to generate from the sample.
    """

    background_texts: int = 400
    background_text_bytes: int = 4_000
    texts: int = 3_000
    epochs: int = 8
    seed: int = 0


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF and the probability threshold for tagging a token as PII."""

    crf: SkipChainCrf
    min_probability: float = 0.8

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: TaggerTrainingSettings = TaggerTrainingSettings(),
    ) -> "PiiTagger":
        """Fit on synthetic mentions inserted into a bounded sample of the ``text`` column. ``docs`` may be empty."""
        texts_df = docs.select(text_or_empty("text").alias("text"))
        short_texts_df = texts_df.filter(
            F.octet_length("text") <= settings.background_text_bytes
        )
        hashed_df = short_texts_df.withColumn(
            "lot", F.xxhash64(F.lit(settings.seed), "text")
        )
        candidates_df = prefilter_bottom_k(
            hashed_df, docs.count(), settings.background_texts
        ).distinct()
        background = (
            candidates_df.orderBy("lot")
            .limit(settings.background_texts)
            .toArrow()
            .sort_by("lot")["text"]
        )
        examples = generate_annotated_texts(
            background.to_pylist(), settings.texts, settings.seed
        )
        return cls.fit_annotated(examples, settings.epochs)

    @classmethod
    def fit_annotated(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], epochs: int
    ) -> "PiiTagger":
        """Fit on texts with labelled spans, such as a manually annotated dataset."""
        batch_count = len(examples) // _TEXTS_PER_BATCH + 1
        batches = []
        for i in range(batch_count):
            texts = [text for text, _ in examples[i::batch_count]]
            mentions = MentionGraph(texts, [find_pattern_spans(text) for text in texts])
            batches.append(
                (
                    mentions.graph,
                    mentions.labels_of(
                        [spans for _, spans in examples[i::batch_count]]
                    ),
                )
            )
        return cls(
            SkipChainCrf.fit(batches, select_features(batches), len(LABELS), epochs)
        )

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's regex spans followed by its CRF spans, both ordered by kind and start."""
        pattern_spans = [find_pattern_spans(text) for text in texts]
        mentions = MentionGraph(texts, pattern_spans)
        marginals = (
            self.crf.marginals(mentions.graph) * np.isin(LABELS, TAGGED_KINDS)[:, None]
        )
        labels = np.where(
            marginals.sum(axis=0) >= self.min_probability, marginals.argmax(axis=0), 0
        )
        return [
            matched + tagged
            for matched, tagged in zip(
                pattern_spans, mentions.spans_of(labels), strict=True
            )
        ]

    def spans(self, text: Column | str) -> Column:
        """Return the ``(kind, start, end)`` spans of all PII in the full text. Null and empty texts have no spans.

        Rows are tagged independently, so duplicate rows get identical spans and other columns are ignored.
        """

        def tag_batches(batches: Iterator[list[str]]) -> Iterator[pa.Array]:
            return (pa.array(self.tag(texts), _SPANS_TYPE) for texts in batches)

        return map_texts(
            text, tag_batches, "array<struct<kind: string, start: int, end: int>>"
        )

    def redacted(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``. Nulls are preserved.

        Overlapping spans are merged and take the kind of the one that starts first. Text without
        PII is returned unchanged.
        """

        def redact_batches(batches: Iterator[list[str]]) -> Iterator[pa.Array]:
            for texts in batches:
                tagged = zip(texts, self.tag(texts), strict=True)
                yield pa.array(
                    [
                        _redact(raw_text, spans) if spans else None
                        for raw_text, spans in tagged
                    ],
                    pa.string(),
                )

        return F.coalesce(map_texts(text, redact_batches, "string"), text)


def _redact(text: str, spans: Sequence[Span]) -> str:
    # Redacting one match can expose another, such as a card number whose match began inside an IP address.
    while spans:
        text = _replace_with_placeholders(text, spans)
        spans = find_pattern_spans(text)
    return text


def _replace_with_placeholders(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
