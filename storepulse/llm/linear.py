"""Logistic regression over hashed text features: sampling, FTRL training, and scoring.

A model is fitted on a bounded sample of the labelled texts. Scoring is a sparse dot product computed
during the scan, so it needs no shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.arrays import find_run_starts
from storepulse.llm.sampling import sample_bottom_k
from storepulse.llm.texts import SLICE_BYTES, map_texts, slice_by_size, text_or_empty
from storepulse.llm.tokens import Tokens, token_windows
from storepulse.sources.scratch import materialize, materialize_with_metrics


class FeatureCounts(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by text index and then hashed feature key."""

    text: np.ndarray
    key: np.ndarray
    value: np.ndarray

    @classmethod
    def of(
        cls, text_indices: np.ndarray, hashes: Sequence[np.ndarray], bits: int
    ) -> "FeatureCounts":
        """Count features per text, keyed by the top ``bits`` bits of each hash. Hash arrays align with ``text_indices``."""
        high_bits = text_indices << bits
        packed_keys = np.concatenate(
            [
                high_bits | (values >> np.uint64(64 - bits)).view(np.int64)
                for values in hashes
            ]
        )
        packed_keys.sort()
        starts = find_run_starts(packed_keys)
        counts = np.diff(starts, append=len(packed_keys)).astype(np.float32)
        return cls(
            packed_keys[starts] >> bits, packed_keys[starts] & (2**bits - 1), counts
        )

    def within(self, vocabulary: np.ndarray) -> "FeatureCounts":
        """Filter to the entries in a sorted vocabulary, replacing their keys with vocabulary indices."""
        in_vocabulary, indices = lookup_in_vocabulary(vocabulary, self.key)
        return FeatureCounts(
            self.text[in_vocabulary], indices, self.value[in_vocabulary]
        )

    def plus(self, other: "FeatureCounts") -> "FeatureCounts":
        """Sum the counts from two parts of the same text."""
        keys, inverse = np.unique(
            np.concatenate([self.key, other.key]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([self.value, other.value]))
        return FeatureCounts(np.zeros_like(keys), keys, counts.astype(np.float32))


@dataclass(frozen=True)
class Featurizer:
    """Converts texts to sparse feature vectors.

    Attributes:
        hashes: returns arrays with one hash per token, which may depend on that token and the two before it.
        bits: the number of hash bits used as the feature key.
        value: computes a feature's value from its count and the number of tokens in its text.
        window: approximate chunk size in characters for single-text batches, which is how long texts arrive.
    """

    hashes: Callable[[Tokens], list[np.ndarray]]
    bits: int
    value: Callable[[np.ndarray, np.ndarray], np.ndarray]
    window: int = SLICE_BYTES

    def __call__(
        self, texts: list[str], vocabulary: np.ndarray | None = None
    ) -> FeatureCounts:
        """Extract features from complete texts, restricted to ``vocabulary`` if given (see ``FeatureCounts.within``)."""
        windows = (
            token_windows(texts[0], self.window)
            if len(texts) == 1
            else [(Tokens(texts), slice(None))]
        )
        total = None
        lengths = np.zeros(len(texts), np.int64)
        for tokens, new_slice in windows:
            counts = FeatureCounts.of(
                tokens.text[new_slice],
                [values[new_slice] for values in self.hashes(tokens)],
                self.bits,
            )
            if vocabulary is not None:
                counts = counts.within(vocabulary)
            total = counts if total is None else total.plus(counts)
            lengths += np.bincount(tokens.text[new_slice], minlength=len(texts))
        return total._replace(value=self.value(total.value, lengths[total.text]))


SparseVector = tuple[np.ndarray, np.ndarray]


def sigmoid(logit: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logit / 2)


def lookup_in_vocabulary(
    vocabulary: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` found in a sorted vocabulary, and their vocabulary indices."""
    indices = np.searchsorted(vocabulary, keys)
    in_vocabulary = indices < len(vocabulary)
    in_vocabulary[in_vocabulary] = (
        vocabulary[indices[in_vocabulary]] == keys[in_vocabulary]
    )
    return in_vocabulary, indices[in_vocabulary]


@dataclass(frozen=True)
class LinearModel:
    """A model's non-zero weights, sorted by feature key. The training sample limits bound its size."""

    featurize: Featurizer
    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        features = self.featurize(texts, self.keys)
        products = features.value * self.weights[features.key]
        return sigmoid(
            self.bias + np.bincount(features.text, products, minlength=len(texts))
        )

    def score(self, text: Column | str) -> Column:
        """Return a column with the probability of label 1, based only on the full text.

        Null and empty texts get the score of a text without features. Equal texts get equal scores.
        """
        return map_texts(
            text,
            lambda batches: (pa.array(self.probabilities(texts)) for texts in batches),
            "double",
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and hyperparameters for training.

    Attributes:
        rows_per_label, bytes_per_label: limits on the size of the training sample.
        steps: the number of examples drawn from the sample, with one update each.
        rate, l1, l2: FTRL's learning rate and regularisation strengths.
        seed: random seed for selecting the sample and drawing examples from it.
    """

    rows_per_label: int = 5_000
    bytes_per_label: int = 8 * 2**20
    steps: int = 20_000
    rate: float = 0.5
    l1: float = 0.0
    l2: float = 0.0
    seed: int = 0


@dataclass(frozen=True)
class Sample:
    """A sample of distinct labelled texts, and the fraction of all labelled texts with label 1."""

    texts: pa.ChunkedArray
    labels: np.ndarray
    positive_share: float

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, settings: TrainingSettings
    ) -> "Sample":
        """Draw a label-stratified sample by text hash, independent of ids, row order and partitioning.

        ``docs`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and ``label``. Null ids
        and labels other than 0 and 1 are dropped, and null text is treated as empty. Texts are
        deduplicated and take their majority label (1 in a tie). Only sampled texts are shuffled.
        """
        text = text_or_empty("text")
        sample_key = F.xxhash64(F.lit(settings.seed), text).alias("lot")
        label = F.col("label").cast("double")
        votes = (
            labels.filter(label.isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg(label).alias("vote"))
        )
        candidates, counts = materialize_with_metrics(
            docs.select("doc_id", sample_key, F.octet_length(text).alias("bytes"))
            .join(votes, "doc_id")
            .groupBy("lot")
            .agg(
                (F.avg("vote") >= 0.5).cast("int").alias("label"),
                F.max("bytes").alias("bytes"),
            ),
            texts=F.count("*"),
            positives=F.count_if(F.col("label") == 1),
        )
        eligible = candidates.filter(F.col("bytes") <= settings.bytes_per_label)
        negatives, positives = (
            sample_bottom_k(
                eligible.filter(F.col("label") == value), count, settings.rows_per_label
            )
            for value, count in enumerate(
                (counts["texts"] - counts["positives"], counts["positives"])
            )
        )
        running_bytes = F.sum("bytes").over(Window.partitionBy("label").orderBy("lot"))
        sampled = (
            negatives.union(positives)
            .withColumn("bytes", running_bytes)
            .filter(F.col("bytes") <= settings.bytes_per_label)
        )
        sampled_texts = docs.select(sample_key, text.alias("text")).join(
            F.broadcast(materialize(sampled)), "lot"
        )
        table = sampled_texts.dropDuplicates(["lot"]).toArrow().sort_by("lot")
        return cls(
            table["text"],
            table["label"].to_numpy(),
            (counts["positives"] + 1) / (counts["texts"] + 2),
        )

    def slices(self) -> Iterator[list[str]]:
        """Iterate over the texts in small batches."""
        return (
            batch.to_pylist()
            for batch in slice_by_size(
                self.texts, pc.binary_length(self.texts), SLICE_BYTES
            )
        )

    def visits(self, settings: TrainingSettings, positive_share: float) -> np.ndarray:
        """Sample an example index for each training step, drawing label 1 with probability ``positive_share``."""
        if not len(self.labels):
            return np.zeros(0, np.int64)
        weights = (
            np.where(self.labels, positive_share, 1 - positive_share)
            / np.bincount(self.labels)[self.labels]
        )
        return np.random.default_rng(settings.seed).choice(
            len(weights), settings.steps, p=weights / weights.sum()
        )


def build_vocabulary(
    featurizer: Featurizer, batches: Iterator[list[str]]
) -> np.ndarray:
    """Return the sorted keys of features that occur in at least two texts. Rarer features would only overfit."""
    keys = np.concatenate(
        [np.zeros(0, np.int64), *(featurizer(texts).key for texts in batches)]
    )
    keys.sort()
    is_duplicate = keys[1:] == keys[:-1]
    is_duplicate[1:] &= ~is_duplicate[:-1]
    return keys[1:][is_duplicate]


def to_sparse_vectors(
    featurizer: Featurizer, batches: Iterator[list[str]], vocabulary: np.ndarray
) -> list[SparseVector]:
    """Return each text's ``vocabulary`` indices and feature values, with a bias term at index ``len(vocabulary)``."""
    vectors = []
    for texts in batches:
        features = featurizer(texts, vocabulary)
        ends = np.searchsorted(features.text, np.arange(len(texts)), side="right")
        indices = np.insert(features.key.astype(np.int32), ends, len(vocabulary))
        values = np.insert(features.value, ends, 1)
        split_points = (ends + np.arange(1, len(texts) + 1))[:-1]
        vectors += zip(
            np.split(indices, split_points), np.split(values, split_points), strict=True
        )
    return vectors


class Ftrl:
    """Follow-the-regularised-leader with per-feature learning rates (McMahan et al., KDD 2013).

    Weights are not stored. Each is the closed-form minimiser of all past linearised losses plus the
    penalties, which is exactly 0 while the feature's adjusted gradient sum ``z`` has magnitude below ``l1``.
    """

    def __init__(self, vocabulary: np.ndarray, settings: TrainingSettings) -> None:
        self._vocabulary = vocabulary
        self._training = settings
        self._pull = np.zeros(len(vocabulary) + 1)
        self._gradient_norm = np.zeros(len(vocabulary) + 1)

    def weights(self, indices: np.ndarray) -> np.ndarray:
        """Compute the current weights of the features at ``indices``."""
        z, settings = self._pull[indices], self._training
        denominator = (1 + self._gradient_norm[indices]) / settings.rate + settings.l2
        return (np.clip(z, -settings.l1, settings.l1) - z) / denominator

    def update(
        self, indices: np.ndarray, weights: np.ndarray, gradient: np.ndarray
    ) -> None:
        """Accumulate one loss gradient, evaluated at the current ``weights``. ``indices`` must be distinct."""
        old_norm = self._gradient_norm[indices]
        new_norm = self._gradient_norm[indices] = np.sqrt(
            old_norm * old_norm + gradient * gradient
        )
        self._pull[indices] += (
            gradient - (new_norm - old_norm) / self._training.rate * weights
        )

    def learn(self, example: SparseVector, label: int) -> None:
        """Run one update step on the logistic loss."""
        indices, values = example
        weights = self.weights(indices)
        self.update(indices, weights, (sigmoid(weights @ values) - label) * values)

    def model(
        self, featurizer: Featurizer, scales: np.ndarray | float = 1.0
    ) -> LinearModel:
        """Build a model from the current weights, multiplied by the feature ``scales`` used in training."""
        weights = self.weights(np.arange(len(self._pull))) * scales
        nonzero = np.flatnonzero(weights[:-1])
        return LinearModel(
            featurizer, self._vocabulary[nonzero], weights[nonzero], float(weights[-1])
        )
