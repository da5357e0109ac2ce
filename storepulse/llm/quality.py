"""Text quality classifier: logistic regression over hashed word n-grams, trained with FTRL.

Features come from both lower-cased words and word shapes (case, digits, symbols, length, and whether
a word repeats the previous one). Shape features let signals such as all caps, repeated words and
symbol noise generalize to words and languages that are absent from the training sample.
"""

import numpy as np
from pyspark.sql import DataFrame

from storepulse.llm.linear import (
    Featurizer,
    Ftrl,
    LinearModel,
    Sample,
    TrainingSettings,
    build_vocabulary,
    to_sparse_vectors,
)
from storepulse.llm.tokens import Tokens, combine_hashes

HASH_BITS = 24
TRAINING = TrainingSettings(rate=2.0, l1=0.05)


def word_ngrams(tokens: Tokens) -> list[np.ndarray]:
    """Return hashed unigrams and bigrams of words and word shapes."""
    prev_word = tokens.beside(tokens.word, -1)
    shape = np.where(
        tokens.word == prev_word, np.uint64(0), tokens.shape()
    ) + np.uint64(1)
    return [
        combine_hashes(tokens.word, 1),
        combine_hashes(tokens.word, prev_word, 2),
        combine_hashes(shape, 3),
        combine_hashes(shape, tokens.beside(shape, -1), 4),
    ]


def root_frequencies(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the square roots of the length-normalized term frequencies."""
    return np.sqrt(counts / lengths, dtype=np.float32)


FEATURIZER = Featurizer(word_ngrams, HASH_BITS, root_frequencies)


def fit_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, training: TrainingSettings = TRAINING
) -> LinearModel:
    """Train on ``docs_df (doc_id, text)`` and ``labels_df (doc_id, label)``, where label 1 means high quality.

    See ``Sample.draw`` for how nulls, duplicates and conflicting labels are handled. Other columns are
    ignored. With no labelled text, every score is 0.5. With only one class, scores are biased towards it.
    """
    return fit_to_sample(Sample.draw(docs_df, labels_df, training), training)


def fit_to_sample(sample: Sample, training: TrainingSettings = TRAINING) -> LinearModel:
    """Train on an existing sample, drawing classes in their true proportions to keep the scores calibrated."""
    vocabulary = build_vocabulary(FEATURIZER, sample.slices())
    examples = to_sparse_vectors(FEATURIZER, sample.slices(), vocabulary)
    optimizer = Ftrl(vocabulary, training)
    for batch_indices in sample.visits(training, sample.positive_share):
        optimizer.learn(examples[batch_indices], sample.labels[batch_indices])
    return optimizer.model(FEATURIZER)
