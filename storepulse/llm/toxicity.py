"""A toxicity classifier with counterfactual regularization.

Frequently targeted groups are mentioned mostly in toxic training texts, so a naive classifier learns
to flag any mention of them. Here every labeled sentence with an identity term is paired with a copy
that uses another term from the same category, and the squared difference of their logits is added to
the loss (counterfactual logit pairing; Garg et al., AIES 2019).
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from random import Random

import numpy as np
from pyspark.sql import DataFrame

from storepulse.llm.linear import (
    Featurizer,
    Ftrl,
    LinearModel,
    Sample,
    SparseVector,
    TrainingSettings,
    build_vocabulary,
    to_sparse_vectors,
)
from storepulse.llm.tokens import Tokens, combine_hashes

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("cisgender", "female", "male", "nonbinary", "trans", "transgender"),
    ("man", "woman"),
    ("men", "women"),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "latinos",
        "mexicans",
    ),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

HASH_BITS = 44
TRAINING = TrainingSettings(steps=12_000, rate=0.2, l1=1.0)

_STEM_LENGTHS = (3, 5, 7)
_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_WORD = re.compile(r"[^\W_]+")
_PAIRS_PER_BATCH = 256
_RATIO_SMOOTHING = 5.0
_G_STATISTIC_THRESHOLD = 20.0
_BIAS_SCALE = 3.0

TermGroups = Sequence[Sequence[str]]


def words_and_stems(tokens: Tokens) -> list[np.ndarray]:
    """Return hashed unigram, stem and bigram features."""
    stems = (combine_hashes(tokens.stem(length), length) for length in _STEM_LENGTHS)
    bigrams = combine_hashes(tokens.word, tokens.beside(tokens.word, -1), 2)
    return [combine_hashes(tokens.word, 1), *stems, bigrams]


def damped_counts(counts: np.ndarray, _lengths: np.ndarray) -> np.ndarray:
    """Return sublinear term frequencies without length normalization, so long texts do not dilute an insult."""
    return 1 + np.log(counts)


FEATURES = Featurizer(words_and_stems, HASH_BITS, damped_counts)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingSettings = TRAINING,
    pairing: float = 1.0,
    identity_terms: TermGroups = IDENTITY_TERMS,
) -> LinearModel:
    """Train a classifier on ``docs (doc_id, text)`` and ``labels (doc_id, label)``, where label 1 is toxic.

    ``pairing`` is the weight of the counterfactual penalty; 0 disables it. See ``Sample.draw`` for how
    nulls, duplicates and conflicting labels are handled. Other columns are ignored. With no labeled
    text, every score is 0.5. With only one class, scores are biased toward that class.
    """
    return fit_to_sample(
        Sample.draw(docs, labels, training), training, pairing, identity_terms
    )


def fit_to_sample(
    sample: Sample,
    training: TrainingSettings = TRAINING,
    pairing: float = 1.0,
    identity_terms: TermGroups = IDENTITY_TERMS,
) -> LinearModel:
    """Fit the model to a sample, training on one text and one counterfactual pair per step.

    Toxic texts are rare, so both classes are sampled equally often.
    """
    vocabulary = build_vocabulary(FEATURES, sample.slices())
    examples = to_sparse_vectors(FEATURES, sample.slices(), vocabulary)
    scales = _compute_log_count_ratios(examples, sample.labels, len(vocabulary))
    pairs = generate_counterfactuals(
        chain.from_iterable(sample.slices()), identity_terms, Random(training.seed)
    )
    deltas = list(_compute_feature_deltas(islice(pairs, training.steps), vocabulary))

    optimizer = Ftrl(vocabulary, training)
    for step, example_index in enumerate(sample.visits(training, positive_share=0.5)):
        columns, values = examples[example_index]
        optimizer.learn(
            (columns, values * scales[columns]), sample.labels[example_index]
        )
        if deltas:
            columns, values = deltas[step % len(deltas)]
            weights = optimizer.weights(columns)
            delta = values * scales[columns]
            optimizer.update(columns, weights, 2 * pairing * (weights @ delta) * delta)
    return optimizer.model(FEATURES, scales)


def generate_counterfactuals(
    texts: Iterator[str], identity_terms: TermGroups, rng: Random
) -> Iterator[tuple[str, str]]:
    """Pair each sentence containing identity terms with a copy that swaps each for another in its category."""
    replacements = {
        term.lower(): [other for other in group if other != term]
        for group in identity_terms
        for term in group
        if len(set(group)) > 1
    }

    def replace_term(match: re.Match) -> str:
        return rng.choice(replacements.get(match[0].lower(), [match[0]]))

    for text in texts:
        for sentence in _SENTENCE.findall(text):
            if not replacements.keys().isdisjoint(_WORD.findall(sentence.lower())):
                yield sentence, _WORD.sub(replace_term, sentence)


def _compute_feature_deltas(
    pairs: Iterator[tuple[str, str]], vocabulary: np.ndarray
) -> Iterator[SparseVector]:
    """Yield each pair's feature difference, which determines its logit difference because the model is linear."""
    while batch := list(islice(pairs, _PAIRS_PER_BATCH)):
        vectors = to_sparse_vectors(
            FEATURES, iter([list(chain.from_iterable(batch))]), vocabulary
        )
        for (columns, values), (other_columns, other_values) in zip(
            vectors[::2], vectors[1::2], strict=True
        ):
            all_columns, inverse = np.unique(
                np.concatenate([columns, other_columns]), return_inverse=True
            )
            delta = np.bincount(inverse, np.concatenate([values, -other_values]))
            yield all_columns[delta != 0], delta[delta != 0]


def _compute_log_count_ratios(
    examples: list[SparseVector], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return a scale per feature: its log-count ratio between classes, shrunk unless a G-test finds it significant.

    A few words can make a long text toxic. Scaling by their ratio lets the model find them among
    thousands of irrelevant features from few examples (Wang and Manning, ACL 2012). Features associated
    with non-toxic texts get zero weight, so omitting them cannot raise a score, nor adding them lower it.
    """
    counts = np.zeros((2, num_features + 1))
    for (columns, _), label in zip(examples, labels, strict=True):
        counts[label, columns] += 1
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    rates = counts / class_shares
    g_statistic = 2 * (
        counts * np.log(np.maximum(rates, 1) / np.maximum(counts.sum(axis=0), 1))
    ).sum(axis=0)
    log_ratio = np.log((rates[1] + _RATIO_SMOOTHING) / (rates[0] + _RATIO_SMOOTHING))
    scales = (
        np.maximum(log_ratio, 0) * g_statistic / (g_statistic + _G_STATISTIC_THRESHOLD)
    )
    scales[-1] = _BIAS_SCALE
    return scales
