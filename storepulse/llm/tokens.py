"""Vectorized tokenization of texts into words and symbols, with 64-bit hashes and word shapes."""

import unicodedata
from collections.abc import Iterator

import numpy as np

from storepulse.llm.arrays import GOLDEN_RATIO, to_code_points, lengths_to_offsets

# Character class bit flags. Whitespace is 0.
LOWER, UPPER, DIGIT, SYMBOL = 1, 2, 4, 8

# Odd multipliers with well-distributed bits. The second is a SplitMix64 constant.
_BASE = GOLDEN_RATIO
_SCRAMBLER = 0xBF58476D1CE4E5B9
_LENGTH_BUCKETS = (2, 3, 5, 8, 13, 21)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return UPPER
    return (
        0
        if character.isspace()
        else {"L": LOWER, "M": LOWER, "N": DIGIT}.get(category[0], SYMBOL)
    )


# Lookup tables for the Basic Multilingual Plane. Higher code points clip to the last entry and count as symbols.
_CHAR_CLASSES = np.array([_classify_char(chr(code)) for code in range(2**16)], np.uint8)
_TO_LOWER = np.array(
    [ord(chr(code).lower()[0]) - code for code in range(2**16)], np.int32
)


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine several hashes into one order-sensitive hash."""
    combined = first.astype(np.uint64)
    for other in others:
        combined *= np.uint64(_BASE)
        combined ^= combined >> np.uint64(29)
        combined += np.asarray(other, np.uint64)
    combined *= np.uint64(_SCRAMBLER)
    return combined


class Tokens:
    """The tokens of a batch of texts. A token is a run of alphanumeric characters or a run of symbols.

    Attributes:
        text: index of the text that contains each token, in ascending order.
        start, end: the token's code point offsets in that text, end exclusive.
        word: hash of the lowercased token.
        kinds, first_kind: character class flags of the whole token and of its first character.
    """

    def __init__(self, texts: list[str]) -> None:
        code_points = to_code_points("\n" + "\n".join(texts) + "\n")
        char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
        run_types = np.minimum(char_classes, 1) + (char_classes == SYMBOL)
        boundaries = np.flatnonzero(run_types[1:] != run_types[:-1]) + 1
        token_runs = np.flatnonzero(run_types[boundaries])
        self._first = boundaries[token_runs]
        stop = boundaries[token_runs + 1]

        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.per_text = np.diff(np.searchsorted(self._first, text_starts))
        self.text = np.repeat(np.arange(len(texts)), self.per_text)
        self.start = self._first - text_starts[self.text]
        self.end = self.start + (stop - self._first)
        self.kinds, self.first_kind = (
            np.bitwise_or.reduceat(char_classes, self._first),
            char_classes[self._first],
        )

        # Prefix sums of a polynomial hash give the hash of any substring with one subtraction.
        hash_terms = (code_points + _TO_LOWER.take(code_points, mode="clip")).view(
            np.uint64
        )
        hash_terms *= _powers(_BASE, len(code_points))
        self._sums = np.cumsum(hash_terms, out=hash_terms)
        self._unshift = _powers(pow(_BASE, -1, 2**64), len(code_points))[self._first]
        self.word = self._hash_up_to(stop)

    def __len__(self) -> int:
        return len(self.text)

    def stem(self, length: int | np.ndarray) -> np.ndarray:
        """Hash the first ``length`` characters of each token, in the same way as ``word``."""
        return self._hash_up_to(self._first + np.minimum(self.end - self.start, length))

    def shape(self) -> np.ndarray:
        """Pack each token's length bucket, first character class and character class flags into a small integer."""
        length_bucket = np.searchsorted(
            _LENGTH_BUCKETS, self.end - self.start, side="right"
        )
        return (length_bucket << 8 | self.first_kind << 4 | self.kinds).astype(
            np.uint64
        )

    def beside(
        self, values: np.ndarray, offset: int, indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the value ``offset`` tokens away from each of ``indices`` (default: all), or 0 outside the same text."""
        indices = np.arange(len(self)) if indices is None else indices
        neighbors = indices + offset
        in_same_text = (
            (neighbors >= 0)
            & (neighbors < len(self))
            & (self.text.take(neighbors, mode="clip") == self.text[indices])
        )
        return values.take(neighbors, mode="clip") * in_same_text

    def _hash_up_to(self, stop: np.ndarray) -> np.ndarray:
        return (self._sums[stop - 1] - self._sums[self._first - 1]) * self._unshift


def token_windows(text: str, size: int) -> Iterator[tuple[Tokens, slice]]:
    """Yield the tokens of each window of about ``size`` characters, with a slice selecting the complete, new ones.

    Every token is selected exactly once, in a window that also contains the two preceding tokens.
    """
    window, offset, num_seen = text[:size], size, 0
    while offset < len(text):
        tokens = Tokens([window])
        yield tokens, slice(num_seen, -1)
        last_tokens = [
            window[start:end]
            for start, end in zip(tokens.start[-3:], tokens.end[-3:], strict=True)
        ]
        overlap = " ".join(last_tokens) + (" " if window[-1].isspace() else "")
        # A token longer than the window doubles the window size, which keeps the running time linear.
        read_size = max(size, len(overlap))
        window, offset, num_seen = (
            overlap + text[offset : offset + read_size],
            offset + read_size,
            len(last_tokens[:-1]),
        )
    yield Tokens([window]), slice(num_seen, None)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
