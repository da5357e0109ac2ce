"""NumPy helpers shared by several operators."""

from collections.abc import Callable
from functools import lru_cache

import numpy as np

# Fibonacci hashing multiplier with well-distributed bits, derived from the golden ratio.
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class PairCache:
    """Fixed-size cache for a function of two integers. Arguments and results must be from 0 to ``2**21 - 1``.

    Attributes:
        of_one: the memoized function for a single pair.
    """

    _BITS = 21

    def __init__(
        self, function: Callable[[int, int], int], slot_bits: int = 20
    ) -> None:
        self.of_one = lru_cache(2**15)(function)
        self._function = function
        # Direct-mapped cache: each entry packs both arguments and the result, and a collision evicts the old entry.
        self._entries = np.full(2**slot_bits, -1, np.int64)
        self._shift = np.uint64(64 - slot_bits)

    def of_many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Apply the function element-wise to two arrays, calling it once per distinct uncached pair."""
        mask = 2**self._BITS - 1
        keys = left.astype(np.int64) << self._BITS | right
        slots = (keys.view(np.uint64) * np.uint64(GOLDEN_RATIO) >> self._shift).view(
            np.int64
        )
        entries = self._entries[slots]
        if len(miss_indices := np.flatnonzero(entries >> self._BITS != keys)):
            new_keys, inverse = np.unique(keys[miss_indices], return_inverse=True)
            results = map(
                self._function,
                (new_keys >> self._BITS).tolist(),
                (new_keys & mask).tolist(),
            )
            new_entries = new_keys << self._BITS | np.fromiter(
                results, np.int64, len(new_keys)
            )
            entries[miss_indices] = self._entries[slots[miss_indices]] = new_entries[
                inverse
            ]
        return entries & mask
