"""Exact score-at-a-time top-k inner-product search over an impact-ordered index (Anh and Moffat, SIGIR 2006).

Each dimension has a posting list sorted by descending magnitude, in segments of equal quantised
impact. A query processes segments from all dimensions by descending score contribution. The unread
postings bound every row's score error, which allows most rows to be pruned. The search terminates
early only when that bound makes it safe, and computes exact scores for all remaining candidates.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.vector_search import GridSettings, ShardSearch, Vectors, search_grid

_IMPACT_LEVELS = 64
# Fractions of a query's postings after which to check for early termination.
_EARLY_TERMINATION_POINTS = (0.1, 0.3, 0.5, 0.6, 0.7, 0.85, 1.0)
_CANDIDATES_PER_RESULT = 4
_RESCORE_FRACTION = 0.125
# An inner product fits in 64 bits if both vectors have a squared norm below this limit.
_MAX_SQUARED_NORM = 2.0**62


def quantize(embedding: str, scale: int) -> Column:
    """Compute ``floor(scale * x)`` per component in double precision; null if it does not fit a 64-bit integer."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_inner_products(
    rows: DataFrame, queries: DataFrame, k: int, grid: GridSettings = GridSettings()
) -> DataFrame:
    """Return each query's exact top ``k`` rows by inner product, or all rows if there are fewer.

    Both tables have ``vec_id`` and an ``embedding`` of integers; other columns are ignored. The
    result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id,
    and a query never matches its own id.

    Rows with a null id are excluded, as are vectors that are null, contain a null, or have a norm
    large enough (2**31) to overflow a score. Zero and empty vectors are included and score 0.
    Ids are deduplicated, keeping the minimum vector. Shorter vectors are zero-padded. If either
    table is empty, so is the result.
    """
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vector = F.col("embedding").cast("array<bigint>")
    is_valid = squared_norm < _MAX_SQUARED_NORM
    index_vectors, query_vectors = (
        Vectors.store(df, vector, is_valid) for df in (rows, queries)
    )

    def index_shard(vectors: np.ndarray) -> ShardSearch:
        index = ImpactIndex(vectors)
        return lambda query, excluded_row: index.possible_members(
            query, k, excluded_row
        )

    return search_grid(index_vectors, query_vectors, index_shard, k, "bigint", grid)


class ImpactIndex:
    """An impact-ordered inverted index over one shard of integer vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        columns = np.ascontiguousarray(vectors.T)
        self._steps = np.abs(columns).max(axis=1) // _IMPACT_LEVELS + 1
        levels = (np.abs(columns) // self._steps[:, None]).astype(np.int8)
        self._rows = np.argsort(-levels, axis=1, kind="stable")
        self._signed_levels = np.take_along_axis(
            np.where(columns < 0, -levels, levels), self._rows, axis=1
        )

        sizes = np.array(
            [np.bincount(column, minlength=_IMPACT_LEVELS) for column in levels]
        )
        sizes[:, 0] = 0
        self._segment_dimensions, self._segment_levels = np.nonzero(sizes)
        self._segment_sizes = sizes[sizes > 0]

    def possible_members(
        self, query: np.ndarray, k: int, excluded_row: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate rows guaranteed to include the top ``k`` and any ties, with their exact scores."""
        is_candidate = np.arange(len(self._vectors)) != excluded_row
        candidates = np.flatnonzero(is_candidate)
        score_per_level = query * self._steps
        impacts = (
            np.abs(score_per_level)[self._segment_dimensions] * self._segment_levels
        )
        impact_order = np.argsort(-impacts)[: np.count_nonzero(impacts)]
        dimensions = self._segment_dimensions[impact_order]
        sizes = self._segment_sizes[impact_order]
        stops = np.searchsorted(
            np.cumsum(sizes),
            sizes.sum() * np.array(_EARLY_TERMINATION_POINTS),
            side="right",
        )

        scores = np.zeros(len(self._vectors), np.int64)
        offsets = np.zeros(len(query), np.int64)
        for stop in stops:
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(scores)):
                break
            next_offsets = np.bincount(
                dimensions[:stop], sizes[:stop], len(query)
            ).astype(np.int64)
            # A dimension's segments are contiguous, so one slice covers all of them up to the next pruning step.
            for dimension, (start, end) in enumerate(
                zip(offsets.tolist(), next_offsets.tolist(), strict=True)
            ):
                postings_slice = (dimension, slice(start, end))
                np.add.at(
                    scores,
                    self._rows[postings_slice],
                    self._signed_levels[postings_slice] * score_per_level[dimension],
                )
            offsets = next_offsets
            partial_scores = scores[candidates]
            threshold = self._score_to_beat(
                query, k, candidates, partial_scores
            ) - self._greatest_error(query, offsets)
            candidates = candidates[partial_scores >= threshold]
        return candidates, self._vectors[candidates] @ query

    def _score_to_beat(
        self, query: np.ndarray, k: int, rows: np.ndarray, partial_scores: np.ndarray
    ) -> int:
        """Return the k-th best exact score among the current top candidates, a lower bound on the true k-th best."""
        count = min(len(rows), _CANDIDATES_PER_RESULT * k)
        top_candidates = rows[np.argpartition(partial_scores, -count)[-count:]]
        return int(np.sort(self._vectors[top_candidates] @ query)[-k])

    def _greatest_error(self, query: np.ndarray, offsets: np.ndarray) -> int:
        """Return an upper bound on any row's score error from unread postings and quantisation."""
        last = self._rows.shape[1] - 1
        next_levels = np.abs(
            self._signed_levels[np.arange(len(query)), np.minimum(offsets, last)]
        ) * (offsets <= last)
        max_residuals = (next_levels + 1) * self._steps - 1
        return sum(
            abs(weight) * residual
            for weight, residual in zip(
                query.tolist(), max_residuals.tolist(), strict=True
            )
        )
