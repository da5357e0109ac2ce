"""Approximate nearest neighbours by multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Vectors are encoded as binary codes using a learned rotation (iterative quantisation; Gong and
Lazebnik, CVPR 2011). Each code is split into substrings, with one hash table per substring. Two
codes within a Hamming radius must be close in at least one substring, so probing the tables
retrieves every such code. The candidates are then reranked by exact inner product.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.arrays import concat_ranges, lengths_to_offsets
from storepulse.llm.sampling import sample_bottom_k
from storepulse.llm.vector_search import (
    GridSettings,
    ShardSearch,
    Vectors,
    as_matrix,
    top_k_indices,
    is_finite,
    search_grid,
)
from storepulse.operators.groups import top_k_per_key

_ROTATION_STEPS = 20
_SUBSTRING_BITS = range(8, 21)


@dataclass(frozen=True)
class HashingSettings:
    """Settings for fitting the index.

    Attributes:
        bits: the code length, a multiple of 64. Longer codes leave fewer candidates to rerank.
        recall, trial_queries: the search radius is the smallest that reaches ``recall`` on
            ``trial_queries`` sampled queries, measured against their exact neighbours over all rows.
        sample_values: the maximum number of vector components sampled to fit the rotation. All rows
            are still indexed and all queries are still answered.
    """

    bits: int = 128
    recall: float = 0.97
    trial_queries: int = 256
    sample_values: int = 2**20
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits < 64 or self.bits % 64 or not 0 < self.recall <= 1:
            raise ValueError(
                "bits must be a positive multiple of 64, and recall above 0 and at most 1"
            )
        if self.trial_queries < 1:
            raise ValueError("trial_queries must be at least 1")


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    settings: HashingSettings = HashingSettings(),
    grid: GridSettings = GridSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact ``score`` in double precision. Ties go
    to the smaller id, and a query never matches its own id. Each query gets ``k`` rows, or all rows
    if there are fewer: the radius is widened when it yields too few candidates.

    Rows are dropped if the id is null or the vector is null, empty, zero or has a null or non-finite
    component. Duplicate ids are deduplicated, keeping the vector that sorts first. Shorter vectors
    are zero-padded. If either input is empty, the result is empty.
    """
    is_valid = is_finite("embedding") & F.exists("embedding", lambda value: value != 0)
    index, query_vectors = (
        Vectors.store(df, _as_float_vector(df), is_valid) for df in (rows, queries)
    )
    dimensions = max(index.dimensions, query_vectors.dimensions)

    def collect_sample(vectors: Vectors, size: int) -> tuple[np.ndarray, np.ndarray]:
        hashed_df = vectors.frame.withColumn(
            "lot", F.xxhash64(F.lit(settings.seed), "vec_id")
        )
        table = sample_bottom_k(hashed_df, vectors.count, size).toArrow().sort_by("lot")
        return table["vec_id"].to_numpy(), as_matrix(table["vector"], dimensions)

    _, sample = collect_sample(index, max(2, settings.sample_values // dimensions))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    max_norm = index.frame.agg(F.sqrt(F.max(squared_norm))).first()[0] or 1.0
    coder = BinaryCoder.fit(sample, max_norm, settings.bits, settings.seed)
    radius = radius_for_recall(
        index,
        coder,
        *collect_sample(query_vectors, settings.trial_queries),
        k,
        settings.recall,
    )
    total_rows = index.count

    def index_shard(vectors: np.ndarray) -> ShardSearch:
        multi_index = MultiIndex(coder.row_codes(vectors))
        # The per-shard minimums add up to at least k candidates, excluding the query's own row.
        min_candidates = min(len(vectors), ceil((k + 1) * len(vectors) / total_rows))

        def search(
            query: np.ndarray, excluded_row: int
        ) -> tuple[np.ndarray, np.ndarray]:
            code = coder.query_codes(query[None])[0]
            search_radius = radius
            while (
                len(candidates := multi_index.within(code, search_radius))
                < min_candidates
            ):
                search_radius += settings.bits // 16
            candidates = candidates[candidates != excluded_row]
            return candidates, (vectors[candidates] * query).sum(axis=1)

        return search

    return search_grid(index, query_vectors, index_shard, k, "double", grid)


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors as binary codes whose Hamming distance decreases as the inner product increases.

    Rows are scaled by the maximum norm (``longest``) and augmented to unit norm with one extra
    component, which is 0 for queries. This reduces maximum inner product search to nearest
    neighbour search (Neyshabur and Srebro, ICML 2015).
    """

    longest: float
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, bits: int, seed: int
    ) -> "BinaryCoder":
        """Fit by alternately quantising the rotated sample and solving for the rotation that best matches the codes."""
        points = _augment_to_unit_norm(sample, max_norm)
        centre = points.sum(axis=0) / max(len(points), 1)
        points -= centre
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(points.shape[1], bits))
        )
        for _ in range(_ROTATION_STEPS):
            # Adding the previous rotation constrains the directions that the sample does not span.
            rotation = _nearest_rotation(
                points.T @ np.sign(points @ rotation) + rotation
            )
        return cls(max_norm, centre, rotation)

    def row_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary codes of indexed vectors."""
        return (
            _augment_to_unit_norm(vectors, self.longest) - self.centre
        ) @ self.rotation > 0

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary codes of query vectors, ignoring their magnitude."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (
            np.column_stack([unit_vectors, np.zeros(len(vectors))]) - self.centre
        ) @ self.rotation > 0


class MultiIndex:
    """Exact Hamming radius search over binary codes, with one hash table per substring."""

    def __init__(self, codes: np.ndarray) -> None:
        num_rows, bits = codes.shape
        self._words = np.ascontiguousarray(_pack_codes(codes).T)
        # Aim for about one row per bucket, which balances the cost of probing buckets and reading their rows.
        self._tables = ceil(
            bits
            / np.clip(round(log2(num_rows)), _SUBSTRING_BITS[0], _SUBSTRING_BITS[-1])
        )
        substring_bits = ceil(bits / self._tables)
        bit_positions, table_indices = np.divmod(np.arange(bits), self._tables)
        self._place_values = np.zeros((bits, self._tables), np.float32)
        self._place_values[np.arange(bits), table_indices] = 2**bit_positions
        self._table_starts = np.arange(self._tables) << substring_bits

        buckets = self._buckets(codes).ravel()
        self._rows = (np.argsort(buckets, kind="stable") // self._tables).astype(
            np.int32
        )
        self._sizes = np.bincount(
            buckets, minlength=self._tables << substring_bits
        ).astype(np.int32)
        self._starts = lengths_to_offsets(self._sizes).astype(np.int32)
        popcounts = np.bitwise_count(np.arange(2**substring_bits))
        self._flips = np.argsort(popcounts, kind="stable")
        self._flips_below = lengths_to_offsets(np.bincount(popcounts))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the indices of the rows whose code differs from ``code`` in at most ``radius`` bits.

        ``radius + 1`` is split into per-table distance thresholds. A code that reaches the threshold
        in every table is outside the radius, so each table is probed only below its threshold.
        """
        thresholds = (radius + 1 + np.arange(self._tables)[::-1]) // self._tables
        counts = self._flips_below.take(thresholds, mode="clip")
        probes = np.concatenate(
            [
                bucket ^ self._flips[:n]
                for bucket, n in zip(self._buckets(code), counts, strict=True)
            ]
        )
        probes = probes[self._sizes[probes] > 0]
        is_candidate = np.zeros(self._words.shape[1], bool)
        is_candidate[
            self._rows[concat_ranges(self._starts[probes], self._sizes[probes])]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        distances = np.bitwise_count(
            self._words.take(candidates, axis=1) ^ _pack_codes(code)[:, None]
        ).sum(axis=0)
        return candidates[distances <= radius]

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        return (codes @ self._place_values).astype(np.int64) + self._table_starts


def radius_for_recall(
    index: Vectors,
    coder: BinaryCoder,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Return the Hamming radius that reaches ``recall`` on the sample queries' exact top ``k``, or 0 if there are none.

    The exact neighbours are found in one brute-force scan, without shuffling vectors. Neighbours are
    closer in a larger table, so both the radius and the fraction of rows searched shrink as it grows.
    """
    if not len(queries):
        return 0
    packed_query_codes = _pack_codes(coder.query_codes(queries))[:, None]

    def find_top_k_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch["vec_id"].to_numpy(), as_matrix(
                batch["vector"], queries.shape[1]
            )
            scores = queries @ vectors.T
            top_indices = np.array(
                [top_k_indices(ids, query_scores, k + 1) for query_scores in scores]
            )
            differing_bits = (
                _pack_codes(coder.row_codes(vectors))[top_indices] ^ packed_query_codes
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids.repeat(top_indices.shape[1]),
                    "vec_id": ids[top_indices].ravel(),
                    "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                    "distance": np.bitwise_count(differing_bits)
                    .sum(axis=2, dtype=np.int32)
                    .ravel(),
                }
            )

    scored_df = index.frame.mapInArrow(
        find_top_k_per_batch,
        "query_id bigint, vec_id bigint, score double, distance int",
    )
    candidates_df = scored_df.filter(F.col("query_id") != F.col("vec_id"))
    neighbours_df = top_k_per_key(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return ceil(neighbours_df.agg(F.percentile("distance", recall)).first()[0] or 0)


def _as_float_vector(df: DataFrame) -> Column:
    """Cast ``embedding`` to doubles, but leave floats for tasks to widen, which halves storage and shuffle size."""
    is_float32 = dict(df.dtypes)["embedding"] == "array<float>"
    return F.col("embedding").cast("array<float>" if is_float32 else "array<double>")


def _augment_to_unit_norm(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))]
    )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right


def _pack_codes(codes: np.ndarray) -> np.ndarray:
    return np.packbits(codes, axis=-1).view(np.uint64)
