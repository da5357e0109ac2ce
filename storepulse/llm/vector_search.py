"""Shared vector search utilities: vector validation and search over a grid of index shards by query blocks."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.groups import top_k_per_key
from storepulse.sources.scratch import materialize_with_metrics

# Maps a query and a shard row to exclude (or -1) to candidate rows and their scores. Candidates include the top matches.
ShardSearch = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vectors:
    """A materialized DataFrame of ``vec_id`` and ``vector``, with its row count and maximum vector dimension."""

    frame: DataFrame
    count: int
    dimensions: int

    @classmethod
    def store(cls, df: DataFrame, vector: Column, is_valid: Column) -> "Vectors":
        """Materialize the valid rows with a non-null id, deduplicating by id and keeping the minimum vector."""
        valid_df = df.filter(F.col("vec_id").isNotNull() & is_valid)
        deduped_df = valid_df.groupBy(
            F.col("vec_id").cast("bigint").alias("vec_id")
        ).agg(F.min(vector).alias("vector"))
        stored_df, metrics = materialize_with_metrics(
            deduped_df, count=F.count("*"), dimensions=F.max(F.size("vector"))
        )
        return cls(stored_df, metrics["count"], metrics["dimensions"] or 1)


@dataclass(frozen=True)
class GridSettings:
    """The number of vector components per index shard and per query block. A task holds one of each in memory."""

    shard_values: int = 2**20
    block_values: int = 2**20


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN component."""
    return F.forall(
        vector_col, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of an int64 or float64 matrix, zero-padding shorter ones."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros(
        (len(vectors), dimensions), np.int64 if values.dtype.kind == "i" else np.float64
    )
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = values
    return matrix


def search_grid(
    index: Vectors,
    queries: Vectors,
    build_shard_search: Callable[[np.ndarray], ShardSearch],
    k: int,
    score_type: str,
    grid: GridSettings,
) -> DataFrame:
    """Return each query's top ``k`` matches across all shards, excluding its own id and breaking ties by smaller id.

    Vectors are hash-partitioned by id into shards and blocks, so duplicate vectors do not cause
    skew. Each (shard, block) pair is searched in its own task, which emits at most ``k`` rows per
    query. Nothing is broadcast or collected.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    dimensions = max(index.dimensions, queries.dimensions)
    num_shards = max(1, ceil(index.count * dimensions / grid.shard_values))
    parallelism = index.frame.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        ceil(queries.count * dimensions / grid.block_values),
        ceil(parallelism / num_shards),
    )

    def assign_cells(
        vectors: Vectors,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucket = (
            F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
            .cast("int")
            .alias(bucket_col)
        )
        replica = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
            replica_col
        )
        return vectors.frame.select("vec_id", "vector", bucket, replica)

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        query_matrix = as_matrix(block["vector"], dimensions)
        hits = [(ids[:0], ids[:0], query_matrix[:0, 0])]
        if len(ids) and len(query_matrix):
            search = build_shard_search(as_matrix(shard["vector"], dimensions))
            row_by_id = {vec_id: row for row, vec_id in enumerate(ids.tolist())}
            for query_id, query in zip(
                block["vec_id"].to_pylist(), query_matrix, strict=True
            ):
                rows, scores = search(query, row_by_id.get(query_id, -1))
                top_k = top_k_indices(ids[rows], scores, k)
                hits.append(
                    (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*hits, strict=True)],
            ["query_id", "vec_id", "score"],
        )

    cells = assign_cells(index, "shard", num_shards, "block", num_blocks).groupBy(
        "shard", "block"
    )
    cells = cells.cogroup(
        assign_cells(queries, "block", num_blocks, "shard", num_shards).groupBy(
            "shard", "block"
        )
    )
    candidates_df = cells.applyInArrow(
        search_cell, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    ranked_df = top_k_per_key(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return ranked_df.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first, breaking ties by smaller id."""
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
