"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from storepulse.sources.files import resolve_hadoop_path

_cleanup_paths: ContextVar[list[str] | None] = ContextVar(
    "intermediates to release", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storepulse-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, in a folder of this application's own."""
    application_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/storepulse-{application_id}/{purpose}-{uuid.uuid4().hex}"


def intermediate_path(spark: SparkSession, purpose: str) -> str:
    """Return a ``scratch_path`` registered for cleanup by the enclosing ``releasing_intermediates`` block, if any."""
    path = scratch_path(spark, purpose)
    if (registered_paths := _cleanup_paths.get()) is not None:
        registered_paths.append(path)
    return path


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed only once.

    Like ``checkpoint``, this truncates the lineage and survives executor loss. Parquet also enables
    column pruning and gives the planner accurate size statistics for choosing a join strategy.
    """
    path = intermediate_path(frame.sparkSession, "step")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


@contextmanager
def releasing_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories allocated by ``materialize`` and ``intermediate_path`` within the block.

    Intended for jobs that write their outputs inside the block. DataFrames built there must not be used after exit.
    """
    registered_paths: list[str] = []
    token = _cleanup_paths.set(registered_paths)
    try:
        yield
    finally:
        _cleanup_paths.reset(token)
        for fs, hadoop_path in (
            resolve_hadoop_path(spark, path) for path in registered_paths
        ):
            fs.delete(hadoop_path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
