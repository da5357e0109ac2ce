"""Tests for scratch space, concurrent steps and repartitioning of small inputs."""

from unittest.mock import Mock

import pytest

from storepulse.plans.steps import run_concurrently
from storepulse.sources.files import repartition_small_scan, matching_paths
from storepulse.sources.scratch import (
    materialize,
    releasing_intermediates,
    scratch_path,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_path(spark, "step")
    second = scratch_path(spark, "step")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert first.startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "step")


def test_cleanup_deletes_only_intermediates_created_in_context(spark):
    def exists(df):
        return bool(matching_paths(spark, df.inputFiles()[0]))

    outer_df = materialize(spark.range(1))
    with pytest.raises(ZeroDivisionError), releasing_intermediates(spark):
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, lambda: materialize(outer_df)),
        ]
        assert all(map(exists, scoped_dfs))
        raise ZeroDivisionError
    assert exists(outer_df) and not any(map(exists, scoped_dfs))


def test_step_failure_is_raised_after_other_steps_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]


def test_repartitions_only_scans_with_few_files(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for num_files in (1, parallelism):
        path = str(tmp_path / str(num_files))
        spark.range(0, 200_000, 1, num_files).selectExpr(
            "xxhash64(id) AS noise"
        ).write.mode("ignore").parquet(path)
        scan = spark.read.parquet(path)
        assert (repartition_small_scan(scan) is scan) == (num_files == parallelism)
