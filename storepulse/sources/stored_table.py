"""A Parquet sink for jobs that update a table incrementally.

Each write goes to a new numbered directory and is committed once Spark creates ``_SUCCESS`` there, so
an interrupted write leaves the table unchanged. The cost of a load depends on its size rather than
the table's history: commit directories are grouped into shards, and only active shards are listed;
labels are looked up directly by path; and rows are sorted by hash bucket, so Parquet can skip the
buckets a load does not affect. Files are never deleted. Only one job may write to a table at a time.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.sources.files import get_folder_size, matching_paths, touch

_NUM_BUCKETS = 4096
_LABEL_PATTERN = r"(?!\.+\Z)[A-Za-z0-9_.-]+"
_COMMIT_FOLDER_PATTERN = re.compile(
    r"(?P<path>.*/(?P<number>\d+)-from-(?P<first>\d+))/_SUCCESS"
)


class _Commit(NamedTuple):
    """A completed write that covers versions ``first`` through ``number``, superseding the earlier ones."""

    number: int
    first: int
    path: str


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table stored at ``path``.

    Attributes:
        schema: the table schema as a DDL string.
        keys: the upsert key columns. An upsert replaces all rows with a matching key, using null-safe
            equality. The first key column determines a row's bucket. A table without keys is append-only.
        max_deltas: the number of active commits above which an upsert compacts the latest to keep reads cheap.
        shelf_size: the number of commit directories per shard (parent directory).
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    max_deltas: int = 16
    shelf_size: int = 250

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._labelled(label))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the first commit labelled ``before``."""
        return self._rows(
            self._live(
                below=inf if before is None else min(self._labelled(before)).number
            )
        )

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read all current rows in the buckets that ``keys_df`` hashes to, including rows with other keys."""
        buckets = keys_df.agg(
            F.array_join(F.collect_set(self._bucket().cast("string")), ",")
        ).first()[0]
        return self._rows(self._live(), F.expr(f"_bucket IN ({buckets or 'NULL'})"))

    def read_aside(self, label: str) -> DataFrame:
        """Read the rows excluded by the ``replace`` labelled ``label``. Parquet skips pages with no such rows."""
        return self._scan([min(self._labelled(label))], F.col("_removed")).select(
            *self._columns()
        )

    def replace(
        self, rows: DataFrame, label: str, aside_if: Column | None = None
    ) -> None:
        """Overwrite the table with ``rows``.

        Rows matching ``aside_if`` are excluded from the table, but written in the same pass for ``read_aside``.
        """
        self._write(self._stored_form(rows, aside_if), label, 0)

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` idempotently, skipping the write if this label is already committed."""
        if not self.has(label):
            self._write(self._stored_form(rows), label)

    def upsert(
        self, rows: DataFrame, label: str, remove_if: Column | None = None
    ) -> DataFrame:
        """Upsert ``rows`` by key and return the new rows as stored.

        Rows matching ``remove_if`` are tombstones: they delete their key and insert nothing.
        """
        self._write(self._stored_form(rows, remove_if), label)
        commits = self._live()
        if len(commits) > self.max_deltas:
            self._fold(commits, label)
        return self._rows(commits[-1:])

    def _fold(self, commits: list[_Commit], label: str) -> None:
        """Compact the latest commits into one. Include an older commit only if they total at least half its size."""
        sizes = [get_folder_size(self.spark, commit.path) for commit in commits]
        start_idx = len(commits) - 2
        while start_idx > 0 and sizes[start_idx - 1] <= 2 * sum(sizes[start_idx:]):
            start_idx -= 1
        merged_df = self._merged(commits[start_idx:], F.lit(True))
        # Retain tombstones while an older commit may still contain their keys.
        merged_df = merged_df if start_idx else merged_df.filter(~F.col("_removed"))
        self._write(
            merged_df.repartitionByRange("_bucket", *self.keys),
            label,
            commits[start_idx].first,
        )

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(self.keys[0]), F.lit(_NUM_BUCKETS)).cast("int")
            if self.keys
            else F.lit(0)
        )

    def _stored_form(
        self, rows: DataFrame, remove_if: Column | None = None
    ) -> DataFrame:
        is_removed = F.lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        return rows.select(
            *self._columns(),
            is_removed.alias("_removed"),
            self._bucket().alias("_bucket"),
        )

    def _names(self, pattern: str) -> list[str]:
        return [
            path.rpartition("/")[2]
            for path in matching_paths(self.spark, f"{self.path}/{pattern}")
        ]

    def _shelved(self, name: str) -> str:
        """Return a commit's ``<shard>/<name>`` path. Each shard is named after the lowest version it can hold."""
        version = int(name.partition("-")[0])
        return f"{version - version % self.shelf_size:010d}/{name}"

    def _commits(self, pattern: str) -> list[_Commit]:
        matches = map(
            _COMMIT_FOLDER_PATTERN.fullmatch,
            matching_paths(self.spark, f"{self.path}/{pattern}/_SUCCESS"),
        )
        return [
            _Commit(int(m["number"]), int(m["first"]), m["path"]) for m in matches if m
        ]

    def _labelled(self, label: str) -> list[_Commit]:
        attempts = self._names(f"{_label_folder(label)}/[0-9]*")
        return [
            commit for name in attempts for commit in self._commits(self._shelved(name))
        ]

    def _live(self, below: float = inf) -> list[_Commit]:
        """Return the commits that were active (not superseded) just before version ``below``, oldest first."""
        active_commits = []
        for shard in reversed(self._names("[0-9]*")):
            for commit in reversed(
                self._commits(f"{shard}/*") if int(shard) < below else []
            ):
                if commit.number < below:
                    active_commits.append(commit)
                    below = commit.first
        return active_commits[::-1]

    def _rows(
        self, commits: list[_Commit], predicate: Column | None = None
    ) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame(
                pa.table({name: [] for name in self._columns()}), self.schema
            )
        merged_df = self._merged(
            commits, F.lit(True) if predicate is None else predicate
        )
        return merged_df.filter(~F.col("_removed")).drop("_removed", "_bucket")

    def _scan(self, commits: list[_Commit], predicate: Column) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _removed boolean, _bucket int")
        return reader.parquet(*(commit.path for commit in commits)).filter(predicate)

    def _merged(self, commits: list[_Commit], predicate: Column) -> DataFrame:
        """Merge commits, dropping rows whose key appears in a later commit. The oldest commit is not aggregated."""
        if not self.keys or len(commits) == 1:
            return self._scan(commits, predicate)
        scans = [
            self._scan([commit], predicate).withColumn("_commit", F.lit(commit.number))
            for commit in commits
        ]
        key = F.struct(*self.keys)
        latest_df = (
            reduce(DataFrame.union, scans[1:])
            .groupBy(key.alias("_key"))
            .agg(F.max("_commit").alias("_last"))
        )
        is_superseded = (key == F.col("_key")) & (F.col("_commit") < F.col("_last"))
        # The latest commit cannot be superseded, so exclude it from the anti join.
        retained_df = reduce(DataFrame.union, scans[:-1]).join(
            latest_df, is_superseded, "left_anti"
        )
        return retained_df.union(scans[-1]).drop("_commit")

    def _write(self, rows: DataFrame, label: str, first: int | None = None) -> None:
        # Versions of incomplete writes are never reused, so a retry never sees partial output.
        shard = max(self._names("[0-9]*"), default="0")
        version = max(
            [
                int(shard),
                *(
                    int(name.partition("-")[0]) + 1
                    for name in self._names(f"{shard}/[0-9]*")
                ),
            ]
        )
        name = f"{version:010d}-from-{version if first is None else first:010d}"
        marker_path = f"{self.path}/{_label_folder(label)}/{name}"
        commit_dir = f"{self.path}/{self._shelved(name)}"
        # Reserve the directory before writing the label marker, so the label never points to another load's commit.
        touch(self.spark, f"{commit_dir}/_STARTED")
        touch(self.spark, marker_path)
        writer = (
            rows.sortWithinPartitions("_bucket") if self.keys else rows
        ).write.mode("append")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(commit_dir)


def _label_folder(label: str) -> str:
    if not re.fullmatch(_LABEL_PATTERN, label):
        raise ValueError(
            f"a load's label may hold only letters, digits, '_', '.' and '-', got {label!r}"
        )
    return f"labels/{label}"
