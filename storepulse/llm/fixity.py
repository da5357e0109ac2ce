"""Audit replicas of a WARC archive with Merkle trees.

Each replica has one hash tree whose leaves are its records and raw byte ranges. Replicas with equal
root hashes are byte-identical. When roots differ, the audit descends level by level into mismatched
branches only, so shuffle volume scales with the amount of corruption rather than the archive size.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.warc import Split, map_splits
from storepulse.llm.warc_format import ReadAt, scan_records
from storepulse.sources.scratch import (
    intermediate_path,
    materialize,
    materialize_with_metrics,
)

LEAF, RANGE, RUN_OF_RANGES, SPLIT, FILE, GROUP_OF_FILES, ROOT = range(7)

_FILE_GROUPS = 4096
_ROW_BYTES = 48
_MAX_BROADCAST_BYTES = 32 * 2**20
_NODE_SCHEMA = """replica string, level int, node string, parent string, digest binary,
    file string, offset bigint, length bigint, record_id string, target_uri string"""


@dataclass(frozen=True)
class MerkleTreeShape:
    """The size of the smallest byte range, and the number of child ranges per parent range."""

    range_bytes: int = 2**15
    fanout: int = 32

    def span(self, level: int) -> int:
        """Return the byte span of a node at a level from ``RANGE`` to ``SPLIT``. A task loads one split at a time."""
        return self.range_bytes * self.fanout ** (level - RANGE)


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Hash the replica directories, listed most trusted first, and return the ``locate_corruption`` findings."""
    return locate_corruption(
        merkle_trees(spark, replicas, shape), list(replicas), shape
    )


def merkle_trees(
    spark: SparkSession,
    replicas: Mapping[str, str],
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Build a Merkle tree for each replica directory in a single pass and return all nodes.

    Each node has a ``replica``, ``level``, name, ``parent`` and SHA-256 ``digest``. Trees can be saved
    and later unioned with new trees of the same shape to audit an archive against an earlier
    snapshot. A replica without files has no nodes.
    """
    path = intermediate_path(spark, "merkle-trees")
    subtrees = map_splits(
        spark,
        replicas,
        shape.span(SPLIT),
        lambda *args: _build_subtree(*args, shape),
        _NODE_SCHEMA,
    )
    subtrees.write.partitionBy("level").parquet(path)
    trees = spark.read.schema(_NODE_SCHEMA).parquet(path)

    parent_by_level = {
        FILE: F.pmod(F.xxhash64("node"), F.lit(_FILE_GROUPS)).cast("string"),
        GROUP_OF_FILES: F.lit(""),
        ROOT: F.lit(None).cast("string"),
    }
    children = trees.filter(F.col("level") == SPLIT)
    for level, parent in parent_by_level.items():
        sorted_digests = F.array_sort(
            F.collect_list(F.concat("node", F.lit("="), F.hex("digest")))
        )
        digest = F.unhex(F.sha2(F.array_join(sorted_digests, "\n"), 256)).alias(
            "digest"
        )
        nodes = children.groupBy("replica", F.col("parent").alias("node")).agg(digest)
        children = materialize(nodes.withColumn("parent", parent)).withColumn(
            "level", F.lit(level)
        )
        trees = trees.unionByName(children, allowMissingColumns=True)
    return trees


def locate_corruption(
    trees: DataFrame,
    replicas: Sequence[str],
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Return one row per location where a replica differs from the others; none if all match or all are empty.

    The expected version is chosen by plurality vote. Ties prefer an intact record over a missing one,
    then the replica listed first. The columns are ``replica``, ``file``, ``offset``, ``length``,
    ``record_id``, ``target_uri`` and ``finding``:

    - ``lost``: the record is missing, unreadable or fails its own digest check;
    - ``altered``: it is intact but its bytes differ;
    - ``moved``: it has the same bytes at a different offset;
    - ``extra``: most replicas do not have it;
    - ``bytes``: a byte range differs, and no record finding explains the difference.

    The reported location is the expected version's, or the replica's own if no version is expected.
    """
    leaves = find_mismatched_leaves(
        trees.filter(F.col("replica").isin(*replicas)), len(replicas)
    )
    # Match records by id, then by occurrence if a file has duplicate ids. Match ranges by offset.
    key_cols = ["file", "record_id", "range_offset"]
    keyed = leaves.withColumn(
        "range_offset", F.when(F.col("record_id").isNull(), F.col("offset"))
    )
    numbered = keyed.withColumn(
        "nth",
        F.row_number().over(Window.partitionBy("replica", *key_cols).orderBy("offset")),
    )
    version = F.struct("digest", "offset", "length", "target_uri")
    version_by_replica = F.map_from_entries(
        F.collect_list(F.struct("replica", version))
    ).alias("held")
    findings = materialize(
        _find_minority_versions(
            numbered.groupBy(*key_cols, "nth").agg(version_by_replica), replicas
        )
    )

    def get_range_offsets(location: Column) -> Column:
        bounds = (location["offset"], location["offset"] + location["length"] - 1)
        return F.sequence(
            *(bound - bound % shape.range_bytes for bound in bounds),
            F.lit(shape.range_bytes),
        )

    range_offsets = F.flatten(
        F.transform(F.array_compact(F.array("right", "own")), get_range_offsets)
    )
    record_findings = findings.filter(F.col("record_id").isNotNull())
    covered_ranges = record_findings.select(
        "file", F.explode(range_offsets).alias("range_offset")
    )
    range_findings = findings.filter(F.col("record_id").isNull()).join(
        covered_ranges, ["file", "range_offset"], "left_anti"
    )
    located = record_findings.unionByName(range_findings).withColumn(
        "place", F.coalesce("right", "own")
    )
    return located.select(
        "replica",
        "file",
        "place.offset",
        "place.length",
        "record_id",
        "place.target_uri",
        "finding",
    )


def _build_subtree(
    split: Split, read_at: ReadAt, shape: MerkleTreeShape
) -> Iterator[tuple]:
    """Yield the leaves and internal nodes of one split. A record's parent is the range containing its first byte."""
    hashers = defaultdict(lambda: defaultdict(hashlib.sha256))

    def add_node(
        level: int,
        digest: bytes,
        offset: int,
        length: int | None = None,
        *record_fields: str | None,
    ) -> tuple:
        parent = split.file
        if level < SPLIT:
            parent_offset = offset - offset % shape.span(level + 1)
            hashers[level + 1][parent_offset].update(offset.to_bytes(8) + digest)
            parent = f"{split.file}@{parent_offset}"
        name = f"{split.file}@{offset}" if level > LEAF else None
        return (
            split.archive,
            level,
            name,
            parent,
            digest,
            split.file,
            offset,
            length,
            *(record_fields or (None, None)),
        )

    content = memoryview(read_at(split.start, split.end - split.start))
    for offset in range(split.start, max(split.end, 1), shape.range_bytes):
        chunk = content[offset - split.start :][: shape.range_bytes]
        yield add_node(LEAF, hashlib.sha256(chunk).digest(), offset, len(chunk))

    def read_buffered(offset: int, size: int) -> bytes:
        buffered = content[offset - split.start :][:size]
        return b"".join(
            [buffered, read_at(offset + len(buffered), size - len(buffered))]
        )

    for record in scan_records(read_buffered, split.start, split.end):
        if record.is_intact:
            digest = hashlib.sha256(record.stored).digest()
            record_fields = record.fields.get(
                "warc-record-id", digest.hex()
            ), record.fields.get("warc-target-uri")
            yield add_node(
                LEAF, digest, record.offset, len(record.stored), *record_fields
            )
    for level in (RANGE, RUN_OF_RANGES, SPLIT):
        yield from (
            add_node(level, hasher.digest(), offset)
            for offset, hasher in hashers[level].items()
        )


def find_mismatched_leaves(trees: DataFrame, replica_count: int) -> DataFrame:
    """Return every replica's leaves for the byte ranges where the replicas differ."""
    frontier = trees.filter(F.col("level") == ROOT)
    for level in reversed(range(ROOT)):
        all_match = (F.count("*") == replica_count) & (
            F.min("digest") == F.max("digest")
        )
        compared = frontier.groupBy(F.col("node").alias("parent")).agg(
            all_match.alias("agree")
        )
        mismatched, metrics = materialize_with_metrics(
            compared.filter(~F.col("agree")).drop("agree"),
            bytes=F.sum(F.octet_length("parent") + _ROW_BYTES),
        )
        if not metrics["bytes"]:
            return trees.limit(0)
        if metrics["bytes"] <= _MAX_BROADCAST_BYTES:
            mismatched = F.broadcast(mismatched)
        frontier = trees.filter(F.col("level") == level).join(
            mismatched, "parent", "left_semi"
        )
    return frontier


def _find_minority_versions(
    grouped_leaves: DataFrame, replicas: Sequence[str]
) -> DataFrame:
    """Vote on the versions in ``held`` and return a row per replica whose version (``own``) is not the winner (``right``)."""
    is_record = F.col("record_id").isNotNull()
    versions = F.array(*(F.try_element_at("held", F.lit(name)) for name in replicas))

    def build_sort_key(version: Column, replica_index: Column) -> Column:
        votes = F.size(F.filter("versions", lambda other: other.eqNullSafe(version)))
        return F.struct(
            votes,
            is_record & version.isNotNull(),
            -replica_index,
            version.alias("version"),
        )

    resolved = grouped_leaves.withColumn("versions", versions)
    resolved = resolved.withColumn(
        "right", F.array_max(F.transform("versions", build_sort_key))["version"]
    )
    per_replica = resolved.select(
        "*",
        F.explode(F.map_from_arrays(F.lit(list(replicas)), "versions")).alias(
            "replica", "own"
        ),
    )
    finding = (
        F.when(~is_record, "bytes")
        .when(F.col("own").isNull(), "lost")
        .when(F.col("right").isNull(), "extra")
        .when(F.col("own.digest") != F.col("right.digest"), "altered")
        .otherwise("moved")
    )
    mismatched = per_replica.filter(~F.col("own").eqNullSafe(F.col("right")))
    return mismatched.select(
        "replica",
        "file",
        "record_id",
        "range_offset",
        "own",
        "right",
        finding.alias("finding"),
    )
