"""Read and write directories of WARC files on any file system that PyArrow can access from every executor.

Files are read in splits of bounded size, so one large file parallelizes as well as many small ones.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain, count, islice
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storepulse.llm.texts import text_or_empty
from storepulse.llm.warc_format import ReadAt, serialize_record, scan_records
from storepulse.sources.scratch import materialize

SPLIT_BYTES = 2**25

_SUFFIXES = (".warc", ".warc.gz")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_SPLITS_PER_TASK = 4
_ROWS_PER_BATCH = 512


class Split(NamedTuple):
    """A byte range within one file of a named archive."""

    archive: str
    file: str
    start: int
    end: int


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a directory URI or local path to a file system and a path within it."""
    is_uri = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", folder)
    file_system, path = fs.FileSystem.from_uri(
        folder if is_uri else Path(folder).absolute()
    )
    return file_system, path.rstrip("/")


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    compression_level: int | None = 3,
    file_bytes: int = 10**9,
) -> DataFrame:
    """Write each row's ``url`` and ``html`` as a resource record. Return ``file``, ``records`` and ``bytes`` per file.

    Each task writes its own files, rolls over at ``file_bytes``, and renames a file into place only
    once it is complete. Retries are idempotent, provided that ``pages`` is deterministic.

    Null HTML becomes an empty block and a null or empty URL becomes ``about:blank``. Spaces and control
    characters in URLs are percent-encoded. Duplicate rows become records with different ids. An
    empty DataFrame writes no files. Other columns are ignored.

    Raises:
        FileExistsError: if the directory is not empty.
    """
    file_system, root = resolve_filesystem(folder)
    if file_system.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    file_system.create_dir(root)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    suffix = _SUFFIXES[compression_level is not None]

    def serialize_page(url: str, html: bytes, record_key: str) -> bytes:
        fields = {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url}#{date}/{record_key}').urn}>",
            "WARC-Date": date,
            "WARC-Target-URI": _INVALID_URI_CHARS.sub(
                lambda match: quote(match[0]), url
            )
            or "about:blank",
            "Content-Type": "text/html; charset=utf-8",
        }
        return serialize_record(fields, html, compression_level)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        file_names = (
            f"part-{TaskContext.get().partitionId():06}-{file_index:04}{suffix}"
            for file_index in count()
        )
        for first_row, file_name in zip(rows, file_names, strict=False):
            temp_path = f"{root}/.{file_name}.{TaskContext.get().taskAttemptId()}"
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as file:
                for record_count, (url, html) in enumerate(
                    chain([first_row], rows), start=1
                ):
                    file.write(
                        serialize_page(
                            url.as_py(),
                            html.as_py() or b"",
                            f"{file_name}/{record_count}",
                        )
                    )
                    if (bytes_written := file.tell()) >= file_bytes:
                        break
            file_system.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "records": [record_count],
                    "bytes": [bytes_written],
                }
            )

    content_df = pages.select(
        text_or_empty("url").alias("url"), F.col("html").cast("binary")
    )
    return materialize(
        content_df.mapInArrow(
            write_partition, "file string, records bigint, bytes bigint"
        )
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read every well-formed record from the WARC files under a directory, skipping unparseable bytes.

    Files must be uncompressed or gzipped per record. ``is_intact`` is false when a block does not match
    its record's digest. If a record spans two splits and contains an uncompressed WARC file, the
    nested records are returned too.
    """

    def parse_split(split: Split, read_at: ReadAt) -> Iterator[tuple]:
        for record in scan_records(read_at, split.start, split.end):
            header_values = (
                record.fields.get(f"warc-{name}")
                for name in ("record-id", "type", "target-uri", "date")
            )
            yield split.file, record.offset, len(
                record.stored
            ), *header_values, record.is_intact, record.block

    schema = """file string, offset bigint, length bigint, record_id string, record_type string, target_uri string,
        date string, is_intact boolean, block binary"""
    return map_splits(spark, {folder: folder}, split_bytes, parse_split, schema)


def map_splits(
    spark: SparkSession,
    archives: Mapping[str, str],
    split_bytes: int,
    convert: Callable[[Split, ReadAt], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``convert`` to each split of each WARC file in ``archives`` and return the resulting rows.

    An empty file produces one empty split, and a missing directory is treated as empty.
    """
    locations = {name: resolve_filesystem(folder) for name, folder in archives.items()}
    file_listing = [
        {
            "archive": name,
            "file": posixpath.relpath(file_info.path, root),
            "size": file_info.size,
        }
        for name, (file_system, root) in locations.items()
        for file_info in file_system.get_file_info(
            fs.FileSelector(root, allow_not_found=True, recursive=True)
        )
        if file_info.is_file and file_info.path.endswith(_SUFFIXES)
    ]
    files = pa.Table.from_pylist(
        file_listing,
        pa.schema({"archive": pa.string(), "file": pa.string(), "size": pa.int64()}),
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits_df = spark.createDataFrame(files).withColumn("start", F.explode(starts))
    splits_df = splits_df.withColumn(
        "end", F.least(F.col("start") + split_bytes, "size")
    )
    num_tasks = sum(file["size"] for file in file_listing) // (
        _SPLITS_PER_TASK * SPLIT_BYTES
    )
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def read_split(size: int, **fields: str | int) -> Iterator[tuple]:
        split = Split(**fields)
        file_system, root = locations[split.archive]
        with file_system.open_input_file(f"{root}/{split.file}") as file:
            yield from convert(
                split,
                lambda pos, nbytes: (
                    file.read_at(min(nbytes, size - pos), pos) if pos < size else b""
                ),
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for split in batch.to_pylist()
            for row in read_split(**split)
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return splits_df.repartition(
        max(num_tasks, spark.sparkContext.defaultParallelism)
    ).mapInArrow(read_partition, schema)
