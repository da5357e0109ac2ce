"""Shared file utilities: listing, repartitioning, safe overwrites and row ordering across files."""

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

# Broadcast threshold for tables with one row per file. Larger tables are shuffled.
MAX_LISTING_BYTES = 256 * 2**20

_URI_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:/+"
_FILE_POSITION_BITS = 40
_ROW_IN_TASK_MASK = 2**33 - 1
_FILE_COUNT_THRESHOLD = 32
_MIN_REPARTITION_BYTES = 2**19
_ROW_GROUP_BYTES = 128 * 2**20


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _glob(spark: SparkSession, pattern: str):
    file_system, path = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or []


def _file_size(spark: SparkSession, url: str) -> int:
    file_system, path = resolve_hadoop_path(spark, unquote(url))
    return file_system.getFileStatus(path).getLen()


def to_literal_path(url: str) -> str:
    """Decode a file URL reported by a scan and escape glob characters so it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern on any file system that Spark can access."""
    return sorted(status.getPath().toString() for status in _glob(spark, pattern))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    file_system, path = resolve_hadoop_path(spark, file_path)
    file_system.createNewFile(path)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row processing.

    Each Parquet row group is read by a single task, which limits parallelism. Inputs that are
    already large enough to use the available cores are returned unchanged.
    """
    if scan.isStreaming:
        return scan
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    files = scan.inputFiles()
    if not 0 < len(files) <= min(num_cores // 2, _FILE_COUNT_THRESHOLD):
        return scan
    total_bytes = sum(_file_size(scan.sparkSession, file) for file in files)
    return (
        scan.repartition(num_cores)
        if _MIN_REPARTITION_BYTES <= total_bytes <= num_cores * _ROW_GROUP_BYTES // 2
        else scan
    )


def create_overwrite_writer(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites the output of a previous batch run at ``path``.

    Raises:
        FileExistsError: if the path contains anything else, to prevent data loss from a mistyped path.
    """
    spark = df.sparkSession
    output_pattern = f"{partition_by}=*" if partition_by else "part-*"
    is_file = any(status.isFile() for status in _glob(spark, path))
    has_other_entries = len(_glob(spark, f"{path}/[^_.]*")) > len(
        _glob(spark, f"{path}/{output_pattern}")
    )
    is_stream_output = bool(_glob(spark, f"{path}/_spark_metadata"))
    if is_file or has_other_entries or is_stream_output:
        raise FileExistsError(
            f"{path} holds files that are not the output of an earlier batch run"
        )
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "static"
        )
    return writer


def with_file_order(scan: DataFrame, files: list[str]) -> DataFrame:
    """Prepend a unique ``seq`` column to a file scan, increasing by file name and then by line.

    The high bits hold the file's index in sorted ``files``. The low bits hold the split's byte offset
    plus the row's index within its task, which stays below the next split's offset because every row
    is at least one byte. This recovers the order without a shuffle or a counting pass.
    """
    paths = sorted({re.sub(_URI_SCHEME_PATTERN, "", file) for file in files})
    listing = pa.table(
        {
            "_file": pa.array(paths, pa.string()),
            "_file_no": pa.array(range(len(paths)), pa.int64()),
        }
    )
    file_numbers = scan.sparkSession.createDataFrame(listing)
    if listing.nbytes <= MAX_LISTING_BYTES:
        file_numbers = F.broadcast(file_numbers)
    row_in_task = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
    indexed_df = scan.select(
        F.regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "").alias("_file"),
        (F.col("_metadata.file_block_start") + row_in_task).alias("_place"),
        "*",
    )
    file_no = F.coalesce(
        "_file_no",
        F.raise_error(F.concat(F.lit("not in the folder's listing: "), "_file")),
    )
    seq = F.shiftleft(file_no, _FILE_POSITION_BITS) + F.col("_place")
    return (
        indexed_df.join(file_numbers, "_file", "left")
        .select(seq.alias("seq"), "*")
        .drop("_file", "_file_no", "_place")
    )
