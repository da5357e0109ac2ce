"""Readers and writers for UTF-8 JSON Lines, the raw layer's file format."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.files import create_overwrite_writer, with_file_order
from storepulse.sources.tables import create_file_stream_reader

WRITE_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8"}

RAW_APP_SCHEMA = """appId string, title string, developer string, developerEmail string, developerAddress string,
    score double, ratings bigint, installs string, genre string, price double, version string,
    histogram array<bigint>, categories array<struct<name: string, id: string>>, screenshots array<string>,
    video string, descriptionHTML string, listing_id bigint, fetched_at string"""

RAW_REVIEW_SCHEMA = """reviewId string, userName string, content string, score bigint, thumbsUpCount bigint,
    at string, repliedAt string, appVersion string, appId string, page_id bigint, page_no int, pos int,
    arrival_no bigint"""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as unparsed ``(seq, line_text)`` rows. Supports LF and CRLF line endings."""
    text_df = spark.read.text(path, lineSep="\n")
    return with_file_order(text_df, text_df.inputFiles()).select("seq", _line_text())


def stream_lines(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream lines from files arriving in a directory. Streams are unordered, so there is no ``seq`` column."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .text(path, lineSep="\n")
        .select(_line_text())
    )


def _line_text() -> Column:
    line = F.col("value")
    return (
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line_text")
    )


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the unmodified ``line_text`` values, ordered by ``seq``."""
    create_overwrite_writer(lines_df.orderBy("seq").select("line_text"), path).text(
        path
    )


def write_records(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with one JSON object per row and return the row count.

    Null fields are kept and non-ASCII text is left unescaped.
    """
    observation = Observation()
    create_overwrite_writer(
        df.observe(observation, F.count("*").alias("rows")), path
    ).options(**WRITE_OPTIONS).json(path)
    return observation.get["rows"]


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read typed rows from files written by this library. Use ``read_lines`` for files that may be malformed."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")
