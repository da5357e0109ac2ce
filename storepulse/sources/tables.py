"""Input tables and their explicit schemas.

An explicit schema avoids a schema inference pass, lets a stream start on an empty directory and
fills columns missing from a file with nulls.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Split a backlog into micro-batches, so a restart reprocesses one batch rather than the whole backlog.
FILES_PER_BATCH = 10_000


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that ingests every incoming file, regardless of age."""
    # By default, Spark silently skips files more than a week older than the newest file.
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch).option(
        "maxFileAge", "36500d"
    )


@dataclass(frozen=True)
class InputTable:
    """An input table stored as a Parquet file or directory named ``<name>.parquet``."""

    name: str
    schema: str

    def read(self, spark: SparkSession, tables_dir: str) -> DataFrame:
        """Read the table from ``tables_dir``."""
        return self.read_files(spark, f"{tables_dir}/{self.name}.parquet")

    def read_files(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the Parquet files at ``path`` using this table's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def stream(self, spark: SparkSession, tables_dir: str) -> DataFrame:
        """Read the table from ``tables_dir`` as a file stream."""
        # The file stream source rejects a single-file path but accepts a glob that matches one file.
        return self.stream_files(spark, f"{tables_dir}/{{{self.name}.parquet}}")

    def stream_files(
        self, spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream the Parquet files arriving in ``path`` using this table's schema."""
        return (
            create_file_stream_reader(spark, files_per_batch)
            .schema(self.schema)
            .parquet(path)
        )


APP_REVIEWS = InputTable(
    "app_reviews",
    """seq bigint, app_id string, app_name string, review_id string, user_name string, score bigint,
    content_text string, thumbs_up_count bigint, at_text string, app_version string,
    replied_at timestamp_ntz, collected_at timestamp_ntz""",
)

APP_LISTINGS = InputTable(
    "app_listings",
    """listing_id bigint, app_id string, fetched_at timestamp_ntz, title string, developer string,
    developer_email string, developer_address string, score double, ratings bigint, installs string,
    genre string, price double, app_version string, histogram array<bigint>,
    categories array<struct<category_name: string, category_id: string>>, screenshots array<string>,
    video string, description_html string""",
)

SEARCH_HITS = InputTable(
    "search_hits",
    "search_id bigint, phrase string, hit_rank bigint, app_id string, searched_at timestamp_ntz",
)

REVIEW_PAGES = InputTable(
    "review_pages",
    """page_id bigint, app_id string, page_no int,
    reviews array<struct<review_id: string, user_name: string, score: bigint, content_text: string,
        thumbs_up_count: bigint, written_at: timestamp_ntz, app_version: string,
        replied_at: timestamp_ntz, app_id: string>>,
    next_token string, error_text string, fetched_at timestamp_ntz""",
)

RAW_APPS = InputTable("raw_apps", "seq bigint, line_text string")

RAW_REVIEWS = InputTable("raw_reviews", "seq bigint, line_text string")

REVIEW_CSV_RECORDS = InputTable(
    "review_csv_records", "seq bigint, header_line string, record_text string"
)

ALL_TABLES = (
    APP_REVIEWS,
    APP_LISTINGS,
    SEARCH_HITS,
    REVIEW_PAGES,
    RAW_APPS,
    RAW_REVIEWS,
    REVIEW_CSV_RECORDS,
)
