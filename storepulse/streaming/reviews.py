"""Streaming jobs for row-level cleaning and deduplication of reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storepulse.functions.json_fields import integer_field
from storepulse.functions.text import fingerprint
from storepulse.operators import cleaning
from storepulse.operators.raw_lines import (
    is_record,
    is_rejected,
    records,
    select_records_and_rejects,
)
from storepulse.sources.jsonl import stream_lines
from storepulse.sources.scratch import cached
from storepulse.sources.stored_table import StoredTable
from storepulse.sources.tables import APP_REVIEWS, FILES_PER_BATCH, RAW_REVIEWS
from storepulse.streaming.job import StreamJob, TableStreamJob


class CleanReviews(TableStreamJob):
    """Clean raw review lines as they arrive. Malformed lines go to ``rejects`` without failing the stream.

    App names are loaded on each start from the raw ``app_lines``, falling back to ``listings``. The job
    stores a snapshot of the names, so their source can be overwritten while it runs. Neither input is
    required to read the result.
    """

    name = "clean_reviews"
    source = RAW_REVIEWS
    schema = cleaning.CLEAN_REVIEW_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        app_lines: DataFrame | None = None,
        listings: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder)
        reject_schema = "seq bigint, status string, line_text string"
        self.rejects = StoredTable(
            spark, f"{folder}/rejects/{self.name}", reject_schema
        )
        self.names = StoredTable(
            spark, f"{folder}/app_names/{self.name}", "app_id string, app_name string"
        )
        self.app_lines = app_lines
        self.listings = listings

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if self.app_lines is not None:
            apps_df = records(self.app_lines).select(
                "seq", *cleaning.app_fields(), cleaning.has_text_id()
            )
            self.names.replace(cleaning.app_names(apps_df), "start")
        elif self.listings is not None:
            self.names.replace(cleaning.listed_app_names(self.listings), "start")
        else:
            raise ValueError(
                "cleaning reviews needs the raw app lines or the listings, to name their apps"
            )
        return super().start(stream_df, trigger_interval)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return select_records_and_rejects(stream_df, cleaning.review_fields())

    def commit(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as lines_df:
            enriched_df = cleaning.with_app_names(
                lines_df.filter(is_record()), self.names.read(), lines_df.count()
            )
            self.table.append(enriched_df, label)
            self.rejects.append(lines_df.filter(is_rejected()), label)


class CleanJsonlReviews(CleanReviews):
    """Clean raw JSONL files as they arrive from the landing stream or any other source.

    Instead of ``seq``, each review keeps the page and position assigned by the landing stream, if present.
    """

    name = "clean_jsonl_reviews"
    schema = cleaning.CLEAN_REVIEW_SCHEMA.replace(
        "seq bigint", "page_id bigint, pos int"
    )

    def follow(self, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        return stream_lines(self.spark, path, files_per_batch)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        position_cols = [
            integer_field("page_id").alias("page_id"),
            integer_field("pos").try_cast("int").alias("pos"),
        ]
        # Skewed apps are salted by ``seq``, which this stream lacks, so use a hash of the line instead.
        lines_df = stream_df.withColumn("seq", F.xxhash64("line_text"))
        return select_records_and_rejects(
            lines_df, [*position_cols, *cleaning.review_fields()]
        )


class DistinctReviews(StreamJob):
    """Deduplicate reviews, appending each version once no matter how often or how late it is collected again.

    A version is identified by review ID, app, timestamp, score and text; vote counts are ignored. The
    state store holds a fingerprint per version rather than the full text.
    """

    name = "distinct_reviews"
    source = APP_REVIEWS
    schema = "review_id string, app_id string, at_text string, score bigint, content_text string"
    lanes = 64

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        dedup_cols = ["review_id", "app_id", "at_text", "score", "content_text"]
        salted_df = stream_df.filter(F.isnotnull("review_id")).select(
            *dedup_cols,
            fingerprint(F.to_json(F.struct(*dedup_cols))).alias("fingerprint"),
            F.pmod(F.xxhash64("seq"), self.lanes).alias("lane"),
        )
        # Streaming deduplication has no map-side combine. Deduplicate per salt (``lane``) first, so a
        # heavily duplicated version does not overload a single task.
        deduplicated_df = salted_df.dropDuplicates(
            ["fingerprint", "lane"]
        ).dropDuplicates(["fingerprint"])
        return (
            deduplicated_df.select(*dedup_cols)
            .writeStream.format("parquet")
            .option("path", self._path())
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._path())

    def _path(self) -> str:
        return f"{self.folder}/{self.name}"
