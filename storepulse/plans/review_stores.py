"""Review storage: a current-state table with one row per review, and the full history partitioned by month."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.ratings import is_rated
from storepulse.functions.text import fingerprint
from storepulse.functions.times import format_month, parse_time
from storepulse.operators.groups import get_latest_rows
from storepulse.operators.pages import explode_page_reviews
from storepulse.sources.files import matching_paths, create_overwrite_writer
from storepulse.sources.scratch import materialize, releasing_intermediates
from storepulse.sources.stored_table import StoredTable
from storepulse.sources.tables import APP_REVIEWS

UNDATED = "undated"

_VALUE_COLUMNS = ("app_id", "score", "content_text", "thumbs_up_count", "at_text")
_VALUE_SCHEMA = "app_id string, score bigint, content_text string, thumbs_up_count bigint, at_text string"


class CurrentReviews:
    """Maintains a table in ``folder`` with one row per review id. Rows with a null id go to ``without_id``.

    Previously applied loads are skipped, so replaying an old load cannot revert newer data. Each
    row stores a fingerprint of its values for change detection, so a merge reads only the ids and
    fingerprints in the affected buckets, never the stored text.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"review_id string, {_VALUE_SCHEMA}, fingerprint binary, action string, load_id string"
        self.table = StoredTable(
            spark, f"{folder}/current_reviews", schema, ["review_id"]
        )
        self.without_id = StoredTable(
            spark, f"{folder}/reviews_without_id", _VALUE_SCHEMA
        )

    def start_from(self, reviews: DataFrame, load_id: str = "start") -> None:
        """Overwrite the table with the latest stored row for each review, in a single scan of ``reviews``."""
        if not self.table.has(load_id):
            has_null_id = F.isnull("review_id")
            # Give each null-id row a unique key so it survives deduplication and does not cause skew.
            keyed_reviews = reviews.select(
                "review_id",
                "seq",
                *_VALUE_COLUMNS,
                F.when(has_null_id, F.monotonically_increasing_id()).alias("row_no"),
            )
            latest = self._latest(keyed_reviews, ["review_id", "row_no"], ["seq"])
            snapshot = latest.withColumns(
                {"action": F.lit("kept"), "load_id": F.lit(load_id)}
            )
            self.table.replace(snapshot, load_id, aside_if=has_null_id)
        self.without_id.append(self.table.read_aside(load_id), load_id)

    def merge(self, pages: DataFrame, load_id: str) -> None:
        """Upsert the latest entry for each review from successfully fetched pages."""
        if self.table.has(load_id):
            return
        page_reviews = explode_page_reviews(
            pages.filter(F.isnull("error_text"))
        ).withColumnsRenamed(
            {
                "reviewId": "review_id",
                "appId": "app_id",
                "content": "content_text",
                "thumbsUpCount": "thumbs_up_count",
                "at": "at_text",
            }
        )
        stored_fingerprints = self.table.read_near(page_reviews).select(
            "review_id", F.col("fingerprint").alias("stored")
        )
        action = (
            F.when(F.isnull("stored"), "inserted")
            .when(F.col("stored") == F.col("fingerprint"), "unchanged")
            .otherwise("updated")
        )
        self.without_id.append(page_reviews.filter(F.isnull("review_id")), load_id)
        reviews_with_id = page_reviews.filter(F.isnotnull("review_id"))
        incoming = self._latest(
            reviews_with_id, ["review_id"], ["page_id", "pos"]
        ).join(stored_fingerprints, "review_id", "left")
        self.table.upsert(
            incoming.withColumns({"action": action, "load_id": F.lit(load_id)}), load_id
        )

    def read(self, load_id: str) -> DataFrame:
        """Read the table with each row's merge action for ``load_id``: inserted, updated, unchanged or kept."""
        action = F.when(F.col("load_id") == load_id, F.col("action")).otherwise("kept")
        return self.table.read().select(
            "review_id", *_VALUE_COLUMNS, action.alias("action")
        )

    def _latest(self, df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
        latest = get_latest_rows(
            df.select(*keys, *order_by, *_VALUE_COLUMNS), keys, order_by
        )
        return latest.withColumn(
            "fingerprint", fingerprint(F.to_json(F.struct(*_VALUE_COLUMNS)))
        )


def review_month() -> Column:
    """Return the month a stored review was posted as ``yyyy-MM``, or ``undated`` if it has no valid timestamp."""
    return F.coalesce(format_month(parse_time(F.col("at_text"))), F.lit(UNDATED))


class MonthlyReviews:
    """All stored reviews in ``folder``, partitioned by ``review_month``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.path = f"{folder}/reviews_by_month"

    def write(self, reviews: DataFrame) -> None:
        """Overwrite the entire table."""
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        rebalanced = reviews.withColumn("review_month", review_month()).hint(
            "rebalance", "review_month"
        )
        create_overwrite_writer(
            rebalanced, self.path, partition_by="review_month"
        ).parquet(self.path)

    def replace_month(self, reviews: DataFrame, month: str) -> None:
        """Overwrite only the ``month`` partition with matching ``reviews``, leaving it empty if none match.

        The new rows are materialized before the old ones are deleted, so ``reviews`` may be read from
        this table, and a failure while computing them leaves the partition unchanged.
        """
        if not re.fullmatch(rf"[0-9]{{4}}-[0-9]{{2}}|{UNDATED}", month):
            raise ValueError(f"a month is yyyy-MM or {UNDATED!r}, got {month!r}")
        partition_path = f"{self.path}/review_month={month}"
        with releasing_intermediates(self.spark):
            month_reviews = materialize(
                reviews.filter(review_month() == month).drop("review_month")
            )
            create_overwrite_writer(
                month_reviews.hint("rebalance"), partition_path
            ).parquet(partition_path)

    def months(self) -> list[str]:
        """List the month partitions, oldest first, excluding ``undated``."""
        return [
            path.rpartition("=")[2]
            for path in matching_paths(self.spark, f"{self.path}/review_month=[0-9]*")
        ]

    def read(self, month: str | None = None) -> DataFrame:
        """Read the entire table, or a single month using partition pruning."""
        reviews = self.spark.read.schema(
            f"{APP_REVIEWS.schema}, review_month string"
        ).parquet(self.path)
        return (
            reviews if month is None else reviews.filter(F.col("review_month") == month)
        )

    def contents(self) -> DataFrame:
        """Summarize each partition, including counts of missing app ids and missing or invalid scores."""
        return (
            self.read()
            .groupBy("review_month")
            .agg(
                F.count("*").alias("reviews_count"),
                F.count_distinct("app_id").alias("apps"),
                F.count_distinct("review_id").alias("distinct_reviews"),
                F.count_if(F.isnull("app_id") | (F.col("app_id") == "")).alias(
                    "missing_app_id"
                ),
                F.count_if(F.isnull("score")).alias("missing_score"),
                F.count_if(~is_rated()).alias("bad_score"),
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"),
            )
        )
