"""Streaming ingestion jobs that land review pages, track crawl state and maintain the app catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from storepulse.operators.pages import (
    PAGE_METADATA_SCHEMA,
    compute_crawl_states,
    get_latest_attempts,
    explode_page_reviews,
    page_outlines,
)
from storepulse.plans.folders import RawFolder
from storepulse.settings import MAX_REVIEWS_PER_APP
from storepulse.sources.jsonl import WRITE_OPTIONS
from storepulse.sources.stored_table import StoredTable
from storepulse.sources.tables import APP_LISTINGS, REVIEW_PAGES
from storepulse.streaming.job import StreamJob, TableStreamJob


class ReviewLanding(StreamJob):
    """Append all reviews from incoming pages to the raw layer.

    No stop condition or review limit is applied, so no fetched data is lost; page and position are kept
    so either can be applied downstream. The output can be passed to the cleaning job as its raw folder.
    """

    name = "review_landing"
    source = REVIEW_PAGES

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        path = RawFolder(self.folder).reviews
        return (
            explode_page_reviews(stream_df)
            .writeStream.format("json")
            .options(path=path, **WRITE_OPTIONS)
        )

    def read(self) -> DataFrame:
        return RawFolder(self.folder).read_reviews(self.spark).drop("arrival_no")


class CrawlState(TableStreamJob):
    """Track each app's crawl progress and resume token.

    Metadata is retained for all pages, because a late page or a retry can change any computed state.
    It is bucketed by app, so each batch reads only the buckets of the affected apps.
    """

    name = "crawl_state"
    source = REVIEW_PAGES
    schema = "app_id string, state string, pages_accepted bigint, reviews_accepted bigint, resume_token string"
    keys = ("app_id",)

    def __init__(
        self, spark: SparkSession, folder: str, cap: int | None = MAX_REVIEWS_PER_APP
    ) -> None:
        super().__init__(spark, folder)
        self.cap = cap
        self.outlines = StoredTable(
            spark,
            f"{folder}/page_outlines",
            PAGE_METADATA_SCHEMA,
            ["app_id", "page_no"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_attempts(page_outlines(stream_df))

    def commit(self, batch_df: DataFrame, label: str) -> None:
        batch_apps_df = (
            self.outlines.upsert(batch_df, label).select("app_id").distinct()
        )
        self.table.upsert(
            compute_crawl_states(
                self.outlines.read_near(batch_apps_df), self.cap, batch_apps_df
            ),
            label,
        )


class AppCatalog(TableStreamJob):
    """Maintain each app's most recently fetched listing. Late-arriving older listings do not overwrite it."""

    name = "app_catalog"
    source = APP_LISTINGS
    schema = """app_id string, listing_id bigint, fetched_at timestamp_ntz, title string, developer string,
        score double, ratings bigint, installs string, genre string, price double,
        first_fetched_at timestamp_ntz, fetches bigint"""
    keys = ("app_id",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        order_cols = ("fetched_at", "listing_id")
        latest = F.max(
            F.struct(
                *order_cols,
                "title",
                "developer",
                "score",
                "ratings",
                "installs",
                "genre",
                "price",
            )
        )
        return (
            stream_df.filter(F.col("app_id") != "")
            .groupBy("app_id")
            .agg(
                latest.alias("newest"),
                F.min("fetched_at").alias("first_fetched_at"),
                F.count("*").alias("fetches"),
            )
            .select("app_id", "newest.*", "first_fetched_at", "fetches")
        )
