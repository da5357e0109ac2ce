"""Streaming jobs that update KPIs incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.ratings import kpi_average_rating, score_sum
from storepulse.operators.groups import get_latest_rows, global_top_k
from storepulse.operators.kpis import (
    DAILY_KPI_SCHEMA,
    daily_kpis,
    first_app_name,
    app_name_sort_order,
)
from storepulse.operators.reviews import prepare_reviews
from storepulse.settings import LEADERBOARD_SIZE
from storepulse.sources.tables import APP_REVIEWS
from storepulse.streaming.job import TableStreamJob


class DailyKpis(TableStreamJob):
    """Maintain the daily KPI table. Reviews arriving months late still update the KPIs for their event date."""

    name = "daily_kpis"
    source = APP_REVIEWS
    schema = DAILY_KPI_SCHEMA
    keys = ("date",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return daily_kpis(prepare_reviews(stream_df))


class VolumeLeaderboard(TableStreamJob):
    """Maintain the top apps by review count, with their average ratings.

    Counts never decrease, so an app can enter the leaderboard only in a batch containing one of its
    reviews. Each update therefore ranks only the current leaderboard and the batch's apps, not all apps.
    """

    name = "volume_leaderboard"
    source = APP_REVIEWS
    schema = "rank bigint, app_id string, app_name string, reviews_count bigint, avg_rating double"

    def __init__(
        self, spark: SparkSession, folder: str, size: int = LEADERBOARD_SIZE
    ) -> None:
        super().__init__(spark, folder)
        self.size = size

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            prepare_reviews(stream_df)
            .groupBy("app_id")
            .agg(
                first_app_name("seq").alias("app_name"),
                F.count("*").alias("reviews_count"),
                kpi_average_rating(score_sum(), F.count("*")).alias("avg_rating"),
            )
        )

    def commit(self, batch_df: DataFrame, label: str) -> None:
        sort_order = [F.desc("reviews_count"), *app_name_sort_order()]
        candidates_df = (
            self.table.read()
            .drop("rank")
            .unionByName(batch_df.orderBy(*sort_order).limit(self.size))
        )
        self.table.replace(
            global_top_k(
                get_latest_rows(candidates_df, ["app_id"], ["reviews_count"]),
                sort_order,
                self.size,
            ),
            label,
        )
