"""Streaming jobs that detect spikes in low ratings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.ratings import is_low, thumbs_up, total_thumbs_up, vote_sum
from storepulse.functions.times import SECONDS_PER_HOUR, seconds_between
from storepulse.operators.reviews import dated_reviews
from storepulse.sources.scratch import materialize
from storepulse.sources.tables import APP_REVIEWS
from storepulse.streaming.job import TableStreamJob


class LowRatingAlerts(TableStreamJob):
    """Alert when an app's low ratings in a 24-hour window reach ``min_low_reviews`` and form the majority.

    Windows slide every six hours. Late-arriving positive reviews can retract an alert.
    """

    name = "low_rating_alerts"
    source = APP_REVIEWS
    schema = "app_id string, window_start timestamp_ntz, reviews_count bigint, low_reviews bigint"
    keys = ("app_id", "window_start")

    def __init__(
        self, spark: SparkSession, folder: str, min_low_reviews: int = 5
    ) -> None:
        super().__init__(spark, folder)
        self.min_low_reviews = min_low_reviews

    def changes(self, stream_df: DataFrame) -> DataFrame:
        window_counts_df = (
            dated_reviews(stream_df.filter(F.isnotnull("app_id")))
            .groupBy("app_id", F.window("at", "24 hours", "6 hours"))
            .agg(
                F.count("*").alias("reviews_count"),
                F.count_if(is_low()).alias("low_reviews"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        # Low-rating counts never decrease, so a window below the threshold has no alert to retract.
        return window_counts_df.filter(F.col("low_reviews") >= self.min_low_reviews)

    def commit(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(
            batch_df,
            label,
            remove_if=2 * F.col("low_reviews") <= F.col("reviews_count"),
        )


class ReviewBursts(TableStreamJob):
    """Sessionize each app's low ratings into bursts with no gap longer than ``max_gap_hours``.

    Session windows would require a watermark and send all of an app's rows to one task. Instead, each
    batch is pre-aggregated into tumbling windows of ``max_gap_hours``. Reviews in a window always belong
    to the same burst, so the windows are merged with adjacent stored bursts and only changed bursts are
    written. Bursts with fewer than ``min_reviews`` reviews are also stored, but filtered out on read.
    """

    name = "review_bursts"
    source = APP_REVIEWS
    schema = "app_id string, first_at timestamp_ntz, last_at timestamp_ntz, low_reviews bigint, votes decimal(38, 0)"
    keys = ("app_id", "first_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap_hours: int = 3,
        min_reviews: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.max_gap_hours = max_gap_hours
        self.min_reviews = min_reviews

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return dated_reviews(stream_df.filter(F.isnotnull("app_id") & is_low())).select(
            "app_id",
            F.col("at").alias("first_at"),
            F.col("at").alias("last_at"),
            F.lit(1).alias("low_reviews"),
            thumbs_up().alias("votes"),
        )

    def commit(self, batch_df: DataFrame, label: str) -> None:
        if self.table.has(label):
            return
        tumbling_window = F.window("first_at", f"{self.max_gap_hours} hours")
        windows_df = materialize(
            batch_df.groupBy("app_id", tumbling_window)
            .agg(*_burst_aggs())
            .drop("window")
        )
        intervals_df = self._runs_beside(windows_df).withColumn(
            "is_stored", F.lit(True)
        )
        intervals_df = intervals_df.unionByName(
            windows_df.withColumn("is_stored", F.lit(False))
        )

        app_window = Window.partitionBy("app_id").orderBy("first_at", "is_stored")
        prev_max_end = F.max("last_at").over(
            app_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        affected_df = (
            intervals_df.withColumn(
                "starts_run", self._is_pause(prev_max_end, F.col("first_at"))
            )
            .withColumn("run", F.count_if("starts_run").over(app_window))
            .withColumn(
                "is_unchanged",
                F.bool_and("is_stored").over(Window.partitionBy("app_id", "run")),
            )
            .filter(~F.col("is_unchanged"))
        )
        merged_df = affected_df.groupBy("app_id", "run").agg(*_burst_aggs())
        stale_df = affected_df.filter("is_stored")
        self.table.upsert(
            merged_df.unionByName(stale_df, allowMissingColumns=True),
            label,
            remove_if=F.col("is_stored"),
        )

    def read(self) -> DataFrame:
        bursts_df = self.table.read().filter(F.col("low_reviews") >= self.min_reviews)
        return bursts_df.select("*", total_thumbs_up(F.col("votes"))).drop("votes")

    def _is_pause(self, start: Column, end: Column) -> Column:
        return seconds_between(start, end) > self.max_gap_hours * SECONDS_PER_HOUR

    def _runs_beside(self, windows_df: DataFrame) -> DataFrame:
        """Return the stored bursts within ``max_gap_hours`` of their app's time range in ``windows_df``."""
        ranges_df = windows_df.groupBy("app_id").agg(
            F.min("first_at").alias("since"), F.max("last_at").alias("until")
        )
        exceeds_gap = self._is_pause(F.col("last_at"), F.col("since")) | self._is_pause(
            F.col("until"), F.col("first_at")
        )
        return (
            self.table.read_near(windows_df)
            .join(ranges_df, "app_id")
            .filter(~exceeds_gap)
            .drop("since", "until")
        )


def _burst_aggs() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("low_reviews").alias("low_reviews"),
        vote_sum(F.col("votes")).alias("votes"),
    ]
