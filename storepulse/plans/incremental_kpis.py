"""KPI tables updated incrementally, one load at a time, without rescanning earlier reviews.

Updates are idempotent by load id: a load that is redelivered or retried after a failure is counted once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import kpis
from storepulse.operators.groups import null_safe_semi_join
from storepulse.operators.reviews import prepare_reviews
from storepulse.sources.scratch import materialize, releasing_intermediates
from storepulse.sources.stored_table import StoredTable


def split_loads_by_collection_month(
    reviews: DataFrame, months: int
) -> dict[str, DataFrame]:
    """Split reviews into loads keyed by id, oldest first: ``backlog``, then one for each of the last ``months``."""
    collected_at = F.col("collected_at")
    latest_month = F.trunc(F.max(collected_at).cast("date"), "month")
    month_starts = reviews.agg(
        F.sequence(
            F.add_months(latest_month, 1 - months),
            latest_month,
            F.expr("INTERVAL 1 MONTH"),
        )
    ).first()[0]
    loads, load_id = {}, "backlog"
    for month_start in month_starts or []:
        is_earlier = collected_at < F.lit(month_start).cast("timestamp_ntz")
        loads[load_id] = reviews.filter(is_earlier)
        reviews = reviews.filter(~is_earlier)
        load_id = f"{month_start:%Y-%m}"
    return loads | {load_id: reviews}


class IncrementalAppKpis:
    """Maintains the app KPI table in ``folder`` and the per-app summaries it is derived from."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.summaries = StoredTable(
            spark,
            f"{folder}/incremental/app_summaries",
            kpis.APP_SUMMARY_SCHEMA,
            ["app_id"],
        )
        self.table = StoredTable(
            spark, f"{folder}/incremental/app_kpis", kpis.APP_KPI_SCHEMA, ["app_id"]
        )

    def apply(self, reviews: DataFrame, load_id: str) -> None:
        """Upsert KPIs for the apps in ``reviews``. Loads may arrive in any order."""
        if self.table.has(load_id):
            return
        with releasing_intermediates(reviews.sparkSession):
            incoming = materialize(kpis.summarize_apps(prepare_reviews(reviews)))
            current = null_safe_semi_join(
                self.summaries.read_near(incoming), incoming, ["app_id"]
            )
            # If a previous run failed between the two writes, the summaries already include this load.
            if not self.summaries.has(load_id):
                current = self.summaries.upsert(
                    kpis.merge_app_summaries(current.unionByName(incoming)), load_id
                )
            self.table.upsert(kpis.app_kpis_from_summary(current), load_id)

    def read(self) -> DataFrame:
        """Read the KPIs across all applied loads."""
        return self.table.read()


class IncrementalDailyKpis:
    """Maintains the daily KPI table in ``folder``, storing score sums so late-arriving reviews restate days exactly."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{kpis.DAILY_KPI_SCHEMA}, score_sum double"
        self.table = StoredTable(
            spark, f"{folder}/incremental/daily_kpis", schema, ["date"]
        )

    def apply(self, reviews: DataFrame, load_id: str) -> None:
        """Upsert KPIs for the dates in ``reviews``."""
        if self.table.has(load_id):
            return
        incoming = kpis.summarize_days(prepare_reviews(reviews)).withColumn(
            "in_load", F.lit(True)
        )
        daily_totals = (
            incoming.unionByName(self.table.read(), allowMissingColumns=True)
            .groupBy("date")
            .agg(
                F.sum("daily_reviews").alias("daily_reviews"),
                F.sum("score_sum").alias("score_sum"),
                F.bool_or("in_load").alias("in_load"),
            )
        )
        self.table.upsert(
            kpis.with_daily_rating(daily_totals.filter("in_load")), load_id
        )

    def read(self) -> DataFrame:
        """Read the KPIs across all applied loads."""
        return self.table.read().drop("score_sum")

    def changes_since(self, load_id: str) -> DataFrame:
        """Compare each day with its KPIs before ``load_id`` and label it ``new``, ``restated`` or ``untouched``."""
        previous_kpis = self.table.read(before=load_id).select(
            "date",
            F.col("daily_reviews").alias("old_reviews"),
            F.col("daily_avg_rating").alias("old_avg_rating"),
        )
        change_type = (
            F.when(F.isnull("old_reviews"), "new")
            .when(F.col("old_reviews") == F.col("daily_reviews"), "untouched")
            .otherwise("restated")
        )
        return (
            self.read()
            .join(previous_kpis, "date", "left")
            .withColumn("change", change_type)
        )
