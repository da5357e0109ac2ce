"""Paths and readers for the datasets that jobs produce.

Each job receives a root folder and writes only to the subfolders defined here.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.charts import CHART_COLUMNS, LEADERBOARD_SCHEMA, TREND_SCHEMA
from storepulse.operators.cleaning import CLEAN_APP_SCHEMA, CLEAN_REVIEW_SCHEMA
from storepulse.operators.kpis import APP_KPI_SCHEMA, DAILY_KPI_SCHEMA
from storepulse.sources.csv_files import read_typed_csv
from storepulse.sources.files import create_overwrite_writer
from storepulse.sources.jsonl import RAW_APP_SCHEMA, RAW_REVIEW_SCHEMA, read_records


@dataclass(frozen=True)
class RawFolder:
    """Location of the raw, unmodified records. Each dataset may be a single file or a folder of files."""

    root: str

    @property
    def apps(self) -> str:
        return f"{self.root}/apps.jsonl"

    @property
    def reviews(self) -> str:
        return f"{self.root}/reviews.jsonl"

    def read_apps(self, spark: SparkSession) -> DataFrame:
        """Read the listings written by the collection job."""
        return read_records(spark, self.apps, RAW_APP_SCHEMA)

    def read_reviews(self, spark: SparkSession) -> DataFrame:
        """Read the reviews written by the collection job or the landing stream."""
        return read_records(spark, self.reviews, RAW_REVIEW_SCHEMA)


@dataclass(frozen=True)
class OutputFolder:
    """Location of the datasets derived from raw records: clean tables, KPIs and chart data."""

    root: str

    def table(self, name: str) -> str:
        """Return the path of a typed Parquet table used by downstream jobs."""
        return f"{self.root}/{name}.parquet"

    def export(self, name: str) -> str:
        """Return the path of a CSV export for users and external tools."""
        return f"{self.root}/{name}.csv"

    def rejects(self, name: str) -> str:
        """Return the path of a dataset's rejected raw lines."""
        return f"{self.root}/rejects/{name}"

    def write_table(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame backed by the written files."""
        create_overwrite_writer(df, self.table(name)).parquet(self.table(name))
        return df.sparkSession.read.schema(df.schema).parquet(self.table(name))

    def read_apps(self, spark: SparkSession) -> DataFrame:
        """Read the clean apps table."""
        return spark.read.schema(CLEAN_APP_SCHEMA).parquet(self.table("apps"))

    def read_reviews(self, spark: SparkSession) -> DataFrame:
        """Read the clean reviews table."""
        return spark.read.schema(CLEAN_REVIEW_SCHEMA).parquet(self.table("reviews"))

    def read_app_kpis(self, spark: SparkSession) -> DataFrame:
        """Read the published app KPIs."""
        return spark.read.schema(APP_KPI_SCHEMA).parquet(self.table("app_kpis"))

    def read_daily_kpis(self, spark: SparkSession) -> DataFrame:
        """Read the published daily KPIs."""
        return read_typed_csv(spark, self.export("daily_kpis"), DAILY_KPI_SCHEMA)

    def read_leaderboards(self, spark: SparkSession) -> DataFrame:
        """Read the five leaderboards."""
        leaderboards = read_typed_csv(
            spark, self.export("leaderboards"), LEADERBOARD_SCHEMA
        )
        # An app with neither name nor id has an empty label, which the CSV reader returns as null.
        return leaderboards.fillna({"label": ""}).select(*CHART_COLUMNS)

    def read_rating_trend(self, spark: SparkSession) -> DataFrame:
        """Read the rating trend data points."""
        return read_typed_csv(spark, self.export("rating_trend"), TREND_SCHEMA)
