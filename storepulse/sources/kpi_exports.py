"""Lenient readers for KPI exports, which may be edited manually before they are charted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.numbers import parse_double, parse_integer
from storepulse.functions.text import strip
from storepulse.sources.csv_files import read_csv_by_header

_METRIC_COLUMNS = (
    "avg_thumbs_up",
    "avg_review_length",
    "rating_std_dev",
    "review_velocity",
)
CHARTED_APP_COLUMNS = (
    "app_id",
    "app_name",
    "reviews_count",
    "avg_rating",
    *_METRIC_COLUMNS,
)
CHARTED_DAILY_COLUMNS = ("date", "daily_reviews", "daily_avg_rating")


def _parse_count(col_name: str) -> Column:
    return F.coalesce(parse_integer(strip(F.col(col_name))), F.lit(0))


def _parse_double(col_name: str) -> Column:
    return parse_double(strip(F.col(col_name)))


def read_app_kpi_export(spark: SparkSession, path: str) -> DataFrame:
    """Read app KPIs by header name. Invalid or missing ratings become null; other charted numbers default to 0.

    Columns not used by any chart are kept as strings in the ``extra_columns`` map.
    """
    return read_csv_by_header(spark, path, CHARTED_APP_COLUMNS).withColumns(
        {
            "reviews_count": _parse_count("reviews_count"),
            "avg_rating": _parse_double("avg_rating"),
            **{
                col_name: F.coalesce(_parse_double(col_name), F.lit(0.0))
                for col_name in _METRIC_COLUMNS
            },
        }
    )


def read_daily_kpi_export(spark: SparkSession, path: str) -> DataFrame:
    """Read daily KPIs by header name. Invalid counts become 0 and invalid ratings become null."""
    return read_csv_by_header(spark, path, CHARTED_DAILY_COLUMNS).withColumns(
        {
            "daily_reviews": _parse_count("daily_reviews"),
            "daily_avg_rating": _parse_double("daily_avg_rating"),
        }
    )
