"""Datasets for the dashboard's six charts. Rendering is left to a BI tool."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.text import strip
from storepulse.operators.groups import top_k_per_key
from storepulse.operators.kpis import app_name_sort_order
from storepulse.settings import LEADERBOARD_SIZE

# Maps each leaderboard to its ranking KPI. Order matters: earlier KPIs break ties in later leaderboards.
LEADERBOARDS = {
    "volume": "reviews_count",
    "engagement": "avg_thumbs_up",
    "detail": "avg_review_length",
    "polarization": "rating_std_dev",
    "velocity": "review_velocity",
}

LEADERBOARD_SCHEMA = "rank bigint, app_id string, label string, value double, caption string, chart string"
TREND_SCHEMA = "date date, point_no bigint, rating double"
CHART_COLUMNS = ("chart", "rank", "app_id", "label", "value", "caption")


def leaderboards(app_kpis: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Rank the top apps for all five leaderboards in a single pass over the KPIs.

    Ties are broken by the previous leaderboard's order, and by app name on the first leaderboard.
    The volume leaderboard shows the rating, with the review count as its caption.
    """
    entries, sort_key = [], []
    for chart, measure in LEADERBOARDS.items():
        sort_key.insert(0, F.col(measure).cast("double"))
        value = F.col(measure)
        caption = F.lit(None).cast("string")
        if chart == "volume":
            value = F.coalesce("avg_rating", F.lit(0.0))
            caption = F.concat(F.col(measure), F.lit(" reviews"))
        entries.append(
            F.struct(
                F.lit(chart).alias("chart"),
                F.array(*sort_key).alias("sort_key"),
                value.alias("value"),
                caption.alias("caption"),
            )
        )
    candidates = app_kpis.select("app_id", "app_name", F.inline(F.array(*entries)))
    ranked = top_k_per_key(
        candidates, ["chart"], [F.desc("sort_key"), *app_name_sort_order()], size
    )
    return ranked.withColumn(
        "label", F.coalesce("app_name", "app_id", F.lit(""))
    ).select(*CHART_COLUMNS)


def rating_trend(daily_kpis: DataFrame) -> DataFrame:
    """Return daily ratings as numbered points. Rows without a valid date are dropped; null ratings become 0."""
    points = daily_kpis.select(
        strip(F.col("date")).try_cast("date").alias("date"),
        F.coalesce("daily_avg_rating", F.lit(0.0)).alias("rating"),
    ).filter(F.isnotnull("date"))
    # An unpartitioned window is safe here: there is one row per calendar day regardless of review volume.
    point_no = F.row_number().over(Window.orderBy("date", "rating")).cast("bigint")
    return points.select("date", point_no.alias("point_no"), "rating")


def combine_charts(leaderboard_rows: DataFrame, trend: DataFrame) -> DataFrame:
    """Union the leaderboards with the rating trend, which becomes chart ``trend``, labelled by date."""
    points = trend.select(
        F.lit("trend").alias("chart"),
        F.col("point_no").alias("rank"),
        F.col("date").cast("string").alias("label"),
        F.col("rating").alias("value"),
    )
    return leaderboard_rows.unionByName(points, allowMissingColumns=True)
