"""Convert raw, mixed-type JSON records into the typed apps and reviews tables.

Cleaning does not drop records or validate ranges. Empty strings become null because the CSV export
cannot distinguish the two. Input records come from ``raw_lines.parse_lines``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.json_fields import (
    float_field,
    integer_field,
    string_field,
    text_field,
    time_field,
)
from storepulse.functions.text import empty_as_null
from storepulse.operators.listings import get_latest_listings
from storepulse.operators.skew import HotKeys

APP_COLUMNS = (
    "appId",
    "title",
    "developer",
    "score",
    "ratings",
    "installs",
    "genre",
    "price",
)
REVIEW_COLUMNS = (
    "app_id",
    "app_name",
    "reviewId",
    "userName",
    "score",
    "content",
    "thumbsUpCount",
    "at",
)

CLEAN_APP_SCHEMA = """seq bigint, appId string, title string, developer string, score double, ratings bigint,
    installs bigint, genre string, price double"""
CLEAN_REVIEW_SCHEMA = """seq bigint, app_id string, app_name string, reviewId string, userName string,
    score bigint, content string, thumbsUpCount bigint, at string"""


def _non_empty_text(key: str) -> Column:
    return empty_as_null(text_field(key))


def app_fields() -> list[Column]:
    """Return the column expressions for the apps table."""
    return [
        _non_empty_text("appId").alias("appId"),
        _non_empty_text("title").alias("title"),
        _non_empty_text("developer").alias("developer"),
        float_field("score").alias("score"),
        integer_field("ratings").alias("ratings"),
        integer_field("installs").alias("installs"),
        _non_empty_text("genre").alias("genre"),
        float_field("price").alias("price"),
    ]


def review_fields() -> list[Column]:
    """Return the column expressions for the reviews table, except ``app_name``, which requires a join."""
    return [
        _non_empty_text("appId").alias("app_id"),
        _non_empty_text("reviewId").alias("reviewId"),
        _non_empty_text("userName").alias("userName"),
        integer_field("score").alias("score"),
        _non_empty_text("content").alias("content"),
        integer_field("thumbsUpCount").alias("thumbsUpCount"),
        time_field("at").alias("at"),
    ]


def has_text_id() -> Column:
    """Check whether a record's ``appId`` is a JSON string, as opposed to a number with the same digits."""
    return string_field("appId").isNotNull().alias("has_text_id")


def app_names(apps: DataFrame) -> DataFrame:
    """Deduplicate rows of ``seq``, ``appId``, ``title`` and ``has_text_id`` to one title per app ID.

    Rows with a string ID take precedence, then the latest row is used, even if its title is null.
    """
    title = F.max_by("title", F.struct("has_text_id", "seq"))
    return (
        apps.filter(F.col("appId") != "")
        .groupBy(F.col("appId").alias("app_id"))
        .agg(
            title.alias("app_name"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("records"),
        )
    )


def raw_app_names(app_records: DataFrame) -> DataFrame:
    """Compute ``app_names`` directly from raw records with a string ID, leaving titles unmodified."""
    fields = (
        string_field("appId").alias("appId"),
        text_field("title").alias("title"),
        has_text_id(),
    )
    return app_names(app_records.select("seq", *fields))


def listed_app_names(listings: DataFrame) -> DataFrame:
    """Return the latest listing title as ``app_name`` for each non-empty app ID."""
    titles = get_latest_listings(listings.filter(F.col("app_id") != ""), "title")
    return titles.select("app_id", empty_as_null(F.col("title")).alias("app_name"))


def with_app_names(
    reviews: DataFrame, names: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Build the reviews table by left-joining app names to rows of ``seq`` and ``review_fields``.

    Unmatched apps get a null name. Any extra columns in ``reviews`` are placed last.
    """
    hot_apps = HotKeys.of(reviews, "app_id", at_most=row_count)
    columns = dict.fromkeys(["seq", *REVIEW_COLUMNS, *reviews.columns])
    return hot_apps.join(reviews, names, spread_by="seq", how="left").select(*columns)


def cleaned_values(
    records: DataFrame, keys: Sequence[str], parse_field: Callable[[str], Column]
) -> DataFrame:
    """Unpivot records to one ``(seq, field, value)`` row per key, using a parser from ``json_fields``."""
    values = (
        F.struct(F.lit(key).alias("field"), parse_field(key).alias("value"))
        for key in keys
    )
    return records.select("seq", F.inline(F.array(*values)))
