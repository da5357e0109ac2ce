"""Store listing operators: latest snapshot per app, raw record conversion and change history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.ratings import is_rated
from storepulse.functions.times import SECONDS_PER_DAY
from storepulse.operators.groups import get_latest_rows
from storepulse.operators.skew import HotKeys

TRACKED_COLUMNS = ("title", "developer", "genre", "price")

_RAW_FIELD_NAMES = {
    "app_id": "appId",
    "developer_email": "developerEmail",
    "developer_address": "developerAddress",
    "app_version": "version",
    "description_html": "descriptionHTML",
}


def get_latest_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Return ``app_id`` and ``columns`` (all by default) from each app's most recently stored listing."""
    valid = listings.filter(F.isnotnull("app_id"))
    if not columns:
        return get_latest_rows(valid, ["app_id"], ["listing_id"])
    return get_latest_rows(
        valid.select("app_id", "listing_id", *columns), ["app_id"], ["listing_id"]
    ).drop("listing_id")


def to_raw_app_records(listings: DataFrame) -> DataFrame:
    """Convert listings to the raw app file schema, renaming top-level and nested fields."""
    return listings.withColumns(
        {
            "categories": F.col("categories").cast(
                "array<struct<name: string, id: string>>"
            ),
            "fetched_at": F.col("fetched_at").cast("string"),
        }
    ).withColumnsRenamed(_RAW_FIELD_NAMES)


def listing_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each app's title, developer, genre and price.

    ``valid_to`` is null for the current version. Reverting to earlier values creates a new version.
    """
    snapshots = listings.filter(F.col("app_id") != "").select(
        "app_id", "fetched_at", "listing_id", *TRACKED_COLUMNS
    )
    tracked_values = F.struct(*TRACKED_COLUMNS)
    change_flag = (~tracked_values.eqNullSafe(F.col("previous"))).cast("bigint")
    versions = (
        HotKeys.of(snapshots, "app_id")
        .in_order(snapshots, "fetched_at", "listing_id")
        .last_before(previous=tracked_values)
        .sum_before(versions_before=change_flag)
        .rows.groupBy(
            "app_id",
            (F.col("versions_before") + change_flag).alias("version_no"),
            *TRACKED_COLUMNS
        )
        .agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("fetches"))
    )
    end_times = versions.select(
        "app_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["app_id", "version_no"], "left").select(
        "app_id", "version_no", *TRACKED_COLUMNS, "valid_from", "valid_to", "fetches"
    )


def store_rating_growth(listings: DataFrame) -> DataFrame:
    """Compute each app's rating count delta between consecutive snapshots that report a count.

    Snapshots with the same timestamp are deduplicated to the last one stored. ``implied_mean`` is the
    mean of the new ratings implied by the change in store score. It is null unless there are new
    ratings and both scores are valid, and it is not clipped to the valid star range.
    """
    valid_listings = listings.filter((F.col("app_id") != "") & (F.col("ratings") >= 0))
    total_stars = F.when(is_rated(), F.col("score") * F.col("ratings")).alias("stars")
    snapshots = valid_listings.select(
        "app_id", "fetched_at", "listing_id", "ratings", total_stars
    )
    new_ratings = F.col("ratings") - F.col("earlier.ratings")
    elapsed_seconds = (
        (F.col("fetched_at") - F.col("earlier.fetched_at"))
        .cast("decimal(20,6)")
        .cast("double")
    )
    return (
        HotKeys.of(snapshots, "app_id")
        .in_order(
            get_latest_rows(snapshots, ["app_id", "fetched_at"], ["listing_id"]),
            "fetched_at",
        )
        .last_before(earlier=F.struct("fetched_at", "ratings", "stars"))
        .rows.filter(F.isnotnull("earlier"))
        .select(
            "app_id",
            F.col("earlier.fetched_at").alias("from_time"),
            F.col("fetched_at").alias("to_time"),
            new_ratings.alias("new_ratings"),
            (new_ratings / (elapsed_seconds / SECONDS_PER_DAY)).alias(
                "ratings_per_day"
            ),
            F.when(
                new_ratings > 0, (F.col("stars") - F.col("earlier.stars")) / new_ratings
            ).alias("implied_mean"),
        )
    )
