"""Entity resolution for publishers and app id aliases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.text import folded
from storepulse.operators.components import aggregate_by_component

_CONTACT_COLUMNS = ("developer", "developer_email", "developer_address")


def _link_key(kind: str, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), value.alias("value"))


def find_publisher_groups(listings: DataFrame) -> DataFrame:
    """Group apps transitively by shared developer name, email or address, including historical values.

    ``group_id`` is the group's smallest app id.
    """
    valid_listings = listings.filter(F.col("app_id") != "")
    contact_keys = F.array(
        *(_link_key(name, folded(F.col(name))) for name in _CONTACT_COLUMNS)
    )
    edges = valid_listings.select(
        "app_id", F.explode(contact_keys).alias("link")
    ).filter(F.col("link.value") != "")
    apps = valid_listings.select("app_id").distinct()
    return aggregate_by_component(
        apps, edges, "app_id", group_id=F.min("app_id"), group_apps=F.count("*")
    )


def find_app_id_alias_groups(reviews: DataFrame) -> DataFrame:
    """Group app ids that differ only in case or padding, or share a review. The most frequent id is canonical."""
    valid_rows = reviews.filter(F.trim("app_id") != "")
    id_counts = valid_rows.groupBy("app_id").agg(F.count("*").alias("reviews_count"))
    spelling_edges = id_counts.select(
        "app_id", _link_key("spelling", folded(F.col("app_id"))).alias("link")
    )
    review_edges = valid_rows.filter(F.col("review_id") != "").select(
        "app_id", _link_key("review", F.col("review_id"))
    )
    return aggregate_by_component(
        id_counts,
        spelling_edges.union(review_edges),
        "app_id",
        canonical_app_id=F.min_by(
            "app_id", F.struct(-F.col("reviews_count"), "app_id")
        ),
        group_ids=F.count("*"),
        group_reviews=F.sum("reviews_count"),
    )
