"""Derived tables persisted for downstream jobs and reports."""

from pyspark.sql import DataFrame

from storepulse.operators.estimates import reviewer_sketches
from storepulse.operators.listings import listing_history
from storepulse.plans.folders import OutputFolder


def write_listing_history(listings: DataFrame, out: OutputFolder) -> DataFrame:
    """Overwrite the listing version history and return the persisted table."""
    return out.write_table(listing_history(listings), "listing_history")


def write_reviewer_sketches(reviews: DataFrame, out: OutputFolder) -> DataFrame:
    """Overwrite the sketches used to estimate distinct reviewer counts and return the persisted table."""
    return out.write_table(reviewer_sketches(reviews), "reviewer_sketches")
