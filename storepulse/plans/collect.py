"""Stage 1, collection: convert landed app store responses to raw JSONL files.

Candidates without a listing are skipped. If an app's pagination is interrupted, the reviews
fetched up to that point are kept. Neither case affects other apps.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.collection import get_candidate_listing_status
from storepulse.operators.listings import get_latest_listings, to_raw_app_records
from storepulse.operators.pages import get_accepted_reviews
from storepulse.plans.folders import RawFolder
from storepulse.plans.steps import run_concurrently
from storepulse.settings import CollectionSettings
from storepulse.sources.jsonl import write_records
from storepulse.sources.scratch import materialize_with_metrics, releasing_intermediates

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CollectionReport:
    """Record counts for a collection run."""

    candidates: int
    apps_written: int
    reviews_written: int


def land_apps(candidates: DataFrame, listings: DataFrame, raw: RawFolder) -> int:
    """Overwrite the raw apps with each candidate's latest listing in full, and return the record count."""
    latest_listings = get_latest_listings(listings).join(
        candidates, "app_id", "left_semi"
    )
    return write_records(to_raw_app_records(latest_listings), raw.apps)


def land_reviews(
    candidates: DataFrame,
    pages: DataFrame,
    raw: RawFolder,
    max_reviews_per_app: int | None,
) -> int:
    """Overwrite the raw reviews with the accepted reviews of listed candidates, and return the record count."""
    listed_apps = candidates.filter("is_listed").select("app_id")
    return write_records(
        get_accepted_reviews(pages, listed_apps, max_reviews_per_app), raw.reviews
    )


def collect(
    hits: DataFrame | None,
    listings: DataFrame,
    pages: DataFrame,
    raw: RawFolder,
    settings: CollectionSettings,
) -> CollectionReport:
    """Overwrite both raw datasets. ``hits`` may be ``None`` when ``settings.only_app_id`` is set."""
    if settings.only_app_id is not None:
        app_filter = F.col("app_id") == settings.only_app_id
        listings, pages = listings.filter(app_filter), pages.filter(app_filter)
    with releasing_intermediates(listings.sparkSession):
        candidates, metrics = materialize_with_metrics(
            get_candidate_listing_status(hits, listings, settings), rows=F.count("*")
        )
        apps_written, reviews_written = run_concurrently(
            listings.sparkSession,
            lambda: land_apps(candidates, listings, raw),
            lambda: land_reviews(candidates, pages, raw, settings.max_reviews_per_app),
        )
    report = CollectionReport(metrics["rows"], apps_written, reviews_written)
    log.info("collected into %s: %s", raw.root, report)
    return report
