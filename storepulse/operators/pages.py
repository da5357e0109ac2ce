"""Determine which fetched review pages are accepted and extract their reviews.

An app's pages are processed in ``page_no`` order until one fails, is empty or has no next-page token.
This check uses only page metadata, a few bytes per page. The review arrays are shuffled once,
by page, and never sorted per app.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.text import empty_as_null
from storepulse.functions.times import time_text
from storepulse.operators.groups import get_latest_rows
from storepulse.operators.skew import HotKeys, OrderedRows

PAGE_METADATA_SCHEMA = "app_id string, page_no int, page_id bigint, page_size int, next_token string, error_text string"

_ACCEPTED_STATUSES = ("more", "last")


def page_outlines(pages: DataFrame) -> DataFrame:
    """Return page metadata without the review payloads."""
    # Take the size of a single nested field so the review text is pruned from the scan.
    page_size = F.coalesce(F.array_size(F.col("reviews.score")), F.lit(0))
    return pages.select(
        "app_id",
        "page_no",
        "page_id",
        page_size.alias("page_size"),
        "next_token",
        "error_text",
    )


def get_latest_attempts(page_metadata: DataFrame) -> DataFrame:
    """Deduplicate page metadata by app and page number, keeping the latest fetch attempt."""
    return get_latest_rows(page_metadata, ["app_id", "page_no"], ["page_id"])


def _with_running_page_totals(
    page_metadata: DataFrame, apps: DataFrame | None = None
) -> OrderedRows:
    """Add each page's ``status`` and per-app running counts of the terminal pages and reviews before it."""
    hot_apps = HotKeys.of(page_metadata, "app_id")
    status = (
        F.when(F.isnotnull("error_text"), "failed")
        .when(F.col("page_size") == 0, "empty")
        .when(empty_as_null(F.col("next_token")).isNull(), "last")
        .otherwise("more")
    )
    attempts = get_latest_attempts(page_metadata).withColumn("status", status)
    if apps is not None:
        attempts = hot_apps.join(attempts, apps, spread_by="page_no", how="left_semi")
    return hot_apps.in_order(attempts, "page_no").sum_before(
        stops_before=(F.col("status") != "more").cast("int"),
        entries_before=F.col("page_size"),
    )


def _filter_reachable_pages(
    page_metadata: DataFrame, cap: int | None, apps: DataFrame | None = None
) -> DataFrame:
    """Return the pages a crawl reaches before it terminates or collects ``cap`` reviews."""
    reachable = _with_running_page_totals(page_metadata, apps).rows.filter(
        F.col("stops_before") == 0
    )
    return reachable if cap is None else reachable.filter(F.col("entries_before") < cap)


def compute_page_progress(pages: DataFrame) -> DataFrame:
    """Return each page's status and size, with the app's running total of accepted reviews."""
    status = F.when(F.col("stops_before") > 0, "skipped").otherwise(F.col("status"))
    accepted_count = F.when(
        status.isin(*_ACCEPTED_STATUSES), F.col("page_size")
    ).otherwise(0)
    return (
        _with_running_page_totals(page_outlines(pages))
        .sum_before(accepted_before=accepted_count)
        .rows.select(
            F.col("app_id").alias("appId"),
            "page_no",
            "page_id",
            status.alias("status"),
            "page_size",
            (F.col("accepted_before") + accepted_count).alias("running_total"),
        )
    )


def compute_crawl_states(
    page_metadata: DataFrame, cap: int | None, apps: DataFrame | None = None
) -> DataFrame:
    """Compute each app's crawl state: ``done``, ``capped``, ``failed`` or ``open``.

    ``resume_token`` is where a failed or open crawl resumes. ``page_no`` and ``error_text`` come from
    the page that ended a failed crawl. If given, ``apps`` filters the result and must be distinct.
    """
    status = F.col("status")
    running_total = F.col("entries_before") + F.col("page_size")
    is_accepted = status.isin(*_ACCEPTED_STATUSES)
    state_after_page = (
        F.when(status == "failed", "failed")
        .when(F.lit(False) if cap is None else running_total >= cap, "capped")
        .when(status == "more", "open")
        .otherwise("done")
    )
    capped_total = running_total if cap is None else F.least(running_total, F.lit(cap))
    states = (
        _filter_reachable_pages(page_metadata, cap, apps)
        .groupBy("app_id")
        .agg(
            F.max_by(state_after_page, "page_no").alias("state"),
            F.count_if(is_accepted).alias("pages_accepted"),
            F.max(F.when(is_accepted, capped_total).otherwise(0)).alias(
                "reviews_accepted"
            ),
            F.max_by("next_token", F.when(is_accepted, F.col("page_no"))).alias(
                "resume_token"
            ),
            F.max(F.when(status == "failed", F.col("page_no"))).alias("page_no"),
            F.max("error_text").alias("error_text"),
        )
    )
    return states.withColumn(
        "resume_token",
        F.when(F.col("state").isin("failed", "open"), F.col("resume_token")),
    )


def explode_page_reviews(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode pages into one raw review per row, keeping the page's app id and ``extra_cols``."""
    exploded = pages.select(
        "app_id",
        "page_id",
        "page_no",
        *extra_cols,
        F.posexplode("reviews").alias("pos", "entry"),
    )
    return exploded.select(
        F.col("entry.review_id").alias("reviewId"),
        F.col("entry.user_name").alias("userName"),
        F.col("entry.content_text").alias("content"),
        F.col("entry.score").alias("score"),
        F.col("entry.thumbs_up_count").alias("thumbsUpCount"),
        time_text(F.col("entry.written_at")).alias("at"),
        time_text(F.col("entry.replied_at")).alias("repliedAt"),
        F.col("entry.app_version").alias("appVersion"),
        F.col("app_id").alias("appId"),
        "page_id",
        "page_no",
        "pos",
        *extra_cols,
    )


def get_accepted_reviews(
    pages: DataFrame, apps: DataFrame, cap: int | None
) -> DataFrame:
    """Return the first ``cap`` raw reviews for each of the distinct ``apps``, numbered by ``arrival_no``."""
    accepted = _filter_reachable_pages(page_outlines(pages), cap, apps).filter(
        F.col("status").isin(*_ACCEPTED_STATUSES)
    )
    # Deduplicate after the join, when only accepted pages remain and they are already partitioned by page_id.
    accepted_pages = (
        pages.select("page_id", "reviews")
        .join(accepted, "page_id")
        .dropDuplicates(["page_id"])
    )
    reviews = (
        explode_page_reviews(accepted_pages, "entries_before")
        .withColumn("arrival_no", F.col("entries_before") + F.col("pos") + 1)
        .drop("entries_before")
    )
    return reviews if cap is None else reviews.filter(F.col("arrival_no") <= cap)
