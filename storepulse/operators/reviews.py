"""Base review transformations shared by KPIs and reports.

Reviews have two schemas. *Stored* reviews come from the ``app_reviews`` input table. *Clean* reviews
are the cleaning job's output, as a table or as CSV. ``prepare_reviews`` accepts either.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numbers import (
    parse_double,
    finite_or_null,
    parse_integer,
    truncate_to_long,
)
from storepulse.functions.ratings import (
    is_low,
    is_rated,
    score_sum,
    thumbs_up,
    vote_sum,
)
from storepulse.functions.text import marker_as_null, quoted_col, strip
from storepulse.functions.times import parse_time
from storepulse.operators.cleaning import REVIEW_COLUMNS

_CLEAN_COLUMN_NAMES = {
    "review_id": "reviewId",
    "user_name": "userName",
    "content_text": "content",
    "thumbs_up_count": "thumbsUpCount",
    "at_text": "at",
}
_TEXT_COLUMNS = ("app_id", "app_name", "reviewId", "userName", "content", "at")


def conform_reviews(reviews: DataFrame) -> DataFrame:
    """Conform reviews to the clean schema, adding missing columns as nulls and preserving extra columns.

    If ``seq`` is missing, it is generated from the DataFrame's current row order.
    """
    renames = {
        stored: clean
        for stored, clean in _CLEAN_COLUMN_NAMES.items()
        if clean not in reviews.columns
    }
    reviews = reviews.withColumnsRenamed(renames)
    types = dict(reviews.dtypes)
    updates = {
        name: F.lit(None).cast("string") for name in REVIEW_COLUMNS if name not in types
    }
    updates |= {
        name: F.col(name).cast("string")
        for name in _TEXT_COLUMNS
        if types.get(name, "string") != "string"
    }
    if "seq" not in types:
        updates["seq"] = F.monotonically_increasing_id()
    return reviews.withColumns(updates) if updates else reviews


def prepare_reviews(reviews: DataFrame) -> DataFrame:
    """Build the analysis table: one typed row per review, with ``content_length`` and the ``at_dt`` timestamp.

    Missing-value markers become null in every string column, so a review of "N/A" is treated as empty
    and the KPIs are identical for table and CSV input.
    """
    reviews = conform_reviews(reviews)
    types = dict(reviews.dtypes)
    reviews = reviews.withColumns(
        {
            name: marker_as_null(quoted_col(name))
            for name in types
            if types[name] == "string"
        }
    )

    score = F.col("score")
    votes = F.col("thumbsUpCount")
    score = (
        parse_double(F.trim(score))
        if types["score"] == "string"
        else finite_or_null(score.cast("double"))
    )
    if types["thumbsUpCount"] != "bigint":
        votes_text = F.trim(votes.cast("string"))
        votes = F.coalesce(
            parse_integer(votes_text), truncate_to_long(parse_double(votes_text))
        )
    return reviews.withColumns(
        {
            "score": score,
            "thumbsUpCount": F.coalesce(votes, F.lit(0)),
            "content": F.coalesce("content", F.lit("")),
        }
    ).withColumns(
        {
            "content_length": F.length(strip(F.col("content"))),
            "at_dt": parse_time(F.col("at")),
        }
    )


def dated_reviews(reviews: DataFrame) -> DataFrame:
    """Return stored reviews with a parseable timestamp, adding it as ``at`` along with its ``date``."""
    # The explode blocks predicate pushdown, so the timestamp is parsed once rather than in every filter.
    parsed = reviews.withColumn("at", F.explode(F.array(parse_time(F.col("at_text")))))
    return parsed.filter(F.isnotnull("at")).withColumn("date", F.col("at").cast("date"))


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """Return stored reviews with a non-null ``app_id`` and a rating of one to five stars."""
    return reviews.filter(F.isnotnull("app_id") & is_rated())


def aggregate_review_totals(reviews: DataFrame, *keys: str) -> DataFrame:
    """Aggregate stored reviews into additive totals per key. Spark prunes any unused aggregates."""
    return reviews.groupBy(*keys).agg(
        F.count("*").alias("reviews_count"),
        score_sum().alias("score_sum"),
        F.count_if(is_low()).alias("low_reviews"),
        vote_sum(thumbs_up()).alias("votes"),
    )
