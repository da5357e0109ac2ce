"""Business rules for scores, votes and reviewer names, shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.numbers import to_wide_decimal, round_half_even
from storepulse.settings import ANONYMOUS_USER_NAME, LOW_RATING_MAX

STARS = (1, 2, 3, 4, 5)


def is_rated() -> Column:
    """Return whether ``score`` is a valid star rating."""
    return F.col("score").between(STARS[0], STARS[-1])


def is_low(low_rating_max: int = LOW_RATING_MAX) -> Column:
    """Return whether ``score`` is a low rating. A null score does not count as low."""
    return F.col("score") <= low_rating_max


def has_reviewer_name() -> Column:
    """Return whether ``user_name`` is neither empty nor the anonymous placeholder."""
    return ~F.col("user_name").isin("", ANONYMOUS_USER_NAME)


def thumbs_up() -> Column:
    """Return a stored review's helpful vote count, or 0 if it is null."""
    return F.coalesce("thumbs_up_count", F.lit(0))


def vote_sum(votes: Column) -> Column:
    """Sum votes as a wide decimal so that an extreme outlier cannot overflow and fail the job."""
    return F.sum(to_wide_decimal(votes))


def total_thumbs_up(votes: Column) -> Column:
    """Cast a ``vote_sum`` result to bigint for reporting, returning null on overflow."""
    return votes.try_cast("bigint").alias("total_thumbs_up")


def score_sum() -> Column:
    """Sum ``score``, treating nulls as 0.

    Scores are not range-checked, so they are summed as doubles. This is exact for any realistic
    total, and an extreme outlier cannot overflow and fail the job.
    """
    return F.coalesce(F.sum(F.col("score").cast("double")), F.lit(0.0))


def kpi_average_rating(total_score: Column | str, review_count: Column | str) -> Column:
    """Compute the KPI average rating over all reviews, including unscored ones, to four decimal places."""
    return round_half_even(F.try_divide(total_score, review_count), 4)
