"""A streaming pipeline that chains the landing and cleaning stages."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from storepulse.plans.folders import RawFolder
from storepulse.streaming.collection import ReviewLanding
from storepulse.streaming.reviews import CleanJsonlReviews

_POLL_SECONDS = 1


def land_and_clean(
    pages_df: DataFrame,
    raw_folder: RawFolder,
    cleaning_job: CleanJsonlReviews,
    trigger_interval: str | None = None,
) -> None:
    """Land the ``pages_df`` stream as raw JSONL and clean the files as they appear.

    Without ``trigger_interval``, both stages process the available data and stop. With it, they run
    until either terminates or fails, which stops the other. Each stage has its own checkpoint, and
    cleaning reads only files from fully committed landing batches.
    """
    with ExitStack() as stack:
        landing_query = ReviewLanding(pages_df.sparkSession, raw_folder.root).start(
            pages_df, trigger_interval
        )
        stack.callback(landing_query.stop)
        if trigger_interval is None:
            landing_query.awaitTermination()
        cleaning_query = cleaning_job.start(
            cleaning_job.follow(raw_folder.reviews), trigger_interval
        )
        stack.callback(cleaning_query.stop)
        active_queries = (
            [cleaning_query]
            if trigger_interval is None
            else [landing_query, cleaning_query]
        )
        while not any(
            query.awaitTermination(_POLL_SECONDS) for query in active_queries
        ):
            continue
