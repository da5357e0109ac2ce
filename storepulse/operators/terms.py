"""Extract complaint terms and bigrams from low-rated reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numbers import to_wide_decimal
from storepulse.functions.ratings import is_low, is_rated
from storepulse.functions.text import word_bigrams, words
from storepulse.operators.groups import top_k_per_key
from storepulse.operators.reviews import rated_reviews
from storepulse.operators.skew import HotKeys
from storepulse.sources.files import repartition_small_scan
from storepulse.sources.scratch import materialize, materialize_with_metrics

# Each task holds a count per (app, term) in its reviews, so the task count scales with the review count.
_REVIEWS_PER_TASK = 50_000
# An app with this fraction of all reviews appears hundreds of times per scan task.
_LARGE_APP_SHARE = 0.001


def complaint_terms(
    reviews: DataFrame, per_app: int = 10, min_low_reviews: int = 5
) -> DataFrame:
    """Return the most over-represented terms in each app's low-rated reviews.

    ``lift`` is the fraction of low-rated reviews containing the term divided by the fraction of other
    reviews containing it. Both fractions use Laplace (add-one) smoothing.
    """
    rated = rated_reviews(reviews).select(
        "app_id", is_low().alias("is_low"), "content_text"
    )
    app_totals, metrics = materialize_with_metrics(
        rated.groupBy("app_id").agg(*_review_count_aggs("app_low", "app_other")),
        reviews=F.sum(F.col("app_low") + F.col("app_other")),
    )
    terms = _count_terms(rated, app_totals, metrics["reviews"] or 0).filter(
        F.col("low_reviews") >= min_low_reviews
    )
    term_low = F.col("low_reviews") + 1
    term_other = F.col("other_reviews") + 1
    app_low = F.col("app_low") + 2
    app_other = F.col("app_other") + 2
    # Within an app, lift is proportional to this ratio. A decimal scale of 25 keeps distinct ratios from tying.
    ratio = term_low.cast("decimal(38,25)") / term_other.cast("decimal(13,0)")
    # Terms with a lift above 1 therefore rank first, so only the top terms need to be joined to the app totals.
    ranked = top_k_per_key(
        terms, ["app_id"], [ratio.desc(), F.desc("low_reviews"), "term"], per_app
    )
    overrepresented = (
        HotKeys.of(ranked, "app_id", at_most=per_app)
        .join(ranked, app_totals, spread_by="term")
        .filter(
            to_wide_decimal(term_low) * to_wide_decimal(app_other)
            > to_wide_decimal(term_other) * to_wide_decimal(app_low)
        )
    )
    return overrepresented.select(
        "app_id",
        "rank",
        "term",
        "low_reviews",
        "other_reviews",
        ((term_low / app_low) / (term_other / app_other)).alias("lift"),
    )


def _review_count_aggs(low_alias: str, other_alias: str) -> list[Column]:
    return [
        F.count_if(F.col("is_low")).alias(low_alias),
        F.count_if(~F.col("is_low")).alias(other_alias),
    ]


def _count_terms(
    rated: DataFrame, app_totals: DataFrame, review_count: int
) -> DataFrame:
    """Count the low-rated and other reviews that contain each ``term``, per app.

    Most apps have too few reviews per scan task for terms to repeat, so their partial aggregates are
    larger than the raw text. Their reviews are repartitioned by app before counting. Large apps, which
    benefit from partial aggregation or would overload a single task, are aggregated map-side instead.
    """

    def aggregate_terms(df: DataFrame) -> DataFrame:
        return (
            df.select(
                "app_id",
                "is_low",
                F.explode(F.array_distinct(words(F.col("content_text")))).alias("term"),
            )
            .groupBy("app_id", "term")
            .agg(*_review_count_aggs("low_reviews", "other_reviews"))
        )

    num_tasks = max(
        int(rated.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        review_count // _REVIEWS_PER_TASK,
    )
    is_large = F.col("app_low") + F.col("app_other") > review_count * min(
        _LARGE_APP_SHARE, 1 / num_tasks
    )
    # Few apps can exceed this threshold. Materializing them gives the planner accurate size statistics.
    large_apps = materialize(app_totals.filter(is_large).select("app_id"))
    small_app_reviews = rated.join(large_apps, "app_id", "left_anti").repartition(
        num_tasks, "app_id"
    )
    large_app_reviews = repartition_small_scan(rated).join(
        large_apps, "app_id", "left_semi"
    )
    return aggregate_terms(small_app_reviews).union(aggregate_terms(large_app_reviews))


def extract_complaint_bigrams(reviews: DataFrame) -> DataFrame:
    """Return one ``phrase`` row per word bigram in each one- or two-star review."""
    tokens = repartition_small_scan(reviews.filter(is_rated() & is_low())).select(
        words(F.col("content_text")).alias("words")
    )
    return tokens.select(F.explode(word_bigrams(F.col("words"))).alias("phrase"))
