"""App ratings adjusted for reviewer bias and small sample sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.ratings import has_reviewer_name, score_sum
from storepulse.operators.equilibrium import solve_equilibrium
from storepulse.operators.reviews import rated_reviews
from storepulse.operators.skew import HotKeys
from storepulse.sources.scratch import materialize, materialize_with_metrics


def reviewer_adjusted_ratings(
    reviews: DataFrame, shrinkage: float = 5.0, max_error: float = 5e-5
) -> DataFrame:
    """Fit ``score = mean + app effect + reviewer effect`` by ridge regression, and rate each app.

    ``shrinkage`` is the L2 penalty on each effect. Anonymous reviews have no reviewer effect.
    ``adjusted_rating`` is the mean plus the app's effect, within ``max_error`` stars of the optimum.
    """
    review_count = F.col("reviews")
    total_score = F.col("score_sum")
    ratings_df, metrics = materialize_with_metrics(
        rated_reviews(reviews)
        .groupBy("app_id", F.when(has_reviewer_name(), F.col("user_name")).alias("hub"))
        .agg(F.count("*").alias("reviews"), score_sum().alias("score_sum")),
        rows=F.count("*"),
        mean=F.coalesce(F.sum(total_score) / F.sum(review_count), F.lit(0.0)),
    )
    centered_sum = total_score - metrics["mean"] * review_count

    # Given the app effects, a reviewer's effect is the sum of their residuals times ``gain``.
    # Substituting this eliminates the reviewer effects, leaving a linear system in the app effects.
    named_ratings_df = ratings_df.filter(F.isnotnull("hub"))
    reviewer_aggs = {
        "hub_apps": F.count("*"),
        "hub_reviews": F.sum(review_count),
        "hub_surplus": F.sum(centered_sum),
    }
    edges_df = materialize(
        HotKeys.of(named_ratings_df, "hub", at_most=metrics["rows"])
        .with_totals(named_ratings_df, spread_by="app_id", **reviewer_aggs)
        .withColumns(
            {
                "weight": review_count.cast("double"),
                "gain": 1 / (F.col("hub_reviews") + shrinkage),
            }
        )
    )

    def sum_over_reviewers(value: Column) -> Column:
        return F.coalesce(F.sum(F.col("weight") * F.col("gain") * value), F.lit(0.0))

    # Most reviewers rate a single app. They do not couple apps, so their terms are precomputed outside the solver.
    is_multi_app = F.col("hub_apps") > 1
    regularized_count = F.sum(review_count) + shrinkage
    apps_df = (
        edges_df.unionByName(
            ratings_df.filter(F.isnull("hub")), allowMissingColumns=True
        )
        .groupBy("app_id")
        .agg(
            F.sum(review_count).alias("rated_reviews"),
            (F.sum(total_score) / F.sum(review_count)).alias("mean_score"),
            (
                regularized_count
                - sum_over_reviewers(F.when(~is_multi_app, review_count))
            ).alias("diagonal"),
            (F.sum(centered_sum) - sum_over_reviewers(F.col("hub_surplus"))).alias(
                "target"
            ),
            # Residuals within this fraction of the diagonal dominance margin keep every effect within ``max_error``.
            (
                max_error
                * (regularized_count - sum_over_reviewers(F.col("hub_reviews")))
            ).alias("tolerance"),
        )
    )
    return solve_equilibrium(
        materialize(apps_df), edges_df.filter(is_multi_app), metrics["rows"]
    ).select(
        "app_id",
        "rated_reviews",
        "mean_score",
        (metrics["mean"] + F.col("value")).alias("adjusted_rating"),
    )
