"""Train a review model on older reviews, save it, and evaluate it on a holdout set of recent reviews."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.models.review_models import LowRatingModel, ReviewModel, StarsModel
from storepulse.sources.scratch import materialize_with_metrics

RECENT_DAYS = 90

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """A trained model and its evaluation results.

    Attributes:
        path: the folder containing the saved ``model`` and its ``quality`` report.
        is_recent: the predicate that selects the holdout set.
        recent: holdout predictions with ``seq``, ``score``, ``actual`` and ``predicted`` columns.
        quality: holdout metrics, including the RMSE of a baseline that always predicts the training mean.
    """

    model: ReviewModel
    path: str
    is_recent: Column
    recent: DataFrame
    quality: dict[str, float | None]


def is_recently_collected(reviews: DataFrame, days: int = RECENT_DAYS) -> Column:
    """Return a predicate for reviews collected in the ``days`` calendar days ending on the latest collection date."""
    latest_date = reviews.agg(F.max("collected_at").cast("date")).first()[0]
    return F.col("collected_at") >= F.date_sub(
        F.lit(latest_date).cast("date"), days - 1
    ).cast("timestamp_ntz")


def train(
    model_cls: type[ReviewModel],
    reviews: DataFrame,
    folder: str,
    recent_days: int = RECENT_DAYS,
) -> TrainingRun:
    """Train, save and evaluate a model. Each run uses its own timestamped subfolder to preserve earlier models."""
    is_recent = is_recently_collected(reviews, recent_days)
    train_reviews = reviews.filter(~is_recent)
    model = model_cls.fit(train_reviews)
    path = f"{folder}/{model_cls.name}/{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}"
    model.save(f"{path}/model")

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.pow(prediction - F.col("actual"), 2)))

    train_mean = train_reviews.agg(F.avg(model_cls.target())).first()[0]
    predictions, metrics = materialize_with_metrics(
        model.score(reviews.filter(is_recent)).select(
            "seq", "score", "actual", "predicted"
        ),
        tested_reviews=F.count("actual"),
        rmse=rmse(F.col("predicted")),
        baseline_rmse=rmse(F.lit(train_mean).cast("double")),
    )
    if model_cls is LowRatingModel and metrics["tested_reviews"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="predicted", labelCol="actual"
        )
        metrics["area_under_roc"] = evaluator.evaluate(
            predictions.filter(F.isnotnull("actual"))
        )
    metric_columns = (
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    )
    reviews.sparkSession.range(1, numPartitions=1).select(*metric_columns).write.json(
        f"{path}/quality"
    )
    log.info("%s model saved to %s: %s", model_cls.name, path, metrics)
    return TrainingRun(model, path, is_recent, predictions, metrics)


def impute_missing_scores(reviews: DataFrame, folder: str) -> DataFrame:
    """Impute star ratings for reviews without a valid score, which the KPIs count as 0.

    ``role`` is ``missing`` for imputed rows; otherwise it identifies the ``train`` or ``test`` split.
    """
    run = train(StarsModel, reviews, folder)
    role = (
        F.when(F.isnull("actual"), "missing")
        .when(run.is_recent, "test")
        .otherwise("train")
    )
    return run.model.score(reviews).select(
        "seq",
        role.alias("role"),
        "score",
        F.col("predicted").alias("predicted_score"),
        F.coalesce("actual", "predicted").alias("filled_score"),
    )
