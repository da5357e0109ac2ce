"""App segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.ratings import thumbs_up
from storepulse.operators.reviews import rated_reviews
from storepulse.sources.scratch import materialize_with_metrics

FEATURES = ("log_volume", "mean_score", "score_std", "engagement", "detail")

_CONSTANT_FEATURE_TOLERANCE = 1e-12


def app_features(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Compute ``FEATURES`` for each app with enough rated reviews. Long-tailed features are log-transformed."""
    return (
        rated_reviews(reviews)
        .groupBy("app_id")
        .agg(
            F.count("*").alias("reviews"),
            F.avg("score").alias("mean_score"),
            F.stddev_pop("score").alias("score_std"),
            F.avg(F.log1p(F.greatest(thumbs_up(), F.lit(0)))).alias("engagement"),
            F.avg(F.log1p(F.length(F.coalesce("content_text", F.lit(""))))).alias(
                "detail"
            ),
        )
        .filter(F.col("reviews") >= min_reviews)
        .withColumn("log_volume", F.log("reviews"))
        .select("app_id", *FEATURES)
    )


def app_segments(reviews: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each app's features and ``segment``. Clustering uses standardized features to weight them equally."""
    apps, metrics = materialize_with_metrics(
        app_features(reviews),
        **{f"mean_{name}": F.avg(name) for name in FEATURES},
        **{f"std_{name}": F.stddev_pop(name) for name in FEATURES},
    )
    varying_features = [
        name
        for name in FEATURES
        if (metrics[f"std_{name}"] or 0.0) > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not varying_features:
        return apps.withColumn("segment", F.lit(0))
    standardized = (
        (F.col(name) - metrics[f"mean_{name}"]) / metrics[f"std_{name}"]
        for name in varying_features
    )
    app_vectors = apps.withColumn("features", array_to_vector(F.array(*standardized)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
    )
    return kmeans.fit(app_vectors).transform(app_vectors).drop("features")
