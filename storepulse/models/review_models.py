"""Linear models for review-level predictions.

Each model represents a review as a set of tokens, hashed into a fixed-size feature vector. Feature
hashing needs no vocabulary, so model size does not grow with the data and unseen words and apps
need no special handling.
"""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.ratings import STARS, is_low, is_rated
from storepulse.sources.files import repartition_small_scan
from storepulse.sources.scratch import scratch_path

HASHED_FEATURES = 2**16
MAX_ITERATIONS = 25

_WORD_OR_SYMBOL = r"\p{L}+|\p{So}"


def text_tokens() -> Column:
    """Hash all words and emoji in ``content_text`` as unigrams and bigrams, to distinguish "not bad" from "bad"."""
    raw_tokens = F.regexp_extract_all(
        F.lower(F.coalesce("content_text", F.lit(""))), F.lit(_WORD_OR_SYMBOL), 0
    )

    def append_bigrams(unigrams: Column) -> Column:
        next_tokens = F.slice(unigrams, 2, F.size(unigrams))
        return F.concat(
            unigrams,
            F.zip_with(
                unigrams, next_tokens, lambda first, second: F.xxhash64(first, second)
            ),
        )

    # Bind the array to a lambda variable so the text is tokenized once. Hashes combine faster than strings.
    return F.transform(
        F.array(F.transform(raw_tokens, lambda word: F.xxhash64(word))), append_bigrams
    )[0]


def _hash_feature(name: str, *values: Column | str) -> Column:
    return F.xxhash64(F.lit(f"{name}="), *values)


class ReviewModel(ABC):
    """Base class for models fitted on stored reviews. Subclasses define the features and the target."""

    name: str
    # Ridge penalty, expressed as the number of reviews at which a token's coefficient is shrunk by half.
    shrinkage: float
    # Labels of featureless pseudo-examples added to every fit to keep it well-defined when data is scarce.
    prior_labels: tuple[float, float]

    def __init__(self, fitted: PipelineModel) -> None:
        self.fitted = fitted

    @staticmethod
    @abstractmethod
    def tokens() -> Column:
        """Return the input features as an array of hashes."""

    @staticmethod
    @abstractmethod
    def target() -> Column:
        """Return the label as a double, or null if it is unknown."""

    @staticmethod
    @abstractmethod
    def estimate() -> Column:
        """Return the prediction, derived from the fitted Spark ML model's output columns."""

    @staticmethod
    def learner(**params) -> Estimator:
        """Create the Spark ML estimator."""
        return LinearRegression(solver="l-bfgs", **params)

    @classmethod
    def fit(cls, reviews: DataFrame, weight: str | None = None) -> Self:
        """Fit on the ``reviews`` with a non-null target. ``weight`` optionally names a sample weight column."""
        labelled_examples = repartition_small_scan(
            reviews.filter(cls.target().isNotNull())
        ).select(
            cls.tokens().alias("tokens"),
            cls.target().alias("label"),
            (F.col(weight) if weight else F.lit(1)).cast("double").alias("weight"),
        )
        prior_examples = reviews.sparkSession.range(1, numPartitions=1).select(
            F.array().cast("array<bigint>"),
            F.explode(F.lit(list(cls.prior_labels))),
            F.lit(1.0),
        )
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=HASHED_FEATURES,
            binary=True,
        )
        path = scratch_path(reviews.sparkSession, "examples")
        hashing_tf.transform(labelled_examples.union(prior_examples)).drop(
            "tokens"
        ).write.parquet(path)
        # A fitted model references its session, and in Spark 4.1 a session that has observed any
        # metric can no longer be serialized to executors, so fit in a new session.
        training_data = reviews.sparkSession.newSession().read.parquet(path)
        penalty = cls.shrinkage / training_data.agg(F.sum("weight")).first()[0]
        estimator = cls.learner(
            regParam=penalty,
            weightCol="weight",
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        return cls(PipelineModel([hashing_tf, estimator.fit(training_data)]))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.fitted.save(path)

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add the model's ``predicted`` value and, where known, the ``actual`` label to each review."""
        scored = self.fitted.transform(
            repartition_small_scan(reviews).withColumn("tokens", self.tokens())
        )
        return scored.select(
            *reviews.columns,
            self.target().alias("actual"),
            self.estimate().alias("predicted"),
        )


class LowRatingModel(ReviewModel):
    """Predicts the probability of a low rating from the review text alone."""

    name = "low_rating"
    shrinkage = 10.0
    prior_labels = (0.0, 1.0)

    @staticmethod
    def tokens() -> Column:
        return text_tokens()

    @staticmethod
    def target() -> Column:
        return F.when(is_rated(), is_low().cast("double"))

    @staticmethod
    def estimate() -> Column:
        return vector_to_array(F.col("probability"))[1]

    @staticmethod
    def learner(**params) -> Estimator:
        return LogisticRegression(family="binomial", **params)


class StarsModel(ReviewModel):
    """Predicts a review's star rating from its text and app."""

    name = "stars"
    shrinkage = 30.0
    prior_labels = (float(STARS[0]), float(STARS[-1]))

    @staticmethod
    def tokens() -> Column:
        return F.array_append(text_tokens(), _hash_feature("app", "app_id"))

    @staticmethod
    def target() -> Column:
        return F.when(is_rated(), F.col("score").cast("double"))

    @staticmethod
    def estimate() -> Column:
        return F.least(
            F.greatest("prediction", F.lit(float(STARS[0]))), F.lit(float(STARS[-1]))
        )


class HelpfulnessModel(ReviewModel):
    """Predicts ``ln(1 + thumbs up)`` from a review's length, star rating and app."""

    name = "helpfulness"
    shrinkage = 20.0
    prior_labels = (0.0, 1.0)

    @staticmethod
    def tokens() -> Column:
        log_length = F.log2(F.length(F.coalesce("content_text", F.lit(""))) + 1)
        return F.array(
            _hash_feature("length", F.floor(2 * log_length)),
            _hash_feature("stars", "score"),
            _hash_feature("stars and length", "score", F.floor(log_length)),
            _hash_feature("app", "app_id"),
        )

    @staticmethod
    def target() -> Column:
        return F.when(F.col("thumbs_up_count") >= 0, F.log1p("thumbs_up_count"))

    @staticmethod
    def estimate() -> Column:
        return F.greatest("prediction", F.lit(0.0))
