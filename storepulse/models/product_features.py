"""Product feature extraction and aspect-based sentiment analysis for reviews.

No feature list or sentiment lexicon is required. A feature is any phrase that several reviewers express
an opinion about ("the cloud backup is ...", "love the lasso"), and sentence sentiment is learned from
the accompanying star ratings. Features stay in a DataFrame, so there can be any number of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.ratings import is_rated
from storepulse.functions.text import words
from storepulse.models.review_models import StarsModel, text_tokens
from storepulse.operators.phrases import explode_ngrams, apply_bloom_filter
from storepulse.operators.skew import HotKeys
from storepulse.sources.files import repartition_small_scan
from storepulse.sources.scratch import materialize, materialize_with_metrics

POSITIVE_STARS_THRESHOLD = 4.0
NEGATIVE_STARS_THRESHOLD = 2.5

# English verbs that signal an opinion, and stop words that are never part of a feature name.
_PREDICATE_VERBS = (
    "is|are|was|were|keeps|seems|works|does|has|fails|crashes|freezes|looks|feels|needs"
)
_OPINION_VERBS = "love|loved|like|liked|hate|hated|dislike|enjoy|enjoyed|miss|fix"
_STOP_WORDS = "and|but|or|so|because|that|when|with|for|in|on|at|the|a|i|it|not|too"

_MAX_FEATURE_WORDS = 3
_FEATURE_WORD = rf"(?!(?:{_PREDICATE_VERBS}|{_STOP_WORDS})(?!\p{{L}}))\p{{L}}++"
_FEATURE_NAME = rf"{_FEATURE_WORD}(?: {_FEATURE_WORD}){{0,{_MAX_FEATURE_WORDS - 1}}}"
_OPINION_PATTERNS = (
    rf"\bthe ({_FEATURE_NAME}) (?:{_PREDICATE_VERBS})\b",
    rf"\b(?:{_OPINION_VERBS}) the ({_FEATURE_NAME})(?= (?:{_STOP_WORDS})\b| *(?:[.,;!?\r\n]|\z))",
)
_SENTENCE_END = r"[.!?;\n]+| but "

# Limits on the number and size of the sentences that are broadcast.
_MAX_COMMON_SENTENCES = 100_000
_MAX_COMMON_SENTENCE_BYTES = 200


class SentenceRatingModel(StarsModel):
    """Predicts a star rating from a sentence's text alone."""

    name = "wording"

    @staticmethod
    def tokens() -> Column:
        return text_tokens()


def find_features(reviews: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Return each ``feature`` with opinions in at least ``min_reviews`` reviews, and that count as ``verdicts``.

    The threshold is an absolute count, so a small app keeps its features however large other apps grow.
    """
    candidates = F.concat(
        *(
            F.regexp_extract_all(F.lower("content_text"), F.lit(pattern), 1)
            for pattern in _OPINION_PATTERNS
        )
    )
    return materialize(
        repartition_small_scan(reviews)
        .select(F.explode(F.array_distinct(candidates)).alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("verdicts"))
        .filter(F.col("verdicts") >= min_reviews)
    )


def find_mentions(reviews: DataFrame, features: DataFrame) -> DataFrame:
    """Return the ordered ``mentions``, each with its ``sentence`` and ``feature``, for every ``seq`` that has any.

    Word n-grams are joined to the features. Mentions contained in a longer mention are dropped.
    """

    def extract_candidates(df: DataFrame) -> DataFrame:
        sentences_df = df.select(
            "seq", F.posexplode(_sentences()).alias("sentence", "text")
        )
        tokenized_df = sentences_df.select(
            "seq", "sentence", words(F.col("text")).alias("words")
        )
        ngrams_df = explode_ngrams(tokenized_df, _MAX_FEATURE_WORDS).withColumnRenamed(
            "phrase", "feature"
        )
        return apply_bloom_filter(ngrams_df, features, "feature")

    sortable_mention = F.struct("sentence", "start", -F.col("end"), "end", "feature")
    matches_df = (
        HotKeys.of(reviews, "feature", expand=extract_candidates)
        .join(
            extract_candidates(repartition_small_scan(reviews)),
            features.select("feature"),
            spread_by="seq",
            how="left_semi",
        )
        .groupBy("seq")
        .agg(F.sort_array(F.collect_list(sortable_mention)).alias("found"))
    )

    def is_maximal_match(mention: Column, index: Column) -> Column:
        # Only this many preceding n-grams can start close enough to contain the mention.
        lookback = F.least(index, F.lit(_MAX_FEATURE_WORDS**2))
        return ~F.exists(
            F.slice("found", index - lookback + 1, lookback),
            lambda other: (other["sentence"] == mention["sentence"])
            & (other["end"] >= mention["end"]),
        )

    return matches_df.select(
        "seq", F.filter("found", is_maximal_match).alias("mentions")
    )


def feature_sentiment(reviews: DataFrame) -> DataFrame:
    """Count the total, positive and negative sentences that mention each feature, per app.

    ``net_sentiment`` ranges from -1 (all negative) to 1 (all positive). ``mean_score`` is the average
    score of the reviews that contain the sentences.
    """
    mentions_df, metrics = materialize_with_metrics(
        _extract_masked_mentions(reviews), rows=F.count("*")
    )
    # Sentences often repeat across reviews, so deduplicate them before training and scoring.
    sentence_counts_df = materialize(
        mentions_df.groupBy("content_text", "score").count()
    )
    model = SentenceRatingModel.fit(sentence_counts_df, weight="count")
    distinct_df = sentence_counts_df.groupBy("content_text").agg(
        F.first("score").alias("score"), F.sum("count").alias("count")
    )
    predictions_df = model.score(distinct_df).select(
        "content_text", "count", "predicted"
    )
    stars = F.col("predicted")
    num_positive = F.count_if(stars >= POSITIVE_STARS_THRESHOLD)
    num_negative = F.count_if(stars < NEGATIVE_STARS_THRESHOLD)
    return (
        _with_predictions(mentions_df, predictions_df, metrics["rows"])
        .groupBy("app_id", "feature")
        .agg(
            F.count("*").alias("mentions"),
            num_positive.alias("praised"),
            num_negative.alias("criticized"),
            ((num_positive - num_negative) / F.count("*")).alias("net_sentiment"),
            F.avg(F.when(is_rated(), F.col("score"))).alias("mean_score"),
        )
    )


def _with_predictions(
    mentions: DataFrame, predictions: DataFrame, num_mentions: int
) -> DataFrame:
    """Join each mention to its sentence's ``predicted`` rating. Only rare or long sentences are shuffled."""
    is_short = F.octet_length("content_text") <= _MAX_COMMON_SENTENCE_BYTES
    is_common = is_short & (F.col("count") > num_mentions // _MAX_COMMON_SENTENCES)
    predictions, metrics = materialize_with_metrics(
        predictions, most=F.max(F.when(~is_common, F.col("count")))
    )
    common_df = F.broadcast(predictions.filter(is_common))
    unmatched_df = mentions.join(common_df, "content_text", "left_anti")
    return (
        HotKeys.of(unmatched_df, "content_text", at_most=metrics["most"] or 0)
        .join(unmatched_df, predictions.filter(~is_common), spread_by="seq")
        .unionByName(mentions.join(common_df, "content_text"))
    )


def _extract_masked_mentions(reviews: DataFrame) -> DataFrame:
    """Return one row per sentence and mentioned ``feature``, with the sentence as ``content_text``.

    The feature name is masked, so the prediction depends on the opinion rather than on the feature.
    """
    sentence_features = F.array_distinct(
        F.arrays_zip("mentions.sentence", "mentions.feature")
    )
    masked_sentence = F.trim(
        F.replace(F.col("sentences")[F.col("sentence")], "feature", F.lit("feature"))
    )
    return (
        reviews.join(find_mentions(reviews, find_features(reviews)), "seq")
        .withColumn("sentences", _sentences())
        .select(
            "seq",
            "app_id",
            "score",
            "sentences",
            F.inline(sentence_features).alias("sentence", "feature"),
        )
        .select(
            "seq", "app_id", "score", "feature", masked_sentence.alias("content_text")
        )
    )


def _sentences() -> Column:
    return F.split(F.lower("content_text"), _SENTENCE_END)
