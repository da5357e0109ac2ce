"""Tests for model accuracy on held-out rows. The review texts built here are synthetic."""

import json
import random
import re
from datetime import datetime, timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from storepulse.models.forecast import review_volume_forecast
from storepulse.models.product_features import feature_sentiment
from storepulse.models.review_models import LowRatingModel
from storepulse.models.segments import FEATURES, app_segments
from storepulse.models.topics import review_topics
from storepulse.plans.training import train
from storepulse.queries import learning
from storepulse.sources import scratch
from tests.support import (
    START,
    read_part_files,
    collect_sorted_rows,
    session_settings,
    shuffled_rows,
    make_stored_reviews,
)


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def reviews(tables_dir):
    reviews_pdf = (
        pd.read_parquet(f"{tables_dir}/app_reviews.parquet")
        .set_index("seq")
        .sort_index()
    )
    day = reviews_pdf.collected_at.dt.normalize()
    return reviews_pdf.assign(
        recent=day > day.max() - pd.Timedelta(days=90),
        rated=reviews_pdf.score.between(1, 5),
    )


def to_pandas_by_seq(result):
    return result.toArrow().to_pandas().set_index("seq").sort_index()


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_low_rating_classifier_meets_auc_and_brier_thresholds(
    spark, tables_dir, reviews
):
    scored = to_pandas_by_seq(learning.low_rating_classifier(spark, tables_dir))
    assert scored.index.equals(reviews.index[reviews.recent])
    assert scored.low_probability.between(0, 1).all()
    assert (
        scored.low_probability.groupby(reviews.content_text.fillna("")).nunique().max()
        == 1
    )

    labeled = scored[scored.score.between(1, 5)]
    is_low = labeled.score <= 2
    auc = (labeled.low_probability.rank()[is_low].mean() - (is_low.sum() + 1) / 2) / (
        ~is_low
    ).sum()
    base_rate = (reviews.score[reviews.rated & ~reviews.recent] <= 2).mean()
    assert auc >= 0.9
    assert (
        rmse(labeled.low_probability - is_low) ** 2
        <= 0.6 * rmse(base_rate - is_low) ** 2
    )


def test_score_imputation_beats_mean_baseline(spark, tables_dir, reviews):
    imputed = to_pandas_by_seq(learning.impute_missing_scores(spark, tables_dir))
    assert (
        imputed.role
        == np.select([~reviews.rated, reviews.recent], ["missing", "test"], "train")
    ).all()
    assert imputed.predicted_score.between(1, 5).all()
    assert (
        imputed.filled_score
        == imputed.score.where(reviews.rated, imputed.predicted_score)
    ).all()
    test_set = imputed[imputed.role == "test"]
    train_mean = imputed.score[imputed.role == "train"].mean()
    assert rmse(test_set.predicted_score - test_set.score) <= 0.75 * rmse(
        train_mean - test_set.score
    )


def test_helpfulness_model_beats_mean_baseline(spark, tables_dir, reviews):
    scored = to_pandas_by_seq(learning.review_helpfulness_model(spark, tables_dir))
    target = np.log1p(reviews.thumbs_up_count.where(reviews.thumbs_up_count >= 0))
    np.testing.assert_allclose(scored.actual, target[reviews.recent])
    assert (scored.predicted >= 0).all()
    labeled = scored.dropna()
    assert rmse(labeled.predicted - labeled.actual) <= 0.95 * rmse(
        target[~reviews.recent].mean() - labeled.actual
    )


def test_training_excludes_holdout_and_reloaded_model_reproduces_scores(
    spark, tmp_path
):
    train_rows = [
        {"content_text": "awful", "score": 1},
        {"content_text": "lovely", "score": 5},
    ] * 100
    holdout = [("awful", 5), ("lovely", 1), ("unseen", 1), (None, 5), ("", None)] * 300
    holdout_rows = [
        {"content_text": text, "score": score, "collected_at": datetime(2025, 1, 1)}
        for text, score in holdout
    ]
    reviews_df = make_stored_reviews(spark, train_rows + holdout_rows)
    run = train(LowRatingModel, reviews_df, str(tmp_path))

    scores = collect_sorted_rows(run.recent, "seq", "predicted")
    awful_prob, lovely_prob, *unknown_probs = (
        probability for _, probability in scores[:5]
    )
    assert awful_prob > 0.8 > 0.2 > lovely_prob
    assert unknown_probs == pytest.approx([0.5] * 3, abs=0.01)
    reloaded = LowRatingModel.load(f"{run.path}/model")
    assert (
        collect_sorted_rows(
            reloaded.score(reviews_df.where(run.is_recent)), "seq", "predicted"
        )
        == scores
    )
    assert json.loads(read_part_files(f"{run.path}/quality")) == pytest.approx(
        run.quality
    )


def test_segments_have_low_within_cluster_variance(spark, tables_dir):
    apps = learning.app_segments(spark, tables_dir).toArrow().to_pandas()
    points = apps[list(FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(apps.segment) == set(range(5))
    centroids = np.array(
        [points[apps.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == apps.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(apps)), apps.segment].sum()
        <= 0.6 * np.square(points).sum()
    )


def test_identical_apps_share_one_segment(spark):
    rows = [
        {"app_id": app, "score": 4, "thumbs_up_count": -1}
        for app in ["a", "b", None] * 5 + ["few"] * 4
    ]
    segments = collect_sorted_rows(
        app_segments(make_stored_reviews(spark, rows)),
        "app_id",
        "engagement",
        "detail",
        "segment",
    )
    assert segments == [("a", 0.0, 0.0, 0), ("b", 0.0, 0.0, 0)]


def test_forecast_beats_naive_last_week_baseline(spark, tables_dir, reviews):
    forecast = learning.review_volume_forecast(spark, tables_dir).toArrow().to_pandas()
    written_at = pd.to_datetime(
        reviews.at_text, format="%Y-%m-%d %H:%M:%S", errors="coerce"
    )
    day = written_at[
        reviews.app_id.notna() & (written_at <= reviews.collected_at.max())
    ].dt.normalize()
    weekly_counts = pd.crosstab(
        reviews.app_id, ((day - day.max()).dt.days + 27) // 7 + 1
    )
    weekly_counts = weekly_counts[weekly_counts.loc[:, :0].sum(axis=1) > 0]

    actual = forecast.pivot(index="app_id", columns="week_no", values="actual_reviews")
    assert actual.to_dict() == weekly_counts.loc[:, 1:].to_dict()
    baseline = forecast.app_id.map(weekly_counts[0])
    errors = [
        (prediction - forecast.actual_reviews).abs().sum()
        for prediction in (forecast.forecast, baseline)
    ]
    assert errors[0] < 0.8 * errors[1]


def test_forecast_has_no_leakage_from_holdout_weeks(spark):
    days_by_app = {
        "steady": range(140),
        "surging": [*range(140), *[130] * 50],
        "new": [139],
        "misdated": [900],
    }
    rows = [
        {
            "app_id": app,
            "at_text": str(START + timedelta(days=day)),
            "collected_at": START + timedelta(days=150),
        }
        for app in days_by_app
        for day in days_by_app[app]
    ]
    assert collect_sorted_rows(
        review_volume_forecast(make_stored_reviews(spark, rows))
    ) == [
        (app, week, 57 if (app, week) == ("surging", 3) else 7, 7.0)
        for app in ("steady", "surging")
        for week in (1, 2, 3, 4)
    ]


def test_review_topics_recovers_synthetic_themes(spark):
    rng = random.Random(4)
    themes = {
        "pen": ["stylus", "eraser", "ink picker", "lasso"],
        "pay": ["trial", "refund", "checkout", "yearly plan"],
    }
    rows = [
        {
            "app_id": app,
            "score": 4,
            "content_text": "The {} is fine. The {} is fine.".format(
                *rng.sample(features, 2)
            ),
        }
        for app, features in themes.items()
        for _ in range(300)
    ]
    rows += [
        {"app_id": "pen", "content_text": text} for text in (None, "", "great")
    ] * 100
    actual = collect_sorted_rows(
        review_topics(make_stored_reviews(spark, rows)),
        "app_id",
        "theme",
        "share_pct",
        "mean_score",
    )
    assert [
        (app, theme and set(theme.split(", ")), share, score)
        for app, theme, share, score in actual
    ] == [
        ("pay", set(themes["pay"]), 100.0, 4.0),
        ("pen", set(themes["pen"]), 50.0, 4.0),
        ("pen", None, 50.0, None),
    ]


def test_themes_match_feature_lists_in_app_listings(spark, tables_dir):
    themes = {
        theme
        for (theme,) in collect_sorted_rows(
            learning.review_topics(spark, tables_dir), "theme"
        )
        if theme
    }
    descriptions = pd.read_parquet(
        f"{tables_dir}/app_listings.parquet"
    ).description_html.dropna()
    feature_sets = {
        frozenset(re.findall(r"<li[^>]*>([^<]+)", description))
        for description in descriptions
    }
    maximal_sets = {
        features
        for features in feature_sets
        if not any(features < other for other in feature_sets)
    }
    assert {frozenset(theme.split(", ")) for theme in themes} == maximal_sets


def test_sentiment_is_scored_per_feature_in_mixed_review(spark):
    opinion_scores = {"superb": 5, "not bad": 5, "bad": 1, "not superb": 1}
    rows = [
        {
            "app_id": "known",
            "score": score,
            "content_text": f"The {feature} is {opinion}.",
        }
        for feature in ("search", "search bar", "résumé export")
        for opinion, score in opinion_scores.items()
    ] * 200
    mixed_text = (
        "x" * 20_000
        + ". The Search Bar is not bad but the résumé export is bad! Researched."
    )
    rows += [
        {"app_id": "mixed", "score": None, "content_text": text}
        for text in (mixed_text, None, "")
    ]
    result = feature_sentiment(make_stored_reviews(spark, rows)).where(
        "app_id = 'mixed'"
    )
    assert collect_sorted_rows(
        result, "feature", "mentions", "praised", "criticized", "net_sentiment"
    ) == [
        ("résumé export", 1, 0, 1, -1.0),
        ("search bar", 1, 1, 0, 1.0),
    ]


@pytest.mark.parametrize("unrelated", [1_000, 150_000])
def test_small_app_features_and_theme_are_detected_despite_volume_skew(
    spark, unrelated
):
    samples = [
        (5, "The sync is superb. The backup is superb."),
        (1, "The sync is broken. The backup is broken."),
    ]
    rows = [
        {"app_id": "large", "score": score, "content_text": text}
        for score, text in samples
    ] * (unrelated // 2)
    rows += [
        {
            "app_id": "small",
            "score": 1,
            "content_text": "The stylus is broken. I hate the eraser",
        }
    ] * 20
    reviews_df = make_stored_reviews(spark, rows)
    sentiment = collect_sorted_rows(
        feature_sentiment(reviews_df).where("app_id = 'small'"),
        "feature",
        "mentions",
        "praised",
    )
    assert sentiment == [("eraser", 20, 0), ("stylus", 20, 0)]
    themes = collect_sorted_rows(
        review_topics(reviews_df), "app_id", "theme", "reviews_count"
    )
    assert themes == [
        ("large", "backup, sync", unrelated),
        ("small", "eraser, stylus", 20),
    ]


def make_long_reviews(spark):
    """Build 200 reviews of over 200 words, each with two feature mentions."""
    filler = "well " * 200
    texts = {5: f"The sync is superb. The ink picker is superb. {filler}"}
    texts[1] = f"The sync is broken. {filler} the ink picker is broken"
    return make_stored_reviews(
        spark,
        [
            {"app_id": "a", "score": score, "content_text": texts[score]}
            for score in texts
        ]
        * 100,
    )


def run_and_measure_max_shuffle(operator, reviews_df):
    """Run an operator with auto-broadcast disabled and return its result and the most rows shuffled by any step."""
    with session_settings(
        reviews_df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        with patch.object(
            scratch, "materialize", wraps=scratch.materialize
        ) as materialize_spy:
            result = operator(reviews_df)
        return result, max(
            map(
                shuffled_rows,
                [result, *(call.args[0] for call in materialize_spy.call_args_list)],
            )
        )


def test_feature_sentiment_shuffles_only_feature_mentions(spark):
    result, max_shuffled_rows = run_and_measure_max_shuffle(
        feature_sentiment, make_long_reviews(spark)
    )
    assert collect_sorted_rows(result) == [
        ("a", feature, 200, 100, 100, 0.0, 3.0) for feature in ("ink picker", "sync")
    ]
    assert 0 < max_shuffled_rows < 1_000
    # Of the 400 mentions, only the 100 in long sentences are shuffled to join with the star rating for their wording.
    assert 100 <= shuffled_rows(result) < 400


def test_review_topics_shuffles_only_feature_mentions(spark):
    result, max_shuffled_rows = run_and_measure_max_shuffle(
        review_topics, make_long_reviews(spark)
    )
    assert collect_sorted_rows(result) == [
        ("a", "ink picker", "ink picker, sync", 200, 100.0, 3.0)
    ]
    assert 0 < max_shuffled_rows < 1_000


def test_review_topics_assigns_themes_too_large_to_broadcast(spark):
    with patch("storepulse.models.topics._BROADCAST_THEME_BYTES", 0):
        result = review_topics(make_long_reviews(spark))
    assert collect_sorted_rows(result) == [
        ("a", "ink picker", "ink picker, sync", 200, 100.0, 3.0)
    ]
