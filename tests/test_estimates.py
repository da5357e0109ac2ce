"""Test sketches, histograms and samples against exact counts."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from storepulse.functions.text import MISSING_VALUE_MARKERS
from storepulse.operators import estimates
from storepulse.operators.skew import MAX_GROUP_ROWS_SETTING
from storepulse.queries import estimates as queries
from storepulse.queries import render_sql
from storepulse.sources.tables import APP_REVIEWS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    session_settings,
    make_stored_reviews,
)


def test_distinct_reviewer_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    exact_sql = f"""
        SELECT [NULL, 'app', 'month', 'all'][grouping(app_id, month) + 1] AS level, app_id, month,
               count(*) AS reviews_count, count(DISTINCT user_name) AS reviewers
        FROM (SELECT *, strftime(ts, '%Y-%m') AS month FROM ({render_sql("shared/timed_reviews")}))
        WHERE user_name NOT IN ('', 'A store user')
        GROUP BY GROUPING SETS ((app_id), (month), ())"""
    assert_matches_sql(
        queries.approx_distinct_reviewers(spark, str(awkward_dir)),
        exact_sql,
        awkward_dir,
    )


def test_high_cardinality_estimates_use_bounded_sketches_and_ignore_duplicates(spark):
    reviews = spark.range(120_000).select(
        F.lit("a").alias("app_id"),
        F.concat(F.lit("user "), F.col("id") % 100_001).alias("user_name"),
        F.format_string("2024-0%d-01 00:00:00", F.col("id") % 2 + 1).alias("at_text"),
    )
    sketches = estimates.reviewer_sketches(reviews)
    assert (
        max(
            size for (size,) in collect_sorted_rows(sketches.select(F.length("sketch")))
        )
        < 66_000
    )
    estimated_counts = collect_sorted_rows(
        estimates.estimate_distinct_reviewers(sketches), "level", "month", "reviewers"
    )
    assert [row[2] for row in estimated_counts] == pytest.approx(
        [100_001, 100_001, 60_000, 60_000], rel=0.05
    )

    sketches_with_duplicates = estimates.reviewer_sketches(
        reviews.union(reviews).repartition(5)
    )
    assert (
        collect_sorted_rows(
            estimates.estimate_distinct_reviewers(sketches_with_duplicates),
            "level",
            "month",
            "reviewers",
        )
        == estimated_counts
    )


def test_quantiles_match_exact_nearest_rank_values(spark, awkward_dir):
    reviews = APP_REVIEWS.read(spark, str(awkward_dir))
    groups = defaultdict(list)
    for app_id, votes, text in collect_sorted_rows(
        reviews, "app_id", "thumbs_up_count", "content_text"
    ):
        length = (
            0 if text is None or text in MISSING_VALUE_MARKERS else len(text.strip())
        )
        for group in (("app", app_id), ("all", None)):
            groups[*group, "thumbs_up"].append(votes or 0)
            groups[*group, "length"].append(length)
    expected = [
        (
            *group,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in (50, 90, 99, 100)
            ),
        )
        for group, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(estimates.compute_engagement_quantiles(reviews)), expected
    )


def test_frequent_phrases_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(2)
    rare_words = ["".join(rng.choices("abcdefghé", k=6)) for _ in range(3000)]
    common_phrases = [f"Bad {word}" for word in rare_words[:60]]
    texts = [
        ", ".join(
            rng.choices(rare_words, k=30)
            + rng.choices(common_phrases, weights=range(1, 61), k=5)
        )
        for _ in range(4000)
    ]
    exact_counts = Counter(
        " ".join(pair)
        for text in texts
        for pair in pairwise(text.lower().replace(",", "").split())
    )
    total = exact_counts.total()
    ignored_rows = [
        {"score": score, "content_text": "not counted " * 900} for score in (None, 0, 3)
    ] + [{"score": 1}]
    reviews = make_stored_reviews(
        spark, [{"score": 2, "content_text": text} for text in texts] + ignored_rows
    )

    actual = collect_sorted_rows(estimates.find_frequent_complaint_phrases(reviews))
    assert len(exact_counts) > 100_000
    frequent_phrases = {
        phrase for phrase in exact_counts if exact_counts[phrase] >= 0.002 * total
    }
    assert frequent_phrases and frequent_phrases <= {phrase for phrase, *_ in actual}
    for phrase, occurrences, total_occurrences in actual:
        assert total_occurrences == total
        assert exact_counts[phrase] >= 0.0015 * total
        assert abs(occurrences - exact_counts[phrase]) <= 0.00025 * total


def test_sample_is_uniform_weighted_and_reproducible(spark):
    sizes = {
        None: 400,
        "": 50,
        "few": 3,
        **{f"app {number}": 200 for number in range(30)},
    }
    reviews = make_stored_reviews(
        spark,
        [
            {"app_id": app, "score": position}
            for app in sizes
            for position in range(sizes[app])
        ],
    )

    def collect_sample(df, seed):
        return collect_sorted_rows(
            estimates.sample_reviews_per_app(df, seed=seed), "app_id", "score", "weight"
        )

    sampled_rows = collect_sample(reviews, seed=1)
    assert Counter(app for app, _, _ in set(sampled_rows)) == {
        app: min(size, 50) for app, size in sizes.items()
    }
    assert all(
        weight == sizes[app] / min(sizes[app], 50) for app, _, weight in sampled_rows
    )
    relative_positions = [
        (position + 0.5) / sizes[app]
        for app, position, _ in sampled_rows
        if sizes[app] > 50
    ]
    assert abs(sum(relative_positions) / len(relative_positions) - 0.5) < 1 / math.sqrt(
        len(relative_positions)
    )
    assert (
        collect_sample(reviews.orderBy(F.desc("seq")).repartition(3), seed=1)
        == sampled_rows
        != collect_sample(reviews, seed=2)
    )


def test_large_sample_splits_skewed_key_and_returns_same_rows(spark):
    reviews = spark.range(60_000).selectExpr(
        "id AS seq", "IF(id % 3 = 0, string(id % 50), NULL) AS app_id"
    )
    unsplit_rows = collect_sorted_rows(
        estimates.sample_reviews_per_app(reviews, size=5000)
    )
    assert Counter((app, weight) for _, app, weight in unsplit_rows)[None, 8.0] == 5000
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: "5000"}):
        split_sample = estimates.sample_reviews_per_app(
            reviews.repartition(5), size=5000
        )
        assert collect_sorted_rows(split_sample) == unsplit_rows
    materialized = spark.read.schema("_block int").parquet(*split_sample.inputFiles())
    block_sizes = collect_sorted_rows(
        materialized.filter("_block IS NOT NULL").groupBy("_block").count(), "count"
    )
    assert sum(row_count for (row_count,) in block_sizes) == 40_000 and max(
        block_sizes
    ) < (10_000,)
