"""Tests for n-gram extraction and the Bloom filter that drops unknown n-grams before a shuffle."""

from pyspark.sql import functions as F

from storepulse.operators.phrases import explode_ngrams, apply_bloom_filter
from tests.support import frame, collect_sorted_rows


def test_explode_ngrams_emits_all_ngrams_up_to_max_length(spark):
    texts = [(size, list("abcab"[:size])) for size in range(6)]
    assert collect_sorted_rows(
        explode_ngrams(frame(spark, "size int, words array<string>", texts), 3)
    ) == [
        (size, start, end, " ".join(words[start:end]))
        for size, words in texts
        for start in range(size)
        for end in range(start + 1, min(start + 3, size) + 1)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(2_000_000).withColumn("key", F.col("id").cast("string"))
    is_known = F.col("id") % 2 == 0
    match_counts = dict(
        collect_sorted_rows(
            apply_bloom_filter(df, df.filter(is_known), "key").groupBy(is_known).count()
        )
    )
    assert match_counts[True] == 1_000_000 and match_counts[False] < 60_000
