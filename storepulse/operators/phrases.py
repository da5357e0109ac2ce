"""N-gram and Bloom filter helpers for matching known phrases at scale without shuffling every token."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter has at most 2**18 rows of 64 bits. With a million keys, the false positive rate is about 6%.
_BLOOM_FILTER_ROW_BITS = 18


def explode_ngrams(df: DataFrame, max_n: int) -> DataFrame:
    """Explode ``words`` into n-grams of 1 to ``max_n`` words, with ``start``, exclusive ``end`` and ``phrase``.

    Other columns are preserved. N-grams are built as rows because that uses codegen; array lambdas are interpreted.
    """
    other_cols = [name for name in df.columns if name != "words"]
    shifted = (
        F.slice("words", offset + 1, F.size("words")).alias(f"word_{offset}")
        for offset in range(max_n)
    )

    def build_ngram(n: int) -> Column:
        # Null when fewer than n words remain.
        tokens = (F.col("ahead")[f"word_{offset}"] for offset in range(n))
        return reduce(lambda phrase, word: F.concat(phrase, F.lit(" "), word), tokens)

    ngrams = F.array(*map(build_ngram, range(1, max_n + 1)))
    return (
        df.select(
            *other_cols, F.posexplode(F.arrays_zip(*shifted)).alias("start", "ahead")
        )
        .select(*other_cols, "start", F.posexplode(ngrams).alias("last", "phrase"))
        .filter(F.isnotnull("phrase"))
        .select(
            *other_cols,
            "start",
            (F.col("start") + F.col("last") + 1).alias("end"),
            "phrase",
        )
    )


def apply_bloom_filter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may be in ``lookup``. An exact join must follow to remove false positives.

    Only one bit per hashed key is broadcast, so the broadcast size is bounded however large ``lookup`` is.
    """
    key_hash = F.xxhash64(key)
    slot = F.shiftrightunsigned(key_hash, 64 - _BLOOM_FILTER_ROW_BITS)
    bit = key_hash.bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bloom_filter = lookup.groupBy(slot.alias("_slot")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        (slot == F.col("_slot")) & (F.getbit("_bits", bit) == 1),
        "left_semi",
    )
