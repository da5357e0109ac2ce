"""Queries that run the corpus operators with production settings, given a SparkSession and a table directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import (
    impact_search,
    mixing,
    multi_index,
    pieces,
    quality,
    sharding,
    simhash,
    toxicity,
)
from storepulse.llm.linear import LinearModel
from storepulse.llm.piece_model import PieceModel
from storepulse.llm.pii import PiiTagger
from storepulse.llm.pii_patterns import PATTERN_KINDS
from storepulse.sources.scratch import materialize

SCORE_THRESHOLD = 0.7
NUM_SHARDS = 40
SHARD_OVERHEAD_BYTES = 16
SIMHASH_SETTINGS = simhash.SimHashSettings(shingle_words=3, max_distance=3)
MIX_SETTINGS = mixing.MixSettings(weights=(5, 2, 1), budget=1.5, max_epochs=2)
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Reference implementation of ``exact_top_scores`` in DuckDB SQL. Not intended to scale.
EXACT_TOP_SCORES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector::DOUBLE[], c.vector::DOUBLE[])::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{tables_dir}/{table_name}.parquet")


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the production tokenizer model from ``model_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        Path(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a shard and slot, splitting the corpus in id order into 40 shards of similar byte size."""
    doc_sizes_df = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        sharding.stored_bytes("text", SHARD_OVERHEAD_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    sharded_df = sharding.assign_shards(
        doc_sizes_df, NUM_SHARDS, F.col("size"), [F.col("doc_id")]
    )
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A quarter of the ids are held out of training."""
    docs_df = read_table(spark, tables_dir, "documents")
    is_holdout = _in_fold(2, folds=4)
    model = quality.fit_quality_model(
        docs_df, _read_training_labels(spark, tables_dir, "quality", is_holdout)
    )
    return _score_documents(docs_df, model, is_holdout)


def fit_corpus_toxicity_model(spark: SparkSession, tables_dir: str) -> LinearModel:
    """Train the toxicity model on a corpus, holding out a third of the ids."""
    labels_df = _read_training_labels(
        spark, tables_dir, "toxic", _is_toxicity_holdout()
    )
    return toxicity.fit_toxicity_model(
        read_table(spark, tables_dir, "documents"), labels_df
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its id was held out of training."""
    docs_df = read_table(spark, tables_dir, "documents")
    return _score_documents(
        docs_df, fit_corpus_toxicity_model(spark, tables_dir), _is_toxicity_holdout()
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, tables_dir, "documents"), SIMHASH_SETTINGS
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def hashed_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use the hash index to find 20 approximate nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, tables_dir, "embeddings")
    return multi_index.nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % 20 == 0), k=20
    )


def exact_top_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the exact top 5 integer inner products for each quantized embedding whose id is divisible by 50."""
    embeddings_df = read_table(spark, tables_dir, "embeddings")
    quantized_df = embeddings_df.select(
        "vec_id", impact_search.quantize("embedding", scale=256).alias("embedding")
    )
    return impact_search.top_inner_products(
        quantized_df, quantized_df.filter(F.col("vec_id") % 50 == 0), k=5
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document PII counts by pattern kind, a digest of those spans, and all spans as ``kind:start:end``."""
    docs_df = read_table(spark, tables_dir, "documents")
    tagged_df = docs_df.select(
        "doc_id", PiiTagger.fit(docs_df).spans("text").alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return tagged_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def tokenize_documents(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, token count, digests of the token ids and decoded text, and token ``ids``."""
    encoded_df = docs_df.select(
        "doc_id", pieces.round_trip("text", load_piece_model()).alias("coded")
    )
    return encoded_df.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )


def sentencepiece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, tables_dir, "documents")).drop("ids")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix, with its source's size and target."""
    docs_df = read_table(spark, tables_dir, "documents")
    doc_sizes_df = materialize(
        docs_df.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    copies_df = mixing.with_copy_counts(doc_sizes_df, MIX_SETTINGS, F.col("size"))
    sampled_words = F.col("size") * F.col("copies")
    return copies_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, folds=3)


def _read_training_labels(
    spark: SparkSession, tables_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    return (
        read_table(spark, tables_dir, "labels")
        .filter(~is_holdout)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _score_documents(
    docs_df: DataFrame, model: LinearModel, is_holdout: Column
) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", is_holdout.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
