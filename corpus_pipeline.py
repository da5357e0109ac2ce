"""Corpus pipeline from raw documents to token ids: filter toxicity, deduplicate, redact PII, mix sources, tokenize.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
whatever their names, and every stage returns an empty DataFrame for empty input. The stages lower
two session batch sizes unless they are already set; this does not affect the results.
"""

import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import cli, mixing, queries, simhash
from storepulse.llm.pii import PiiTagger
from storepulse.sources.files import get_folder_size, matching_paths, touch
from storepulse.sources.scratch import intermediate_path, releasing_intermediates

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Spark's default batch sizes suit short rows. With whole documents they use tens of megabytes per task.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def _set_default_batch_sizes(spark: SparkSession) -> None:
    for key, value in _SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows scoring below the toxicity threshold, using a model fitted on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    _set_default_batch_sizes(spark)
    return docs.filter(
        queries.fit_corpus_toxicity_model(spark, sf_dir).score("text")
        < queries.SCORE_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Null and empty texts form one group."""
    _set_default_batch_sizes(spark)
    return simhash.drop_near_duplicates(docs, queries.SIMHASH_SETTINGS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed.

    No rows are dropped. Rows with no PII or with null text are unchanged.
    """
    _set_default_batch_sizes(spark)
    redacted_df = docs.select(
        F.struct("*").alias("row"),
        PiiTagger.fit(docs).redacted("text").alias("redacted"),
    )
    n_chars = F.when(
        F.col("redacted") != F.col("row.text"), F.length("redacted")
    ).otherwise(F.col("row.n_chars"))
    updated_row = (
        F.col("row").withField("text", F.col("redacted")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Repeated rows keep their id, and null counts as a source."""
    _set_default_batch_sizes(spark)
    return mixing.mix(docs, queries.MIX_SETTINGS, mixing.word_count("text"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates.

    Returns the token ids with digests of the ids and of the decoded text. Null text has no ids.
    """
    _set_default_batch_sizes(spark)
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(
    spark: SparkSession, sf_dir: str, *, keep_stages: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, then restore the session configuration.

    Each stage's output is materialized as Parquet and deleted once the next one is written, so
    the shared folder never holds more than two copies of the corpus.

    If ``keep_stages`` names a folder, the outputs are kept there as checkpoints, and a later run
    resumes from the last completed stage. Checkpoints are keyed by the documents' path and size.
    Other changes, such as new labels or settings, are not detected and require a new folder.
    """
    checkpoint_dir = keep_stages and f"{keep_stages}/{_corpus_key(spark, sf_dir)}"
    unset_keys = [key for key in _SMALL_BATCH_CONF if spark.conf.get(key, None) is None]
    try:
        return _materialize_stages(STAGES, spark, sf_dir, checkpoint_dir)
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _corpus_key(spark: SparkSession, sf_dir: str) -> str:
    documents_path = posixpath.join(sf_dir, "documents.parquet")
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{documents_path}#{get_folder_size(spark, documents_path)}"
    ).hex


def _materialize_stages(
    stages: Sequence[tuple[str, Stage]],
    spark: SparkSession,
    sf_dir: str,
    kept_in: str | None,
) -> DataFrame:
    if not stages:
        return queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    if kept_in and (
        success_markers := matching_paths(spark, f"{kept_in}/{name}/*/_SUCCESS")
    ):
        return spark.read.parquet(posixpath.dirname(success_markers[0]))
    # Allocate this path outside the block so it survives cleanup. The upstream path is allocated inside and does not.
    path = (
        f"{kept_in}/{name}/{uuid.uuid4().hex}"
        if kept_in
        else intermediate_path(spark, name)
    )
    with releasing_intermediates(spark):
        stage(
            spark, _materialize_stages(upstream_stages, spark, sf_dir, kept_in), sf_dir
        ).write.parquet(path)
    # Some clusters disable Spark's own _SUCCESS marker.
    touch(spark, f"{path}/_SUCCESS")
    return spark.read.parquet(path)


if __name__ == "__main__":
    raise SystemExit(
        cli.run_single_job(
            run,
            keep_stages="folder in which to keep each stage's result, and to resume from",
        )
    )
