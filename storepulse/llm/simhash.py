"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, STOC 2002).

The search reads each text once and never shuffles it. Fingerprints are deduplicated first, so a
large group of duplicates enters the Gray-order index of ``gray_join`` as a single value.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.gray_join import BITS, choose_prefix_bands, find_spanning_edges
from storepulse.llm.texts import map_texts
from storepulse.operators.components import connected_components
from storepulse.operators.skew import HotKeys
from storepulse.sources.scratch import materialize, materialize_with_metrics

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate matching and index layout.

    Attributes:
        shingle_words: words per shingle.
        max_distance: maximum Hamming distance, inclusive, at which two fingerprints match.
        lead_bands: number of prefix bands in each sort order, or ``None`` to choose it from the corpus
            size. More bands mean more sort orders but shorter searches. Does not affect results.
        block_size: fingerprints per block; a unit of work holds two blocks. Does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    lead_bands: int | None = None
    block_size: int = 2**15

    def __post_init__(self) -> None:
        min_bands = 1 if self.lead_bands is None else self.lead_bands
        if min(self.shingle_words, min_bands, self.block_size) < 1:
            raise ValueError(
                "shingle_words, lead_bands and block_size must be at least 1"
            )
        if not 0 <= self.max_distance <= BITS - min_bands:
            raise ValueError(f"max_distance must be from 0 to {BITS - min_bands}")


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    ASCII letters are lower-cased and words are split on ASCII whitespace. Every shingle, including
    duplicates, is hashed with XXH64, and a bit is set if it is set in more than half of the hashes.
    A text shorter than a shingle counts as one shingle. A null text, or one without words, has fingerprint 0.
    """

    def fingerprint_batches(batches: Iterator[list[str]]) -> Iterator[pa.Array]:
        for texts in batches:
            bits = np.array(
                [
                    _majority_bits(text.encode().lower().split(), shingle_words)
                    for text in texts
                ]
            )
            yield pa.array(np.packbits(bits).view("<i8"))

    return map_texts(text, fingerprint_batches, "bigint")


def find_near_duplicate_groups(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    The component id is the smallest ``doc_id`` in the row's connected component, including its own.
    Null and empty texts have fingerprint 0 and are matched as usual. Duplicate rows are preserved.
    Rows with a null id are matched too but never supply the component id, which is null only if all
    ids in the group are. Empty input returns no rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _with_canonical_keys(df, settings).select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate each near-duplicate group to exactly one unchanged row, the one with the smallest id.

    Null ids sort last. Ties are broken by the smallest fingerprint, then by text. Null and empty
    texts belong to the same group. All columns are preserved, regardless of their names.
    """
    is_canonical = _canonical_sort_key(F.col("doc_id")) == F.col("leader")
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct("doc_id").alias("id")
    flagged_df = _with_canonical_keys(df, settings).select(
        join_key, "fingerprint", is_canonical.alias("leads")
    )
    id_stats_df = flagged_df.groupBy("id").agg(
        F.count("*").alias("rows"), F.bool_or("leads").alias("leads")
    )
    duplicate_ids_df, metrics = materialize_with_metrics(
        id_stats_df.filter((F.col("rows") > 1) | ~F.col("leads")),
        ids=F.count("*"),
        shared=F.count_if("leads"),
    )
    if metrics["ids"] <= _MAX_BROADCAST_IDS:
        duplicate_ids_df = F.broadcast(duplicate_ids_df)

    keyed_df = df.select(join_key, F.struct("*").alias("row"))
    deduped_df = keyed_df.join(duplicate_ids_df, "id", "left_anti").select("row")
    if metrics["shared"]:
        # When several rows share an id, the fingerprint is needed to identify the canonical row.
        shared_id_df = keyed_df.join(
            duplicate_ids_df.filter("leads"), "id", "left_semi"
        )
        hashed_df = shared_id_df.withColumn(
            "fingerprint", fingerprint("row.text", settings.shingle_words)
        )
        unique_df = hashed_df.groupBy("id", "fingerprint").agg(
            F.min_by("row", F.struct("row.text")).alias("row")
        )
        deduped_df = deduped_df.union(
            unique_df.join(
                flagged_df.filter("leads").distinct(), ["id", "fingerprint"]
            ).select("row")
        )
    return deduped_df.select("row.*")


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    for batch_start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(
            hashes, "<u8", min(_SHINGLES_PER_BATCH, num_shingles - batch_start)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return 2 * bit_counts > num_shingles


def _canonical_sort_key(doc_id: Column) -> Column:
    """Build the sort key that selects a group's canonical row: id (nulls last), then fingerprint."""
    return F.struct(
        doc_id.isNull().alias("has_no_id"), doc_id.alias("doc_id"), "fingerprint"
    )


def _with_canonical_keys(df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``leader``, the smallest canonical sort key in its group."""
    hashed_df, metrics = materialize_with_metrics(
        df.select(
            "doc_id", fingerprint("text", settings.shingle_words).alias("fingerprint")
        ),
        rows=F.count("*"),
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    prefix_bands = settings.lead_bands or choose_prefix_bands(
        metrics["rows"], settings.max_distance
    )
    edges_df = find_spanning_edges(
        distinct_df, settings.max_distance, prefix_bands, settings.block_size
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = materialize(distinct_df.join(components_df, "fingerprint"))
    sort_key = _canonical_sort_key(F.col("first_id"))
    member_keys_df = HotKeys.of(members_df, "component", at_most=metrics["rows"]).join(
        members_df,
        members_df.groupBy("component").agg(F.min(sort_key).alias("leader")),
        spread_by="fingerprint",
    )
    keys_df = distinct_df.join(
        member_keys_df.select("fingerprint", "leader"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("leader", sort_key).alias("leader"))
    return HotKeys.of(hashed_df, "fingerprint", at_most=metrics["rows"]).join(
        hashed_df, keys_df, spread_by="doc_id"
    )
