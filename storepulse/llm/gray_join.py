"""Hamming-distance similarity self-join on fingerprints, using a distributed Gray-order index.

Spark sorts the fingerprints by Gray rank, splits them into blocks of bounded size and summarises
each block by its common bit pattern. A tree over those patterns prunes entire block pairs. Each
remaining pair is one unit of work, in which the tree search continues down to individual
fingerprints. A large cluster of similar fingerprints simply spans more blocks.

Differences in the leading bits would force a search to visit most branches. To avoid this, the 64
bits are split into bands, some of which must match between similar fingerprints. Each combination
of prefix bands gets its own sort order, in which only fingerprints with equal prefixes are compared.
"""

from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.gray_tree import Patterns, build_tree, search_tree, label_components
from storepulse.sources.scratch import materialize

BITS = 64

# Searching this many fingerprints with the same prefix costs about as much as sorting and shuffling them.
_BREAK_EVEN_PER_PREFIX = 1024


def choose_prefix_bands(num_fingerprints: int, max_distance: int) -> int:
    """Return the number of prefix bands that minimises the estimated join cost.

    A longer prefix needs more sort orders, but fewer fingerprints share it. With a fixed prefix
    length, the cost would grow quadratically with the corpus size.
    """

    def estimate_cost(prefix_bands: int) -> float:
        num_bands = max_distance + prefix_bands
        rows_per_prefix = num_fingerprints / 2 ** (BITS * prefix_bands / num_bands)
        return comb(num_bands, prefix_bands) * (
            1 + rows_per_prefix / _BREAK_EVEN_PER_PREFIX
        )

    return min(range(1, BITS - max_distance + 1), key=estimate_cost)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, prefix_bands: int, block_size: int
) -> DataFrame:
    """Return spanning edges ``(node, neighbour)`` over the distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` would.
    Each unit of work emits fewer edges than it has fingerprints, however many pairs match.
    """
    ranked = _explode_permutations(fingerprints, max_distance, prefix_bands)
    gray_sorted = ranked.repartitionByRange("order", "rank").sortWithinPartitions(
        "order", "rank"
    )
    block_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(block_size)
    )
    entries = materialize(gray_sorted.withColumn("block", block_id))

    block_pairs = _find_candidate_block_pairs(entries, max_distance)
    exploded_pairs = block_pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    candidates = entries.join(exploded_pairs, ["order", "block"]).filter(
        F.col("lead").between(F.col("low"), F.col("high"))
    )

    def find_edges(pair: pa.Table) -> pa.Table:
        return _find_block_pair_edges(pair.sort_by("rank"), max_distance)

    return (
        candidates.drop("low", "high")
        .groupBy("order", "left", "right")
        .applyInArrow(find_edges, "node long, neighbour long")
    )


def _explode_permutations(
    fingerprints: DataFrame, max_distance: int, prefix_bands: int
) -> DataFrame:
    """Return a row per sort order and fingerprint with the permuted ``code``, its Gray ``rank`` and prefix (``lead``)."""
    num_bands = max_distance + prefix_bands
    bands = [
        range(low, high)
        for low, high in pairwise(BITS * i // num_bands for i in range(num_bands + 1))
    ]
    permutations = [
        F.struct(
            F.lit(order_id).alias("order"),
            _permute_bands(
                [*prefix, *(band for band in bands if band not in prefix)]
            ).alias("code"),
            F.lit(BITS - sum(map(len, prefix))).alias("tail_bits"),
        )
        for order_id, prefix in enumerate(combinations(bands, prefix_bands))
    ]
    ranked = fingerprints.select(
        "fingerprint", F.inline(F.array(*permutations))
    ).withColumn("rank", F.col("code"))
    # Each bit of a Gray rank is the parity of the code's bits from the most significant down to that position.
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    return ranked.withColumn("lead", F.expr("shiftright(rank, tail_bits)")).drop(
        "tail_bits"
    )


def _permute_bands(bands: list[range]) -> Column:
    """Concatenate the fingerprint's bit bands in the given order, most significant first."""
    code = F.lit(0).cast("bigint")
    for band in bands:
        value = F.shiftrightunsigned(
            F.shiftleft("fingerprint", BITS - band.stop), BITS - len(band)
        )
        code = F.shiftleft(code, len(band)).bitwiseOR(value)
    return code


def _find_candidate_block_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    """Return block pairs ``left <= right`` the block tree cannot prune, with their shared prefix range ``low`` to ``high``."""
    blocks = entries.groupBy("order", "block").agg(
        F.bitwise_not(F.bit_and("code").bitwiseXOR(F.bit_or("code"))).alias("mask"),
        F.bit_and("code").alias("bits"),
        F.min("lead").alias("first_lead"),
        F.max("lead").alias("last_lead"),
    )

    def find_pairs(summaries: pa.Table) -> pa.Table:
        order, block, mask, bits, first, last = (
            column.to_numpy() for column in summaries.sort_by("block").columns
        )
        patterns = Patterns(mask.view(np.uint64), bits.view(np.uint64), first, last)
        indices = np.arange(len(block))
        matches = [
            (indices, indices),
            *search_tree(build_tree(patterns), patterns, max_distance, own_leaves=True),
        ]
        right, left = (np.concatenate(side) for side in zip(*matches, strict=True))
        prefix_overlap = {
            "low": np.maximum(first[left], first[right]),
            "high": np.minimum(last[left], last[right]),
        }
        return pa.table(
            {
                "order": order[left],
                "left": block[left],
                "right": block[right],
                **prefix_overlap,
            }
        )

    schema = "order int, left long, right long, low long, high long"
    return materialize(blocks.groupBy("order").applyInArrow(find_pairs, schema))


def _find_block_pair_edges(pair: pa.Table, max_distance: int) -> pa.Table:
    """Search the left block's tree with the right block's codes, and return a spanning forest of the matches."""
    codes, prefixes, fingerprints = (
        pair[name].to_numpy() for name in ("code", "lead", "fingerprint")
    )
    num_indexed = int(
        np.count_nonzero(pair["block"].to_numpy() == pair["left"].to_numpy())
    )
    is_self_join = pair["left"][0] == pair["right"][0]
    query_offset = 0 if is_self_join else num_indexed
    tree = build_tree(Patterns.of_codes(codes[:num_indexed], prefixes[:num_indexed]))
    queries = Patterns.of_codes(codes[query_offset:], prefixes[query_offset:])
    matches = search_tree(tree, queries, max_distance, own_leaves=is_self_join)
    root = label_components(
        len(codes), ((query + query_offset, leaf) for query, leaf in matches)
    )
    non_roots = np.flatnonzero(root != np.arange(len(codes)))
    return pa.table(
        {"node": fingerprints[non_roots], "neighbour": fingerprints[root[non_roots]]}
    )
