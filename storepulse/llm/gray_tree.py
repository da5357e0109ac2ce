"""A tree index of masked bit patterns over 64-bit codes in Gray order.

Codes that are adjacent in Gray order share most bits. A parent stores the bits common to all its
children, and each child stores only the rest. A search accumulates the Hamming distance as it
descends and prunes a branch once it exceeds the threshold (Tang et al., "Efficient processing
of Hamming-distance-based similarity-search queries over MapReduce", EDBT 2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MAX_FRONTIER_SIZE = 2**16


class Patterns(NamedTuple):
    """Summaries of code groups: each group's mask of fixed bits, their values, and its prefix range.

    A code's prefix (``lead``) is the high bits of its Gray rank. Only codes with equal prefixes are compared.
    """

    mask: np.ndarray
    bits: np.ndarray
    first_lead: np.ndarray
    last_lead: np.ndarray

    @classmethod
    def of_codes(cls, codes: np.ndarray, prefixes: np.ndarray) -> "Patterns":
        """Create one pattern per code, with every bit fixed."""
        return cls(
            np.full(len(codes), ~np.uint64(0)),
            codes.view(np.uint64),
            prefixes,
            prefixes,
        )


def build_tree(leaves: Patterns) -> list[Patterns]:
    """Build the levels of a binary tree over Gray-ordered leaves, root first. Node ``i`` has children ``2i``, ``2i + 1``."""
    levels, children = [], leaves
    while (count := len(children.mask)) > 1:
        starts = np.arange(0, count, 2)
        common_ones = np.bitwise_and.reduceat(children.bits & children.mask, starts)
        common_zeros = np.bitwise_and.reduceat(~children.bits & children.mask, starts)
        max_prefix = np.maximum.reduceat(children.last_lead, starts)
        parents = Patterns(
            common_ones | common_zeros,
            common_ones,
            np.minimum.reduceat(children.first_lead, starts),
            max_prefix,
        )
        levels.append(
            children._replace(mask=children.mask & ~parents.mask.repeat(2)[:count])
        )
        children = parents
    return [children, *reversed(levels)]


def search_tree(
    tree: list[Patterns],
    queries: Patterns,
    max_distance: int,
    *,
    own_leaves: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (query, leaf) pairs that share a prefix and differ in at most ``max_distance`` bits fixed in both.

    Set ``own_leaves`` for a self-join: the queries are the tree's leaves, and each matches only earlier leaves.
    Matches are yielded in batches of bounded size, regardless of the total count.
    """
    count = len(queries.mask)
    stack = (
        [(0, np.arange(count), np.zeros(count, np.int64), np.zeros(count, np.uint8))]
        if len(tree[0].mask)
        else []
    )
    while stack:
        depth, query, node, distance = stack.pop()
        if len(query) > _MAX_FRONTIER_SIZE:
            stack.append(
                (
                    depth,
                    query[_MAX_FRONTIER_SIZE:],
                    node[_MAX_FRONTIER_SIZE:],
                    distance[_MAX_FRONTIER_SIZE:],
                )
            )
            query = query[:_MAX_FRONTIER_SIZE]
            node = node[:_MAX_FRONTIER_SIZE]
            distance = distance[:_MAX_FRONTIER_SIZE]
        level, height = tree[depth], len(tree) - 1 - depth
        differing_bits = (
            (queries.bits[query] ^ level.bits[node])
            & level.mask[node]
            & queries.mask[query]
        )
        distance = distance + np.bitwise_count(differing_bits)
        is_candidate = (
            (distance <= max_distance)
            & (level.first_lead[node] <= queries.last_lead[query])
            & (level.last_lead[node] >= queries.first_lead[query])
        )
        if own_leaves:
            is_candidate &= node << height < query
        query = query[is_candidate]
        node = node[is_candidate]
        distance = distance[is_candidate]
        if not height:
            yield query, node
        elif len(query):
            child = (2 * node[:, None] + np.arange(2)).ravel()
            exists = child < len(tree[depth + 1].mask)
            stack.append(
                (
                    depth + 1,
                    query.repeat(2)[exists],
                    child[exists],
                    distance.repeat(2)[exists],
                )
            )


def label_components(
    num_nodes: int, edge_batches: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component, using union-find."""
    root = np.arange(num_nodes)
    for left, right in edge_batches:
        while (roots_differ := root[left] != root[right]).any():
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
    return root
