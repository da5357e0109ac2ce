"""Build skip-chain graphs over the candidate PII tokens in texts.

A token is a node if it contains an uppercase letter or a digit, is adjacent to ``@`` or ``_``, or is in
the local part (mailbox) of an email address. Other tokens are fixed to the label ``outside`` and contribute
only through the context features of neighbouring nodes. Caseless scripts therefore have no name nodes.
"""

from collections.abc import Sequence

import numpy as np

from storepulse.llm.arrays import to_code_points, lengths_to_offsets, find_run_starts
from storepulse.llm.pii_patterns import Span
from storepulse.llm.skip_chain import Graph
from storepulse.llm.tokens import DIGIT, LOWER, SYMBOL, Tokens, combine_hashes

TAGGED_KINDS = ("name", "handle", "id", "address")
LABELS = ("outside", "mailbox", *TAGGED_KINDS)

# Role-based mailboxes, which carry no information about a person's name.
_ROLE_MAILBOXES = tuple(
    f"{role}@"
    for role in "admin contact hello help info mail office sales support team".split()
)

_MAILBOX_LABEL = LABELS.index("mailbox")
_SUFFIX_CODE_POINTS = to_code_points("s0123456789")
_MAX_SUFFIX_LENGTH = 4
_MIN_STEM_LENGTH = 4
_SHAPE_TEMPLATES = 6
_MIN_FEATURE_COUNT = 6
_MIN_CUE_PRECISION = 0.85
_MIN_CUE_BATCHES = 10


class MentionGraph:
    """The skip-chain graph for a batch of texts and their regex spans. Edges never cross text boundaries."""

    def __init__(
        self, texts: list[str], pattern_spans: Sequence[Sequence[Span]]
    ) -> None:
        tokens = self._tokens = Tokens(texts)
        self._first_tokens = lengths_to_offsets(tokens.per_text)
        in_pattern, in_mailbox = np.zeros((2, len(tokens)), bool)
        for text_index, spans in enumerate(pattern_spans):
            for kind, start, end in spans:
                in_pattern[self._within(text_index, start, end)] = True
                if kind == "email" and not texts[text_index][
                    start:end
                ].lower().startswith(_ROLE_MAILBOXES):
                    in_mailbox[
                        self._within(
                            text_index, start, texts[text_index].index("@", start)
                        )
                    ] = True

        code_points = to_code_points("\n".join(texts) + "\n")
        starts, ends = lengths_to_offsets([len(text) + 1 for text in texts])[
            tokens.text
        ] + [tokens.start, tokens.end]
        prev_char = code_points[starts - 1]
        next_char = code_points[ends]
        is_candidate = (
            (tokens.kinds != LOWER)
            | (prev_char == ord("@"))
            | (prev_char == ord("_"))
            | (next_char == ord("_"))
        )
        # A mailbox token that also appears as an ordinary word in the same text is not evidence of a name.
        word_keys = combine_hashes(tokens.word, tokens.text)
        in_mailbox[in_mailbox] = ~np.isin(
            word_keys[in_mailbox], word_keys[~is_candidate & ~in_pattern]
        )
        nodes = self._nodes = np.flatnonzero(
            (tokens.kinds != SYMBOL) & (is_candidate & ~in_pattern | in_mailbox)
        )
        self._in_mailbox = in_mailbox[nodes]

        # Two nodes are chained if they are separated by exactly one character other than a newline.
        self._is_chained = np.zeros(len(nodes), bool)
        self._is_chained[1:] = starts[nodes[1:]] - ends[nodes[:-1]] == 1
        self._is_chained &= prev_char[nodes] != ord("\n")
        follows_space = prev_char[nodes] == ord(" ")
        skip_edges, component_ids = self._skips(self._stems(code_points, starts))
        needs_edge = self._is_chained & (component_ids != np.roll(component_ids, 1))
        chain_targets = (
            np.flatnonzero(needs_edge & mask)
            for mask in (follows_space, ~follows_space)
        )
        features = self._features(prev_char[nodes], next_char[nodes], component_ids)
        self.graph = Graph(
            *features, [(targets - 1, targets) for targets in chain_targets], skip_edges
        )

    def labels_of(self, annotations: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return each node's ground-truth label from the per-text spans, ignoring kinds not in ``TAGGED_KINDS``."""
        labels = np.zeros(len(self._tokens), np.int64)
        for text_index, spans in enumerate(annotations):
            for kind, start, end in spans:
                if kind in TAGGED_KINDS:
                    labels[self._within(text_index, start, end)] = LABELS.index(kind)
        return np.where(self._in_mailbox, _MAILBOX_LABEL, labels[self._nodes])

    def spans_of(self, labels: np.ndarray) -> list[list[Span]]:
        """Return each text's spans, ordered by kind and start. Chained nodes with the same label form one span."""
        labels = np.where(self._in_mailbox, _MAILBOX_LABEL, labels)
        run_starts = find_run_starts(labels, np.cumsum(~self._is_chained))
        run_ends = np.append(run_starts, len(labels))[1:] - 1
        tagged_runs = np.flatnonzero(labels[run_starts] > _MAILBOX_LABEL)
        tokens = self._tokens
        spans = [[] for _ in self._tokens.per_text]
        for run in tagged_runs[
            np.argsort(labels[run_starts[tagged_runs]], kind="stable")
        ]:
            first = self._nodes[run_starts[run]]
            last = self._nodes[run_ends[run]]
            span = Span(
                LABELS[labels[run_starts[run]]],
                int(tokens.start[first]),
                int(tokens.end[last]),
            )
            spans[tokens.text[first]].append(span)
        return spans

    def _within(self, text_index: int, start: int, end: int) -> slice:
        """Return the slice of tokens that overlap a span in the given text."""
        first, stop = self._first_tokens[text_index : text_index + 2]
        return slice(
            first + np.searchsorted(self._tokens.end[first:stop], start, side="right"),
            first + np.searchsorted(self._tokens.start[first:stop], end),
        )

    def _features(
        self, prev_char: np.ndarray, next_char: np.ndarray, component_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return feature hashes and values. ``component_ids`` identifies the connected components of the skip edges.

        Within a component, values sum to 1 for each shape template and each distinct context feature.
        Repeated mentions without a context cue therefore neither outweigh a cue nor accumulate into one.
        """
        tokens = self._tokens
        shapes = self._tokens.shape()
        word = {
            offset: tokens.beside(tokens.word, offset, self._nodes)
            for offset in range(-3, 3)
        }
        kinds = {
            offset: tokens.beside(shapes, offset, self._nodes).astype(np.uint8)
            for offset in range(-1, 2)
        }
        repeats_nearby = (
            (word[0] == word[-1])
            | (word[0] == word[1])
            | (word[0] == word[-2])
            | (word[0] == word[2])
        )
        shape_features = [
            (repeats_nearby,),
            (word[0],),
            (shapes[self._nodes],),
            (prev_char, kinds[0]),
            (next_char, kinds[0]),
            (kinds[-1], kinds[0], kinds[1]),
        ]
        context_features = [
            (word[-1], kinds[0]),
            (word[1], kinds[0]),
            (word[-2], word[-1]),
            (word[-2], word[-1], kinds[0]),
            (word[-2], kinds[-1], kinds[0]),
            (word[-3], word[-2], word[-1]),
            (word[-3], word[-2], kinds[-1], kinds[0]),
            (word[1], word[2]),
            (kinds[0], kinds[1], word[2]),
        ]
        hashes = np.array(
            [
                combine_hashes(*parts, i)
                for i, parts in enumerate([*shape_features, *context_features], start=1)
            ]
        )
        values = [_inverse_group_sizes(component_ids)] * len(shape_features)
        values += [
            _inverse_group_sizes(combine_hashes(context, component_ids))
            for context in hashes[len(shape_features) :]
        ]
        # A mailbox token's label is known, so pin it by setting all its features to the same constant.
        return np.where(self._in_mailbox, np.uint64(0), hashes), np.where(
            self._in_mailbox, 1.0, values
        )

    def _stems(self, code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash each node's word after stripping a trailing "s" or digits, as in "Okoros" and "okoro84"."""
        tokens = self._tokens
        lengths = tokens.end - tokens.start
        to_strip = self._nodes[tokens.first_kind[self._nodes] != DIGIT]
        for _ in range(_MAX_SUFFIX_LENGTH):
            last_char = code_points[starts[to_strip] + lengths[to_strip] - 1]
            to_strip = to_strip[
                np.isin(last_char, _SUFFIX_CODE_POINTS)
                & (lengths[to_strip] > _MIN_STEM_LENGTH)
            ]
            lengths[to_strip] -= 1
        return tokens.stem(lengths)[self._nodes]

    def _skips(
        self, stems: np.ndarray
    ) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Build skip edges from a word's first occurrence to its repeats, then between first occurrences sharing a stem.

        A star topology keeps the edge count linear in the nodes, and evidence reaches every mention in
        a few iterations. Also returns each node's component id: the first node of its connected component.
        """
        text_indices = self._tokens.text[self._nodes]
        members = np.arange(len(text_indices))
        component_ids = np.arange(len(text_indices))
        edges = []
        for keys in (self._tokens.word[self._nodes], stems):
            members = members[np.lexsort((members, keys[members]))]
            starts = find_run_starts(keys[members], text_indices[members])
            hubs = members[starts].repeat(np.diff(starts, append=len(members)))
            edges.append((hubs[hubs != members], members[hubs != members]))
            component_ids[members], members = hubs, members[starts]
        return edges, component_ids[component_ids]


def select_features(batches: Sequence[tuple[Graph, np.ndarray]]) -> np.ndarray:
    """Return the sorted hashes of frequent shape features and of context features that predict PII with high precision.

    Other context features would learn spurious weights, which accumulate over a long document.
    """
    features = np.hstack([graph.features for graph, _ in batches])
    values = np.hstack([graph.values for graph, _ in batches])
    is_pii = np.concatenate([labels for _, labels in batches]) > 0
    keys, key_indices = np.unique(features, return_inverse=True)
    counts, pii_counts = (
        np.bincount(key_indices.ravel(), weights.ravel())
        for weights in (values, values * is_pii)
    )
    # Each text is in one batch, so requiring several batches stops a single repetitive text from creating a cue.
    _, batch_counts = np.unique(
        np.concatenate([np.unique(graph.features) for graph, _ in batches]),
        return_counts=True,
    )
    is_eligible = (pii_counts >= _MIN_CUE_PRECISION * counts) & (
        batch_counts >= min(_MIN_CUE_BATCHES, len(batches))
    )
    is_eligible[key_indices[:_SHAPE_TEMPLATES]] = True
    return keys[is_eligible & (counts >= _MIN_FEATURE_COUNT)]


def _inverse_group_sizes(keys: np.ndarray) -> np.ndarray:
    _, groups, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    return 1 / sizes[groups]
