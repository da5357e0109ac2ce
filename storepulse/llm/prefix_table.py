"""Linear-time byte-pair encoding (BPE) using a table of the last token of each prefix.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, that
is, the concatenated pair encodes to the same two tokens. Of all tokens that end at a position,
exactly one is therefore compatible with the last token of the preceding prefix. An Aho-Corasick
automaton enumerates the candidates, a table stores the compatible one, and backtracking through the
table yields the ids (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

from functools import cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa

from storepulse.llm.arrays import (
    PairCache,
    to_code_points,
    concat_ranges,
    lengths_to_offsets,
)
from storepulse.llm.piece_model import PieceType, PieceModel
from storepulse.llm.token_automaton import TokenAutomaton

_NUM_CODE_POINTS = 0x110000
# The first code points that take one, two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)
_NO_PIECE = -1


class PrefixTableEncoder:
    """Per-task BPE encoder with bounded caches.

    Tokens are indices into a list of the model's pieces and their individual characters. Token 0
    represents both the start of a segment and an out-of-vocabulary character.

    Segments are encoded in a vectorized batch, one character of each per step. Each step has a fixed
    overhead however few segments remain, so the ``walked_alone`` longest segments are encoded
    individually. This setting does not affect the output.
    """

    def __init__(self, model: PieceModel, walked_alone: int = 32) -> None:
        self._model = model
        self._walked_alone = walked_alone
        piece_ids = model.ids_of(PieceType.NORMAL)
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in piece_ids.items()
        }
        self._byte_ids = np.array(
            sorted(model.ids_of(PieceType.BYTE).values(), key=model.surface), np.int32
        )

        alphabet = sorted(set("".join(piece_ids)))
        self._tokens = list(dict.fromkeys(["", *piece_ids, *alphabet]))
        self._ids = np.array(
            [piece_ids.get(token, _NO_PIECE) for token in self._tokens], np.int32
        )
        self._lengths = np.array([len(token) or 1 for token in self._tokens])
        self._automaton = TokenAutomaton(self._tokens)

        # Alphabet index 0 is reserved for out-of-vocabulary characters.
        self._letter_numbers = np.zeros(_NUM_CODE_POINTS, np.int32)
        self._letter_numbers[to_code_points("".join(alphabet))] = np.arange(
            1, len(alphabet) + 1
        )
        bigrams = {
            first + second for piece in piece_ids for first, second in pairwise(piece)
        }
        first, second = (
            self._letter_numbers[to_code_points("".join(bigrams))].reshape(-1, 2).T
        )
        self._can_join = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        self._can_join[first, second] = True

        self._history = cache(self._merge_history)
        self._compatible = PairCache(self._stay_apart)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text.

        A merge cannot span two characters that are never adjacent in any piece. The texts are split
        at all such boundaries, and each distinct segment is encoded only once.
        """
        normalized = [self._model.normalized(text) for text in texts]
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        code_points = to_code_points("".join(normalized))
        alphabet_indices = self._letter_numbers[code_points]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._can_join[alphabet_indices[:-1], alphabet_indices[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = [
            None,
            pa.py_buffer(boundaries * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        _, byte_offsets, content = segments.dictionary.buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int64, len(segments.dictionary) + 1)
            // code_points.itemsize
        )
        ids, id_offsets = self._encode_stretches(
            np.frombuffer(content, code_points.dtype, offsets[-1]), offsets
        )

        segment_indices = segments.indices.to_numpy()
        counts = np.diff(id_offsets)[segment_indices]
        all_ids = ids[concat_ranges(id_offsets[segment_indices], counts)]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
            all_ids,
        )

    def _encode_stretches(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the segments delimited by ``offsets``, returning concatenated ids and per-segment id offsets."""
        longest_first = np.argsort(-np.diff(offsets))
        starts = offsets[longest_first]
        stops = offsets[longest_first + 1]
        num_unbatched = self._walked_alone
        last_token = np.zeros(len(code_points), np.int32)
        is_token_end = np.zeros(len(code_points), bool)
        for segment in map(slice, starts[:num_unbatched], stops[:num_unbatched]):
            self._walk_one(
                *(
                    memoryview(values[segment])
                    for values in (code_points, last_token, is_token_end)
                )
            )
        self._walk_many(
            code_points,
            last_token,
            is_token_end,
            starts[num_unbatched:],
            stops[num_unbatched:],
        )

        ends = np.flatnonzero(is_token_end)
        piece_ids = self._ids[last_token[ends]]
        counts = np.ones(len(ends), np.int64)
        unknown = code_points[ends[piece_ids == _NO_PIECE]]
        counts[piece_ids == _NO_PIECE] = np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, unknown, side="right"
        )
        ids = piece_ids.repeat(counts)
        ids[ids == _NO_PIECE] = self._byte_ids[
            np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        return ids, lengths_to_offsets(counts)[np.searchsorted(ends, offsets)]

    def _walk_one(
        self, code_points: memoryview, last_token: memoryview, is_token_end: memoryview
    ) -> None:
        """Fill the last-token table for one segment, then backtrack to mark where its tokens end."""
        automaton, state = self._automaton, 0
        lengths, longest, next_match = map(
            memoryview, (self._lengths, automaton.longest_match, automaton.next_match)
        )
        transition = automaton.step.of_one
        is_compatible = self._compatible.of_one
        for pos, code_point in enumerate(code_points):
            state = transition(state, code_point)
            token = longest[state]
            while not is_compatible(
                last_token[pos - lengths[token]] if lengths[token] <= pos else 0, token
            ):
                token = next_match[token]
            last_token[pos] = token

        end = len(code_points) - 1
        while end >= 0:
            is_token_end[end] = True
            end -= lengths[last_token[end]]

    def _walk_many(
        self,
        code_points: np.ndarray,
        last_token: np.ndarray,
        is_token_end: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        """Run a vectorized ``_walk_one`` over many segments, which must be sorted by descending length."""
        automaton = self._automaton
        states = np.zeros(len(starts), np.int64)
        active_counts = len(starts) - np.cumsum(np.bincount(stops - starts))[:-1]
        for pos, num_active in enumerate(active_counts):
            indices = starts[:num_active] + pos
            states = automaton.step.of_many(states[:num_active], code_points[indices])
            tokens = automaton.longest_match[states]
            while len(indices):
                last_token[indices], lengths = tokens, self._lengths[tokens]
                prev_tokens = last_token[indices - lengths] * (lengths <= pos)
                incompatible = np.flatnonzero(
                    self._compatible.of_many(prev_tokens, tokens) == 0
                )
                indices = indices[incompatible]
                tokens = automaton.next_match[tokens[incompatible]]

        ends = stops - 1
        while len(ends):
            is_token_end[ends] = True
            ends -= self._lengths[last_token[ends]]
            ends, starts = ends[ends >= starts], starts[ends >= starts]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the token boundary, replaying merges by score and leftmost first on ties."""
        if not right:
            return True
        right_steps = self._history(right)
        if not left or not right_steps:
            return bool(right_steps)
        left_steps = self._history(left)
        left_index = right_index = 0
        while True:
            left_score, _, left_suffix = left_steps[left_index]
            right_score, right_prefix, _ = right_steps[right_index]
            boundary_score = self._scores.get(left_suffix + right_prefix, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1

    def _merge_history(self, token: int) -> list[tuple[float, str, str]]:
        """Return (next merge score, first part, last part) per step, or ``[]`` if merges cannot build the token."""
        parts, steps = list(self._tokens[token]), []
        while True:
            scores = [
                self._scores.get(first + second, -inf)
                for first, second in pairwise(parts)
            ]
            best_score = max(scores, default=-inf)
            steps.append((best_score, parts[0], parts[-1]))
            if best_score == -inf:
                return steps if len(parts) == 1 else []
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
