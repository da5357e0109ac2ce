"""An Aho-Corasick automaton that finds the tokens ending at each position in a text, longest first."""

from collections.abc import Mapping, Sequence

import numpy as np

from storepulse.llm.arrays import PairCache


class TokenAutomaton:
    """Automaton whose states are token prefixes. State 0 is the empty prefix, and token 0 must be the empty token.

    A full transition table would be too large, so transitions are computed lazily and cached.

    Attributes:
        step: transition function from a state and a code point to the next state.
        longest_match: for each state, the longest token that ends there.
        next_match: for each token, the longest token that is a proper suffix of it.
    """

    def __init__(self, tokens: Sequence[str]) -> None:
        self._prefixes = list(
            dict.fromkeys(
                token[:length] for token in tokens for length in range(len(token) + 1)
            )
        )
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        token_indices = {token: index for index, token in enumerate(tokens)}
        self.step = PairCache(self._follow)
        self.longest_match = np.array(
            [_longest_suffix(prefix, token_indices) for prefix in self._prefixes]
        )
        self.next_match = np.array(
            [_longest_suffix(token[1:], token_indices) for token in tokens]
        )

    def _follow(self, state: int, code_point: int) -> int:
        return _longest_suffix(self._prefixes[state] + chr(code_point), self._states)


def _longest_suffix(text: str, indices: Mapping[str, int]) -> int:
    while text not in indices:
        text = text[1:]
    return indices[text]
