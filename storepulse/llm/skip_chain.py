"""A skip-chain conditional random field (Sutton and McCallum, 2004).

In addition to the linear chain of adjacent tokens, skip edges connect distant tokens that are
identical or similar. All edges of a type share one potential. The graph has cycles, so marginals are
approximated with loopy belief propagation, and training gradients are computed from those marginals.

Edge potentials only penalize disagreement. A reward for agreement would grow with every occurrence,
so any sufficiently frequent word would be labelled as an entity.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from storepulse.llm.linear import lookup_in_vocabulary

# The iteration count is fixed so that a document's labels never depend on other documents in the batch.
_SWEEPS = 3
_INITIAL_DISAGREEMENT_COST = 6.0
_LEARNING_RATE = 0.7
_L2 = 2e-3
_LEFT, _RIGHT = 0, 1

# Left and right node indices for all edges of one type.
Edges = tuple[np.ndarray, np.ndarray]


class Graph(NamedTuple):
    """Hashed node ``features`` and their ``values`` (one row per template), with edges grouped by type.

    Together the ``skips`` form trees rooted on the left side, ordered from the leaves to the roots.
    """

    features: np.ndarray
    values: np.ndarray
    chains: Sequence[Edges]
    skips: Sequence[Edges]

    @property
    def edges(self) -> list[Edges]:
        """All edges grouped by type: chain edges first, then skip edges."""
        return [*self.chains, *self.skips]


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF with log potentials per label and feature, and per edge type and label pair.

    The last column of ``node_weights`` is fixed at 0 and is used for all out-of-vocabulary features.
    """

    vocabulary: np.ndarray
    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Graph, np.ndarray]],
        vocabulary: np.ndarray,
        num_labels: int,
        epochs: int,
    ) -> "SkipChainCrf":
        """Train on (graph, node labels) batches by maximizing the L2-regularized likelihood with AdaGrad."""
        off_diagonal = np.tile(1 - np.eye(num_labels), (len(batches[0][0].edges), 1, 1))
        crf = cls(
            vocabulary,
            np.zeros((num_labels, len(vocabulary) + 1)),
            -_INITIAL_DISAGREEMENT_COST * off_diagonal,
        )
        parameters = (crf.node_weights, crf.edge_weights)
        squared_gradients = [np.ones_like(weights) for weights in parameters]
        indexed_batches = [
            (graph, crf._columns(graph), labels) for graph, labels in batches
        ]
        for batch in indexed_batches * epochs:
            for weights, sum_sq, gradient in zip(
                parameters, squared_gradients, crf._gradients(*batch), strict=True
            ):
                gradient += _L2 * weights
                sum_sq += gradient**2
                weights -= _LEARNING_RATE * gradient / np.sqrt(sum_sq)
            np.minimum(crf.edge_weights * off_diagonal, 0, out=crf.edge_weights)
        return crf

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label (rows) at each node (columns)."""
        return self._propagate(graph, self._columns(graph))[0]

    def _columns(self, graph: Graph) -> np.ndarray:
        columns = np.full(graph.features.shape, len(self.vocabulary))
        in_vocabulary, indices = lookup_in_vocabulary(self.vocabulary, graph.features)
        columns[in_vocabulary] = indices
        return columns

    def _propagate(
        self, graph: Graph, columns: np.ndarray
    ) -> tuple[np.ndarray, list[list[np.ndarray]]]:
        """Run belief propagation and return node marginals and the left and right cavity beliefs per edge type.

        A cavity belief is an endpoint's belief excluding the message from that edge. Messages are
        fully propagated over the skip edges before every chain update, because synchronous updates
        could make the beliefs of two frequently adjacent words oscillate indefinitely.
        """
        beliefs = np.zeros((len(self.node_weights), columns.shape[1]))
        for indices, values in zip(columns, graph.values, strict=True):
            beliefs += self.node_weights.take(indices, axis=1) * values
        label_offsets = np.arange(len(beliefs))[:, None] * beliefs.shape[1]
        edges = graph.edges
        potentials = np.exp(self.edge_weights)
        messages = [
            np.zeros((2, len(beliefs), len(endpoints[_LEFT]))) for endpoints in edges
        ]

        def get_cavity(kind: int, side: int) -> np.ndarray:
            return _softmax(
                beliefs.take(edges[kind][side], axis=1) - messages[kind][side]
            )

        chains = range(len(graph.chains))
        skips = range(len(graph.chains), len(edges))
        skip_pass = [
            *((kind, _LEFT) for kind in skips),
            *((kind, _RIGHT) for kind in reversed(skips)),
        ]
        sweep = [
            *skip_pass,
            *((kind, _RIGHT) for kind in chains),
            *skip_pass,
            *((kind, _LEFT) for kind in chains),
        ]
        for kind, side in sweep * _SWEEPS + skip_pass:
            unnormalized = (
                potentials[kind] if side == _LEFT else potentials[kind].T
            ) @ get_cavity(kind, 1 - side)
            message = np.log(unnormalized / unnormalized.sum(axis=0))
            delta = message - messages[kind][side]
            np.add.at(
                beliefs.reshape(-1),
                (label_offsets + edges[kind][side]).ravel(),
                delta.ravel(),
            )
            messages[kind][side] = message
        return _softmax(beliefs), [
            [get_cavity(kind, _LEFT), get_cavity(kind, _RIGHT)]
            for kind in range(len(edges))
        ]

    def _gradients(
        self, graph: Graph, columns: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node and edge gradients: expected minus observed counts of features and label pairs."""
        marginals, cavities = self._propagate(graph, columns)
        observed = np.eye(len(marginals))[:, labels]
        num_features = self.node_weights.shape[1]
        errors = np.tile(marginals - observed, len(columns)) * graph.values.ravel()
        node_gradients = np.array(
            [np.bincount(columns.ravel(), error, num_features) for error in errors],
            float,
        )
        node_gradients[:, -1] = 0

        edge_gradients = np.zeros_like(self.edge_weights)
        for kind, (potential, (lefts, rights)) in enumerate(
            zip(np.exp(self.edge_weights), graph.edges, strict=True)
        ):
            left, right = cavities[kind]
            expected = potential * (
                (left / (left * (potential @ right)).sum(axis=0)) @ right.T
            )
            edge_gradients[kind] = expected - observed[:, lefts] @ observed[:, rights].T
        return node_gradients, edge_gradients


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)
