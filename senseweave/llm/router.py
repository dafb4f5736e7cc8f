"""Learn a partitioning of a vector space from a nearest-neighbour graph.

See Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (ICLR 2020). Graphs are
adjacency arrays with one row of neighbour indices per node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SMOOTHING_STEPS = 30
_SWAP_STEPS = 8
_TRAINING_STEPS = 400
_BATCH_ROWS = 512


def partition_graph(
    graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Split a graph into balanced partitions with a small edge cut, using recursive bisection."""
    labels = np.zeros(len(graph), np.int64)
    sources = np.repeat(np.arange(len(graph)), graph.shape[1])
    edges = np.hstack([[sources, graph.ravel()], [graph.ravel(), sources]])
    pending = [(np.arange(len(graph)), edges, num_partitions)]
    while pending:
        nodes, edges, count = pending.pop()
        if count > 1:
            is_right = _bisect(
                len(nodes), edges, len(nodes) * (count // 2) // count, rng
            )
            labels[nodes[is_right]] += count // 2
            for mask, sub_count in (
                (~is_right, count // 2),
                (is_right, count - count // 2),
            ):
                sub_edges = edges[:, mask[edges].all(axis=0)]
                pending.append(
                    (nodes[mask], (np.cumsum(mask) - 1)[sub_edges], sub_count)
                )
    return labels


def _bisect(
    size: int, edges: np.ndarray, left_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the right-side mask of a swap-refined spectral cut with ``left_size`` left nodes."""
    sources, targets = edges
    degrees = np.maximum(np.bincount(sources, minlength=size), 1)
    embedding = rng.standard_normal(size)
    for _ in range(_SMOOTHING_STEPS):
        embedding = (
            embedding / 4 + np.bincount(sources, embedding[targets], size) / degrees
        )
        embedding -= np.average(embedding, weights=degrees)
    side = np.ones(size)
    side[np.argsort(embedding)[:left_size]] = -1
    for _ in range(_SWAP_STEPS):
        gains = -side * np.bincount(sources, side[targets], size)
        order = np.argsort(-gains)
        pairs = np.array(
            [
                order[side[order] == sign][: min(left_size, size - left_size)]
                for sign in (-1, 1)
            ]
        )
        # Swap only some pairs per step: neighbours swapped together cancel each other's gain.
        side[pairs[:, : (gains[pairs].sum(axis=0) > 0).sum() // 2]] *= -1
    return side > 0


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which partitions contain a vector's neighbours."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        graph: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> Router:
        """Train with Adam, using the labels of each node and its neighbours as soft targets."""
        mean = vectors.mean(axis=0)
        num_partitions = labels.max() + 1
        std = (vectors - mean).std() or 1.0
        inputs = np.column_stack([(vectors - mean) / std, np.ones(len(vectors))])
        targets = np.column_stack([labels, labels[graph]])
        weights, first_moment, second_moment = np.zeros(
            (3, inputs.shape[1], num_partitions)
        )
        for step in range(1, _TRAINING_STEPS + 1):
            batch = rng.integers(len(inputs), size=_BATCH_ROWS)
            logits = inputs[batch] @ weights
            errors = np.exp(logits - logits.max(axis=1, keepdims=True))
            errors /= errors.sum(axis=1, keepdims=True)
            np.subtract.at(
                errors,
                (np.arange(len(batch))[:, None], targets[batch]),
                1 / len(targets.T),
            )
            gradient = inputs[batch].T @ errors / len(batch)
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            lr = 0.05 * (1 - step / _TRAINING_STEPS)
            weights -= (
                lr * first_moment / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
            )
        scaled_weights = weights[:-1] / std
        return cls(scaled_weights, weights[-1] - mean @ scaled_weights)

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -(vectors @ self.weights + self.biases), axis=1, kind="stable"
        )
