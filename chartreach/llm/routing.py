"""Learned partitions of a vector space (Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

The k-nearest-neighbour graph of a sample is split into balanced partitions with a small edge cut. A small neural
network then learns to predict the partitions of a vector's neighbours, which extends the partitioning to all vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from chartreach.llm.arrays import softmax

GRAPH_NEIGHBOURS = 15
HIDDEN_UNITS = 128

_ROWS_PER_CHUNK = 512
_SMOOTHING_STEPS = 40
_REFINING_STEPS = 10
_TRAINING_STEPS = 600
_TRAINING_BATCH_SIZE = 256
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """An MLP with one hidden layer. Inputs are L2-normalized, since a query's norm doesn't affect its ranking."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        router = cls(
            rng.normal(size=(dimensions, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros((HIDDEN_UNITS, num_partitions)),
            np.zeros(num_partitions),
        )
        if num_partitions > 1:
            points = l2_normalize(sample)
            neighbours = build_knn_graph(points, min(GRAPH_NEIGHBOURS, len(points) - 1))
            labels = partition_graph(neighbours, num_partitions, rng)
            router._train(points, np.column_stack([labels, labels[neighbours]]), rng)
        return router

    @property
    def partitions(self) -> int:
        return len(self.output_bias)

    def rank(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` partitions for each vector, in descending order of probability."""
        logits = (
            self._hidden(l2_normalize(vectors)) @ self.output_weights + self.output_bias
        )
        return (
            np.argsort(-logits, axis=1, kind="stable")[:, :k]
            if k > 1
            else logits.argmax(axis=1)[:, None]
        )

    def _hidden(self, points: np.ndarray) -> np.ndarray:
        return np.maximum(points @ self.hidden_weights + self.hidden_bias, 0)

    def _train(
        self,
        points: np.ndarray,
        neighbourhood_labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Minimize cross-entropy with Adam, using the partitions of each point and its neighbours as soft labels."""
        parameters = (
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        )
        first_moments, second_moments = (
            [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
        )
        for step in range(1, _TRAINING_STEPS + 1):
            batch = rng.integers(len(points), size=_TRAINING_BATCH_SIZE)
            hidden = self._hidden(points[batch])
            logit_grad = softmax(hidden @ self.output_weights + self.output_bias)
            np.subtract.at(
                logit_grad,
                (np.arange(_TRAINING_BATCH_SIZE)[:, None], neighbourhood_labels[batch]),
                1 / neighbourhood_labels.shape[1],
            )
            hidden_grad = logit_grad @ self.output_weights.T * (hidden > 0)
            gradients = (
                points[batch].T @ hidden_grad,
                hidden_grad.sum(axis=0),
                hidden.T @ logit_grad,
                logit_grad.sum(axis=0),
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for parameter, first_moment, second_moment, gradient in zip(
                parameters, first_moments, second_moments, gradients
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest neighbours by inner product, excluding the point itself."""
    graph = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), _ROWS_PER_CHUNK):
        inner_products = points[start : start + _ROWS_PER_CHUNK] @ points.T
        np.fill_diagonal(inner_products[:, start:], -np.inf)
        graph[start : start + _ROWS_PER_CHUNK] = np.argpartition(
            inner_products, -k, axis=1
        )[:, -k:]
    return graph


def partition_graph(
    neighbours: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to a partition by recursive bisection. Partition sizes differ by at most one."""

    def partition_subgraph(
        num_nodes: int, edges: np.ndarray, num_parts: int
    ) -> np.ndarray:
        labels = np.zeros(num_nodes, np.int64)
        if num_parts > 1:
            num_lower_parts = num_parts // 2
            upper_mask = _bisect(
                num_nodes, edges, num_nodes * num_lower_parts // num_parts, rng
            )
            for side_mask, first_label, num_side_parts in (
                (~upper_mask, 0, num_lower_parts),
                (upper_mask, num_lower_parts, num_parts - num_lower_parts),
            ):
                subgraph_edges = (np.cumsum(side_mask) - 1)[
                    edges[:, side_mask[edges].all(axis=0)]
                ]
                labels[side_mask] = first_label + partition_subgraph(
                    int(side_mask.sum()), subgraph_edges, num_side_parts
                )
        return labels

    directed_edges = np.array(
        [np.arange(len(neighbours)).repeat(neighbours.shape[1]), neighbours.ravel()]
    )
    return partition_subgraph(
        len(neighbours),
        np.hstack([directed_edges, directed_edges[::-1]]),
        num_partitions,
    )


def _bisect(
    num_nodes: int, edges: np.ndarray, lower_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Split the graph by spectral bisection and return a mask of the nodes on the upper side.

    Power iteration approximates the Fiedler vector, which is thresholded to put ``lower_size`` nodes on the lower
    side. The cut is then refined by size-preserving label propagation.
    """
    source, target = edges
    degrees = np.maximum(np.bincount(source, minlength=num_nodes), 1)

    def smooth(values: np.ndarray) -> np.ndarray:
        return values / 2 + np.bincount(source, values[target], num_nodes) / degrees

    def split_by_rank(values: np.ndarray) -> np.ndarray:
        return np.argsort(np.argsort(values, kind="stable")) >= lower_size

    fiedler_vector = rng.normal(size=num_nodes)
    for _ in range(_SMOOTHING_STEPS):
        fiedler_vector = smooth(
            fiedler_vector - np.average(fiedler_vector, weights=degrees)
        )
        fiedler_vector /= np.abs(fiedler_vector).max() or 1
    upper_mask = split_by_rank(fiedler_vector)
    for _ in range(_REFINING_STEPS):
        upper_mask = split_by_rank(
            smooth(upper_mask.astype(float)) - upper_mask / 2 + fiedler_vector / 10
        )
    return upper_mask
