"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from chartreach.llm.arrays import RaggedArray, lengths_to_offsets, softmax


@dataclass(frozen=True)
class SequenceBatch:
    """A batch of sequences. ``items`` holds the item ids per sequence, and ``features`` the feature ids per item."""

    items: RaggedArray
    features: RaggedArray


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with emission weights ``weights[label, feature]`` and scores ``transitions[from_label, to_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Iterable[tuple[SequenceBatch, np.ndarray]],
        num_labels: int,
        num_features: int,
        learning_rate: float = 0.05,
        transition_rate: float = 0.5,
    ) -> LinearChainCrf:
        """Train by maximising the log-likelihood of the true labels, with one AdaGrad step per batch."""
        model = cls(
            np.zeros((num_labels, num_features), np.float32),
            np.zeros((num_labels, num_labels)),
        )
        param_groups = (
            (model.weights, learning_rate),
            (model.transitions, transition_rate),
        )
        accumulators = [np.ones_like(params) for params, _ in param_groups]
        for batch, labels in batches:
            for (params, rate), accumulator, grad in zip(
                param_groups, accumulators, model.gradients(batch, labels)
            ):
                accumulator += grad**2
                params += rate * grad / np.sqrt(accumulator)
        return model

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return the marginal probability of each label at each position, given the whole sequence."""
        forward, _, backward = self._forward_backward(batch)
        return _normalize_rows(forward * backward)

    def gradients(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and transitions: observed minus expected counts."""
        forward, emissions, backward = self._forward_backward(batch)
        observed = np.eye(len(self.weights))[labels]
        residuals = observed - _normalize_rows(forward * backward)
        item_residuals = (
            np.bincount(batch.items.values, residual, len(batch.features))
            for residual in residuals.T
        )
        weight_grads = [
            np.bincount(
                batch.features.values,
                residual.repeat(batch.features.lengths),
                self.weights.shape[1],
            )
            for residual in item_residuals
        ]

        edges = np.flatnonzero(np.diff(batch.items.owners()) == 0)
        left = forward[edges]
        right = (emissions * backward)[edges + 1]
        exp_transitions = np.exp(self.transitions)
        left /= ((left @ exp_transitions) * right).sum(axis=1, keepdims=True)
        return np.array(weight_grads), observed[edges].T @ observed[
            edges + 1
        ] - exp_transitions * (left.T @ right)

    def _forward_backward(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's forward message, emission potentials and backward message, up to a scale factor.

        Forward messages include the emission at their own position. Internally, positions are packed in time-major
        order with the longest sequences first, so each time step of the batch is one contiguous slice.
        """
        scores = [
            batch.features.sums(label_weights[batch.features.values], float)
            for label_weights in self.weights
        ]
        lengths = batch.items.lengths
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        time_steps = np.arange(len(batch.items.values)) - batch.items.offsets[
            :-1
        ].repeat(lengths)
        step_offsets = lengths_to_offsets(np.bincount(time_steps))
        packed_idx = step_offsets[time_steps] + length_ranks.repeat(lengths)
        item_ids = np.empty_like(batch.items.values)
        item_ids[packed_idx] = batch.items.values

        emissions = softmax(np.column_stack(scores)).take(item_ids, axis=0)
        exp_transitions = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        ones = np.ones((len(exp_transitions), 1))
        step_offsets = step_offsets.tolist()
        for prev_start, start, stop in zip(
            step_offsets, step_offsets[1:], step_offsets[2:]
        ):
            message = forward[start:stop]
            message *= forward[prev_start : prev_start + stop - start].dot(
                exp_transitions
            )
            message /= message.dot(ones)
        for stop, start, prev_start in zip(
            step_offsets[::-1], step_offsets[-2::-1], step_offsets[-3::-1]
        ):
            message = (emissions[start:stop] * backward[start:stop]).dot(
                exp_transitions.T
            )
            np.divide(
                message,
                message.dot(ones),
                out=backward[prev_start : prev_start + stop - start],
            )
        return (
            forward.take(packed_idx, axis=0),
            emissions.take(packed_idx, axis=0),
            backward.take(packed_idx, axis=0),
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.dot(np.ones((matrix.shape[1], 1)))
