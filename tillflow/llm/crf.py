"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized across sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillflow.llm.arrays import (
    lengths_to_bounds,
    list_sums,
    parent_indices,
    concat_ranges,
)

# Lower bound on a label's score relative to the word's best label, so that products of potentials don't underflow.
_MIN_LOG_POTENTIAL = -30.0
# Longer sequences are split into chunks that are processed as one batch.
_CHUNK_WORDS = 1024
# Above this many labels, multiplying a chunk's matrices costs more than the sequential steps it saves.
_MAX_CHUNKED_LABELS = 32


@dataclass(frozen=True)
class WordFeatures:
    """The feature ids of each word, stored as a ragged array."""

    numbers: np.ndarray
    bounds: np.ndarray

    def take(self, word_indices: np.ndarray) -> WordFeatures:
        lengths = np.diff(self.bounds)[word_indices]
        return WordFeatures(
            self.numbers[concat_ranges(self.bounds[word_indices], lengths)],
            lengths_to_bounds(lengths),
        )


@dataclass(frozen=True)
class ChainCRF:
    """A CRF with emission weights `weights[label, feature]` and transition scores `transitions[label, next_label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: WordFeatures) -> np.ndarray:
        """Return the emission score of each word for each label."""
        return np.column_stack(
            [list_sums(row[features.numbers], features.bounds) for row in self.weights]
        )

    def marginals(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each word's marginal label probabilities, given its whole sequence."""
        return _normalise_rows(
            np.multiply(*self._forward_backward(_scores_to_potentials(scores), bounds))
        )

    def expectations(
        self, scores: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals and the expected transition counts summed over all sequences."""
        potentials = _scores_to_potentials(scores)
        exp_transitions = np.exp(self.transitions)
        forward, backward = self._forward_backward(potentials, bounds)
        next_indices = np.flatnonzero(np.diff(parent_indices(bounds)) == 0) + 1
        prev_forward = forward[next_indices - 1]
        weighted_backward = potentials[next_indices] * backward[next_indices]
        normalisers = ((prev_forward @ exp_transitions) * weighted_backward).sum(
            axis=1, keepdims=True
        )
        return (
            _normalise_rows(forward * backward),
            (prev_forward / normalisers).T @ weighted_backward * exp_transitions,
        )

    def _forward_backward(
        self, potentials: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each word's scaled forward and backward messages, batching each time step across all chunks."""
        lengths = np.diff(bounds)
        exp_transitions = np.exp(self.transitions)
        chunk_words = (
            _CHUNK_WORDS
            if len(exp_transitions) <= _MAX_CHUNKED_LABELS
            else len(potentials) + 1
        )
        n_chunks = -(-lengths // chunk_words)
        starts = (
            np.repeat(bounds[:-1], n_chunks)
            + concat_ranges(np.zeros_like(n_chunks), n_chunks) * chunk_words
        )
        sizes = np.diff(starts, append=bounds[-1])

        layout = _PackedSequences(sizes)
        packed = layout.packed(potentials)
        forward = packed.copy()
        backward = np.ones_like(packed)
        if (is_split := np.repeat(n_chunks > 1, n_chunks)).any():
            starts = starts[is_split]
            sizes = sizes[is_split]
            n_chunks = n_chunks[n_chunks > 1]
            transfers = _transfer_matrices(
                potentials[concat_ranges(starts, sizes)], sizes, exp_transitions
            )
            chunk_forward, chunk_backward = _chunk_messages(
                transfers, n_chunks, exp_transitions
            )
            forward[layout.places[starts]] *= chunk_forward
            backward[layout.places[starts + sizes - 1]] = chunk_backward
        forward = _normalise_rows(forward)
        for prev_step, next_step in layout.links:
            forward[next_step] = _normalise_rows(
                forward[prev_step] @ exp_transitions * packed[next_step]
            )
        for prev_step, next_step in reversed(layout.links):
            backward[prev_step] = _normalise_rows(
                packed[next_step] * backward[next_step] @ exp_transitions.T
            )
        return forward[layout.places], backward[layout.places]


class _PackedSequences:
    """Time-major layout for variable-length sequences, ordered longest first.

    Each entry of `links` is a pair of slices: the items at one time step that have a successor, and those successors.
    """

    def __init__(self, lengths: np.ndarray):
        self.rank = np.argsort(np.argsort(-lengths, kind="stable"))
        time_steps = concat_ranges(np.zeros_like(lengths), lengths)
        step_bounds = lengths_to_bounds(np.bincount(time_steps))
        self.places = step_bounds[time_steps] + np.repeat(self.rank, lengths)
        link_bounds = zip(
            step_bounds[:-2].tolist(),
            step_bounds[1:-1].tolist(),
            step_bounds[2:].tolist(),
        )
        self.links = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in link_bounds
        ]

    def packed(self, items: np.ndarray) -> np.ndarray:
        packed = np.empty_like(items)
        packed[self.places] = items
        return packed


def _transfer_matrices(
    potentials: np.ndarray, sizes: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Compute each chunk's transfer matrix: the scaled total path weight from each first label to each last label."""
    layout = _PackedSequences(sizes)
    n_labels = len(exp_transitions)
    packed = layout.packed(potentials)[:, None, :]
    products = packed[: len(sizes)] * np.eye(n_labels)
    for _, next_step in layout.links:
        n_active = next_step.stop - next_step.start
        extended = (
            products[:n_active].reshape(-1, n_labels) @ exp_transitions
        ).reshape(n_active, n_labels, -1) * packed[next_step]
        products[:n_active] = extended / extended.sum(axis=(1, 2), keepdims=True)
    return products[layout.rank]


def _chunk_messages(
    transfers: np.ndarray, n_chunks: np.ndarray, exp_transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward message into each chunk's first word and the backward message into its last word."""
    layout = _PackedSequences(n_chunks)
    packed = layout.packed(transfers)
    forward = np.ones(packed.shape[:2])
    backward = np.ones(packed.shape[:2])
    for prev_step, next_step in layout.links:
        forward[next_step] = _normalise_rows(
            np.einsum("ci,cij->cj", forward[prev_step], packed[prev_step])
            @ exp_transitions
        )
    for prev_step, next_step in reversed(layout.links):
        backward[prev_step] = _normalise_rows(
            np.einsum("cij,cj->ci", packed[next_step], backward[next_step])
            @ exp_transitions.T
        )
    return forward[layout.places], backward[layout.places]


def fit_crf(
    features: WordFeatures,
    word_indices: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    n_epochs: int = 1,
    min_steps: int = 120,
    sequence_length: int = 64,
    batch_size: int = 48,
    learning_rate: float = 0.1,
) -> ChainCRF:
    """Fit a CRF by maximizing the likelihood of `labels` with AdaGrad, on shuffled subsequences of `word_indices`.

    `word_indices` index into `features`, and `shape` is `(n_labels, n_features)`. Each epoch visits every word once.
    Training runs for `n_epochs`, or more if needed to reach `min_steps` optimizer steps.
    """
    model = ChainCRF(
        np.zeros(shape, np.float32), np.zeros((shape[0], shape[0]), np.float32)
    )
    weight_grad_squares = np.ones_like(model.weights)
    transition_grad_squares = np.ones_like(model.transitions)
    sequence_starts = np.arange(0, len(word_indices), sequence_length)
    rng = np.random.default_rng(0)
    steps_per_epoch = -(-len(sequence_starts) // batch_size)
    epochs = (
        rng.permutation(sequence_starts)
        for _ in range(max(n_epochs, -(-min_steps // steps_per_epoch)))
    )
    for starts in (
        batch for epoch in epochs for batch in np.array_split(epoch, steps_per_epoch)
    ):
        lengths = np.minimum(sequence_length, len(word_indices) - starts)
        positions = concat_ranges(starts, lengths)
        bounds = lengths_to_bounds(lengths)
        next_indices = np.flatnonzero(np.diff(parent_indices(bounds)) == 0) + 1
        batch_features = features.take(word_indices[positions])
        one_hot = np.eye(shape[0], dtype=np.float32)[labels[positions]]
        marginals, expected_transitions = model.expectations(
            model.scores(batch_features), bounds
        )
        errors = (one_hot - marginals)[parent_indices(batch_features.bounds)]
        feature_ids, inverse = np.unique(batch_features.numbers, return_inverse=True)
        weight_grad = np.stack([np.bincount(inverse, column) for column in errors.T])
        weight_grad_squares[:, feature_ids] += weight_grad**2
        model.weights[:, feature_ids] += (
            learning_rate * weight_grad / np.sqrt(weight_grad_squares[:, feature_ids])
        )
        # Every word contributes to the few transition parameters, so they tolerate a higher learning rate.
        transition_grad = (
            one_hot[next_indices - 1].T @ one_hot[next_indices] - expected_transitions
        )
        transition_grad_squares += transition_grad**2
        model.transitions[...] += (
            10 * learning_rate * transition_grad / np.sqrt(transition_grad_squares)
        )
    return model


def _scores_to_potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_LOG_POTENTIAL)
    )


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.add.reduce(rows, axis=1, keepdims=True)
