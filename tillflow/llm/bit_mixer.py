"""Components of a logistic context mixer (Mahoney, 2005), which predicts a byte one bit at a time.

A gram is a byte n-gram packed into an integer, with the predicted byte least significant. Each component is vectorized
over the eight bits of many grams. Predictions are logits: the log-odds that the bit is 1.
"""

from __future__ import annotations

import numpy as np

from tillflow.llm.arrays import mix64
from tillflow.llm.words import SPACE

_BIT_POSITIONS = np.arange(8)
_MAX_LOGIT = 12.0
# Additive smoothing pseudocount for each bit value.
_PRIOR_COUNT = 0.2
# Context count thresholds that separate the confidence levels. Each level has its own mixer weights.
_CONFIDENCE_THRESHOLDS = np.array([1, 2, 4, 16, 128])
N_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def unpack_gram_bits(grams: np.ndarray) -> np.ndarray:
    """Return the eight bits of each gram's predicted byte, most significant first."""
    return (grams[:, None] >> (7 - _BIT_POSITIONS) & 1).ravel()


def partial_bytes(grams: np.ndarray) -> np.ndarray:
    """For each bit, return the preceding bits of the same byte, prefixed with a 1 bit."""
    return ((grams[:, None] & 255 | 256) >> (8 - _BIT_POSITIONS)).ravel()


def offsets_in_word(grams: np.ndarray, order: int) -> np.ndarray:
    """For each bit, return the offset of its byte within the current word, capped at `order`."""
    in_word = grams[:, None] >> 8 * np.arange(1, order + 1) & 255 != SPACE
    return np.repeat(np.cumprod(in_word, axis=1).sum(axis=1), 8)


class BitPredictor:
    """Hash table of zero and one counts, keyed by the previous `order` bytes and the current partial byte."""

    def __init__(self, order: int, counts: np.ndarray):
        self.order, self.counts = order, counts

    @classmethod
    def empty(cls, order: int, n_contexts: int) -> BitPredictor:
        return cls(order, np.zeros((1 << int(n_contexts).bit_length(), 2), np.float32))

    def slots(self, grams: np.ndarray) -> np.ndarray:
        contexts = np.repeat(
            grams & (1 << 8 * self.order + 8) - 256, 8
        ) | partial_bytes(grams)
        return (mix64(contexts) & np.uint64(len(self.counts) - 1)).astype(np.int64)

    def predict(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each slot's logit and confidence level, where level 0 means an unseen context."""
        zeros, ones = self.counts[slots].T
        logits = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        return logits, np.searchsorted(_CONFIDENCE_THRESHOLDS, zeros + ones, "right")

    def update(
        self, slots: np.ndarray, bits: np.ndarray, frequencies: np.ndarray
    ) -> None:
        np.add.at(
            self.counts.reshape(-1), slots * 2 + bits, frequencies.astype(np.float32)
        )


class GatedMixer:
    """A weighted sum of logits, with one set of weights per gate, learned by online gradient descent (AdaGrad)."""

    def __init__(self, n_gates: int, n_inputs: int, learning_rate: float = 0.04):
        self._weights = np.full((n_gates, n_inputs), 1 / n_inputs)
        self._squares = np.ones((n_gates, n_inputs))
        self._rate = learning_rate

    def mix(self, gates: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return np.clip(
            np.einsum("ij,ij->i", self._weights[gates], inputs), -_MAX_LOGIT, _MAX_LOGIT
        )

    def update(self, gates: np.ndarray, inputs: np.ndarray, errors: np.ndarray) -> None:
        gradient = np.column_stack(
            [
                np.bincount(gates, column * errors, len(self._weights))
                for column in inputs.T
            ]
        )
        self._squares += gradient**2
        self._weights += self._rate * gradient / np.sqrt(self._squares)


class AdaptiveProbabilityMap:
    """A learned per-context correction to the mixer's logit, linearly interpolated between knots."""

    def __init__(self, n_contexts: int, n_knots: int = 25, learning_rate: float = 0.02):
        self._corrections = np.zeros(n_contexts * n_knots)
        self._squares = np.ones(n_contexts * n_knots)
        self._n_knots, self._rate = n_knots, learning_rate

    def _knots(
        self, contexts: np.ndarray, logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        position = (logits + _MAX_LOGIT) / (2 * _MAX_LOGIT) * (self._n_knots - 1)
        lower = np.minimum(position.astype(np.int64), self._n_knots - 2)
        return contexts * self._n_knots + lower, position - lower

    def refine(self, contexts: np.ndarray, logits: np.ndarray) -> np.ndarray:
        lower, fraction = self._knots(contexts, logits)
        return (
            logits
            + self._corrections[lower] * (1 - fraction)
            + self._corrections[lower + 1] * fraction
        )

    def update(
        self, contexts: np.ndarray, logits: np.ndarray, errors: np.ndarray
    ) -> None:
        lower, fraction = self._knots(contexts, logits)
        size = len(self._corrections)
        gradient = np.bincount(lower, errors * (1 - fraction), size) + np.bincount(
            lower + 1, errors * fraction, size
        )
        self._squares += gradient**2
        self._corrections += self._rate * gradient / np.sqrt(self._squares)
