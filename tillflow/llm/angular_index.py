"""Exact integer inner product search, pruned using the triangle inequality on angles.

If two vectors are at angles `a` and `b` from a reference direction, the smaller angle between them lies between
`|a - b|` and `a + b`. Each reference therefore bounds their cosine, and the tightest bounds, multiplied by both norms,
bound their inner product. Only rows whose bounds overlap the requested score range are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import concat_ranges

LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Margin added to the cosine bounds, about 30 times the worst-case rounding error from angles and norms.
_COSINE_TOLERANCE = 1e-4
# Number of rows with the highest upper bounds to score first. Their top scores narrow the range for the other rows.
_INITIAL_PROBES = 128


def to_padded_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded to the longest list or to `width`, whichever is greater."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 0)), values.dtype)
    matrix.ravel()[
        concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    ] = values
    return matrix


def fit_directions(
    sample: np.ndarray, n_directions: int, n_iterations: int = 8
) -> np.ndarray:
    """Fit unit reference directions to `sample` with spherical k-means. Bounds are tightest near a reference."""
    points = _l2_normalize(sample[sample.any(axis=1)].astype(np.float64))
    if not len(points):
        return np.ones((1, 1))
    directions = points[:n_directions]
    for _ in range(n_iterations):
        sums = np.zeros_like(directions)
        np.add.at(sums, (points @ directions.T).argmax(axis=1), points)
        directions = _l2_normalize(
            np.where(sums.any(axis=1, keepdims=True), sums, directions)
        )
    return directions


def compute_norms_and_angles(
    vectors: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm and its angle to each direction. Zero vectors are orthogonal to every direction."""
    vectors, width = vectors.astype(np.float64), min(
        vectors.shape[1], directions.shape[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        vectors[:, :width] @ directions[:, :width].T / np.maximum(norms, 1)[:, None]
    )
    return norms, np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class AngularIndex:
    """Index of integer `vectors` with their `ids` and `norms`, and one row of `angles` per reference direction."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def bounds(self, norm: float, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's lower and upper score bounds for a query vector with the given `norm` and `angles`."""
        query_angles = angles[:, None]
        min_angle = np.abs(self.angles - query_angles).max(axis=0)
        # A row's minimum angle to the negated query determines its maximum angle to the query.
        min_angle_to_negated = np.abs(
            self.angles - (np.float32(np.pi) - query_angles)
        ).max(axis=0)
        scale = self.norms * norm
        return (
            np.floor((-np.cos(min_angle_to_negated) - _COSINE_TOLERANCE) * scale),
            np.ceil((np.cos(min_angle) + _COSINE_TOLERANCE) * scale),
        )


class VectorSearcher:
    """Searches the `eligible` rows of an index for one query vector. Scores are cached, so no row is scored twice."""

    def __init__(
        self,
        index: AngularIndex,
        query: np.ndarray,
        norm: float,
        angles: np.ndarray,
        eligible: np.ndarray,
    ):
        self._index, self._vector = index, query
        self._least, self._greatest = index.bounds(norm, angles)
        self._is_open = eligible.copy()
        self._rows = np.zeros(0, np.int64)
        self._scores = np.zeros(0, np.int64)

    @property
    def n_scored(self) -> int:
        return len(self._rows)

    def best(self, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` rows with a score in `[low, high]`. Ties go to the smaller id."""
        rows = np.flatnonzero(
            self._is_open & (self._least <= high) & (self._greatest >= low)
        )
        if len(rows) > _INITIAL_PROBES:
            self._score(
                rows[
                    np.argpartition(self._greatest[rows], -_INITIAL_PROBES)[
                        -_INITIAL_PROBES:
                    ]
                ]
            )
            scores = self._best_scored(low, high, k)[1]
            rows = rows[
                self._is_open[rows]
                & (self._greatest[rows] >= (scores[-1] if len(scores) == k else low))
            ]
        self._score(rows)
        return self._best_scored(low, high, k)

    def _score(self, rows: np.ndarray) -> None:
        self._is_open[rows] = False
        vectors = self._index.vectors[rows]
        # Sums wrap on overflow, so they are exact if the true score fits int64. Only check rows whose bounds may not.
        scores = vectors @ self._vector
        fits_int64 = np.ones(len(rows), bool)
        may_overflow = np.flatnonzero(
            (self._least[rows] <= LOWEST) | (self._greatest[rows] >= HIGHEST)
        )
        if len(may_overflow):
            fits_int64[may_overflow] = (
                vectors[may_overflow].astype(object) @ self._vector.astype(object)
                == scores[may_overflow]
            )
        self._rows, self._scores = np.append(self._rows, rows[fits_int64]), np.append(
            self._scores, scores[fits_int64]
        )

    def _best_scored(
        self, low: int, high: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        in_range = np.flatnonzero((self._scores >= low) & (self._scores <= high))
        if len(in_range) > k:
            in_range = in_range[
                self._scores[in_range] >= np.partition(self._scores[in_range], -k)[-k]
            ]
        ids = self._index.ids[self._rows[in_range]]
        scores = self._scores[in_range]
        order = np.lexsort((ids, ~scores))[:k]
        return ids[order], scores[order]
