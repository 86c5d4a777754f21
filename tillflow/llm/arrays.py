"""NumPy helpers for hashing and ragged arrays.

A ragged array is stored as flat `values` plus offsets, called `bounds`: list i is `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to an unsigned 64-bit value with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists. Each sum is computed independently of adjacent lists."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = bounds[:-1] < bounds[1:]
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def to_list_array(
    values: pa.Array | np.ndarray, list_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group `values` into an Arrow list array by `list_indices`, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(list_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
