"""Find candidate pairs between two blocks of sets within a single task, without emitting rows for rejected pairs.

In a parity bitmap (Sandes, Teodoro and Melo, 2020) each shingle flips one bit, so the Hamming distance between two
bitmaps is a lower bound on the size of the sets' symmetric difference. Using several bits per shingle keeps the bound
within a few percent of the true value for any set size, so pairs just below the threshold are pruned before verification.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import lengths_to_bounds, parent_indices

_MIN_BITMAP_BITS = 256
_BITS_PER_SHINGLE = 4
# Batch sizes that bound task memory: shingles per matrix product, and bitmap words compared at once.
_SHINGLES_PER_PRODUCT = 2048
_WORDS_PER_STEP = 1 << 18


def parity_bitmaps(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the bitmap of each set in a ragged array as 64-bit words. Widths are powers of two to allow XOR folding."""
    widths = 1 << np.ceil(
        np.log2(np.maximum(np.diff(bounds) * _BITS_PER_SHINGLE, _MIN_BITMAP_BITS))
    ).astype(np.int64)
    bit_offsets = lengths_to_bounds(widths)
    set_idx = parent_indices(bounds)
    bit_positions = bit_offsets[set_idx] + (hashes & widths[set_idx] - 1)
    words = np.zeros(bit_offsets[-1] >> 6, np.int64)
    np.bitwise_xor.at(words, bit_positions >> 6, 1 << (bit_positions & 63))
    return pa.ListArray.from_arrays((bit_offsets >> 6).astype(np.int32), words)


def tile_candidates(tile: pa.Table, percent: int) -> pa.Table:
    """Return the pairs `a`, `b` of an `is_first` set and an `is_second` set that may be at least `percent` similar.

    A pair must come from different clusters (`crowd`), have compatible `size` values, share at least as many `prefix`
    shingles as the smaller of its `matches` values, and have `parities` within the Hamming distance bound. When a block
    is joined with itself, each pair is returned once.
    """
    left_rows, right_rows = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_first", "is_second")
    )
    sizes, min_matches, cluster_ids = (
        tile[name].to_numpy() for name in ("size", "matches", "crowd")
    )
    shared_counts = _count_shared_shingles(
        tile["prefix"].combine_chunks(), left_rows, right_rows
    )
    a, b = np.nonzero(
        shared_counts
        >= np.minimum.outer(min_matches[left_rows], min_matches[right_rows])
    )
    a, b = left_rows[a], right_rows[b]
    is_new_pair = (cluster_ids[a] != cluster_ids[b]) & (
        (a < b) | (len(left_rows) + len(right_rows) == len(tile))
    )
    is_candidate = is_new_pair & (
        100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
    )
    a, b = a[is_candidate], b[is_candidate]
    distances = _hamming_distances(tile["parities"].combine_chunks(), a, b)
    is_close = distances * (100 + percent) <= (sizes[a] + sizes[b]) * (100 - percent)
    return pa.table(
        {"a": tile["doc_id"].take(a[is_close]), "b": tile["doc_id"].take(b[is_close])}
    )


def _count_shared_shingles(
    prefixes: pa.ListArray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return a matrix of shared shingle counts between the prefixes at `left_rows` and those at `right_rows`."""
    distinct_shingles, shingle_ids = np.unique(
        prefixes.flatten().to_numpy(), return_inverse=True
    )
    row_idx, (
        batch_ids,
        col_idx,
    ) = prefixes.value_parent_indices().to_numpy(), np.divmod(
        shingle_ids, _SHINGLES_PER_PRODUCT
    )
    shared_counts = np.zeros((len(left_rows), len(right_rows)))
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        incidence = np.zeros(
            (len(prefixes), min(len(distinct_shingles), _SHINGLES_PER_PRODUCT)),
            np.float32,
        )
        incidence[row_idx[batch_ids == batch_id], col_idx[batch_ids == batch_id]] = 1
        shared_counts += incidence[left_rows] @ incidence[right_rows].T
    return shared_counts


def _hamming_distances(
    bitmaps: pa.ListArray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance of each pair of bitmaps, after XOR-folding the wider one to the narrower width."""
    widths = bitmaps.value_lengths().to_numpy()
    pair_widths = np.minimum(widths[a], widths[b])
    distances = np.zeros(len(a), np.int64)
    for width in np.unique(pair_widths).tolist():
        pair_idx = np.flatnonzero(pair_widths == width)
        rows, inverse_idx = np.unique([a[pair_idx], b[pair_idx]], return_inverse=True)
        folded = np.array(
            [
                np.bitwise_xor.reduce(bitmaps[row].values.to_numpy().reshape(-1, width))
                for row in rows
            ]
        )
        for batch in np.array_split(
            np.arange(len(pair_idx)), len(pair_idx) * width // _WORDS_PER_STEP + 1
        ):
            left, right = folded[inverse_idx.reshape(2, -1)[:, batch]].view(np.uint64)
            distances[pair_idx[batch]] = np.bitwise_count(left ^ right).sum(axis=1)
    return distances
