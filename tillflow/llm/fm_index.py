"""An FM-index (Ferragina and Manzini, 2000) over one shard of word ids, with batched phrase queries."""

from __future__ import annotations

import numpy as np

from tillflow.llm.arrays import lengths_to_bounds, concat_ranges

# Pads shorter phrases to the common row length.
PADDING = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only 0.

    Each pass sorts only the suffixes that are still tied, so only repeated passages incur additional passes.
    """
    last_index = len(symbols) - 1
    rank = symbols.astype(np.int64)
    suffixes = np.arange(last_index + 1)
    tied_positions = np.arange(last_index + 1)
    prefix_length = 1
    while len(tied_positions):
        tied_suffixes = suffixes[tied_positions]
        keys = (
            rank[tied_suffixes] << 32
            | rank[np.minimum(tied_suffixes + prefix_length, last_index)]
        )
        sort_order = np.argsort(keys)
        suffixes[tied_positions] = tied_suffixes = tied_suffixes[sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        rank[tied_suffixes] = np.maximum.accumulate(tied_positions * is_group_start)
        tied_positions = tied_positions[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
        prefix_length *= 2
    return suffixes


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(
            packed, np.zeros(8 - len(packed) % 8 + 8, np.uint8)
        ).view("<u8")
        self._ones_before = lengths_to_bounds(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree stored level by level, least significant bit first.

    Each level stably partitions the symbols by one bit, zeros first, so they are sorted after the last level.
    Traversing the levels from a position therefore gives the number of smaller symbols plus the symbol's rank there.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the stable sort index of each of `symbols` at its position. Defaults to the stored symbols."""
        for level, bits in enumerate(self._levels):
            n_ones = bits.rank(positions)
            is_one = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            positions = np.where(is_one, bits.n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """Phrase index over a sequence of positive integers that stores neither the sequence nor its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = 8):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(terminated)
        is_sampled = suffixes % sample_interval == 0
        self._n_rows = len(terminated)
        self._greatest = terminated.max()
        self._preceding = WaveletTree(terminated[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search and return the start and size of the suffix array range for each row of `phrases`."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._n_rows)
        high[((phrases == 0) | (phrases > self._greatest)).any(axis=1)] = 0
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((low < high) & (symbols != PADDING))
            low[active] = self._preceding.sorted_place(low[active], symbols[active])
            high[active] = self._preceding.sorted_place(high[active], symbols[active])
        return low, high - low

    def locate(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every occurrence, by LF-mapping back to a sampled suffix."""
        first_rows, counts = self.search(phrases)
        rows = concat_ranges(first_rows, counts)
        starts = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_place(rows[~is_sampled])
            n_steps = n_steps + 1
        return np.repeat(np.arange(len(phrases)), counts), starts
