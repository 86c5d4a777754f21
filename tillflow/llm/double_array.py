"""A double-array trie (Aoe, 1989) of phrases, built and traversed with vectorized operations.

A phrase is a row of word keys, padded with `NO_WORD`. The transition from a state on a symbol leads to slot
`base[state] + symbol`, and is valid if `check` at that slot equals the state. Using whole words as symbols would make
the arrays very sparse, so each word is assigned an id that is encoded as hexadecimal digits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillflow.llm.arrays import lengths_to_bounds

NO_WORD = 0

_DIGIT_BITS = 4
_N_SYMBOLS = 1 << _DIGIT_BITS
_ROOT, _VACANT = 0, -1


def distinct_rows(rows: np.ndarray) -> np.ndarray:
    """Return the distinct rows of a matrix in lexicographic order."""
    rows = rows[np.lexsort(rows.T[::-1])]
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    return rows[is_first]


@dataclass(frozen=True)
class PhraseTrie:
    """`accepts[state]` is the id of the phrase that ends at a state, or -1. A word's id is its index in `words`."""

    words: pd.Index
    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray
    n_phrases: int

    @classmethod
    def of(cls, phrases: np.ndarray) -> PhraseTrie:
        """Build a trie from non-empty phrases, as returned by `distinct_rows`. A phrase's id is its row index."""
        words = pd.Index(np.unique(phrases[phrases != NO_WORD]))
        states, n_slots = np.full(len(phrases), _ROOT), 1
        transitions = []
        for column in phrases.T:
            active = np.flatnonzero(column != NO_WORD)
            word_ids = words.get_indexer(column[active])
            for shift in _digit_shifts(len(words)) if len(active) else ():
                sources = states[active]
                symbols = word_ids >> shift & _N_SYMBOLS - 1
                states[active], n_slots = _assign_slots(sources, symbols, n_slots)
                transitions.append(
                    np.array(
                        [sources, states[active] - symbols, states[active]], np.int32
                    )
                )
        base = np.zeros(n_slots + _N_SYMBOLS, np.int32)
        check = np.full_like(base, _VACANT)
        accepts = np.full_like(base, -1)
        for sources, bases, targets in transitions:
            base[sources], check[targets] = bases, sources
        accepts[states] = np.arange(len(phrases))
        return cls(words, base, check, accepts, len(phrases))

    def count(
        self, windows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the `windows` that start with each phrase, optionally weighted. All windows advance in lockstep."""
        counts = np.zeros(self.n_phrases, np.int64)
        active = np.arange(len(windows))
        states = np.full(len(windows), _ROOT, np.int32)
        for column in windows.T:
            word_ids = self.words.get_indexer(column[active]).astype(np.int32)
            is_match = word_ids >= 0
            for shift in _digit_shifts(len(self.words)):
                targets = self.base.take(states) + (word_ids >> shift & _N_SYMBOLS - 1)
                is_match &= self.check.take(targets) == states
                states = targets
            active = active[is_match]
            states = states[is_match]
            phrase_bins = self.accepts.take(states) + 1
            active_weights = None if weights is None else weights[active]
            counts += np.bincount(phrase_bins, active_weights, self.n_phrases + 1)[
                1:
            ].astype(np.int64)
        return counts


def _digit_shifts(n_words: int) -> range:
    n_digits = max(-(-n_words.bit_length() // _DIGIT_BITS), 1)
    return range((n_digits - 1) * _DIGIT_BITS, -1, -_DIGIT_BITS)


def _assign_slots(
    sources: np.ndarray, symbols: np.ndarray, n_slots: int
) -> tuple[np.ndarray, int]:
    """Assign a slot to each transition of one trie level, and return the slots and the updated slot count.

    Transitions must be grouped by source state and sorted by symbol. A state with several transitions is allocated a
    contiguous range of new slots. States with a single transition fill the gaps in those ranges.
    """
    group_starts = np.flatnonzero(np.diff(sources, prepend=_VACANT))
    n_transitions = np.diff(group_starts, append=len(sources))
    min_symbols = symbols[group_starts]
    spans = symbols[group_starts + n_transitions - 1] - min_symbols + 1
    is_single = spans == 1
    starts = lengths_to_bounds(spans * ~is_single)
    offsets = symbols - np.repeat(min_symbols, n_transitions)

    is_free = np.ones(starts[-1] + is_single.sum(), bool)
    is_free[
        (np.repeat(starts[:-1], n_transitions) + offsets)[
            np.repeat(~is_single, n_transitions)
        ]
    ] = False
    starts = starts[:-1]
    starts[is_single] = np.flatnonzero(is_free)[: is_single.sum()]
    # Reserve the first `_N_SYMBOLS` slots so that no base is negative.
    slots = max(n_slots, _N_SYMBOLS) + np.repeat(starts, n_transitions) + offsets
    return slots, int(slots.max()) + 1
