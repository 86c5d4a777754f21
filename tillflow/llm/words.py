"""Tokenize a block of texts within a task, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import (
    lengths_to_bounds,
    list_sums,
    parent_indices,
    concat_ranges,
    mix64,
)

# Word patterns, applied after lowercasing A-Z. Each pattern treats all non-ASCII characters as word characters.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ALPHABETIC_WORD_PATTERN = r"[^\x00-\x60\x7B-\x7F]+"

SPACE = ord(" ")
# Tasks process texts in blocks of this size to bound memory usage.
BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a block of texts, in order. Text i has words `bounds[i]:bounds[i + 1]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    # The texts' UTF-8 bytes, the start offset of each text, and the start and end offsets of each word.
    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing the word at each of `positions`."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        return hash_strings(self.vocabulary)[self.ids]

    def ids_among(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in the given `vocabulary`, or -1 if it is absent."""
        return lookup_indices(vocabulary, self.vocabulary)[self.ids]


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split `texts` into slices of about `block_bytes`. Texts are never split, so a long one can exceed that size."""
    start_offsets = lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(start_offsets // block_bytes)) + 1),
        len(texts),
    ]
    return (
        slice(int(start), int(end)) for start, end in zip(boundaries, boundaries[1:])
    )


def concat_bytes(
    strings: pa.Array, terminator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate `strings`, each followed by `terminator`, and return the bytes and offsets. Nulls count as empty."""
    if not len(strings):
        return b"", np.zeros(1, np.int64)
    terminated = pc.binary_join_element_wise(
        strings.cast(pa.binary()).fill_null(b""), terminator, b""
    )
    bounds = lengths_to_bounds(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2].slice(0, int(bounds[-1])).to_pybytes(), bounds


def normalize_bytes(data: bytes, pattern: str) -> np.ndarray:
    """Lowercase A-Z in `data` and replace each non-word byte with a space."""
    lowercased = bytes(range(256)).lower()
    translation_table = bytes(
        byte if re.fullmatch(pattern, chr(byte)) else SPACE for byte in lowercased
    )
    return np.frombuffer(data.translate(translation_table), np.uint8)


def split_words(texts: pa.Array, pattern: str) -> TokenizedTexts:
    """Tokenize `texts` using one of the word patterns above, lowercasing A-Z. A null text has no words."""
    data, text_starts = concat_bytes(texts, b" ")
    normalized = normalize_bytes(data, pattern)
    boundaries = np.flatnonzero(np.diff(normalized != SPACE, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    # With the word boundaries as offsets, the array elements alternate between words and separators.
    buffers = [
        None,
        pa.py_buffer(np.append(boundaries, len(normalized)).astype(np.int32)),
        pa.py_buffer(normalized),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(boundaries), buffers).take(
        np.arange(0, len(boundaries), 2)
    )
    encoded = words.dictionary_encode()
    bounds = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        data,
        text_starts,
        starts,
        ends,
    )


def lookup_indices(vocabulary: pa.Array, strings: pa.Array) -> np.ndarray:
    """Return the index of each of `strings` in `vocabulary`, or -1 if it is absent."""
    return pc.index_in(strings, value_set=vocabulary).fill_null(-1).to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by combining the hashes of its (position, byte) pairs."""
    data, bounds = concat_bytes(strings)
    positions = concat_ranges(np.zeros(len(strings), np.int64), np.diff(bounds))
    return mix64(
        list_sums(mix64(positions << 8 | np.frombuffer(data, np.uint8)), bounds)
    )


def continuation_mask(bounds: np.ndarray) -> np.ndarray:
    """Return whether each value of a ragged array, except the very first, is in the same list as the previous one."""
    return np.diff(parent_indices(bounds)) == 0
