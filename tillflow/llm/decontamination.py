"""Find and remove benchmark passages from training documents, using one FM-index per shard.

Each task indexes its documents one shard at a time and looks up every benchmark window in the index. The benchmark is
broadcast, so the documents are never shuffled, no matter how many of them share a passage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tillflow.llm.arrays import to_list_array, concat_ranges, to_struct_array
from tillflow.llm.fm_index import PADDING, FMIndex
from tillflow.llm.frames import blockwise_arrow_udf, with_struct_fields
from tillflow.llm.words import (
    ALPHANUMERIC_WORD_PATTERN,
    BLOCK_BYTES,
    TokenizedTexts,
    lookup_indices,
    split_words,
)

_SPANS_TYPE = "array<struct<first_word: bigint, n_words: bigint, start_byte: bigint, end_byte: bigint>>"
_FINDINGS_TYPE = f"struct<n_words: bigint, n_hit: bigint, spans: {_SPANS_TYPE}, item_ids: array<string>, clean_text: string>"
# Index symbols: 0 is a word outside the shard's vocabulary, 1 is the document separator, and words start at 2.
_DOCUMENT_END, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The distinct word windows of a set of benchmark items, with the ids of the items that contain each window."""

    vocabulary: pa.Array
    words: np.ndarray
    item_ids: pa.Array
    item_bounds: np.ndarray


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = BLOCK_BYTES,
    max_benchmark_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag every document word that is part of a match of `window` consecutive words from a benchmark item.

    `benchmark` has columns `item_id` and `text`. A non-empty item shorter than `window` forms a single window. Words
    are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased; null text has no words. The
    benchmark is broadcast in chunks of about `max_benchmark_bytes`. Each shard is indexed once, and a task holds one
    chunk at a time. A text is never split across shards, regardless of length. Empty input yields no rows, and an
    empty benchmark flags nothing.

    Preserves all rows, including duplicates, and adds these columns, replacing only those with the same names:

    - `n_words` and `n_hit`: the total and flagged word counts.
    - `spans`: the merged runs of flagged words, as zero-based word and UTF-8 byte offsets.
    - `item_ids`: the distinct ids of the matched items, as sorted strings. An item with a null id flags words but
      isn't listed.
    - `clean_text`: the text with the spans removed, or null for null text. If removing a span creates a new match,
      that is removed too, until no match remains.
    """
    sc = docs.sparkSession.sparkContext
    broadcasts = [
        sc.broadcast(vars(_build_windows(items, window)))
        for items in _split_benchmark(benchmark, max_benchmark_bytes)
    ]

    def load_windows() -> Iterator[_BenchmarkWindows]:
        return (
            _BenchmarkWindows(
                **(
                    broadcast.value
                    if len(broadcasts) == 1
                    else _load_broadcast_uncached(broadcast)
                )
            )
            for broadcast in broadcasts
        )

    flagged_df = with_struct_fields(
        docs,
        blockwise_arrow_udf(
            lambda texts: _decontaminate_shard(texts, load_windows),
            _FINDINGS_TYPE,
            shard_bytes,
        )("text"),
    )
    item_ids = sort_array(array_compact(array_distinct("item_ids")))
    return flagged_df.withColumns(
        {"item_ids": item_ids, "clean_text": coalesce("clean_text", "text")}
    )


def _load_broadcast_uncached(broadcast: Broadcast) -> dict:
    """Load a broadcast from the executor's disk, since `value` would cache it in worker memory indefinitely."""
    path = getattr(broadcast, "_path", None)
    return broadcast.load_from_path(path) if path else broadcast.value


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items in chunks of about `max_bytes` of text. Always yields at least one chunk."""
    items_df = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_chunks = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / max_bytes
    )
    for chunk_id in range(n_chunks):
        yield items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_chunks)) == chunk_id
        ).toArrow()


def _build_windows(items: pa.Table, window: int) -> _BenchmarkWindows:
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_WORD_PATTERN)
    n_windows = np.minimum(words.counts, np.maximum(words.counts - window + 1, 1))
    item_indices = np.repeat(np.arange(len(items)), n_windows)
    positions = concat_ranges(words.bounds[:-1], n_windows)[:, None] + np.arange(window)
    padded_windows = np.where(
        positions < words.bounds[item_indices + 1, None],
        words.ids.take(positions, mode="clip"),
        PADDING,
    )
    distinct_windows, window_ids = np.unique(
        padded_windows, axis=0, return_inverse=True
    )
    sort_order = np.argsort(window_ids, kind="stable")
    item_bounds = np.searchsorted(
        window_ids[sort_order], np.arange(len(distinct_windows) + 1)
    )
    return _BenchmarkWindows(
        words.vocabulary,
        distinct_windows,
        items["item_id"].combine_chunks().take(item_indices[sort_order]),
        item_bounds,
    )


def _decontaminate_shard(
    texts: pa.Array, load_windows: Callable[[], Iterable[_BenchmarkWindows]]
) -> pa.Array:
    """Return a shard's findings. Modified texts are searched again, as a smaller shard, until no match remains."""
    findings = _search_shard(texts, load_windows())
    clean_texts = findings.pop("clean_text")
    changed_rows = [row for row, text in enumerate(clean_texts) if text]
    while changed_rows:
        updated_texts = _search_shard(
            pa.array([clean_texts[row] for row in changed_rows]), load_windows()
        )["clean_text"]
        for row, text in zip(changed_rows, updated_texts):
            clean_texts[row] = clean_texts[row] if text is None else text
        changed_rows = [row for row, text in zip(changed_rows, updated_texts) if text]
    return to_struct_array(
        **findings, clean_text=pa.array(clean_texts, pa.binary()).view(pa.string())
    )


def _search_shard(
    texts: pa.Array, benchmark_chunks: Iterable[_BenchmarkWindows]
) -> dict:
    words = split_words(texts, ALPHANUMERIC_WORD_PATTERN)
    index = FMIndex(np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END))
    span_starts = span_ends = np.zeros(0, np.int64)
    match_tables = []
    for windows in benchmark_chunks:
        window_ids, starts = _find_occurrences(index, words, windows)
        ends = starts + (windows.words[window_ids] != PADDING).sum(axis=1)
        span_starts, span_ends = _merge_ranges(
            words, np.append(span_starts, starts), np.append(span_ends, ends)
        )
        match_tables.append(
            _get_matched_items(words.text_of(starts), window_ids, windows)
        )
    matched_items = pa.concat_tables(match_tables).sort_by("doc")

    doc_indices = words.text_of(span_starts)
    start_bytes = words.starts[span_starts]
    end_bytes = words.ends[span_ends - 1]
    spans = to_struct_array(
        first_word=span_starts - words.bounds[doc_indices],
        n_words=span_ends - span_starts,
        start_byte=start_bytes - words.text_starts[doc_indices],
        end_byte=end_bytes - words.text_starts[doc_indices],
    )
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(doc_indices, span_ends - span_starts, len(texts)).astype(
            np.int64
        ),
        "spans": to_list_array(spans, doc_indices, len(texts)),
        "item_ids": to_list_array(
            matched_items["item_id"].combine_chunks(),
            matched_items["doc"].to_numpy(),
            len(texts),
        ),
        "clean_text": _remove_spans(words, doc_indices, start_bytes, end_bytes),
    }


def _find_occurrences(
    index: FMIndex, words: TokenizedTexts, windows: _BenchmarkWindows
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window id and starting word position of every match in the shard."""
    shard_word_ids = lookup_indices(words.vocabulary, windows.vocabulary)
    symbols = np.append(
        np.where(shard_word_ids < 0, 0, shard_word_ids + _FIRST_WORD), PADDING
    )
    window_ids, starts = index.locate(symbols[windows.words])
    document_ends = words.bounds[1:] + np.arange(len(words.counts))
    return window_ids, starts - np.searchsorted(document_ends, starts)


def _merge_ranges(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each document."""
    if not len(starts):
        return starts, ends
    sort_order = np.argsort(starts)
    starts = starts[sort_order]
    max_ends = np.maximum.accumulate(ends[sort_order])
    is_boundary = (starts[1:] > max_ends[:-1]) | (np.diff(words.text_of(starts)) > 0)
    return starts[np.append(True, is_boundary)], max_ends[np.append(is_boundary, True)]


def _get_matched_items(
    doc_indices: np.ndarray, window_ids: np.ndarray, windows: _BenchmarkWindows
) -> pa.Table:
    doc_indices, window_ids = np.divmod(
        np.unique(doc_indices * len(windows.words) + window_ids),
        max(len(windows.words), 1),
    )
    n_items = np.diff(windows.item_bounds)[window_ids]
    item_ids = windows.item_ids.take(
        concat_ranges(windows.item_bounds[window_ids], n_items)
    )
    return pa.table({"doc": np.repeat(doc_indices, n_items), "item_id": item_ids})


def _remove_spans(
    words: TokenizedTexts,
    doc_indices: np.ndarray,
    start_bytes: np.ndarray,
    end_bytes: np.ndarray,
) -> list[bytes | None]:
    """Return each text with its spans removed, or None if it has no spans, to avoid sending it back to the JVM."""
    clean_texts = [None] * len(words.counts)
    for doc_index in np.unique(doc_indices):
        doc_spans = slice(*np.searchsorted(doc_indices, [doc_index, doc_index + 1]))
        starts = [words.text_starts[doc_index], *end_bytes[doc_spans]]
        ends = [*start_bytes[doc_spans], words.text_starts[doc_index + 1] - 1]
        clean_texts[doc_index] = b"".join(
            words.data[start:end] for start, end in zip(starts, ends)
        )
    return clean_texts
