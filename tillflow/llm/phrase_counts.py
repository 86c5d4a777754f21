"""Compute exact counts of all frequent phrases in a corpus, using Apriori pruning and double-array tries.

1. Hash phrases of all lengths into buckets (Park, Chen and Yu, 1995). A bucket's count is an upper bound on the count
   of each phrase in it.
2. Keep a phrase as a candidate if its bucket is frequent and both its prefix and suffix are candidates. This never
   prunes a frequent phrase. Build one trie per shard of candidates.
3. Broadcast the tries. Each task matches all positions of its texts in a vectorized traversal and counts the
   accepting states. Sum those counts by shard.

The bucket filter and the tries grow with the corpus, so their sizes are checked before broadcasting. If they are too
large, the phrases are shuffled to the shards instead, and each shard builds its own filter and tries.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tillflow.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    list_sums,
    parent_indices,
    mix64,
)
from tillflow.llm.double_array import NO_WORD, PhraseTrie, distinct_rows
from tillflow.llm.frames import RecordBatches, map_groups_in_arrow, workspace
from tillflow.llm.words import (
    BLOCK_BYTES,
    TokenizedTexts,
    block_slices,
    concat_bytes,
    split_words,
    hash_strings,
)
from tillflow.operators.joins import join_many_to_one
from tillflow.scratch import Stage, materialize
from tillflow.session import settings

UNDETERMINED_LANG = "und"
# Phrases never span these delimiters.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
SEGMENT_WORD_PATTERN = r"[^\x20\x09-\x0D.,;:!?]+"

# Partition sizing: buckets per aggregation task, candidates per trie, and text positions per shard.
_BUCKETS_PER_SLICE = 1 << 22
_CANDIDATES_PER_TRIE = 1 << 17
_WINDOWS_PER_SHARD = 1 << 21
# Number of bucket IDs a task buffers before flushing their counts, and the size of its candidate deduplication cache.
_HELD_PER_TASK = 1 << 21
_PHRASE_COUNTS_SCHEMA = "keys array<bigint>, n_occurrences bigint"
# Limit batches of texts and shard payloads to a block or two. The JVM and Python both hold each batch off-heap and
# retain the allocated memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BLOCK_BYTES)}


def find_frequent_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    max_broadcast_bytes: int = 192 << 20,
) -> DataFrame:
    """Return the phrases of 1 to `max_words` words that occur at least `min_count` times within a `lang`.

    `text` is lowercased (ASCII only), split into segments at punctuation and line breaks, and tokenized on spaces and
    tabs. Occurrences may overlap but never span segments. Words are identified by 64-bit hashes.

    Returns `lang` (`und` if null), `words`, `n_occurrences` and `n_lang_words` (the language's total word count).
    Null or empty texts have no words, long texts are not truncated, duplicate rows are each counted, and other
    columns are not read. Empty input returns no rows. `max_broadcast_bytes` affects the plan but never the result.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2, and min_count at least 1")
    texts = docs.select(
        coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANG)).alias("lang"),
        "text",
    )
    with workspace(docs.sparkSession) as stage, settings(
        docs.sparkSession, _SMALL_BATCH_CONF
    ):
        vocabulary_df = stage(_count_words(texts))
        lang_totals_df = stage(
            vocabulary_df.groupBy("lang").agg(
                F.sum("n_occurrences").alias("n_lang_words")
            )
        )
        n_words = lang_totals_df.agg(F.sum("n_lang_words")).first()[0] or 0
        phrase_counts_df = _count_with_broadcast(
            texts, n_words, max_words, min_count, max_broadcast_bytes, stage
        )
        if phrase_counts_df is None:
            phrase_counts_df = _count_with_shuffle(texts, n_words, max_words, min_count)
        frequent_words_df = stage(
            vocabulary_df.where(col("n_occurrences") >= min_count)
        )
        return materialize(
            join_many_to_one(
                stage(_decode_phrases(stage(phrase_counts_df), frequent_words_df)),
                lang_totals_df,
                "lang",
            )
        )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return one row per language and word, with its hash `key` and `n_occurrences`."""

    def count_partition(batches: RecordBatches) -> RecordBatches:
        for langs, words, keys in _keyed_blocks(batches):
            codes, unique_keys = pd.factorize(keys)
            token_indices = np.empty(len(unique_keys), np.int64)
            token_indices[codes] = np.arange(len(keys))
            lang = langs.take(words.text_of(token_indices))
            word = words.vocabulary.take(words.ids[token_indices]).view(pa.string())
            yield pa.record_batch(
                {
                    "key": unique_keys,
                    "lang": lang,
                    "word": word,
                    "n": np.bincount(codes),
                }
            )

    partial_counts_df = texts.mapInArrow(
        count_partition, "key bigint, lang string, word string, n bigint"
    )
    return partial_counts_df.groupBy("key", "lang", "word").agg(
        F.sum("n").alias("n_occurrences")
    )


def _count_with_broadcast(
    texts: DataFrame,
    n_words: int,
    max_words: int,
    min_count: int,
    max_bytes: int,
    stage: Stage,
) -> DataFrame | None:
    """Return the `keys` and counts of frequent phrases, or None if the filter or the tries exceed `max_bytes`."""
    sc = texts.sparkSession.sparkContext
    n_slices = _num_partitions(2 * n_words, _BUCKETS_PER_SLICE)
    if n_slices * _BUCKETS_PER_SLICE // 8 > max_bytes:
        return None
    bitmap = _build_frequent_bucket_bitmap(texts, n_slices, max_words, min_count)
    n_shards = _num_partitions(
        int(np.bitwise_count(bitmap).sum()), _CANDIDATES_PER_TRIE
    )
    bitmap_broadcast = sc.broadcast(bitmap)
    shards_df = stage(
        _build_candidate_tries(texts, bitmap_broadcast, max_words, n_shards)
    )
    bitmap_broadcast.destroy()
    if (shards_df.agg(F.sum(F.length("trie"))).first()[0] or 0) > max_bytes:
        return None
    tries = {
        shard: sc.broadcast(pickle.loads(trie))
        for shard, trie in shards_df.select("shard", "trie").toLocalIterator()
    }

    def count_partition(batches: RecordBatches) -> RecordBatches:
        counts = {}
        for windows in _iter_window_blocks(batches, max_words):
            for shard, shard_windows in _split_by_shard(
                windows[windows[:, 1] != NO_WORD], n_shards
            ):
                if shard in tries:
                    counts[shard] = PhraseTrie(**tries[shard].value).count(
                        shard_windows
                    ) + counts.get(shard, 0)
        for shard, shard_counts in counts.items():
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "phrases": _to_single_list_array(shard_counts[:0]),
                    "counts": _to_single_list_array(shard_counts),
                }
            )

    def merge_counts(batches: RecordBatches) -> RecordBatches:
        counts = 0
        for batch in batches:
            for flat_phrases, partial_counts in zip(batch["phrases"], batch["counts"]):
                if len(flat_phrases):
                    phrases = flat_phrases.values.to_numpy().reshape(-1, max_words)
                else:
                    counts = partial_counts.values.to_numpy() + counts
        yield _to_phrase_count_batch(phrases, counts, min_count)

    candidates_df = shards_df.select(
        "shard", "phrases", array().cast("array<bigint>").alias("counts")
    )
    return map_groups_in_arrow(
        texts.mapInArrow(count_partition, candidates_df.schema.toDDL()).union(
            candidates_df
        ),
        "shard",
        merge_counts,
        _PHRASE_COUNTS_SCHEMA,
        n_shards,
    )


def _build_frequent_bucket_bitmap(
    texts: DataFrame, n_slices: int, max_words: int, min_count: int
) -> np.ndarray:
    """Return a bitmap marking the hash buckets with at least `min_count` phrase occurrences."""
    count_dtype = np.min_scalar_type(-min_count - 1)

    def serialize_bucket_counts(buffered_buckets: list[np.ndarray]) -> pa.RecordBatch:
        buckets, counts = np.unique(
            np.concatenate(buffered_buckets), return_counts=True
        )
        slices, offsets = np.divmod(buckets, _BUCKETS_PER_SLICE)
        # Cap counts at `min_count`, since only reaching the threshold matters.
        counts = np.minimum(counts, min_count).astype(count_dtype)
        return _serialize_shards(
            slices, offsets=offsets.astype(np.int32), counts=counts
        )

    def hash_phrases(batches: RecordBatches) -> RecordBatches:
        buffered_buckets = []
        for windows in _iter_window_blocks(batches, max_words):
            for column, hashes in zip(windows.T, _prefix_hashes(windows)):
                buffered_buckets.append(
                    _assign_buckets(
                        hashes[column != NO_WORD], n_slices * _BUCKETS_PER_SLICE
                    )
                )
            if sum(map(len, buffered_buckets)) >= _HELD_PER_TASK:
                yield serialize_bucket_counts(buffered_buckets)
                buffered_buckets = []
        if buffered_buckets:
            yield serialize_bucket_counts(buffered_buckets)

    def build_bitmap_slice(batches: RecordBatches) -> RecordBatches:
        totals = np.zeros(_BUCKETS_PER_SLICE, np.int64)
        for batch in batches:
            counts = _deserialize_array(batch["counts"], count_dtype).astype(np.int64)
            np.add.at(totals, _deserialize_array(batch["offsets"], np.int32), counts)
        yield pa.record_batch(
            {
                "shard": batch["shard"][:1],
                "bits": [np.packbits(totals >= min_count).tobytes()],
            }
        )

    bucket_counts_df = texts.mapInArrow(
        hash_phrases, "shard bigint, offsets binary, counts binary"
    )
    bitmap = np.zeros((n_slices, _BUCKETS_PER_SLICE // 8), np.uint8)
    for slice_index, bits in map_groups_in_arrow(
        bucket_counts_df,
        "shard",
        build_bitmap_slice,
        "shard bigint, bits binary",
        n_slices,
    ).collect():
        bitmap[slice_index] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _build_candidate_tries(
    texts: DataFrame, bitmap_broadcast: Broadcast, max_words: int, n_shards: int
) -> DataFrame:
    """Return one row per non-empty `shard`, with its flattened candidate `phrases` and their pickled `trie`."""

    def in_frequent_bucket(hashes: np.ndarray) -> np.ndarray:
        buckets = _assign_buckets(hashes, 8 * len(bitmap_broadcast.value))
        return (
            bitmap_broadcast.value.take(buckets >> 3) << (buckets & 7).astype(np.uint8)
            >= 128
        )

    def emit_candidates(batches: RecordBatches) -> RecordBatches:
        dedup_cache = np.full((_HELD_PER_TASK, max_words), NO_WORD, np.int64)
        for windows in _iter_window_blocks(batches, max_words):
            phrases = _generate_candidates(windows, in_frequent_bucket)
            slots = _assign_buckets(_prefix_hashes(phrases)[-1], len(dedup_cache))
            is_new = (dedup_cache[slots] != phrases).any(axis=1)
            dedup_cache[slots[is_new]] = phrases = phrases[is_new]
            yield _serialize_shards(_assign_shards(phrases, n_shards), phrases=phrases)

    def build_trie(batches: RecordBatches) -> RecordBatches:
        phrases = np.zeros((0, max_words), np.int64)
        for batch in batches:
            phrases = _sum_weights_by_row(
                np.concatenate(
                    [
                        phrases,
                        _deserialize_array(batch["phrases"]).reshape(-1, max_words),
                    ]
                )
            )[0]
        phrases = distinct_rows(phrases)
        trie = pickle.dumps(vars(PhraseTrie.of(phrases)))
        yield pa.record_batch(
            {
                "shard": batch["shard"][:1],
                "phrases": _to_single_list_array(phrases.ravel()),
                "trie": [trie],
            }
        )

    candidates_df = texts.mapInArrow(emit_candidates, "shard bigint, phrases binary")
    return map_groups_in_arrow(
        candidates_df,
        "shard",
        build_trie,
        "shard bigint, phrases array<bigint>, trie binary",
        n_shards,
    )


def _count_with_shuffle(
    texts: DataFrame, n_words: int, max_words: int, min_count: int
) -> DataFrame:
    """Return the `keys` and counts of frequent phrases, using a shuffle instead of broadcasts.

    Phrases are pre-aggregated per block and sharded by a hash of all their words, so hot words and phrases do not
    cause skew.
    """
    n_shards = _num_partitions(n_words * (max_words - 1), _WINDOWS_PER_SHARD)

    def emit_partial_counts(batches: RecordBatches) -> RecordBatches:
        for windows in _iter_window_blocks(batches, max_words):
            for length in range(2, max_words + 1):
                phrases, weights = _sum_weights_by_row(
                    _truncate_windows(
                        windows[windows[:, length - 1] != NO_WORD], length
                    )
                )
                yield _serialize_shards(
                    _assign_buckets(_prefix_hashes(phrases)[-1], n_shards),
                    phrases=phrases,
                    weights=weights,
                )

    def count_shard(batches: RecordBatches) -> RecordBatches:
        windows = np.zeros((0, max_words), np.int64)
        weights = np.zeros(0, np.int64)
        for batch in batches:
            if len(windows) > 2 * _WINDOWS_PER_SHARD:
                windows, weights = _sum_weights_by_row(windows, weights)
            windows = np.concatenate(
                [windows, _deserialize_array(batch["phrases"]).reshape(-1, max_words)]
            )
            weights = np.concatenate([weights, _deserialize_array(batch["weights"])])
        buckets = _assign_buckets(mix64(_prefix_hashes(windows)[-1]), 2 * len(windows))
        lengths = np.count_nonzero(windows != NO_WORD, axis=1) * (
            np.bincount(buckets, weights)[buckets] >= min_count
        )
        for length in range(2, max_words + 1):
            length_mask = lengths == length
            phrases = distinct_rows(windows[length_mask])
            yield _to_phrase_count_batch(
                phrases,
                PhraseTrie.of(phrases).count(
                    windows[length_mask], weights[length_mask]
                ),
                min_count,
            )

    partial_counts_df = texts.mapInArrow(
        emit_partial_counts, "shard bigint, phrases binary, weights binary"
    )
    return map_groups_in_arrow(
        partial_counts_df, "shard", count_shard, _PHRASE_COUNTS_SCHEMA, n_shards
    )


def _decode_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Resolve the keys of `phrases` to their `lang` and word strings, and append `words` as single-word phrases."""
    exploded_df = phrases.select(
        "keys", "n_occurrences", posexplode("keys").alias("place", "key")
    )
    ordered_words = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        join_many_to_one(exploded_df, words.drop("n_occurrences"), "key")
        .groupBy("keys", "lang", "n_occurrences")
        .agg(ordered_words.alias("words"))
        .select("lang", "words", "n_occurrences")
        .union(words.select("lang", array("word"), "n_occurrences"))
    )


def _keyed_blocks(
    batches: RecordBatches,
) -> Iterator[tuple[pa.Array, TokenizedTexts, np.ndarray]]:
    """Yield the languages, tokenized texts and (language, word) hash keys for each block of texts."""
    for batch in batches:
        for block in block_slices(batch["text"]):
            langs = batch["lang"][block]
            words = split_words(batch["text"][block], SEGMENT_WORD_PATTERN)
            keys = mix64(
                hash_strings(langs)[parent_indices(words.bounds)] * GOLDEN_GAMMA
                + words.hashes()
            )
            yield langs, words, keys.view(np.int64) | 1


def _iter_window_blocks(batches: RecordBatches, max_words: int) -> Iterator[np.ndarray]:
    """Yield each block's sliding windows of word keys: one row per position, padded with `NO_WORD` at segment ends."""
    is_delimiter = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
    for _, words, keys in _keyed_blocks(batches):
        delimiter_offsets = np.flatnonzero(
            is_delimiter[np.frombuffer(words.data, np.uint8)]
        )
        continuation_keys = np.append(keys, np.full(max_words, NO_WORD))
        continuation_keys[
            np.append(np.searchsorted(words.starts, delimiter_offsets), words.bounds)
        ] = NO_WORD
        columns = [keys]
        for offset in range(1, max_words):
            columns.append(
                np.where(
                    columns[-1] == NO_WORD,
                    NO_WORD,
                    continuation_keys[offset : offset + len(keys)],
                )
            )
        yield np.column_stack(columns)


def _generate_candidates(
    windows: np.ndarray, in_frequent_bucket: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the multi-word phrases that survive Apriori pruning. `windows` must cover consecutive positions."""
    hashes = _prefix_hashes(windows)
    is_candidate = in_frequent_bucket(hashes[0])
    candidates = []
    for length in range(2, windows.shape[1] + 1):
        is_candidate = (
            is_candidate
            & np.roll(is_candidate, -1)
            & (windows[:, length - 1] != NO_WORD)
        )
        is_candidate[is_candidate] = in_frequent_bucket(
            hashes[length - 1][is_candidate]
        )
        candidates.append(_truncate_windows(windows[is_candidate], length))
    return np.concatenate(candidates)


def _prefix_hashes(windows: np.ndarray) -> list[np.ndarray]:
    """Hash every prefix of each window, returning one array per prefix length, starting at 1."""
    hashes = [windows[:, 0].astype(np.uint64)]
    for column in windows.T[1:]:
        hashes.append(mix64(hashes[-1] * GOLDEN_GAMMA + column.astype(np.uint64)))
    return hashes


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(1)).view(np.int64) % n_buckets


def _assign_shards(windows: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard windows by their first two words, so all multi-word prefixes of a window map to the same trie."""
    return _assign_buckets(_prefix_hashes(windows[:, :2])[-1], n_shards)


def _truncate_windows(windows: np.ndarray, length: int) -> np.ndarray:
    return np.where(np.arange(windows.shape[1]) < length, windows, NO_WORD)


def _sum_weights_by_row(
    rows: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate `rows` and sum their weights. Hash collisions may leave some duplicates unmerged."""
    order = np.argsort(_prefix_hashes(rows)[-1])
    rows = rows[order]
    is_group_start = np.ones(len(rows), bool)
    is_group_start[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    bounds = np.append(np.flatnonzero(is_group_start), len(rows))
    return rows[is_group_start], (
        np.diff(bounds) if weights is None else list_sums(weights[order], bounds)
    )


def _to_phrase_count_batch(
    phrases: np.ndarray, counts: np.ndarray, min_count: int
) -> pa.RecordBatch:
    phrases = phrases[counts >= min_count]
    counts = counts[counts >= min_count]
    phrase_indices, positions = np.nonzero(phrases != NO_WORD)
    return pa.record_batch(
        {
            "keys": to_list_array(
                phrases[phrase_indices, positions], phrase_indices, len(phrases)
            ),
            "n_occurrences": counts,
        }
    )


def _num_partitions(total: int, partition_size: int) -> int:
    return max(-(-total // partition_size), 1)


def _to_single_list_array(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _sort_by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort `shards`, the unique shard IDs, and each shard's bounds in sorted order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(shards[order], prepend=-1))
    return order, shards[order[starts]], np.append(starts, len(shards))


def _split_by_shard(
    windows: np.ndarray, n_shards: int
) -> Iterable[tuple[int, np.ndarray]]:
    order, shards, bounds = _sort_by_shard(_assign_shards(windows, n_shards))
    return zip(shards.tolist(), np.split(windows[order], bounds[1:-1]))


def _serialize_shards(shards: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize the arrays into one row per `shard`, so the JVM shuffles a few blobs instead of millions of values."""
    order, unique_shards, bounds = _sort_by_shard(shards)

    def to_binary_array(values: np.ndarray) -> pa.Array:
        offsets = (bounds * values[:1].nbytes).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order].tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(unique_shards), buffers)

    return pa.record_batch(
        {
            "shard": unique_shards,
            **{name: to_binary_array(values) for name, values in arrays.items()},
        }
    )


def _deserialize_array(payloads: pa.Array, dtype: np.dtype = np.int64) -> np.ndarray:
    return np.frombuffer(concat_bytes(payloads)[0], dtype)
