"""Score texts in bits per byte with an online logistic context mixer that is sharded by context.

A byte's prediction depends only on its n-gram ("gram"): the byte and the few preceding it. Spark therefore counts the
grams of all texts, the mixer works on distinct grams and their counts, and a text's cost is the sum of its gram costs.

The shard key is the three bytes preceding the predicted byte. Every context of three or more bytes thus maps to a
single shard, which has its own hash tables, weights and adaptive probability map. Shorter contexts are few enough to
be precomputed and broadcast. Spark sorts each shard's grams into training order, so a task streams the grams and keeps
only one shard's tables in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tillflow.functions.numbers import trunc_div
from tillflow.llm.arrays import lengths_to_bounds, concat_ranges
from tillflow.llm.bit_mixer import (
    N_CONFIDENCE_LEVELS,
    BitPredictor,
    GatedMixer,
    AdaptiveProbabilityMap,
    unpack_gram_bits,
    offsets_in_word,
    partial_bytes,
    sigmoid,
)
from tillflow.llm.frames import RecordBatches, workspace
from tillflow.llm.key_tables import HOT_KEY_FRACTION, count_keys, sum_over_keys
from tillflow.llm.words import (
    SPACE,
    WHITESPACE_WORD_PATTERN,
    normalize_bytes,
    concat_bytes,
)

_END_BYTE = ord("\n")
_SHARD_ORDER = 3
# Shared table size by context order: one slot per context, capped at about a million.
_SHARED_TABLE_SIZES = {0: 2**12, 1: 2**17, 2: 2**20 - 1}
# Number of training passes per shard. Each pass covers a fraction of every gram's occurrences.
_N_PASSES = 4
_GRAMS_PER_STEP = 512
_GRAMS_PER_TASK = 100_000


@dataclass(frozen=True)
class MixerConfig:
    """Model size: one predictor per context length up to `order` (3 to 6), with `2 ** table_bits` slots per shard."""

    order: int = 5
    n_shards: int = 256
    table_bits: int = 20


def context_mixing_scores(
    docs: DataFrame,
    training: Column,
    shape: MixerConfig = MixerConfig(),
    common_share: float = HOT_KEY_FRACTION,
) -> DataFrame:
    """Train on the rows of `docs` where `training` is true, and score every row. Other rows don't affect the model.

    A text is encoded as its words, with A-Z lower-cased and a space after each, followed by an end byte. A null or
    empty text is just the end byte, and long texts are never truncated. Without training text, every byte costs 8 bits.

    Returns `doc_id`, `n_bytes` (encoded length), `bits` and `bits_per_byte` for each input row, including duplicates,
    so empty input yields no rows. Other columns aren't read. The model's `shape` is independent of the data's size and
    partitioning.
    """
    if not _SHARD_ORDER <= shape.order <= 6:
        raise ValueError("order must be from 3 to 6")

    def extract_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _extract_grams(texts, shape.order)

    with workspace(docs.sparkSession) as stage:
        counts = stage(count_keys(docs, extract_keys, training))
        costs_df = stage(_compute_gram_costs(counts, shape))
        totals_df = sum_over_keys(docs, extract_keys, costs_df, stage, common_share)
    n_bytes = col("n_keys")
    return totals_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "bits",
        (col("bits") / n_bytes).alias("bits_per_byte"),
    )


def _extract_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the gram of each encoded byte and the per-text bounds. Each text is left-padded with spaces as context."""
    data, text_starts = concat_bytes(texts, b" ")
    normalized = normalize_bytes(data, WHITESPACE_WORD_PATTERN)
    in_word = normalized != SPACE
    kept_indices = np.flatnonzero(
        in_word | np.append(False, in_word[:-1])[: len(normalized)]
    )
    lengths = np.diff(np.searchsorted(kept_indices, text_starts))
    bounds = lengths_to_bounds(lengths + 1)
    text_indices = np.arange(len(texts))
    starts = bounds[:-1] + text_indices * order + 7

    encoded = np.full(bounds[-1] + len(texts) * order + 8, SPACE, np.uint8)
    encoded[concat_ranges(starts, lengths)] = normalized[kept_indices]
    encoded[starts + lengths] = _END_BYTE
    int64_windows = np.ndarray(len(encoded) - 7, ">i8", encoded, strides=1)
    return (
        int64_windows[concat_ranges(starts - 7, lengths + 1)].astype(np.int64)
        & (1 << 8 * order + 8) - 1,
        bounds,
    )


def _compute_gram_costs(counts: DataFrame, shape: MixerConfig) -> DataFrame:
    """Train the model and return each gram's `key`, `n_all` and the `bits` needed to encode its last byte."""
    shared_counts = counts.sparkSession.sparkContext.broadcast(
        _collect_shared_counts(counts.filter(col("n_train") > 0))
    )

    def train_and_score(batches: RecordBatches) -> RecordBatches:
        for _, chunks in groupby(
            _iter_schedule_chunks(batches), lambda chunk: chunk[0, 0]
        ):
            model = _ShardModel(shape, shared_counts.value)
            for _, pass_ids, grams, gram_counts in chunks:
                if pass_ids[0] == _N_PASSES:
                    yield pa.record_batch(
                        {"key": grams, "n_all": gram_counts, "bits": model.cost(grams)}
                    )
                    continue
                for start in range(0, len(grams), _GRAMS_PER_STEP):
                    model.learn(
                        grams[start : start + _GRAMS_PER_STEP],
                        gram_counts[start : start + _GRAMS_PER_STEP],
                    )

    context = shiftright("key", 8).bitwiseAND((1 << 8 * _SHARD_ORDER) - 1)
    sharded_df = counts.withColumn(
        "shard", pmod(xxhash64(context), lit(shape.n_shards))
    )
    # Set the partition count explicitly: shards are small in bytes, so adaptive query execution would coalesce them.
    n_tasks = min(counts.count() // _GRAMS_PER_TASK + 1, shape.n_shards)
    return _build_schedule(sharded_df.repartition(n_tasks, "shard")).mapInArrow(
        train_and_score, "key bigint, n_all bigint, bits double"
    )


def _build_schedule(sharded_df: DataFrame) -> DataFrame:
    """Build each shard's schedule: training passes in pseudo-random order, then a scoring pass over all grams."""
    pass_id = col("pass")
    rounding_offset = pmod(xxhash64("key"), lit(_N_PASSES))
    n_before, n_after = (
        trunc_div(col("n_train") * n_completed + rounding_offset, _N_PASSES)
        for n_completed in (pass_id, pass_id + 1)
    )
    return (
        sharded_df.withColumn("pass", explode(sequence(lit(0), lit(_N_PASSES))))
        .select(
            "shard",
            "pass",
            "key",
            when(pass_id < _N_PASSES, n_after - n_before)
            .otherwise(col("n_all"))
            .alias("n"),
        )
        .filter(col("n") > 0)
        .sortWithinPartitions(
            "shard", "pass", xxhash64(col("key") * _N_PASSES + pass_id)
        )
    )


def _iter_schedule_chunks(batches: RecordBatches) -> Iterator[np.ndarray]:
    """Yield the schedule's columns in chunks of a single shard and pass, split only at training step boundaries."""
    remainder = np.zeros((4, 0), np.int64)
    for batch in batches:
        schedule = np.concatenate(
            [remainder, [column.to_numpy() for column in batch.columns]], axis=1
        )
        boundaries = np.flatnonzero(np.diff(schedule[:2]).any(axis=0)) + 1
        n_pending = (schedule.shape[1] - boundaries.max(initial=0)) % _GRAMS_PER_STEP
        *chunks, remainder = np.split(
            schedule, [*boundaries, schedule.shape[1] - n_pending], axis=1
        )
        yield from (chunk for chunk in chunks if chunk.size)
    if remainder.size:
        yield remainder


def _collect_shared_counts(train_df: DataFrame) -> dict[int, np.ndarray]:
    """Collect the low-order count tables. Spark aggregates them, so the table sizes bound what the driver collects."""

    def create_predictors() -> list[BitPredictor]:
        return [
            BitPredictor.empty(order, n_contexts)
            for order, n_contexts in _SHARED_TABLE_SIZES.items()
        ]

    def count_partition(batches: RecordBatches) -> RecordBatches:
        tables = [
            (predictor, np.zeros(predictor.counts.size, np.int64))
            for predictor in create_predictors()
        ]
        for batch in batches:
            grams = batch["key"].to_numpy()
            bit_counts = np.repeat(batch["n"].to_numpy(), 8)
            for predictor, table in tables:
                np.add.at(
                    table,
                    predictor.slots(grams) * 2 + unpack_gram_bits(grams),
                    bit_counts,
                )
        for predictor, table in tables:
            nonzero_cells = np.flatnonzero(table)
            yield pa.record_batch(
                {
                    "length": np.full(len(nonzero_cells), predictor.order),
                    "cell": nonzero_cells,
                    "n": table[nonzero_cells],
                }
            )

    by_short_gram = train_df.groupBy(
        col("key").bitwiseAND((1 << 8 * _SHARD_ORDER) - 1).alias("key")
    )
    partial_counts_df = by_short_gram.agg(F.sum("n_train").alias("n")).mapInArrow(
        count_partition, "length bigint, cell bigint, n bigint"
    )
    orders, cells, totals = (
        column.to_numpy()
        for column in partial_counts_df.groupBy("length", "cell")
        .sum("n")
        .toArrow()
        .columns
    )
    shared_counts = {
        predictor.order: predictor.counts for predictor in create_predictors()
    }
    for order, counts in shared_counts.items():
        counts.reshape(-1)[cells[orders == order]] = totals[orders == order]
    return shared_counts


class _ShardModel:
    """Online model for one shard. Each batch of grams is predicted before the model is updated with it."""

    def __init__(self, shape: MixerConfig, shared_counts: dict[int, np.ndarray]):
        self._order = order = shape.order
        self._own = [
            BitPredictor.empty(length, 2**shape.table_bits - 1)
            for length in range(_SHARD_ORDER, order + 1)
        ]
        self._predictors = [
            BitPredictor(length, counts) for length, counts in shared_counts.items()
        ] + self._own
        self._mixer = GatedMixer(
            (order + 1) * N_CONFIDENCE_LEVELS**2, len(self._predictors)
        )
        self._refiner = AdaptiveProbabilityMap(256)

    def _inputs(
        self, grams: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the predictors' slots and logits, and the mixer gates.

        A gate combines the byte's offset in its word with the confidence levels of the two highest-order predictors.
        """
        slots = [predictor.slots(grams) for predictor in self._predictors]
        logits, confidences = zip(
            *(
                predictor.predict(predictor_slots)
                for predictor, predictor_slots in zip(self._predictors, slots)
            )
        )
        gates = (
            offsets_in_word(grams, self._order) * N_CONFIDENCE_LEVELS + confidences[-1]
        ) * N_CONFIDENCE_LEVELS
        return slots, np.column_stack(logits), gates + confidences[-2]

    def learn(self, grams: np.ndarray, occurrences: np.ndarray) -> None:
        slots, inputs, gates = self._inputs(grams)
        bits = unpack_gram_bits(grams)
        contexts = partial_bytes(grams)
        occurrences = np.repeat(occurrences, 8)
        # With sequential updates, later occurrences would benefit from earlier ones. Cap each error's weight at the
        # number of times its gram has already been seen, plus one.
        weights = np.minimum(occurrences, self._own[-1].counts[slots[-1], bits] + 1)
        mixed_logits = self._mixer.mix(gates, inputs)
        self._refiner.update(
            contexts,
            mixed_logits,
            (bits - sigmoid(self._refiner.refine(contexts, mixed_logits))) * weights,
        )
        self._mixer.update(gates, inputs, (bits - sigmoid(mixed_logits)) * weights)
        for predictor, predictor_slots in zip(self._own, slots[-len(self._own) :]):
            predictor.update(predictor_slots, bits, occurrences)

    def cost(self, grams: np.ndarray) -> np.ndarray:
        _, inputs, gates = self._inputs(grams)
        logits = self._refiner.refine(
            partial_bytes(grams), self._mixer.mix(gates, inputs)
        )
        return np.logaddexp(0, logits * (1 - 2 * unpack_gram_bits(grams))).reshape(
            -1, 8
        ).sum(axis=1) / math.log(2)
