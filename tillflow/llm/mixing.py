"""Mix sources to target weights, interleaved so that any contiguous range of the mix approximates those weights.

Each source is a stream of words: its documents are shuffled once per epoch and split into fixed-size blocks. The mix
is a sequence of slots. Slot i takes the i-th point of the van der Corput sequence, the cumulative weights map that
point to a source, and a source's n-th slot gets its n-th block. The first 2^m points form a uniform grid, so each
source gets exactly its number of blocks.

Only ids and sizes are shuffled, and cumulative sums are computed in buckets, so no source has to fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
)

from tillflow.llm.frames import deduplicate_by_id, temp_column_name, workspace
from tillflow.llm.words import WHITESPACE_WORD_PATTERN
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.sequences import Ordering
from tillflow.scratch import Stage, materialize

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan. `sizes` has each `doc_id` with its `source`, `size`, `source_size` and source `target`, in words.

    `pieces` is the schedule: each row places `n_words` of a `doc_id`, starting from `first_word`, at word `offset` of a
    `slot`, for a given `epoch`. Slots are numbered in training order, with gaps. All are full except each source's last.
    """

    sizes: DataFrame
    pieces: DataFrame


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    with workspace(docs.sparkSession) as stage:
        numbered_df = _with_source_number(docs.select("source").distinct(), stage)
        ranked_df = _source_number_ordering().number(numbered_df, "rank")
        weight = lit([float(weight) for weight in weight_cycle])[
            col("rank") % len(weight_cycle)
        ]
        return materialize(ranked_df.select("source", weight.alias("weight")))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Allocate `total_share` of the words in `docs` across sources by `weights`, which has `source` and `weight`.

    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed until all caps hold.
    A source contributes its target rounded to whole words, and no document is used more than `ceil(max_epochs)` times.
    The result is deterministic.

    Sizes are counts of words delimited by ASCII whitespace, with 0 for null text. A null source is treated as a regular
    source. Sources without a positive weight contribute nothing, and multiple weights for a source are summed. Only
    `doc_id`, `source` and `text` are read. Rows with a null id are dropped, and duplicate ids keep the text that sorts
    first. Texts are measured in full regardless of length, and empty input returns an empty mix.
    """
    deduplicated_df = deduplicate_by_id(
        docs.select("doc_id", "source", "text"), ["text", "source"]
    )
    word_count = coalesce(
        regexp_count("text", lit(WHITESPACE_WORD_PATTERN)), lit(0)
    ).cast("long")
    with workspace(docs.sparkSession) as stage:
        word_counts_df = stage(
            deduplicated_df.select("doc_id", _source_key(), word_count.alias("size"))
        )
        sources_df = stage(
            _with_targets(
                _join_source_weights(word_counts_df, weights, stage),
                total_share,
                max_epochs,
            )
        )
        sizes_df = materialize(
            join_many_to_one(
                word_counts_df, sources_df.drop("weight"), "key"
            ).withColumn("source", col("key.source"))
        )
        slots_df = stage(_schedule_slots(sources_df, block_words, stage))
        pieces_df = _split_into_blocks(sizes_df, max_epochs, block_words, seed).join(
            slots_df, ["source_no", "block"]
        )
        return MixPlan(
            sizes_df.select("doc_id", "source", "size", "source_size", "target"),
            materialize(
                pieces_df.select(
                    "slot", "offset", "doc_id", "epoch", "first_word", "n_words"
                )
            ),
        )


def get_mixed_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the rows of `docs` selected by `mix`, once per `epoch`, with their starting `slot` and `n_words`.

    The last document of each source is truncated after its last selected word. The three new columns overwrite any
    existing columns with the same names.
    """
    usage_col = temp_column_name()
    size_col = temp_column_name()
    usage_df = mix.pieces.groupBy("doc_id", "epoch").agg(
        F.min("slot").alias("slot"), F.sum("n_words").alias("n_words")
    )
    plan_df = (
        usage_df.groupBy("doc_id")
        .agg(collect_list(struct("epoch", "slot", "n_words")).alias(usage_col))
        .join(mix.sizes.select("doc_id", col("size").alias(size_col)), "doc_id")
    )
    selected_df = (
        deduplicate_by_id(docs, ["text", "source"])
        .join(plan_df, "doc_id")
        .withColumn(usage_col, explode(usage_col))
    )
    selected_df = selected_df.withColumns(
        {name: col(usage_col)[name] for name in ("epoch", "slot", "n_words")}
    )
    truncated_text = array_join(
        F.slice(split("text", _WORD_END_PATTERN), 1, col("n_words").cast("int")), ""
    )
    text = when(col("n_words") < col(size_col), truncated_text).otherwise(col("text"))
    return selected_df.withColumn("text", text).drop(usage_col, size_col)


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("key")


def _with_source_number(sources_df: DataFrame, stage: Stage) -> DataFrame:
    """Add an increasing, non-consecutive `source_no`, ordered by `source` in code point order with nulls last."""
    sorted_df = sources_df.orderBy(col("source").asc_nulls_last())
    return stage(sorted_df.withColumn("source_no", monotonically_increasing_id()))


def _source_number_ordering() -> Ordering:
    return Ordering([], col("source_no"), shiftright("source_no", 20))


def _join_source_weights(
    word_counts_df: DataFrame, weights: DataFrame, stage: Stage
) -> DataFrame:
    summed_weights_df = weights.groupBy(_source_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources_df = (
        word_counts_df.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(summed_weights_df, "key", "left")
    )
    weighted_df = sources_df.withColumns(
        {"source": col("key.source"), "weight": greatest("weight", lit(0.0))}
    )
    return _with_source_number(weighted_df, stage).drop("source")


def _with_targets(
    sources_df: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add `target` and its integer `quota`, raising the words per unit of weight until no more sources are capped."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        n_capped, remaining_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum("source_size") * float(total_share)
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = least(cap, weight * words_per_weight)
            return sources_df.withColumns(
                {
                    "target": target,
                    "quota": least(F.round(target).cast("long"), floor(cap)),
                }
            )
        words_per_weight = remaining_words / uncapped_weight
        prev_n_capped = n_capped


def _schedule_slots(sources_df: DataFrame, block_words: int, stage: Stage) -> DataFrame:
    """Return each occupied `slot` with its assigned `source_no` and the `block` index within that source."""
    block_counts_df = sources_df.select(
        "source_no", ceil(col("quota") / block_words).alias("n_blocks")
    ).filter("n_blocks > 0")
    ranges_df = stage(
        _source_number_ordering().sum_before(block_counts_df, "low", col("n_blocks"))
    )
    n_blocks = ranges_df.agg(F.sum("n_blocks")).first()[0] or 0
    n_bits = max(n_blocks - 1, 1).bit_length()
    # A point is the bit-reversed slot number. Slots whose points fall beyond the last source's range stay empty.
    point = conv(reverse(lpad(F.bin("slot"), n_bits, "0")), 2, 10).cast("long")
    points_df = (
        sources_df.sparkSession.range(1 << n_bits)
        .toDF("slot")
        .withColumn("point", point)
    )

    # Bucket points and ranges into cells to turn the range join into an equi-join.
    cell_bits = (n_bits + 1) // 2
    high = col("low") + col("n_blocks") - 1
    cells = sequence(shiftright("low", cell_bits), shiftright(high, cell_bits))
    assigned_df = (
        points_df.withColumn("cell", shiftright("point", cell_bits))
        .join(ranges_df.withColumn("cell", explode(cells)), "cell")
        .filter(col("point").between(col("low"), high))
        .select("slot", "source_no")
    )
    return Ordering(["source_no"], col("slot"), shiftright("slot", cell_bits)).number(
        assigned_df, "block"
    )


def _split_into_blocks(
    sizes_df: DataFrame, max_epochs: float, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota, and split documents at block boundaries."""
    epoch = col("epoch")
    size = col("size")
    start = col("start")
    doc_epochs_df = (
        sizes_df.filter(size > 0)
        .withColumn(
            "epoch", explode(sequence(lit(0), lit(max(math.ceil(max_epochs) - 1, 0))))
        )
        .filter(epoch * col("source_size") < col("quota"))
        .select("source_no", "source_size", "quota", "epoch", "doc_id", "size")
    )
    sort_hash = xxhash64(lit(seed), epoch, "doc_id")
    random_order = Ordering(
        ["source_no", "epoch"], struct(sort_hash, "doc_id"), shiftright(sort_hash, 52)
    )
    offsets_df = random_order.sum_before(doc_epochs_df, "start", size).withColumn(
        "start", start + epoch * col("source_size")
    )
    end = least(start + size, col("quota"))

    block = col("block")
    piece_start = greatest(start, col("block") * block_words)
    blocks = sequence(
        *(
            call_function("div", position, lit(block_words))
            for position in (start, end - 1)
        )
    )
    return (
        offsets_df.filter(start < end)
        .withColumn("block", explode(blocks))
        .select(
            "source_no",
            "block",
            "doc_id",
            "epoch",
            (piece_start - block * block_words).alias("offset"),
            (piece_start - start).alias("first_word"),
            (least(end, (block + 1) * block_words) - piece_start).alias("n_words"),
        )
    )
