"""Evaluate a two-state machine over long row sequences with a parallel prefix scan (Ladner and Fischer, 1980).

Each row is a state transition, defined by its two next states: `from_off` and `from_on`. Transitions compose, so each
block of rows is reduced to a single transition and the blocks are scanned recursively. A block's entry state then
determines the state of all its rows. No window partition is larger than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    last,
    lit,
    max_by,
    shiftright,
    when,
)

from tillflow.scratch import Stage, run_with_metrics

BLOCK_BITS = 16


def with_previous_state(
    rows: DataFrame, key: Sequence[str], sequence_column: str, stage: Stage
) -> DataFrame:
    """Add `was_on`, the state before each row, and `previous`, the sequence number of the preceding row.

    Each `key` starts in the off state. Its rows are ordered by `sequence_column`, which must be non-negative and
    unique within the key.
    """
    scanned_df = _prefix_scan(
        rows.withColumns(
            {"_place": col(sequence_column), "_last": col(sequence_column)}
        ),
        list(key),
        stage,
    )
    return scanned_df.select(*rows.columns, "was_on", "previous")


def _prefix_scan(transitions_df: DataFrame, key: list[str], stage: Stage) -> DataFrame:
    """Scan one level. Each transition is a row or a lower-level block, and `_last` is its last sequence number."""
    block_key = [*key, "_block"]
    preceding_window = (
        Window.partitionBy(*block_key)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    from_off = col("from_off")
    from_on = col("from_on")
    is_flipped = col("_is_flipped")
    # A transition keeps, flips or sets the state, so only the last assignment and the flips after it matter.
    assigned_state = when(from_off == from_on, from_off != is_flipped)
    local_scan_df, metrics = run_with_metrics(
        transitions_df.withColumn("_block", shiftright("_place", BLOCK_BITS))
        .withColumn(
            "_is_flipped", count_if(from_off & ~from_on).over(preceding_window) % 2 == 1
        )
        .withColumns(
            {
                "_set": last(assigned_state, True).over(preceding_window),
                "previous": F.max("_last").over(preceding_window),
            }
        ),
        stage,
        last_block=F.max("_block"),
    )

    def resolve_state(entry_state: Column) -> Column:
        return coalesce("_set", entry_state) != is_flipped

    if not metrics["last_block"]:
        return local_scan_df.withColumn("was_on", resolve_state(lit(False)))
    exit_states = (
        max_by(
            when(resolve_state(lit(entry_state)), from_on).otherwise(from_off), "_place"
        ).alias(name)
        for name, entry_state in (("from_off", False), ("from_on", True))
    )
    blocks_df = local_scan_df.groupBy(*key, col("_block").alias("_number")).agg(
        *exit_states, F.max("_last").alias("_last")
    )
    block_scan_df = _prefix_scan(
        blocks_df.withColumnRenamed("_number", "_place"), key, stage
    )
    entry_states_df = block_scan_df.select(*key, "_place", "was_on", "previous").toDF(
        *block_key, "_entered", "_before"
    )
    return local_scan_df.join(entry_states_df, block_key).withColumns(
        {
            "was_on": resolve_state(col("_entered")),
            "previous": coalesce("previous", "_before"),
        }
    )
