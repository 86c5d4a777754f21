"""Skew-resistant window functions for keys too large for one task.

A standard window sorts all rows of a key in one task. Here each key is split into blocks of consecutive rows. One
window runs within each block, a second runs over the per-block aggregates, and the carry-over from preceding blocks is
joined back. The result is identical to that of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    last,
    lit,
    max_by,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from tillflow.functions.numbers import zero_if_null
from tillflow.functions.times import SECONDS_PER_MINUTE, slot
from tillflow.operators.joins import is_hot_key, find_hot_key_hashes

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by `key` and sorted by `order`.

    `block` must be non-decreasing in `order`, and `order` must be unique within each key.
    """

    key: Sequence[str]
    order: Column
    block: Column

    def then_by(self, tiebreaker: Column) -> Ordering:
        return Ordering(self.key, struct(self.order, tiebreaker), self.block)

    def previous(self, df: DataFrame, output_column: str, value: Column) -> DataFrame:
        """Add the last non-null `value` among the key's preceding rows, for a lag or an as-of lookup."""
        return self._scan(
            df,
            output_column,
            value,
            running=lambda column: last(column, ignorenulls=True),
            of_block=lambda column: max_by(
                column, when(column.isNotNull(), col("_order"))
            ),
            combine=coalesce,
        )

    def sum_before(self, df: DataFrame, output_column: str, value: Column) -> DataFrame:
        """Add the running sum of `value` over the key's preceding rows, or 0 for the first row."""
        return self._scan(
            df,
            output_column,
            value,
            F.sum,
            F.sum,
            lambda local, carry: zero_if_null(local) + zero_if_null(carry),
        )

    def max_before(self, df: DataFrame, output_column: str, value: Column) -> DataFrame:
        """Add the running maximum of `value` over the key's preceding rows."""
        return self._scan(df, output_column, value, F.max, F.max, greatest)

    def number(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a 0-based row number within each key."""
        return self.sum_before(df, output_column, lit(1))

    def _scan(
        self,
        df: DataFrame,
        output_column: str,
        value: Column,
        running: Aggregate,
        of_block: Aggregate,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        # A single struct key makes the join null-safe and lets it reuse the window's partitioning.
        block_key = struct(*self.key, self.block.alias("block"))
        keyed_df = df.select(
            "*",
            block_key.alias("_cell"),
            self.order.alias("_order"),
            value.alias("_value"),
        )
        intra_block_window = (
            Window.partitionBy("_cell")
            .orderBy("_order")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        inter_block_window = (
            Window.partitionBy(*(f"_cell.{column}" for column in self.key))
            .orderBy("_cell.block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            keyed_df.groupBy("_cell")
            .agg(of_block(col("_value")).alias("_value"))
            .select(
                "_cell", running(col("_value")).over(inter_block_window).alias("_far")
            )
            .filter(col("_far").isNotNull())
        )
        return (
            keyed_df.withColumn(
                "_near", running(col("_value")).over(intra_block_window)
            )
            .join(carry_df, "_cell", "left")
            .select(
                *df.columns, combine(col("_near"), col("_far")).alias(output_column)
            )
        )


def build_time_ordering(
    df: DataFrame, key: Sequence[str], time_column: str, id_column: str
) -> Ordering:
    """Order each key's rows by `time_column`, then by the unique string `id_column`. Reads `df` once to size blocks.

    Each block covers one minute. A skewed minute, for example from duplicates of one order, is split further by
    timestamp and a prefix of `id_column`.
    """
    minute = slot(time_column, SECONDS_PER_MINUTE)
    is_hot_minute = is_hot_key([*key, minute], find_hot_key_hashes(df, [*key, minute]))
    sub_block = when(
        is_hot_minute, struct(time_column, substring(id_column, 1, 3).alias("start"))
    )
    return Ordering(
        key,
        struct(time_column, id_column),
        struct(minute.alias("minute"), sub_block.alias("part")),
    )


def with_counts_below(
    counts_df: DataFrame, key: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Add `n_below` to a frequency table of distinct integers: the total count of lower values within the key."""
    ordering = Ordering(key, col(value_column), shiftright(value_column, 16))
    return ordering.sum_before(counts_df, "n_below", col(count_column))


def with_dense_index(
    df: DataFrame, key: Sequence[str], id_column: str, output_column: str
) -> DataFrame:
    """Add a 0-based row number within each key, in an order that depends only on the unique `id_column`.

    The top 12 bits of a hash give 4,096 evenly sized blocks, so even without a key the unpartitioned window over the
    blocks processes at most that many rows.
    """
    id_hash = xxhash64(id_column)
    return Ordering(key, struct(id_hash, id_column), shiftright(id_hash, 52)).number(
        df, output_column
    )
