"""Deduplicate and filter rows by key.

Deduplication uses aggregates rather than windows: each task pre-aggregates its own rows, so even a hot key holding a
third of the table shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
)

from tillflow.operators.joins import join_many_to_one


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    row_agg: Callable[[Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    non_key_columns = [name for name in df.columns if name not in key]
    grouped_df = df.groupBy(*key).agg(
        row_agg(struct(*non_key_columns)).alias("_row"), *extra_aggs
    )
    return grouped_df.select(*key, "_row.*", *grouped_df.columns[len(key) + 1 :])


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the minimum `order_by` for each key, plus any `extra_aggs` computed per key."""
    return _select_row_per_key(df, key, lambda row: min_by(row, order_by), extra_aggs)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the maximum `order_by` for each key, plus any `extra_aggs` computed per key."""
    return _select_row_per_key(df, key, lambda row: max_by(row, order_by), extra_aggs)


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    # Joining on a single struct makes the comparison null-safe. It also puts a shuffle directly under both sides of
    # a large join, which is the plan shape adaptive query execution (AQE) needs to split a skewed partition of `df`.
    join_key = struct(*key).alias("_key")
    return (
        df.select("*", join_key)
        .join(keys_df.select(*key).distinct().select(join_key), "_key", how)
        .drop("_key")
    )


def semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `keys_df`, using null-safe equality."""
    return _filter_by_keys(df, keys_df, key, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `keys_df`, using null-safe equality."""
    return _filter_by_keys(df, keys_df, key, "left_anti")


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `existing_df`.

    Existing keys are first filtered to the incoming ones, so a small batch never shuffles a large table.
    """
    return anti_join(
        incoming_df, semi_join(existing_df.select(*key), incoming_df, key), key
    )


def except_all(
    incoming_df: DataFrame, existing_df: DataFrame, copies_per_run: int = 100_000
) -> DataFrame:
    """Return the multiset difference of `incoming_df` and `existing_df`, using null-safe equality.

    Equivalent to `exceptAll`, which would emit all duplicates of a row in one task. Here they are distributed across
    tasks in chunks of at most `copies_per_run`.
    """
    surplus = col("_surplus")
    start = col("_start")
    signed_df = incoming_df.withColumn("_sign", lit(1)).unionByName(
        existing_df.withColumn("_sign", lit(-1))
    )
    counts_df = (
        signed_df.groupBy(*incoming_df.columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .filter(surplus > 0)
    )
    chunks_df = counts_df.withColumn(
        "_start", explode(sequence(lit(0), surplus - 1, lit(copies_per_run)))
    )
    # Fix the partition count: the chunks are only a few bytes before the explode, so AQE would coalesce them.
    num_partitions = (
        incoming_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .numShufflePartitions()
    )
    copy_index = explode(sequence(start, least(start + copies_per_run, surplus) - 1))
    return (
        chunks_df.repartition(num_partitions, *chunks_df.columns)
        .withColumn("_copy", copy_index)
        .select(*incoming_df.columns)
    )


def with_key_conflicts(
    df: DataFrame, existing_df: DataFrame, key: str, arrival: Column, eligible: Column
) -> DataFrame:
    """Add the columns needed to resolve primary key conflicts among the `eligible` rows.

    `stored_row` is the row of `existing_df` that already has the key, if any. `is_first` is true for the eligible
    row with the earliest `arrival` for each key.
    """
    candidates_df = df.filter(eligible).select(key, arrival.alias("_first_arrival"))
    conflicts_df = semi_join(existing_df, candidates_df, [key]).select(
        key, struct(*existing_df.columns).alias("stored_row")
    )
    key_summary_df = (
        candidates_df.unionByName(conflicts_df, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.min("_first_arrival").alias("_first_arrival"),
            F.max("stored_row").alias("stored_row"),
        )
    )
    joined_df = join_many_to_one(df, key_summary_df, key, "left")
    return joined_df.withColumn(
        "is_first", arrival.eqNullSafe(col("_first_arrival"))
    ).drop("_first_arrival")
