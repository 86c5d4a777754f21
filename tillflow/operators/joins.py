"""Joins that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillflow.scratch import Stage, materialize

# A key is hot if it exceeds this fraction of the rows, so there are at most 1 / HOT_KEY_THRESHOLD hot keys.
HOT_KEY_THRESHOLD = 0.002
# Keys are counted per hash bucket so that no single task merges all the sketches. Even the maximum possible
# number of hot keys averages only 8 per bucket.
_HASH_RANGES = 64
_TOP_KEYS_PER_RANGE = 32
_TRACKED_PER_RANGE = 128
_SALT_COLUMN = "_salt"
_SALTS_PER_PARTITION = 16
_NARROW_TYPES = ("int", "bigint", "date", "timestamp_ntz")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of `frame` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def materialize_if_large(
    aggregated_df: DataFrame, stage: Stage = materialize
) -> DataFrame:
    """Materialize an aggregate if it appears too large to broadcast. Spark estimates its size from its input."""
    return aggregated_df if fits_broadcast(aggregated_df) else stage(aggregated_df)


def find_hot_key_hashes(df: DataFrame, key_cols: Sequence[Column | str]) -> list[int]:
    """Return the hashes of the keys above `HOT_KEY_THRESHOLD`.

    Uses frequent-items sketches, which need only one pass over the key columns and bounded memory.
    """
    top_keys = call_function(
        "approx_top_k", col("hash"), lit(_TOP_KEYS_PER_RANGE), lit(_TRACKED_PER_RANGE)
    )
    bucket_stats = (
        df.select(xxhash64(*key_cols).alias("hash"))
        .groupBy(pmod("hash", lit(_HASH_RANGES)))
        .agg(count("*").alias("n_rows"), top_keys.alias("leaders"))
        .collect()
    )
    threshold = HOT_KEY_THRESHOLD * sum(row.n_rows for row in bucket_stats)
    return sorted(
        key_hash
        for row in bucket_stats
        for key_hash, n_rows in row.leaders
        if n_rows > threshold
    )


def is_hot_key(key_cols: Sequence[Column | str], hot_hashes: Sequence[int]) -> Column:
    """Return whether a row's key hash is in `hot_hashes`, as returned by `find_hot_key_hashes`."""
    return xxhash64(*key_cols).isin(*hot_hashes)


def join_many_to_one(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has at most one row per join key, handling key skew in `df`.

    Spark broadcasts a small `lookup_df` automatically. For a large one, rows with a hot key are salted and the matching
    lookup row is replicated for every salt; at most 1 / `HOT_KEY_THRESHOLD` lookup rows are replicated. Adaptive query
    execution isn't sufficient: it doesn't split a skewed join whose other side is an aggregate on the same key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. The join reads each side once. With a large `lookup_df`, hot
    keys are detected first, in a separate pass; pass `keys_like` to scan a cheaper DataFrame with the same keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hot_hashes = (
        []
        if fits_broadcast(lookup_df)
        else find_hot_key_hashes(df if keys_like is None else keys_like, join_keys)
    )
    if not hot_hashes:
        return df.join(lookup_df, join_keys, how)
    n_salts = (
        _SALTS_PER_PARTITION
        * df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    # Salts must be deterministic across task retries. Narrow columns distinguish rows; the partition id spreads duplicates.
    narrow_cols = (
        col(f"`{name}`") for name, data_type in df.dtypes if data_type in _NARROW_TYPES
    )
    hot_key_salt = pmod(F.hash(spark_partition_id(), *narrow_cols), lit(n_salts))
    salt = when(is_hot_key(join_keys, hot_hashes), hot_key_salt).otherwise(0)
    # Equal numbers of different widths hash differently, so cast the lookup keys to the types in `df` before hashing.
    column_types = dict(df.dtypes)
    is_hot_lookup_key = is_hot_key(
        [col(name).try_cast(column_types[name]) for name in join_keys], hot_hashes
    )
    lookup_salts = explode(
        sequence(lit(0), when(is_hot_lookup_key, n_salts - 1).otherwise(0))
    )
    return (
        df.withColumn(_SALT_COLUMN, salt)
        .join(
            lookup_df.withColumn(_SALT_COLUMN, lookup_salts),
            [*join_keys, _SALT_COLUMN],
            how,
        )
        .drop(_SALT_COLUMN)
    )
