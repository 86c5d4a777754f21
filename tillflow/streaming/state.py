"""Stateful streaming operators backed by Spark's state store.

Consumers that rely on log order never drop late rows, so there is no watermark and state never expires. State is kept
in RocksDB, so each batch reads and checkpoints only the keys it touches.

All state here comes from streaming aggregations in update mode, which emit one row per key touched by a batch. They
partially aggregate a hot key's rows before the shuffle, whereas `dropDuplicates` or a custom stateful function would
send them all to one task. An aggregation doesn't report what a batch changed, so each row is tagged with its batch
timestamp. Spark logs that timestamp before the batch starts, so a replayed batch gets the same value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from tillflow.operators.joins import join_many_to_one
from tillflow.scratch import HIGH_COMPRESSION_CODEC
from tillflow.sources.dated_tables import (
    DAY_COLUMN,
    append_rows,
    to_day_partition,
    read_matching_rows,
)
from tillflow.sources.warehouse import Transaction

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
STATE_STORE_CONF = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Compress heavily, since state is stored three times: in the changelog, RocksDB's own files, and their snapshot.
    f"{_STATE_STORE_CONF_PREFIX}.compression.codec": HIGH_COMPRESSION_CODEC,
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.compression": HIGH_COMPRESSION_CODEC,
    # Tracking the row count would cost a lookup on every write.
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Avoid preallocating megabytes of disk for every partition of every aggregation, even empty ones.
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.allowFAllocate": "false",
    # Spark rejects chained aggregations because the second could drop late rows or double-count updated ones. Neither
    # applies here: there is no watermark, and downstream aggregations only sum new rows.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
BATCH_TIME_COLUMN = "_batch_time"


def batch_time() -> Column:
    """Return the start time of the current micro-batch, in epoch microseconds."""
    return unix_micros(current_timestamp())


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add `batch_time()` as `BATCH_TIME_COLUMN`, which the aggregations below require."""
    return df.withColumn(BATCH_TIME_COLUMN, batch_time())


def is_new(among: Column | None = None) -> Column:
    """Return an aggregate that is true if a key's first row (matching `among`, if given) is in the current batch."""
    row_batch_time = (
        col(BATCH_TIME_COLUMN) if among is None else when(among, col(BATCH_TIME_COLUMN))
    )
    return F.min(row_batch_time).eqNullSafe(batch_time()).alias("is_new")


def assign_partition_day(timestamp: Column, *priority_columns: Column) -> Column:
    """Return an aggregate that selects the `day` partition for a key's rows.

    The day comes from the earliest `timestamp` in the key's first batch, among the rows that sort first by
    `priority_columns`. Late-arriving data therefore never changes a key's partition.
    """
    return F.min(
        struct(BATCH_TIME_COLUMN, *priority_columns, to_day_partition(timestamp))
    )[DAY_COLUMN].alias(DAY_COLUMN)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears."""
    return (
        with_batch_time(df)
        .groupBy(*df.columns)
        .agg(is_new())
        .filter("is_new")
        .drop("is_new")
    )


def track_top_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Column,
    *extra_aggs: Column,
    last: bool = False,
) -> DataFrame:
    """For each key in a batch, return its row with the lowest `order_by` across all batches, or the highest if `last`.

    `is_changed` is true if that row arrived in the current batch, and `is_new` if the key had no top row before. Rows
    with a null `order_by` contribute only to `extra_aggs`.
    """
    value_columns = [column for column in df.columns if column not in key]
    # Break ties in favor of the row from the earliest batch.
    tiebreaker = (-col(BATCH_TIME_COLUMN) if last else col(BATCH_TIME_COLUMN)).alias(
        "seniority"
    )
    candidate = when(
        order_by.isNotNull(),
        struct(
            order_by.alias("order"), tiebreaker, struct(*value_columns).alias("row")
        ),
    )
    top_row = (F.max if last else F.min)(candidate).alias("_best")
    aggregated_df = (
        with_batch_time(df)
        .groupBy(*key)
        .agg(top_row, is_new(among=order_by.isNotNull()), *extra_aggs)
    )
    is_changed = F.abs("_best.seniority").eqNullSafe(batch_time()).alias("is_changed")
    return aggregated_df.select(
        *key, "_best.row.*", is_changed, *aggregated_df.columns[len(key) + 1 :]
    )


def track_order_versions(
    df: DataFrame, key: Sequence[str], order_by: Column, *, last: bool = False
) -> DataFrame:
    """Apply `track_top_row_per_key` to order records, for use by `append_history`. `key` must start with `order_id`.

    Each order in a batch also has an order-level row, flagged `is_order`, with its `day` and `last_commit` time.
    """
    is_order = col("is_order")
    if len(key) == 1:
        df = df.withColumn("is_order", lit(True))
    else:
        df = df.withColumn("is_order", explode(lit([False, True])))
        df = df.withColumns(
            {column: when(~is_order, col(column)) for column in key[1:]}
        )
        order_by = when(~is_order, order_by)
    committed_at = col("committed_at")
    extra_aggs = (
        assign_partition_day(committed_at),
        is_new().alias("is_new_order"),
        F.max(committed_at).alias("last_commit"),
    )
    return track_top_row_per_key(
        df, [*key, "is_order"], order_by, *extra_aggs, last=last
    )


def append_history(
    txn: Transaction, table_name: str, batch_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append the changed rows of a `track_order_versions` batch to a table, partitioned by their order's day.

    Returns the previously stored rows of the affected orders and the appended rows, so that a summary can retract an
    order's earlier contribution. The table is append-only, and no history is read for new orders.
    """
    orders = batch_df.filter("is_order").select("order_id", DAY_COLUMN, "is_new_order")
    changed_df = batch_df.filter("is_changed").drop(
        "is_order", "is_changed", "is_new", "is_new_order", DAY_COLUMN, "last_commit"
    )
    staged_df = txn.stage(join_many_to_one(changed_df, orders, "order_id"))
    appended_df, existing_order_updates = (
        df.drop("is_new_order")
        for df in (staged_df, staged_df.filter(~col("is_new_order")))
    )
    previous_df = read_matching_rows(
        txn.before, table_name, existing_order_updates, ["order_id"]
    )
    append_rows(txn, table_name, appended_df)
    return (
        txn.stage(previous_df) if table_name in txn.before else previous_df
    ), appended_df
