"""Publish notifications for complete orders and raise timeout alerts for incomplete ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    from_json,
    greatest,
    lit,
    struct,
    when,
)

from tillflow.functions.json_values import to_compact_json
from tillflow.functions.labels import first_matching_label
from tillflow.functions.numbers import total
from tillflow.functions.times import (
    SECONDS_PER_HOUR,
    epoch_micros,
    epoch_millis,
    from_epoch_millis,
    seconds_interval,
)
from tillflow.operators.assembly import (
    PART_KEY,
    is_header,
    is_order_complete,
    extract_order_parts,
)
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.keyed import filter_new_rows, anti_join
from tillflow.registry import job
from tillflow.sources.dataset import open_tables
from tillflow.sources.dated_tables import DAY_COLUMN, replace_rows
from tillflow.sources.topics import TopicFolder
from tillflow.sources.warehouse import Transaction, Warehouse, open_output_warehouse
from tillflow.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    read_table_stream,
    commit_batches,
)
from tillflow.streaming.state import (
    track_top_row_per_key,
    append_history,
    track_order_versions,
)

READY_TOPIC = "order_ready_for_checking"
ALERTS = "timeout_alerts"
COMPLETION_SECONDS = SECONDS_PER_HOUR

_COMMITTED_OFFSETS_KEY = "offsets between which the committed notices lie"
_TIMED_PARTS = "timed_order_parts"
_PENDING_ORDERS = "incomplete_orders_within_deadline"
_LATEST_COMMIT_TIME_KEY = "latest commit in epoch microseconds"
_HEADER_COLUMNS = ["store_id", "customer_id", "ordered_at", "num_product"]
_NOTIFICATION_SCHEMA = (
    "order_id string, store_id bigint, customer_id bigint, timestamp bigint, num_product int, lines_seen bigint, "
    "order_total bigint"
)


def ready_topic(warehouse: Warehouse) -> TopicFolder:
    """Return the warehouse's default topic for order-ready notifications."""
    return TopicFolder(warehouse.spark, warehouse.root / "ready_topic")


def ready_orders(messages: DataFrame) -> DataFrame:
    """Emit one notification (`topic`, `msg_key`, `msg_value`) per order, in the micro-batch that completes it.

    Chains three stateful operators, each with a fixed-size state row per key and no watermark, so late parts are never
    dropped. The first deduplicates by part key, which also distributes a large order across all tasks. The
    second aggregates new parts per order. The third deduplicates notifications so each ready order is emitted once.
    """
    parts = extract_order_parts(messages, _HEADER_COLUMNS, ["subtotal"]).drop(
        "committed_at"
    )
    # If an order has several headers, prefer the one expecting the fewest lines, since it completes first.
    header_sort_keys = col("num_product").isNull(), col("num_product")
    top_parts = track_top_row_per_key(
        parts, PART_KEY, struct(*header_sort_keys, "log_order")
    )
    part_updates = top_parts.filter(col("is_new") | is_header() & col("is_changed"))

    header = F.min(
        when(
            is_header(),
            struct(*header_sort_keys, struct(*_HEADER_COLUMNS).alias("row")),
        )
    )["row"]
    orders = part_updates.groupBy("order_id").agg(
        header.alias("header"),
        count("product_id").alias("lines_seen"),
        total("subtotal").alias("order_total"),
    )
    complete_orders = orders.select(
        "order_id", "header.*", "lines_seen", "order_total"
    ).filter(is_order_complete())

    ordered_at = epoch_millis("ordered_at").alias("timestamp")
    payload = to_compact_json(
        "order_id",
        *_HEADER_COLUMNS[:2],
        ordered_at,
        "num_product",
        "lines_seen",
        "order_total",
    )
    notifications = complete_orders.select(
        lit(READY_TOPIC).alias("topic"),
        to_compact_json("order_id").alias("msg_key"),
        payload.alias("msg_value"),
    )
    return notifications.dropDuplicates(["msg_key"])


def publish_ready_orders(
    messages: DataFrame,
    warehouse: Warehouse,
    notification_topic: TopicFolder,
    interval: str | None = None,
) -> None:
    """Publish each notification from `ready_orders` to the ready topic exactly once.

    The state store deduplicates notifications from committed batches. The topic is checked only for the rest: those
    from a batch interrupted between publish and commit, and those that predate the checkpoint.
    """

    def publish_batch(changes: Transaction, notifications: DataFrame) -> None:
        end_offset = notification_topic.next_offset()
        committed_start, committed_end = changes.marks.get(
            _COMMITTED_OFFSETS_KEY, (end_offset, end_offset)
        )
        if committed_start or committed_end < end_offset:
            untracked_notifications = notification_topic.read(
                until=committed_start
            ).unionByName(notification_topic.read(since=committed_end))
            notifications = filter_new_rows(
                notifications, untracked_notifications, ["topic", "msg_key"]
            )
        notification_topic.publish(notifications)
        changes.marks[_COMMITTED_OFFSETS_KEY] = [
            committed_start,
            notification_topic.next_offset(),
        ]

    commit_batches(
        ready_orders(messages),
        warehouse,
        "ready-orders",
        publish_batch,
        interval,
        owned=[_COMMITTED_OFFSETS_KEY],
    )


def read_ready_notifications(notification_topic: TopicFolder) -> DataFrame:
    """Read the notifications from the ready topic and parse them into typed rows."""
    published = notification_topic.read().filter(col("topic") == READY_TOPIC)
    decoded = published.select(
        from_json("msg_value", _NOTIFICATION_SCHEMA).alias("notice")
    ).select("notice.*")
    return decoded.withColumn(
        "timestamp", from_epoch_millis(col("timestamp"))
    ).withColumnRenamed("timestamp", "ordered_at")


def watch_for_timeouts(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> None:
    """Incrementally update `timeout_alerts` with orders that were still incomplete an hour after their first change.

    Timeouts use event time, measured against the latest commit timestamp seen. Late messages are still processed and
    can update or retract an alert.
    """
    parts = (
        extract_order_parts(messages, ["num_product"], [])
        .drop("log_order")
        .filter(col("committed_at").isNotNull())
    )
    earliest_parts = track_order_versions(
        parts, [*PART_KEY, "num_product"], col("committed_at")
    )
    owned_state = ALERTS, _TIMED_PARTS, _PENDING_ORDERS, _LATEST_COMMIT_TIME_KEY
    commit_batches(
        earliest_parts,
        warehouse,
        "timeouts",
        _update_timeout_alerts,
        interval,
        owned=owned_state,
    )


def _update_timeout_alerts(changes: Transaction, batch: DataFrame) -> None:
    latest_commit_micros = greatest(
        F.max(epoch_micros("last_commit")),
        lit(changes.marks.get(_LATEST_COMMIT_TIME_KEY)),
    )
    changes.marks[_LATEST_COMMIT_TIME_KEY] = batch.agg(latest_commit_micros).first()[0]
    existing_parts, new_parts = append_history(changes, _TIMED_PARTS, batch)

    parts = existing_parts.unionByName(new_parts)
    deadline = col("first_seen") + seconds_interval(COMPLETION_SECONDS)
    first_seen = parts.groupBy("order_id").agg(
        F.min("committed_at").alias("first_seen")
    )
    updated_orders = (
        join_many_to_one(parts, first_seen, "order_id")
        .filter(col("committed_at") <= deadline)
        .groupBy("order_id", "first_seen", DAY_COLUMN)
        .agg(
            F.min("num_product").alias("num_product"),
            count_distinct("product_id").alias("lines_seen"),
        )
        .filter(~is_order_complete())
    )
    # Only orders from the last hour can still be within their deadline, so the pending table stays small.
    pending_orders = anti_join(
        changes.before.or_empty(_PENDING_ORDERS, like=updated_orders),
        new_parts,
        ["order_id"],
    )
    incomplete_orders = changes.stage(updated_orders.unionByName(pending_orders))
    is_overdue = epoch_micros(deadline) < lit(changes.marks[_LATEST_COMMIT_TIME_KEY])
    changes.overwrite(_PENDING_ORDERS, incomplete_orders.filter(~is_overdue))

    reason = first_matching_label(
        {"no_header": col("num_product").isNull()}, otherwise="lines_missing"
    )
    replace_rows(
        changes,
        ALERTS,
        existing_parts,
        ["order_id"],
        incomplete_orders.filter(is_overdue).withColumn("reason", reason),
    )


@job
def order_ready_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the archived topics, publish a notification for each complete order, and return the published notifications.

    Headers and lines arrive on separate topics, so downstream checks need a signal that an order is complete. See
    `publish_ready_orders`.
    """
    warehouse = open_output_warehouse(spark, out_dir)
    notification_topic = ready_topic(warehouse)
    messages = read_table_stream(
        open_tables(spark, data_dir), "topic_messages", warehouse.root, files_per_batch
    )
    publish_ready_orders(messages, warehouse, notification_topic)
    return read_ready_notifications(notification_topic).select(
        "order_id", "num_product", "lines_seen", "order_total"
    )


@job
def order_timeout_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the archived topics and return alerts for orders that weren't complete within an hour.

    Without these alerts, an order that never becomes ready would go undetected. See `watch_for_timeouts`.
    """
    warehouse = open_output_warehouse(spark, out_dir)
    messages = read_table_stream(
        open_tables(spark, data_dir), "topic_messages", warehouse.root, files_per_batch
    )
    watch_for_timeouts(messages, warehouse)
    return warehouse[ALERTS].drop(DAY_COLUMN)
