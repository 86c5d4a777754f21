"""End-to-end order pipeline: ingestion, CDC messages and order-ready notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, greatest, lit

from tillflow.operators.events import row_events
from tillflow.operators.integrity import Tables
from tillflow.operators.row_log import INSERT
from tillflow.plans.capture.publishing import publish_changes
from tillflow.plans.orders.intake import JOURNAL, is_accepted, take_in
from tillflow.registry import job
from tillflow.schema import ORDER_DETAILS, ORDER_HEADERS
from tillflow.sources.dataset import open_tables
from tillflow.sources.topics import TopicFolder
from tillflow.sources.warehouse import Snapshot, Warehouse, open_output_warehouse
from tillflow.streaming.readiness import (
    publish_ready_orders,
    read_ready_notifications,
    ready_topic,
)

# Groups requests into synthetic log files, so lookups can use log positions to limit which requests they scan.
_REQUESTS_PER_LOG_FILE = 1_000_000


def build_insert_events(snapshot: Snapshot) -> DataFrame:
    """Build an insert event for each ingested order header and line.

    Log positions are derived from the request and line numbers, so they are deterministic and sort each header first.
    """
    accepted_requests = snapshot[JOURNAL].filter(is_accepted())
    headers = snapshot[ORDER_HEADERS.name].join(
        accepted_requests.select(col("order_id").alias("id"), "request_no"), "id"
    )
    lines = snapshot[ORDER_DETAILS.name].join(
        accepted_requests.select("order_id", "request_no", "ordered_at"), "order_id"
    )
    # Log file numbers are unsigned, so all negative request numbers map to file 0.
    position_prefix = [
        greatest(floor(col("request_no") / _REQUESTS_PER_LOG_FILE), lit(0)),
        col("request_no"),
    ]
    return row_events(
        headers, ORDER_HEADERS, INSERT, [*position_prefix, 0], col("ordered_at")
    ).unionByName(
        row_events(
            lines,
            ORDER_DETAILS,
            INSERT,
            [*position_prefix, col("line_no")],
            col("ordered_at"),
        )
    )


def run_order_flow(
    requests: DataFrame, warehouse: Warehouse, referenced: Tables | None = None
) -> TopicFolder:
    """Ingest the requests, publish the new orders, consume those messages, and return the ready notification topic.

    Each stage reads the previous stage's persisted output, so the pipeline is safe to rerun after any interruption.
    """
    with warehouse.transaction() as changes:
        changes.create(ORDER_HEADERS)
    with warehouse.transaction() as changes:
        take_in(changes, requests, referenced)

    change_topics = TopicFolder(warehouse.spark, warehouse.root / "change_topics")
    publish_changes(change_topics, build_insert_events(warehouse.snapshot()))

    notification_topic = ready_topic(warehouse)
    publish_ready_orders(change_topics.read_stream(), warehouse, notification_topic)
    return notification_topic


@job
def order_flow_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the requests through the pipeline, starting from empty order tables, and return the orders published as ready.

    The consumer reads only the topics, so this verifies that no order is lost or altered in transit. An order
    that lists a product twice never becomes ready, because its distinct line count stays below the expected count.
    """
    source = open_tables(spark, data_dir)
    warehouse = open_output_warehouse(spark, out_dir)
    return read_ready_notifications(
        run_order_flow(source["order_requests"], warehouse, source)
    ).drop("lines_seen")
