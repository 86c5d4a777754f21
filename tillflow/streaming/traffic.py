"""Streaming throughput metrics for each topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length

from tillflow.functions.numbers import total
from tillflow.functions.times import SECONDS_PER_MINUTE, truncate_timestamp
from tillflow.registry import job
from tillflow.sources.dataset import open_tables
from tillflow.sources.dated_tables import DAY_COLUMN, to_day_partition, replace_rows
from tillflow.sources.warehouse import Transaction, Warehouse, open_output_warehouse
from tillflow.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    read_table_stream,
    commit_batches,
)
from tillflow.streaming.state import is_new, with_batch_time

TRAFFIC = "topic_traffic"
WINDOW_SECONDS = 15 * SECONDS_PER_MINUTE

_GROUP_KEY = ("topic", "msg_partition", "window_start")


def track_traffic(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> None:
    """Upsert message and byte counts per topic partition and 15-minute window into `topic_traffic`.

    A stalled partition shows up as missing windows followed by a burst. Windows are never evicted from the state store,
    so late messages are counted no matter how far their topic lags behind the others.
    """

    def upsert_totals(txn: Transaction, totals: DataFrame) -> None:
        replace_rows(
            txn,
            TRAFFIC,
            totals.filter(~col("is_new")),
            _GROUP_KEY,
            totals.drop("is_new"),
        )

    counts = (
        with_batch_time(messages)
        .groupBy(
            *_GROUP_KEY[:2],
            truncate_timestamp("msg_time", WINDOW_SECONDS).alias("window_start"),
        )
        .agg(
            count("*").alias("n_messages"),
            count_if(col("msg_value").isNull()).alias("n_tombstones"),
            total(octet_length("msg_value")).alias("value_bytes"),
            F.max("msg_offset").alias("last_offset"),
            is_new(),
        )
    )
    commit_batches(
        counts.select("*", to_day_partition("window_start")),
        warehouse,
        "traffic",
        upsert_totals,
        interval,
        owned=[TRAFFIC],
    )


@job
def topic_traffic_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the archived topics and return message and byte counts per topic partition and 15-minute window."""
    warehouse = open_output_warehouse(spark, out_dir)
    messages = read_table_stream(
        open_tables(spark, data_dir), "topic_messages", warehouse.root, files_per_batch
    )
    track_traffic(messages, warehouse)
    return warehouse[TRAFFIC].drop(DAY_COLUMN)
