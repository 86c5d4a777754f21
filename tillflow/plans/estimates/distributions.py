"""Estimate percentiles and heavy hitters from sketches that each task builds in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
)

from tillflow.functions.numbers import floor_div
from tillflow.functions.times import SECONDS_PER_HOUR, epoch_micros, truncate_timestamp
from tillflow.operators.messages import change_messages
from tillflow.operators.row_log import DELETE, INSERT, UPDATE
from tillflow.plans.reports.revenue import priced_orders
from tillflow.registry import job
from tillflow.sources.dataset import open_tables

# A percentile's rank error is at most 1 / PERCENTILE_ACCURACY of the row count.
PERCENTILE_ACCURACY = 2000
STALL_THRESHOLD_MILLIS = 600_000

# Keys with at least 1% of a topic's messages must be reported, and keys under 0.5% must not. The threshold is the
# midpoint, and a sketch of this size has an error of at most 0.1% of the messages.
HOT_KEY_SHARE = 0.0075
MAX_TRACKED_KEYS = 3000


@job
def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per store, and chain-wide under a null `store_id`.

    Percentiles describe typical and large orders, whereas the mean is skewed by a few erroneous quantities.
    Orders without lines are excluded. Counts, minimum and maximum are exact.
    """
    percentiles = percentile_approx(
        "order_total", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
    )
    return (
        priced_orders(open_tables(spark, data_dir))
        .filter(col("n_lines") > 0)
        .rollup("store_id")
        .agg(
            count("*").alias("n_orders"),
            F.min("order_total").alias("min_total"),
            F.max("order_total").alias("max_total"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


@job
def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag from commit to topic, per table and commit hour. Snapshots are excluded.

    The lag is a lower bound on every consumer's staleness. Counts and the maximum are exact and include redeliveries.
    A percentile's rank error is at most 0.05% of the messages.
    """
    changes = change_messages(
        open_tables(spark, data_dir)["topic_messages"], ops=[INSERT, UPDATE, DELETE]
    )
    lags = changes.filter(col("committed_at").isNotNull()).select(
        "table_name",
        truncate_timestamp("committed_at", SECONDS_PER_HOUR).alias("commit_hour"),
        floor_div(epoch_micros("msg_time") - epoch_micros("committed_at"), 1000).alias(
            "lag"
        ),
    )
    percentiles = percentile_approx("lag", [0.5, 0.99], PERCENTILE_ACCURACY)
    return lags.groupBy("table_name", "commit_hour").agg(
        count("*").alias("n_messages"),
        F.max("lag").alias("max_lag_ms"),
        count_if(col("lag") > STALL_THRESHOLD_MILLIS).alias("n_over_10_minutes"),
        percentiles[0].alias("p50_ms"),
        percentiles[1].alias("p99_ms"),
    )


@job
def approx_hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys with about 1% or more of a topic's messages, using one frequent-items sketch per topic.

    All messages with the same key go to one partition, so hot keys limit consumer throughput. The topic's total is
    exact and the key's count is an estimate.
    """
    keyed_messages = open_tables(spark, data_dir)["topic_messages"].filter(
        col("msg_key").isNotNull()
    )
    max_hot_keys = int(2 / HOT_KEY_SHARE)
    top_keys = call_function(
        "approx_top_k", col("msg_key"), lit(max_hot_keys), lit(MAX_TRACKED_KEYS)
    )
    return (
        keyed_messages.groupBy("topic")
        .agg(count("*").alias("n_messages"), top_keys.alias("leaders"))
        .select(
            "topic", "n_messages", inline("leaders").alias("msg_key", "approx_messages")
        )
        .filter(col("approx_messages") >= col("n_messages") * HOT_KEY_SHARE)
        .select("topic", "msg_key", "n_messages", "approx_messages")
    )
