"""Reassemble orders from their change messages.

The tills commit an order line by line, and headers and lines are published to different topics, so a consumer
receives the parts of an order separately and out of order. The header specifies the expected number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from tillflow.functions.numbers import total
from tillflow.operators.keyed import first_per_key
from tillflow.operators.messages import (
    change_messages,
    image_columns,
    is_table,
    log_order,
)
from tillflow.operators.row_log import INSERT, SNAPSHOT
from tillflow.schema import ORDER_DETAILS, ORDER_HEADERS

PART_KEY = ("order_id", "product_id")


def extract_order_parts(
    messages: DataFrame,
    header_cols: Sequence[str],
    line_cols: Sequence[str],
    ops: Sequence[str] = (SNAPSHOT, INSERT),
) -> DataFrame:
    """Return one row per header or line message, with the requested columns. Also supports streaming DataFrames.

    Header rows have a null `product_id`.
    """
    return change_messages(
        messages, [ORDER_HEADERS, ORDER_DETAILS], [*header_cols, *line_cols], ops
    ).select(
        col("row_id").alias("order_id"),
        when(is_table(ORDER_DETAILS), col("product_id")).alias("product_id"),
        log_order().alias("log_order"),
        "committed_at",
        *image_columns(ORDER_HEADERS, header_cols),
        *image_columns(ORDER_DETAILS, line_cols),
    )


def is_header() -> Column:
    return col("product_id").isNull()


def deduplicate_parts(parts: DataFrame) -> DataFrame:
    """Keep the earliest record, by log order, of each order header and line."""
    return first_per_key(parts, PART_KEY, col("log_order"))


def assemble_orders(
    parts: DataFrame, header_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate deduplicated parts per order into `has_header`, the header columns, `lines_seen` and `order_total`."""
    return parts.groupBy("order_id").agg(
        bool_or(is_header()).alias("has_header"),
        *(F.max(name).alias(name) for name in header_cols),
        count("product_id").alias("lines_seen"),
        total("subtotal").alias("order_total"),
        *extra_aggs,
    )


def is_order_complete() -> Column:
    """Return whether an assembled order has at least as many lines as its header specifies."""
    return coalesce(col("lines_seen") >= col("num_product"), lit(False))
