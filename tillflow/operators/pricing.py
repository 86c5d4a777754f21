"""Price order lines and aggregate order totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    posexplode,
    try_multiply,
    when,
)

from tillflow.functions.labels import first_matching_label
from tillflow.functions.numbers import fits_int32, zero_if_null
from tillflow.operators.joins import join_many_to_one


def catalog(products_df: DataFrame) -> DataFrame:
    """Select the product columns needed for pricing."""
    return products_df.select(
        col("id").alias("product_id"), col("name").alias("product_name"), "unit_price"
    )


def explode_basket_entries(
    requests_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return one row per basket entry, with a 1-based `line_no` and the request's `passthrough_columns`."""
    entries_df = requests_df.select(
        *passthrough_columns, posexplode("basket").alias("place", "entry")
    )
    return entries_df.select(
        *passthrough_columns,
        (col("place") + 1).alias("line_no"),
        "entry.product_id",
        "entry.quantity",
    )


def price_lines(items_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add `product_name`, `unit_price` and `subtotal` (price times quantity, with no discount or tax).

    Invalid lines are kept, with a `problem` and a null subtotal. `overflows` flags a quantity or amount outside the
    32-bit integer range, regardless of any other problem.
    """
    quantity = col("quantity")
    is_known_product = col("unit_price").isNotNull()
    amount = try_multiply(quantity.cast("bigint"), col("unit_price"))
    overflows = quantity.isNotNull() & (
        ~fits_int32(quantity) | (is_known_product & ~fits_int32(amount))
    )
    problem = first_matching_label(
        {
            "null_value": col("product_id").isNull() | quantity.isNull(),
            "unknown_product": ~is_known_product,
            "overflow": overflows,
        }
    )
    return join_many_to_one(
        items_df, catalog(products_df), "product_id", "left"
    ).withColumns(
        {
            "subtotal": when(problem.isNull(), amount.cast("int")),
            "problem": problem,
            "overflows": overflows,
        }
    )


def summarize_orders(lines_df: DataFrame) -> DataFrame:
    """Aggregate the line count, distinct product count, units and total of each order."""
    return lines_df.groupBy("order_id").agg(
        count("*").alias("num_product"),
        count_distinct("product_id").alias("n_distinct_products"),
        F.sum("quantity").alias("n_units"),
        F.sum("subtotal").alias("order_total"),
    )


def with_order_totals(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add `n_lines` and `order_total` to each header. Both are 0 for orders without lines.

    Lines are aggregated first, so the join is one-to-one regardless of order size.
    """
    totals_df = lines_df.groupBy(col("order_id").alias("id")).agg(
        count("*").alias("n_lines"), F.sum("subtotal").alias("order_total")
    )
    return headers_df.join(totals_df, "id", "left").withColumns(
        {name: zero_if_null(name) for name in ("n_lines", "order_total")}
    )


def join_lines_to_headers(
    lines_df: DataFrame, headers_df: DataFrame, *header_columns: Column | str
) -> DataFrame:
    """Inner join order lines to their headers, adding the given `header_columns`."""
    return join_many_to_one(
        lines_df,
        headers_df.select(col("id").alias("order_id"), *header_columns),
        "order_id",
    )
