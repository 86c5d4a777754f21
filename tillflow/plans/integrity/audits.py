"""Data quality audits that check the stored tables against their schemas and business rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    max_by,
    struct,
    when,
)

from tillflow.functions.labels import first_matching_label
from tillflow.functions.numbers import zero_if_null, trunc_div, total
from tillflow.functions.times import epoch_micros, truncate_to_month
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.pricing import catalog, join_lines_to_headers, summarize_orders
from tillflow.registry import job
from tillflow.schema import TABLES, Field, Table
from tillflow.sources.dataset import open_tables


@job
def order_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that have no header, or whose line count doesn't match the header's `num_product`.

    Tills commit line by line, so a failure leaves a partially written order. `finding` is the first matching label
    among `no_header`, `no_lines`, `short`, `surplus` and `repeated`.
    """
    tables = open_tables(spark, data_dir)
    headers = tables["order_headers"].select(
        col("id").alias("order_id"), "store_id", "num_product"
    )
    line_counts = summarize_orders(tables["order_details"]).select(
        "order_id",
        col("num_product").alias("n_rows"),
        col("n_distinct_products").alias("n_products"),
    )
    n_expected = col("num_product")
    n_rows = col("n_rows")
    n_products = col("n_products")
    finding = first_matching_label(
        {
            "no_header": n_expected.isNull(),
            "no_lines": (n_rows == 0) & (n_expected > 0),
            "short": n_products < n_expected,
            "surplus": n_products > n_expected,
            "repeated": n_rows > n_products,
        }
    )
    orders = headers.join(line_counts, "order_id", "full").fillna(
        0, ["n_rows", "n_products"]
    )
    return orders.withColumn("finding", finding).filter(col("finding").isNotNull())


@job
def line_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored subtotals with the current catalog per product and month, and find the most common price charged.

    Tills read the catalog only once, so they keep charging stale prices. A `usual_price` that differs from the catalog
    suggests a price change, while scattered differences suggest errors.
    """
    tables = open_tables(spark, data_dir)
    lines = join_lines_to_headers(
        tables["order_details"],
        tables["order_headers"],
        truncate_to_month("ordered_at").alias("order_month"),
    )
    quantity = col("quantity").cast("bigint")
    subtotal = col("subtotal")
    price = col("price")
    difference = subtotal - col("unit_price") * quantity
    charged_price = when(
        quantity > 0, when(subtotal % quantity == 0, trunc_div(subtotal, quantity))
    )
    by_price = (
        join_many_to_one(lines, catalog(tables["products"]), "product_id")
        .groupBy("product_id", "order_month", charged_price.alias("price"))
        .agg(
            count("*").alias("n_lines"),
            count_if(difference < 0).alias("n_under"),
            count_if(difference > 0).alias("n_over"),
            F.sum(difference).alias("net_difference"),
        )
    )
    mode_sort_key = when(price.isNotNull(), struct("n_lines", -price))
    return by_price.groupBy("product_id", "order_month").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_lines", "n_under", "n_over", "net_difference")
        ),
        max_by(price, mode_sort_key).alias("usual_price"),
    )


def _cell(field: Field) -> Column:
    """Wrap a column's value in a common struct for unpivoting. Numbers stay numeric, as they are cheaper to group."""
    value = col(field.name)
    is_text = field.data_type == "string"
    numeric_value = epoch_micros(value) if field.data_type == "timestamp_ntz" else value
    return struct(
        lit(field.name).alias("column_name"),
        lit(field.max_length).cast("int").alias("max_length"),
        (value if is_text else lit(None)).cast("string").alias("text"),
        (lit(None) if is_text else numeric_value).cast("bigint").alias("number"),
    )


def profile(df: DataFrame, table: Table) -> DataFrame:
    """Compute exact statistics for every column of a table in a single scan."""
    cells = inline(array(*(_cell(field) for field in table.fields)))
    # Add a zero-weight row of nulls so that an empty table still produces one result row per column.
    null_row = df.sparkSession.range(1).select(
        *(lit(None).cast(dtype).alias(name) for name, dtype in df.dtypes)
    )
    weighted = df.select(cells, lit(1).alias("weight")).unionByName(
        null_row.select(cells, lit(0).alias("weight"))
    )
    value_counts = weighted.groupBy("column_name", "max_length", "text", "number").agg(
        F.sum("weight").alias("n")
    )
    n = col("n")
    is_not_null = col("text").isNotNull() | col("number").isNotNull()
    n_at_limit = total(when(length("text") >= col("max_length"), n))
    return (
        value_counts.groupBy(
            lit(table.name).alias("table_name"), "column_name", "max_length"
        )
        .agg(
            F.sum(n).alias("n_rows"),
            total(when(~is_not_null, n)).alias("n_null"),
            count_if(is_not_null).alias("n_distinct"),
            zero_if_null(F.max(when(is_not_null, n))).alias("top_count"),
            F.max(length("text")).alias("max_chars"),
            when(col("max_length").isNotNull(), n_at_limit).alias("n_at_limit"),
        )
        .drop("max_length")
    )


@job
def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all columns of the seven tables: nulls, distinct values, skew, and strings at their maximum length.

    Run it before a load or a migration. Many values at the declared maximum length indicate truncation, and
    `top_count` reveals hot keys. All statistics are exact.
    """
    tables = open_tables(spark, data_dir)
    return reduce(
        DataFrame.unionByName, (profile(tables[table.name], table) for table in TABLES)
    )
