"""Revenue by store, region, payment method and tier.

An order's total is the sum of its stored subtotals before discounts, regardless of its status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    lit,
    lower,
    min_by,
    nullif,
    struct,
    try_divide,
    unix_date,
)

from tillflow.functions.barrier import pushdown_barrier
from tillflow.functions.csv_fields import field_at, parse_integer
from tillflow.functions.labels import first_matching_label
from tillflow.functions.times import as_date, truncate_to_month
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.pricing import with_order_totals
from tillflow.plans.loading.dimensions import filter_lines_for_table
from tillflow.plans.loading.exports import bind_by_name
from tillflow.registry import job
from tillflow.schema import CUSTOMERS
from tillflow.sources.dataset import open_tables
from tillflow.sources.warehouse import Snapshot

# Sentinel value stored in `bank` for payment methods without a bank.
NO_BANK_PLACEHOLDER = "null"


def priced_orders(tables: Snapshot) -> DataFrame:
    """Return the order headers with `n_lines`, `order_total`, `order_date` and `order_month`."""
    orders_df = with_order_totals(tables["order_headers"], tables["order_details"])
    return orders_df.withColumns(
        {
            "order_date": as_date("ordered_at"),
            "order_month": truncate_to_month("ordered_at"),
        }
    )


def get_payment_labels(payment_methods_df: DataFrame) -> DataFrame:
    """Return the name and bank of each `payment_method_id`, replacing the no-bank placeholder with null."""
    bank = nullif(col("bank"), lit(NO_BANK_PLACEHOLDER)).alias("bank")
    return payment_methods_df.select(
        col("id").alias("payment_method_id"), "method_name", bank
    )


def _aggregate_per_customer(orders_df: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate orders by group and customer to avoid downstream skew from the walk-in account."""
    return orders_df.groupBy(*group_cols, "customer_id").agg(
        count("*").alias("n_orders"), F.sum("order_total").alias("revenue")
    )


@job
def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders, customers and revenue per store, with rolling 7-day and month-to-date revenue.

    Both windows use calendar ranges, so days without orders, which have no row, don't extend the 7-day window.
    """
    daily_df = (
        _aggregate_per_customer(
            priced_orders(open_tables(spark, data_dir)), "store_id", "order_date"
        )
        .groupBy("store_id", "order_date")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            count("*").alias("n_customers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    epoch_day = unix_date("order_date")
    rolling_7d_window = (
        Window.partitionBy("store_id").orderBy(epoch_day).rangeBetween(-6, 0)
    )
    mtd_window = Window.partitionBy(
        "store_id", truncate_to_month("order_date")
    ).orderBy(epoch_day)
    return daily_df.withColumn(
        "revenue_7d", F.sum("revenue").over(rolling_7d_window)
    ).withColumn("revenue_mtd", F.sum("revenue").over(mtd_window))


@job
def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly orders, distinct customers and revenue at store, district, city and chain level.

    Because columns are loaded by position, `district` holds a store's town and `city` its region. Unknown stores form
    a group with both null; use `level` to distinguish it from a subtotal row.
    """
    tables = open_tables(spark, data_dir)
    locations_df = tables["stores"].select(
        col("id").alias("store_id"), "city", "district"
    )
    enriched_df = join_many_to_one(
        _aggregate_per_customer(priced_orders(tables), "order_month", "store_id"),
        locations_df,
        "store_id",
        "left",
    )
    hierarchy = ["order_month", "city", "district", "store_id"]
    is_rolled_up = {name: grouping(name) == 1 for name in hierarchy}
    level = first_matching_label(
        {
            "chain": is_rolled_up["city"],
            "city": is_rolled_up["district"],
            "district": is_rolled_up["store_id"],
        },
        "store",
    )
    return (
        enriched_df.groupingSets(
            [hierarchy[:depth] for depth in (1, 2, 3, 4)], *hierarchy
        )
        .agg(
            level.alias("level"),
            F.sum("n_orders").alias("n_orders"),
            count_distinct("customer_id").alias("n_customers"),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            "order_month", "level", *hierarchy[1:], "n_orders", "n_customers", "revenue"
        )
    )


@job
def payment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per payment method, with its bank and its share of the daily total.

    These are the expected settlement amounts from each bank. `bank` is null for methods without one, and rows with
    an unknown payment method are kept.
    """
    tables = open_tables(spark, data_dir)
    daily_payments_df = (
        priced_orders(tables)
        .groupBy("order_date", "payment_method_id")
        .agg(
            count("*").alias("n_orders"),
            F.sum("order_total").alias("amount"),
            F.max("order_total").alias("largest_order"),
        )
    )
    day_share = try_divide(
        "amount", F.sum("amount").over(Window.partitionBy("order_date"))
    )
    return daily_payments_df.join(
        get_payment_labels(tables["payment_methods"]), "payment_method_id", "left"
    ).select(
        "order_date",
        "payment_method_id",
        "method_name",
        "bank",
        "n_orders",
        "amount",
        "largest_order",
        day_share.alias("day_share"),
    )


def extract_loyalty_tiers(csv_lines_df: DataFrame) -> DataFrame:
    """Return each customer's first non-null loyalty tier from the raw CSV lines, as the table has no tier column."""
    records_df = bind_by_name(filter_lines_for_table(csv_lines_df, CUSTOMERS), ["tier"])
    return (
        records_df.select(
            "file_name",
            "line_no",
            "tier",
            pushdown_barrier(field_at(col("fields"), 0).alias("id")),
        )
        .withColumn("customer_id", parse_integer(col("id")))
        .dropna(subset=["customer_id", "tier"])
        .groupBy("customer_id")
        .agg(lower(min_by("tier", struct("file_name", "line_no"))).alias("tier"))
    )


@job
def tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customers, orders and revenue per loyalty tier. `tier` is null for customers without one.

    The tier is read from the source CSV files because loading by position drops it from the customer table.
    """
    tables = open_tables(spark, data_dir)
    return (
        _aggregate_per_customer(priced_orders(tables), "order_month")
        .join(extract_loyalty_tiers(tables["csv_lines"]), "customer_id", "left")
        .groupBy("tier", "order_month")
        .agg(
            count("*").alias("n_customers"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
