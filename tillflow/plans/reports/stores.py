"""Store order volume reports and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    hour,
    lead,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    weekday,
    when,
    xxhash64,
)

from tillflow.functions.labels import first_matching_label
from tillflow.functions.numbers import trunc_div
from tillflow.functions.times import (
    as_date,
    date_sequence,
    seconds_interval,
    seconds_between,
)
from tillflow.operators.sequences import build_time_ordering
from tillflow.registry import job
from tillflow.scratch import materialize, staging
from tillflow.sources.dataset import open_tables

BASELINE_DAYS = 28
ALERT_DEVIATIONS = 3
ALERT_MIN_ORDERS = 3
DUPLICATE_ORDER_SECONDS = 120


@job
def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, peak and average order counts per store, weekday (1 is Monday) and hour.

    Used to plan shifts and baking. The average covers every occurrence of the weekday in the table's date range,
    including dates with no orders.
    """
    headers_df = open_tables(spark, data_dir)["order_headers"]
    order_date = as_date("ordered_at")
    profile_df = (
        headers_df.groupBy(
            "store_id", order_date.alias("day"), hour("ordered_at").alias("hour_of_day")
        )
        .agg(count("*").alias("n_orders"), F.sum("num_product").alias("n_products"))
        .groupBy("store_id", (weekday("day") + 1).alias("weekday"), "hour_of_day")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.sum("n_products").alias("n_products"),
            F.max("n_orders").alias("peak_orders"),
        )
    )
    min_date, max_date = (
        headers_df.agg(agg_func(order_date)).scalar() for agg_func in (F.min, F.max)
    )
    weekday_offset = pmod(col("weekday") - 1 - weekday(min_date), lit(7))
    n_dates = trunc_div(datediff(max_date, min_date) - weekday_offset, 7) + 1
    return profile_df.withColumn("avg_orders", col("n_orders") / n_dates)


def count_daily_orders(headers_df: DataFrame) -> DataFrame:
    """Count orders per store and date, from the store's first order to the table's last date, filling gaps with 0."""
    order_date = as_date("ordered_at")
    store_window = Window.partitionBy("store_id").orderBy("day")
    # Fill gaps by expanding each day with orders to cover the empty days that follow it.
    end_date = coalesce(
        date_sub(lead("day").over(store_window), 1),
        headers_df.agg(F.max(order_date)).scalar(),
    )
    n_orders = when(col("order_date") == col("day"), col("n_orders")).otherwise(0)
    return (
        headers_df.groupBy("store_id", order_date.alias("day"))
        .agg(count("*").alias("n_orders"))
        .withColumn("through", end_date)
        .withColumn("order_date", explode(date_sequence(col("day"), col("through"))))
        .select("store_id", "order_date", n_orders.alias("n_orders"))
    )


@job
def store_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a store's order count is over three standard deviations from its mean for the prior 28 days.

    Days without orders count as 0, so outages are detected. The check uses integer arithmetic to avoid rounding errors.
    """
    daily_df = count_daily_orders(open_tables(spark, data_dir)["order_headers"])
    n_orders = col("n_orders")
    store_window = Window.partitionBy("store_id").orderBy("order_date")
    baseline_window = store_window.rowsBetween(-BASELINE_DAYS, -1)
    n_orders_decimal = n_orders.cast("decimal(14, 0)")
    baseline_df = daily_df.withColumns(
        {
            "day_no": row_number().over(store_window),
            "total": F.sum(n_orders).over(baseline_window),
            "squares": F.sum(n_orders_decimal * n_orders_decimal).over(baseline_window),
        }
    ).filter(col("day_no") > BASELINE_DAYS)

    # The deviation from the mean is scaled by BASELINE_DAYS, and the variance by its square.
    baseline_sum = col("total").cast("decimal(16, 0)")
    scaled_deviation = (n_orders * BASELINE_DAYS - col("total")).cast("decimal(16, 0)")
    scaled_variance = col("squares") * BASELINE_DAYS - baseline_sum * baseline_sum
    is_outlier = (
        scaled_deviation * scaled_deviation > scaled_variance * ALERT_DEVIATIONS**2
    )
    meets_min_deviation = F.abs(scaled_deviation) >= ALERT_MIN_ORDERS * BASELINE_DAYS
    return baseline_df.filter(is_outlier & meets_min_deviation).select(
        "store_id",
        "order_date",
        "n_orders",
        (col("total") / BASELINE_DAYS).alias("mean_orders"),
        (sqrt(scaled_variance) / BASELINE_DAYS).alias("sd_orders"),
        first_matching_label({"high": scaled_deviation > 0}, otherwise="low").alias(
            "direction"
        ),
    )


def compute_basket_fingerprints(lines_df: DataFrame) -> DataFrame:
    """Return the count and a 128-bit hash of the distinct (product, quantity) pairs for each order `id`.

    Hashes are combined with XOR, which avoids sorting an order's lines or collecting them into one row.
    """
    hash_exprs = (
        bit_xor(xxhash64(lit(salt), "product_id", "quantity")).alias(salt)
        for salt in ("high", "low")
    )
    pairs_df = lines_df.select(
        col("order_id").alias("id"), "product_id", "quantity"
    ).distinct()
    return pairs_df.groupBy("id").agg(
        count("*").cast("int").alias("n_pairs"), *hash_exprs
    )


@job
def double_order_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders placed within two minutes of the previous order with the same customer, store and basket.

    These are likely duplicates and may need a refund. Baskets are equal if they have the same
    products in the same quantities.
    """
    tables = open_tables(spark, data_dir)
    headers_df = tables["order_headers"].select(
        "id", "customer_id", "store_id", "ordered_at"
    )
    ordered_at = col("ordered_at")
    previous_ordered_at = col("previous.ordered_at")
    with staging(spark) as stage:
        orders_df = stage(
            headers_df.join(compute_basket_fingerprints(tables["order_details"]), "id")
        )
        ordering = build_time_ordering(
            orders_df,
            ["customer_id", "store_id", "n_pairs", "high", "low"],
            "ordered_at",
            "id",
        )
        return materialize(
            ordering.previous(orders_df, "previous", struct("ordered_at", "id"))
            .filter(
                ordered_at - previous_ordered_at
                <= seconds_interval(DUPLICATE_ORDER_SECONDS)
            )
            .select(
                col("id").alias("order_id"),
                col("previous.id").alias("previous_order_id"),
                "customer_id",
                "store_id",
                seconds_between(previous_ordered_at, ordered_at).alias("gap_seconds"),
                "n_pairs",
            )
        )
