"""Line-level reporting tables and product sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tillflow.functions.numbers import zero_if_null, total
from tillflow.functions.times import as_date, truncate_to_month
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.pricing import catalog, join_lines_to_headers
from tillflow.plans.reports.revenue import get_payment_labels
from tillflow.registry import job
from tillflow.scratch import new_scratch_path
from tillflow.sources.dataset import open_tables
from tillflow.sources.files import overwrite_export, replace_partitions

TOP_N = 3

_FACT_COLUMNS = (
    "order_id product_id order_date ordered_at status store_id district city customer_id customer_name method_name "
    "bank product_name category_name quantity discount_percent subtotal is_suggestion"
).split()


@job
def order_fact_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the denormalized sales fact table, partitioned by `order_date`.

    Each line is joined to its order, product, store, customer and payment method. A missing dimension row yields
    nulls and never drops the line. A rerun overwrites only the partitions it has rows for.
    """
    tables = open_tables(spark, data_dir)
    stored_headers_df = tables["order_headers"]
    stored_lines_df = tables["order_details"]
    dimensions = {
        "customer_id": tables["customers"]
        .select("id", "name")
        .toDF("customer_id", "customer_name"),
        "store_id": tables["stores"].select(
            col("id").alias("store_id"), "district", "city"
        ),
        "payment_method_id": get_payment_labels(tables["payment_methods"]).drop(
            "updated_at"
        ),
    }
    headers_df = stored_headers_df.withColumnRenamed("id", "order_id")
    for join_key, dimension_df in dimensions.items():
        headers_df = join_many_to_one(
            headers_df, dimension_df, join_key, "left", keys_like=stored_headers_df
        )
    categories_df = (
        tables["product_categories"]
        .select("id", "name")
        .toDF("category_id", "category_name")
    )
    products_df = join_many_to_one(
        tables["products"], categories_df, "category_id", "left"
    ).select(
        col("id").alias("product_id"),
        col("name").alias("product_name"),
        "category_name",
    )
    lines_df = join_many_to_one(stored_lines_df, products_df, "product_id", "left")
    facts_df = join_many_to_one(
        lines_df, headers_df, "order_id", keys_like=stored_lines_df
    )
    # Rebalance to avoid small files within each date partition and to split oversized dates across files.
    output_df = (
        facts_df.withColumn("order_date", as_date("ordered_at"))
        .select(*_FACT_COLUMNS)
        .hint("rebalance", "order_date")
    )
    path = out_dir or new_scratch_path(spark, "order-facts")
    replace_partitions(output_df, path, "order_date")
    return spark.read.schema(output_df.schema).parquet(path).select(*_FACT_COLUMNS)


@job
def order_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one JSON receipt per `order_id`, with deterministically sorted lines, overwriting any previous export.

    A key-value store can then serve a receipt with one read. A receipt holds all of its order's lines, so each
    order must fit in a task's memory.
    """
    tables = open_tables(spark, data_dir)
    stored_lines_df = tables["order_details"]
    order_ids_df = tables["order_headers"].select(col("id").alias("order_id"))
    matched_df = join_many_to_one(
        stored_lines_df, order_ids_df, "order_id", "left_semi"
    )
    enriched_df = join_many_to_one(
        matched_df,
        catalog(tables["products"]),
        "product_id",
        "left",
        keys_like=stored_lines_df,
    )
    # The product id determines the name, so the structs effectively sort by product id, quantity and subtotal.
    line_struct = struct("product_id", "product_name", "quantity", "subtotal")
    lines_by_order_df = enriched_df.groupBy("order_id").agg(
        sort_array(collect_list(line_struct)).alias("lines"),
        F.sum("subtotal").alias("order_total"),
    )
    lines = coalesce("lines", array())
    documents_df = (
        tables["order_headers"]
        .select(
            col("id").alias("order_id"),
            "ordered_at",
            "store_id",
            "customer_id",
            "num_product",
        )
        .join(lines_by_order_df, "order_id", "left")
        .withColumns(
            {
                "lines": lines,
                "order_total": zero_if_null("order_total"),
                "is_complete": size(array_distinct(lines["product_id"]))
                >= col("num_product"),
            }
        )
    )
    path = out_dir or new_scratch_path(spark, "order-documents")
    options = {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
    }
    overwrite_export(spark, path, "json", documents_df.write.options(**options).json)
    return spark.read.options(**options).json(path, schema=documents_df.schema)


@job
def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products per store and month by units, then revenue, with their share of units sold.

    Used for assortment planning. Only catalog products are included, and remaining ties go to the lower product id.
    """
    tables = open_tables(spark, data_dir)
    lines_df = join_lines_to_headers(
        tables["order_details"],
        tables["order_headers"],
        "store_id",
        truncate_to_month("ordered_at").alias("order_month"),
    )
    sales_df = lines_df.groupBy("store_id", "order_month", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue")
    )
    # Each window partition has at most one row per product, so its size is bounded by the catalog.
    store_month_window = Window.partitionBy("store_id", "order_month")
    rank = row_number().over(
        store_month_window.orderBy(desc("units"), desc("revenue"), "product_id")
    )
    return (
        join_many_to_one(sales_df, catalog(tables["products"]), "product_id")
        .select(
            "store_id",
            "order_month",
            rank.alias("sales_rank"),
            "product_id",
            "product_name",
            "units",
            "revenue",
            try_divide("units", F.sum("units").over(store_month_window)).alias(
                "unit_share"
            ),
        )
        .filter(col("sales_rank") <= TOP_N)
    )


@job
def suggestion_discount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and discounts per category, split by whether the POS terminal suggested the line.

    Subtotals are stored before discounts, so `discount_value` is what applying them would cost. Percentages
    outside 0 to 100 are counted in `n_bad_discount` and excluded from `discount_value`.
    """
    tables = open_tables(spark, data_dir)
    lines_df = join_lines_to_headers(
        tables["order_details"],
        tables["order_headers"],
        truncate_to_month("ordered_at").alias("order_month"),
    )
    categories_df = tables["products"].select(
        col("id").alias("product_id"), "category_id"
    )
    percent = col("discount_percent")
    is_discounted = percent.between(1, 100)
    summary_df = (
        join_many_to_one(lines_df, categories_df, "product_id", "left")
        .groupBy("order_month", "category_id", "is_suggestion")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("order_id").alias("n_orders"),
            F.sum("subtotal").alias("gross"),
            count_if(is_discounted).alias("n_discounted"),
            count_if(~percent.between(0, 100)).alias("n_bad_discount"),
            (
                total(when(is_discounted, col("subtotal").cast("bigint") * percent))
                / 100
            ).alias("discount_value"),
        )
    )
    category_gross = F.sum("gross").over(
        Window.partitionBy("order_month", "category_id")
    )
    return summary_df.withColumn("gross_share", try_divide("gross", category_gross))
