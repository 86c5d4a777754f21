"""Suggest one additional product for each basket in a stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_list,
    explode,
    inline,
    size,
    sort_array,
    struct,
)

from tillflow.operators.baskets import distinct_basket_items, count_product_pairs
from tillflow.operators.joins import join_many_to_one
from tillflow.registry import job
from tillflow.scratch import Stage
from tillflow.sources.dataset import open_tables
from tillflow.sources.warehouse import Transaction, Warehouse, open_output_warehouse
from tillflow.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    read_table_stream,
    commit_batches,
)

CO_PURCHASES = "product_companions"
SUGGESTIONS = "order_suggestions"

_REQUEST_COLUMNS = ("request_no", "order_id", "basket")
# Target number of pair counts aggregated per task, which bounds the candidates each task holds.
_COUNTS_PER_TASK = 1 << 18


def build_co_purchase_counts(
    order_lines: DataFrame, products: DataFrame, warehouse: Warehouse
) -> None:
    """Write each product's co-purchased catalog products, with the number of orders containing both."""
    with warehouse.transaction() as txn:
        catalog_prices = products.select(
            col("id").alias("other_product_id"), "unit_price"
        )
        pair_counts = count_product_pairs(txn.stage(distinct_basket_items(order_lines)))
        candidate = struct(
            col("other_product_id").alias("candidate"), "unit_price", "n_both"
        )
        # Only catalog products are candidates, so the catalog size bounds each collected list.
        pairs_by_product = join_many_to_one(
            pair_counts, catalog_prices, "other_product_id"
        ).groupBy("product_id")
        txn.overwrite(
            CO_PURCHASES,
            pairs_by_product.agg(collect_list(candidate).alias("companions")),
        )


def suggest_products(
    requests: DataFrame, co_purchases: DataFrame, stage: Stage
) -> DataFrame:
    """For each request, return the product most often co-purchased with its basket's items, excluding those items.

    Ties go to the lowest product ID. Tills send the same few baskets repeatedly, so they are deduplicated for scoring.
    """
    product_ids = sort_array(array_distinct(array_compact(col("basket.product_id"))))
    baskets = requests.select("request_no", "order_id", product_ids.alias("products"))
    basket_items = stage(
        baskets.select("products")
        .distinct()
        .withColumn("product_id", explode("products"))
    )
    item_candidates = join_many_to_one(basket_items, co_purchases, "product_id")
    n_pair_counts = item_candidates.agg(F.sum(size("companions"))).first()[0] or 0
    top_candidates = (
        # Size partitions by the exploded row count, since AQE would coalesce them based on the small input size.
        item_candidates.repartition(n_pair_counts // _COUNTS_PER_TASK + 1, "products")
        .select("products", inline("companions"))
        .filter(~array_contains("products", col("candidate")))
        .groupBy("products", "candidate", "unit_price")
        .agg(F.sum("n_both").alias("score"))
        .groupBy("products")
        .agg(
            F.min(
                struct(
                    (-col("score")).alias("rank"), "candidate", "score", "unit_price"
                )
            ).alias("best")
        )
    )
    return join_many_to_one(baskets, stage(top_candidates), "products", "left").select(
        "request_no",
        "order_id",
        col("best.candidate").alias("suggested_product_id"),
        "best.score",
        "best.unit_price",
    )


def serve_suggestions(
    requests: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> None:
    """Append one suggestion per request to `order_suggestions`, using the co-purchase counts current at each batch."""

    def append_suggestions(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(
            SUGGESTIONS, suggest_products(batch_df, txn.before[CO_PURCHASES], txn.stage)
        )

    requests = requests.select(*_REQUEST_COLUMNS)
    commit_batches(
        requests,
        warehouse,
        "suggestions",
        append_suggestions,
        interval,
        owned=[SUGGESTIONS],
        staged=False,
    )


@job
def order_suggestion_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Build co-purchase counts from the stored order lines, stream the requests, and return the suggestions.

    This lets the till offer a product while the customer is still ordering. Every request gets a row, with nulls if
    its basket has no co-purchased products. See `suggest_products`.
    """
    source = open_tables(spark, data_dir)
    warehouse = open_output_warehouse(spark, out_dir)
    build_co_purchase_counts(source["order_details"], source["products"], warehouse)
    serve_suggestions(
        read_table_stream(source, "order_requests", warehouse.root, files_per_batch),
        warehouse,
    )
    return warehouse[SUGGESTIONS]
