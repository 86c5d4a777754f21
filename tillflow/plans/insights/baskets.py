"""Market basket analysis: product co-occurrence and transitions between consecutive orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, size, sort_array

from tillflow.functions.numbers import zero_if_null
from tillflow.operators.baskets import (
    distinct_basket_items,
    find_frequent_itemsets,
    count_product_pairs,
)
from tillflow.operators.graphs import page_rank
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.sequences import build_time_ordering
from tillflow.registry import job
from tillflow.schema import WALK_IN_CUSTOMER_ID
from tillflow.scratch import materialize, staging
from tillflow.sources.dataset import open_tables

MAX_ITEMSET_SIZE = 4
# A frequent itemset needs a support of at least 1 / INVERSE_MIN_SUPPORT, and at least MIN_SUPPORT_COUNT baskets.
INVERSE_MIN_SUPPORT = 5000
MIN_SUPPORT_COUNT = 3


def _count_baskets(items: DataFrame) -> int:
    return items.select("order_id").distinct().count()


@job
def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count, confidence and lift for each pair of products that share a basket.

    Used to choose point-of-sale suggestions. Each pair appears in both directions, and a lift above 1 means the
    products co-occur more often than expected by chance.
    """
    with staging(spark) as stage:
        items = stage(
            distinct_basket_items(open_tables(spark, data_dir)["order_details"])
        )
        n_baskets = _count_baskets(items)
        product_counts = materialize(
            items.groupBy("product_id").agg(count("*").alias("n_first"))
        )
        pairs = join_many_to_one(
            materialize(count_product_pairs(items)), product_counts, "product_id"
        )
    pairs = join_many_to_one(
        pairs, product_counts.toDF("other_product_id", "n_second"), "other_product_id"
    )
    n_both = col("n_both").cast("double")
    n_first = col("n_first").cast("double")
    return pairs.select(
        "product_id",
        "other_product_id",
        "n_both",
        "n_first",
        "n_second",
        (n_both / n_first).alias("confidence"),
        (n_both * n_baskets / (n_first * col("n_second"))).alias("lift"),
    )


@job
def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as candidates for combo offers.

    An itemset must appear in at least 1 in 5,000 baskets, and in no fewer than three. Quantities are ignored, and
    `support` is the fraction of all baskets that contain the itemset.
    """
    with staging(spark) as stage:
        items = stage(
            distinct_basket_items(open_tables(spark, data_dir)["order_details"])
        )
        n_baskets = _count_baskets(items)
        min_baskets = max(MIN_SUPPORT_COUNT, -(-n_baskets // INVERSE_MIN_SUPPORT))
        itemsets = materialize(
            find_frequent_itemsets(items, min_baskets, MAX_ITEMSET_SIZE, stage)
        )
    return itemsets.select(
        "product_ids",
        size("product_ids").alias("set_size"),
        "n_baskets",
        (col("n_baskets") / n_baskets).alias("support"),
    )


def compute_product_transitions(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Count transitions from a `source` product to a different `target` in the customer's next order, as `weight`.

    The walk-in account is excluded because it doesn't represent a single customer.
    """
    catalog_lines = join_many_to_one(
        lines, products.select(col("id").alias("product_id")), "product_id", "left_semi"
    )
    # Only catalog products are collected, so each set is bounded by the catalog size.
    product_set = sort_array(collect_set("product_id")).alias("products")
    baskets = catalog_lines.groupBy(col("order_id").alias("id")).agg(product_set)
    customer_orders = headers.filter(col("customer_id") != WALK_IN_CUSTOMER_ID).select(
        "id", "customer_id", "ordered_at"
    )
    with staging(headers.sparkSession) as stage:
        orders = stage(customer_orders.join(baskets, "id"))
        ordering = build_time_ordering(orders, ["customer_id"], "ordered_at", "id")
        return materialize(
            ordering.previous(orders, "earlier", col("products"))
            .withColumn("source", explode("earlier"))
            .select("source", explode("products").alias("target"))
            .filter(col("source") != col("target"))
            .groupBy("source", "target")
            .agg(count("*").alias("weight"))
        )


@job
def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the transitions between each customer's consecutive orders.

    A high score marks a product that customers tend to switch to, even if it isn't a best seller. Scores sum to 1.
    """
    tables = open_tables(spark, data_dir)
    transitions = compute_product_transitions(
        tables["order_headers"], tables["order_details"], tables["products"]
    )
    in_weights = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    return (
        page_rank(tables["products"].select(col("id").alias("node")), transitions)
        .join(in_weights, "node", "left")
        .select(
            col("node").alias("product_id"),
            zero_if_null("in_weight").alias("in_weight"),
            "score",
        )
    )
