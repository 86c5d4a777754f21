"""Market basket analysis: product co-occurrence counts and frequent itemsets.

Identical baskets are aggregated into one weighted row before combinations are generated, so the cost scales with the
number of distinct baskets rather than the number of orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tillflow.functions.numbers import ceil_div
from tillflow.operators.joins import join_many_to_one, materialize_if_large
from tillflow.scratch import Stage, materialize

# Baskets with more products than this are split into blocks of about this size, to spread the pairing across tasks.
BLOCK_SIZE = 128


def distinct_basket_items(lines: DataFrame) -> DataFrame:
    """Return the distinct products of each order."""
    return lines.select("order_id", "product_id").distinct()


def _collect_sorted_products() -> Column:
    return sort_array(collect_list("product_id")).alias("products")


def count_product_pairs(items: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Count the baskets containing both `product_id` and `other_product_id`, as `n_both`.

    Each co-occurring pair is returned in both directions. `items` is read more than once. Large baskets are never
    truncated.
    """
    block_counts = items.groupBy("order_id").agg(
        ceil_div(count("*"), block_size).alias("n_blocks")
    )
    items_with_block_count = join_many_to_one(
        items,
        materialize_if_large(block_counts.filter(col("n_blocks") > 1)),
        "order_id",
        "left",
    )
    n_blocks = col("n_blocks")
    small_baskets = (
        items_with_block_count.filter(n_blocks.isNull())
        .groupBy("order_id")
        .agg(_collect_sorted_products())
        .filter(size("products") > 1)
        .groupBy("products")
        .agg(count("*").alias("weight"))
        .withColumn("others", col("products"))
    )
    blocks = (
        items_with_block_count.filter(n_blocks.isNotNull())
        .groupBy(
            "order_id",
            "n_blocks",
            pmod(xxhash64("product_id"), n_blocks).alias("block"),
        )
        .agg(_collect_sorted_products())
    )
    replicated_blocks = blocks.select(
        "order_id",
        explode(sequence(lit(0), n_blocks - 1)).alias("block"),
        col("products").alias("others"),
    )
    block_pairs = blocks.join(replicated_blocks, ["order_id", "block"]).select(
        "products", lit(1).alias("weight"), "others"
    )
    return (
        small_baskets.unionByName(block_pairs)
        .withColumn("product_id", explode("products"))
        .select("product_id", explode("others").alias("other_product_id"), "weight")
        .filter(col("product_id") != col("other_product_id"))
        .groupBy("product_id", "other_product_id")
        .agg(F.sum("weight").alias("n_both"))
    )


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int, max_size: int, stage: Stage = materialize
) -> DataFrame:
    """Find itemsets of 2 to `max_size` products that occur in at least `min_baskets` baskets, as sorted `product_ids`.

    As in Apriori (Agrawal and Srikant, 1994), only frequent itemsets are extended, one product at a time. MLlib's
    FP-growth has no itemset size limit, so a few large identical baskets would make it enumerate all their subsets.
    """
    is_frequent = col("n_baskets") >= min_baskets
    frequent_items = (
        items.groupBy("product_id")
        .agg(count("*").alias("n_baskets"))
        .filter(is_frequent)
    )
    # At most (lines / min_baskets) products are frequent, which bounds the size of each filtered basket.
    baskets = (
        join_many_to_one(
            items,
            materialize_if_large(frequent_items.select("product_id")),
            "product_id",
        )
        .groupBy("order_id")
        .agg(_collect_sorted_products())
        .filter(size("products") > 1)
        .groupBy(col("products").alias("rest"))
        .agg(count("*").alias("weight"))
        .withColumn("product_ids", array().cast("array<string>"))
    )

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        return itemsets.select(
            "*", posexplode("rest").alias("place", "product_id")
        ).select(
            array_append("product_ids", col("product_id")).alias("product_ids"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
            "weight",
        )

    # Regrouping merges baskets with the same suffix, and spreads a large basket over as many tasks as it has products.
    initial_candidates = extend_itemsets(baskets).filter(size("rest") > 0)
    candidates = stage(
        initial_candidates.groupBy("product_ids", "rest").agg(
            F.sum("weight").alias("weight")
        )
    )
    levels = []
    for _ in range(max_size - 1):
        candidates = extend_itemsets(candidates)
        support_counts = candidates.groupBy("product_ids").agg(
            F.sum("weight").alias("n_baskets")
        )
        levels.append(stage(support_counts.filter(is_frequent)))
        candidates = join_many_to_one(
            candidates, levels[-1].select("product_ids"), "product_ids", "left_semi"
        )
    return reduce(DataFrame.unionByName, levels)
