"""Tests that basket scoring is split into tasks of bounded size. All rows are synthetic."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.support import collect_sorted_rows
from tillflow.scratch import materialize
from tillflow.streaming.suggestions import suggest_products


def test_distinct_baskets_are_partitioned_by_candidate_count(spark):
    product_ids = [f"P{i:03d}" for i in range(400)]
    candidates = [(product_id, 100, i + 1) for i, product_id in enumerate(product_ids)]
    co_purchases_df = spark.createDataFrame(
        [
            (product_id, [other for other in candidates if other[0] != product_id])
            for product_id in product_ids[:50]
        ],
        "product_id string, companions array<struct<candidate string, unit_price int, n_both bigint>>",
    )
    baskets = [
        (i, "A", [(product_id,) for product_id in pair])
        for i, pair in enumerate(combinations(product_ids[:50], 2))
    ]
    schema = (
        "request_no bigint, order_id string, basket array<struct<product_id string>>"
    )
    requests_df = spark.createDataFrame(baskets, schema)
    partition_sizes = []

    def stage(df: DataFrame) -> DataFrame:
        staged_df = materialize(df.withColumn("task", spark_partition_id()))
        partition_sizes.append(
            [n_rows for _, n_rows in staged_df.groupBy("task").count().collect()]
        )
        return staged_df.drop("task")

    suggestions_df = suggest_products(requests_df, materialize(co_purchases_df), stage)
    assert collect_sorted_rows(suggestions_df.drop("request_no")) == [
        ("A", "P399", 800, 100)
    ] * len(baskets)
    assert max(partition_sizes[-1]) < len(baskets) / 3
