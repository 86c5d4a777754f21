"""Skew-safe operators return the same results as their standard counterparts."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lag,
    last,
    lit,
    md5,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import assert_same_rows, collect_sorted_rows
from tillflow.functions import times
from tillflow.operators.baskets import find_frequent_itemsets, count_product_pairs
from tillflow.operators.conform import (
    union_by_name,
    conform_to_schema,
    is_refused,
    format_violations,
    with_load_timestamp,
    with_defaults,
)
from tillflow.operators.graphs import connected_components, page_rank
from tillflow.operators.joins import (
    HOT_KEY_THRESHOLD,
    find_hot_key_hashes,
    join_many_to_one,
)
from tillflow.operators.keyed import first_per_key, filter_new_rows
from tillflow.operators.sequences import Ordering, build_time_ordering, with_dense_index
from tillflow.schema import ORDER_DETAILS, ORDER_HEADERS
from tillflow.scratch import materialize
from tillflow.session import settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 30,000 rows, of which a third share key 0 and a tenth have a null key or value."""
    n = col("id")
    key = when(n % 3 == 0, 0).when(n % 10 != 1, n % 5000)
    value = when(n % 10 != 3, n * 7 % 101)
    return materialize(
        spark.range(30_000).select(n.alias("n"), key.alias("key"), value.alias("v"))
    )


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_many_to_one_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(0, 5000, 2).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted_rows(
            join_many_to_one(skewed, lookup_df, "key", how)
        ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("row_type", "lookup_type"), [("int", "bigint"), ("bigint", "int")]
)
def test_join_many_to_one_matches_hot_keys_across_integer_types(
    spark, skewed, row_type, lookup_type
):
    df = skewed.withColumn("key", col("key").cast(row_type))
    keys_df = spark.range(0, 5000, 2).union(spark.range(2**40, 2**40 + 1))
    lookup_df = keys_df.select(col("id").try_cast(lookup_type).alias("key"))
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted_rows(
            join_many_to_one(df, lookup_df, "key")
        ) == collect_sorted_rows(df.join(lookup_df, "key"))


def test_join_many_to_one_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(5000).toDF("key")
    with settings(spark, NO_BROADCAST_CONF):
        assert largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.33
        assert (
            largest_partition_fraction(
                join_many_to_one(skewed, lookup_df, "key", "left")
            )
            < 0.2
        )
    assert len(find_hot_key_hashes(skewed, ["key"])) <= 1 / HOT_KEY_THRESHOLD


def test_hot_key_detection_is_exact(spark):
    n, n_hot = col("id"), 100
    uniform_df = spark.range(300_000).select(n.alias("key"))
    # Assign a third of the rows to 100 keys, each just above the hot key threshold.
    skewed_df = spark.range(300_000).select(
        when(n % 3 == 0, -1 - n % n_hot).otherwise(n).alias("key")
    )
    expected_hashes_df = spark.range(-n_hot, 0).select(xxhash64("id"))
    assert find_hot_key_hashes(skewed_df, ["key"]) == sorted(
        key_hash for key_hash, in collect_sorted_rows(expected_hashes_df)
    )
    assert find_hot_key_hashes(uniform_df, ["key"]) == []
    assert find_hot_key_hashes(uniform_df.limit(0), ["key"]) == []


@pytest.mark.parametrize("block_size", [1, 700, 100_000])
def test_blocked_windows_match_standard_windows(skewed, block_size):
    ordering = Ordering(["key"], col("n"), floor(col("n") / block_size))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value = col("v")
    expected_by_operator = {
        ordering.previous: last(value, ignorenulls=True).over(preceding_window),
        ordering.sum_before: coalesce(F.sum(value).over(preceding_window), lit(0)),
        ordering.max_before: F.max(value).over(preceding_window),
    }
    for operator, expected in expected_by_operator.items():
        assert collect_sorted_rows(
            operator(skewed, "result", value)
        ) == collect_sorted_rows(skewed.withColumn("result", expected))


def test_blocked_windows_distribute_hot_key_across_partitions(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF):
        numbered_df = Ordering(["key"], col("n"), floor(col("n") / 100)).number(
            skewed, "place"
        )
        assert largest_partition_fraction(numbered_df.filter(col("place") >= 0)) < 0.2


def test_time_ordering_distributes_tied_timestamps_and_preserves_order(spark, skewed):
    offset = when(col("key") == 0, 0).otherwise(col("n") * 7 % 600)
    timestamp = times.from_epoch_micros(offset * times.MICROS_PER_SECOND)
    df = skewed.select(
        "key", timestamp.alias("time"), md5(col("n").cast("string")).alias("id")
    )
    expected_df = df.withColumn(
        "previous", lag("id").over(Window.partitionBy("key").orderBy("time", "id"))
    )
    with settings(spark, NO_BROADCAST_CONF):
        actual_df = build_time_ordering(df, ["key"], "time", "id").previous(
            df, "previous", col("id")
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
        assert (
            largest_partition_fraction(actual_df.filter(col("previous").isNotNull()))
            < 0.2
        )


def test_dense_index_is_contiguous_and_independent_of_partitioning(skewed):
    df = skewed.select("n")
    indexed_rows = collect_sorted_rows(with_dense_index(df, [], "n", "place"))
    assert sorted(index for _, index in indexed_rows) == list(range(30_000))
    assert indexed_rows == collect_sorted_rows(
        with_dense_index(df.repartition(3), [], "n", "place")
    )


def test_first_per_key_keeps_whole_rows_and_filter_new_rows_skips_existing_keys(spark):
    df = spark.createDataFrame(
        [(1, 2, "b"), (1, 1, None), (None, 3, "c"), (4, 4, "d")],
        "key int, n int, v string",
    )
    assert set(collect_sorted_rows(first_per_key(df, ["key"], col("n")))) == {
        (1, 1, None),
        (None, 3, "c"),
        (4, 4, "d"),
    }
    assert collect_sorted_rows(
        filter_new_rows(df, spark.createDataFrame([(1,), (None,)], "key int"), ["key"])
    ) == [(4, 4, "d")]


def test_time_functions_ignore_session_time_zone(spark):
    in_dst_gap = datetime(2026, 3, 8, 2, 30, 0, 500_000)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    timestamp = times.timestamp_ntz_lit(in_dst_gap)
    [actual] = collect_sorted_rows(
        spark.range(1).select(
            times.epoch_millis(timestamp).alias("millis"),
            times.round_to_second(timestamp).alias("rounded"),
            times.truncate_timestamp(timestamp, times.SECONDS_PER_HOUR).alias("hour"),
            times.format_timestamp(timestamp).alias("text"),
            times.epoch_millis(times.timestamp_ntz_lit(before_epoch)).alias(
                "rounded_down"
            ),
            times.from_epoch_millis(lit(2**62)).alias("out_of_range"),
        )
    )
    rounded = datetime(2026, 3, 8, 2, 30, 1)
    hour = datetime(2026, 3, 8, 2)
    assert actual == (
        1772937000500,
        rounded,
        hour,
        "2026-03-08 02:30:00.500000",
        -1,
        None,
    )


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    schema = "order_id string, product_id string, quantity bigint, subtotal int, is_suggestion boolean"
    lines_df = spark.createDataFrame([("o", "p", 2**31, 5, None)], schema)
    conformed_df = conform_to_schema(
        with_defaults(lines_df, ORDER_DETAILS), ORDER_DETAILS
    )
    assert collect_sorted_rows(
        conformed_df.select(*ORDER_DETAILS.columns, format_violations())
    ) == [
        ("o", "p", None, 0, 5, None, ("is_suggestion: null", "quantity: not_integer"))
    ]


def test_overlong_text_is_truncated_by_bulk_loads_and_rejected_by_inserts(spark):
    headers = [("2026-01-01 08:00:00.5", "settled"), ("soon", None)]
    conformed_df = conform_to_schema(
        spark.createDataFrame(headers, "ordered_at string, status string"),
        ORDER_HEADERS,
    )
    rejected_by_load = is_refused(cut_text=True).alias("by_load")
    rejected_by_insert = is_refused(cut_text=False).alias("by_insert")
    result_df = conformed_df.select(
        "ordered_at", "status", rejected_by_load, rejected_by_insert
    )
    assert set(collect_sorted_rows(result_df)) == {
        (datetime(2026, 1, 1, 8, 0, 1), "settl", False, True),
        (None, None, True, True),
    }


def test_union_by_name_keeps_duplicates_and_load_timestamp_overrides_input(spark):
    existing_df = spark.createDataFrame([(1, "a")], "id int, name string")
    incoming_df = spark.createDataFrame(
        [("gold", 1, "2020")], "tier string, id int, updated_at string"
    )
    now = datetime(2026, 6, 1)
    assert set(
        collect_sorted_rows(
            with_load_timestamp(union_by_name(existing_df, incoming_df), now)
        )
    ) == {(1, "a", None, now), (1, None, "gold", now)}


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    return [
        sorted(rng.sample("abcdefghijklmnop", rng.choice([1, 2, 2, 3, 6, 16])))
        for _ in range(60)
    ]


def create_basket_items_df(spark, baskets):
    items = [(n, product) for n, basket in enumerate(baskets) for product in basket]
    return spark.createDataFrame(items, "order_id int, product_id string")


def test_pair_counts_are_exact_when_baskets_are_split_into_blocks(spark, baskets):
    expected = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    pair_counts_df = count_product_pairs(
        create_basket_items_df(spark, baskets), block_size=3
    )
    assert_same_rows(
        collect_sorted_rows(pair_counts_df),
        [(*pair, n) for pair, n in expected.items()],
    )


def test_frequent_itemsets_match_brute_force_count(spark, baskets):
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    min_support = sorted(counts.values())[len(counts) * 3 // 4]
    expected = [(itemset, n) for itemset, n in counts.items() if n >= min_support]
    assert_same_rows(
        collect_sorted_rows(
            find_frequent_itemsets(
                create_basket_items_df(spark, baskets), min_support, 4
            )
        ),
        expected,
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1001, 1300)),
        (-1, -2),
        (-2, -1),
        (5000, 5000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    node_sets = {
        frozenset(row[1])
        for row in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    }
    assert node_sets == {
        frozenset(chain),
        frozenset(range(1000, 1300)),
        frozenset({-1, -2}),
    }


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(0, 1, 1)],
        [(0, 1, 3), (1, 0, 1), (2, 3, 1), (3, 4, 2), (4, 2, 1), (4, 5, 9)],
    ],
    ids=["no edges", "mostly dead ends", "cycles"],
)
def test_page_rank_matches_linear_system_solution(spark, edges):
    n = 7
    transition_matrix = np.zeros((n, n))
    for source, target, weight in edges:
        transition_matrix[source, target] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )
    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    scores = dict(collect_sorted_rows(page_rank(spark.range(n).toDF("node"), edges_df)))
    assert [scores[node] for node in range(n)] == pytest.approx(expected, abs=1e-9)
