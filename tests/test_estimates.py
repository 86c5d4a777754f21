"""Test that approximate results stay within their error bounds of the exact values."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, explode, lit

from tests import awkward
from tests.support import connect_duckdb, collect_sorted_rows
from tillflow.plans.estimates.distinct_customers import (
    DAILY_SKETCHES,
    approx_rolling_customers,
    approx_store_customers,
    find_candidate_store_pairs,
    estimate_rolling_customers,
    similar_stores,
    write_daily_sketches,
)
from tillflow.plans.estimates.distributions import (
    approx_capture_lag,
    approx_hot_message_keys,
    approx_order_value_percentiles,
)
from tillflow.sources.dataset import open_tables
from tillflow.sources.warehouse import Warehouse
from tillflow.statements import load_expected_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(value: int, sorted_values: list[int], quantile: float) -> None:
    n = len(sorted_values)
    min_rank = max(math.floor((quantile - 0.005) * n), 1)
    max_rank = math.ceil((quantile + 0.005) * n) + 1
    assert value in sorted_values[min_rank - 1 : max_rank]


def test_customers_per_store(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT (store_id, period), count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(ordered_at, '%Y-%m'), 'all']) AS period FROM order_headers) GROUP BY ALL"""
    )
    exact = {key: counts for key, *counts in exact.fetchall()}
    estimates = collect_sorted_rows(approx_store_customers(spark, data_dir))
    assert len(estimates) == len(exact)
    for store_id, period, n_orders, estimate in estimates:
        assert n_orders == exact[store_id, period][0]
        assert estimate == pytest.approx(exact[store_id, period][1], rel=0.05, abs=1)


def test_rolling_customers(spark, data_dir):
    connection = connect_duckdb(data_dir)
    date_range = connection.sql(
        "SELECT min(ordered_at::DATE), max(ordered_at::DATE) FROM order_headers"
    )
    [(first_day, last_day)] = date_range.fetchall()
    daily_customers = defaultdict(list)
    visits_sql = "SELECT city, ordered_at::DATE, customer_id FROM order_headers JOIN stores s ON s.id = store_id"
    for region, day, customer_id in connection.sql(visits_sql).fetchall():
        daily_customers[region, day].append(customer_id)
    regions = {region for region, _ in daily_customers}
    estimates = collect_sorted_rows(approx_rolling_customers(spark, data_dir))
    assert [row[:2] for row in sorted(estimates)] == [
        (region, first_day + timedelta(n))
        for region in sorted(regions)
        for n in range((last_day - first_day).days + 1)
    ]
    for region, day, n_orders, *rolling_estimates in estimates:
        assert n_orders == len(daily_customers[region, day])
        for estimate, window_days in zip(rolling_estimates, (7, 28)):
            exact = len(
                {
                    customer
                    for days_ago in range(window_days)
                    for customer in daily_customers[region, day - timedelta(days_ago)]
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_incremental_daily_sketches_match_full_recompute(spark, awkward_dir, tmp_path):
    source = open_tables(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    is_before_cutoff = col("ordered_at") < lit("2026-03-09").cast("timestamp_ntz")
    for batch_filter in (is_before_cutoff, ~is_before_cutoff, ~is_before_cutoff):
        with warehouse.transaction() as txn:
            write_daily_sketches(
                txn, source["order_headers"].filter(batch_filter), source["stores"]
            )
    full_recompute_df = approx_rolling_customers(spark, awkward_dir)
    assert collect_sorted_rows(
        estimate_rolling_customers(warehouse[DAILY_SKETCHES])
    ) == collect_sorted_rows(full_recompute_df)


def test_order_value_percentiles(spark, data_dir):
    totals = connect_duckdb(data_dir).sql(
        f"""SELECT store_id, list(order_total ORDER BY order_total) FROM ({load_expected_sql("priced_orders")})
        WHERE n_lines > 0 GROUP BY ROLLUP (store_id)"""
    )
    totals = dict(totals.fetchall())
    estimates = collect_sorted_rows(approx_order_value_percentiles(spark, data_dir))
    assert len(estimates) == len(totals)
    for store_id, n_orders, min_total, max_total, *percentiles in estimates:
        sorted_totals = totals[store_id]
        assert (n_orders, min_total, max_total) == (
            len(sorted_totals),
            sorted_totals[0],
            sorted_totals[-1],
        )
        for value, quantile in zip(percentiles, (0.5, 0.9, 0.99)):
            assert_near_rank(value, sorted_totals, quantile)


def test_capture_lag(spark, data_dir):
    lags = connect_duckdb(data_dir).sql(
        f"""SELECT (table_name, date_trunc('hour', committed_at)),
            list_sort(list(epoch_us(msg_time) // 1000 - commit_ms))
        FROM ({load_expected_sql("change_messages")}) WHERE op <> 'r' AND committed_at IS NOT NULL GROUP BY ALL"""
    )
    lags = dict(lags.fetchall())
    estimates = collect_sorted_rows(approx_capture_lag(spark, data_dir))
    assert len(estimates) == len(lags)
    for table_name, hour, n_messages, max_lag, n_stalled, p50, p99 in estimates:
        sorted_lags = lags[table_name, hour]
        assert (n_messages, max_lag, n_stalled) == (
            len(sorted_lags),
            sorted_lags[-1],
            sum(lag > 600_000 for lag in sorted_lags),
        )
        assert_near_rank(p50, sorted_lags, 0.5)
        assert_near_rank(p99, sorted_lags, 0.99)


def test_hot_keys(spark, data_dir):
    counts = connect_duckdb(data_dir).sql(
        """SELECT (topic, msg_key), count(*), sum(count(*)) OVER (PARTITION BY topic)
        FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY topic, msg_key"""
    )
    counts = {
        key: (key_count, topic_total)
        for key, key_count, topic_total in counts.fetchall()
    }
    hot_keys = {
        (topic, key): metrics
        for topic, key, *metrics in collect_sorted_rows(
            approx_hot_message_keys(spark, data_dir)
        )
    }
    assert {
        key
        for key, (key_count, topic_total) in counts.items()
        if key_count >= 0.01 * topic_total
    } <= hot_keys.keys()
    for key, (n_messages, estimate) in hot_keys.items():
        key_count, topic_total = counts[key]
        assert n_messages == topic_total
        assert key_count >= 0.005 * topic_total
        assert abs(estimate - key_count) <= 0.005 * topic_total


@pytest.fixture(scope="module")
def overlapping_dir(tmp_path_factory):
    """Write stores with varying customer overlap. Most are too large for an exact sketch; one is below the minimum size."""
    customer_ranges = [range(n * 2500, n * 2500 + 12_000) for n in range(8)] + [
        range(-10, 0),
        range(-15, -3),
        range(-9, 0),
    ]
    visits = [
        (store_id, customer_id)
        for store_id, customer_ids in enumerate(customer_ranges)
        for customer_id in customer_ids
    ]
    headers = [
        (str(n), datetime(2026, 1, 1), *visit, 1, 1, None)
        for n, visit in enumerate(visits + visits[-50:])
    ]
    return awkward.write_tables(
        tmp_path_factory.mktemp("overlapping"), {"order_headers": headers}
    )


@pytest.mark.parametrize("folder", ["overlapping_dir", "large_dir"])
def test_similar_stores(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    store_rows = (
        connect_duckdb(data_dir)
        .sql(
            "SELECT store_id, list(DISTINCT customer_id) FROM order_headers GROUP BY ALL"
        )
        .fetchall()
    )
    customers_by_store = {
        store_id: set(ids) for store_id, ids in store_rows if len(ids) >= 10
    }
    exact_jaccard = {}
    for a, b in combinations(sorted(customers_by_store), 2):
        n_shared = len(customers_by_store[a] & customers_by_store[b])
        exact_jaccard[a, b] = n_shared / (
            len(customers_by_store[a]) + len(customers_by_store[b]) - n_shared
        )
    actual_pairs = {
        (a, b): metrics
        for a, b, *metrics in collect_sorted_rows(similar_stores(spark, data_dir))
    }
    for (a, b), (n_a, n_b, estimate) in actual_pairs.items():
        assert (n_a, n_b) == (len(customers_by_store[a]), len(customers_by_store[b]))
        assert estimate == pytest.approx(exact_jaccard[a, b], abs=0.05)
    expected_pairs = [
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.3
    ]
    assert expected_pairs
    assert sum(pair in actual_pairs for pair in expected_pairs) >= 0.95 * len(
        expected_pairs
    )


def test_widely_shared_customers_produce_few_candidate_pairs(spark, large_dir):
    visits_df = (
        open_tables(spark, large_dir)["order_headers"]
        .select("store_id", "customer_id")
        .distinct()
    )
    n_stores = visits_df.groupBy("store_id").count().filter("count >= 10").count()
    assert find_candidate_store_pairs(visits_df).count() < 0.05 * math.comb(n_stores, 2)
    # Each store has two exclusive customers and two that are shared by all stores.
    customer_id_col = explode(
        array(lit(-1), lit(-2), col("id") * 2, col("id") * 2 + 1)
    ).alias("customer_id")
    assert find_candidate_store_pairs(
        spark.range(100).select(col("id").alias("store_id"), customer_id_col)
    ).isEmpty()
