"""Test that generated and sampled rows are valid, match their distributions and are deterministic for a given seed."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import permutations

import pytest

from tests import awkward
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows
from tillflow.functions.draws import DeterministicRandom
from tillflow.operators.generate import (
    BASKET_SIZE_WEIGHTS,
    QUANTITY_WEIGHTS,
    SIGN_UP_PERIOD,
    TIERS,
)
from tillflow.plans.generation.sampling import order_sample
from tillflow.plans.generation.synthetic import (
    REJECTED_LINES,
    customer_append,
    customer_file_generate,
    order_generate,
    store_file_generate,
)
from tillflow.plans.integrity.constraints import foreign_key_check
from tillflow.plans.loading.bootstrap import create_tables
from tillflow.plans.loading.dimensions import load_files
from tillflow.schema import ORDER_DETAILS
from tillflow.session import settings
from tillflow.sources.warehouse import Warehouse
from tillflow.statements import load_expected_sql

UUID4_PATTERN = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


def assert_matches_distribution(values, weights: dict) -> None:
    counts = Counter(values)
    assert counts.keys() <= weights.keys()
    for value, weight in weights.items():
        expected = counts.total() * weight / sum(weights.values())
        assert abs(counts[value] - expected) <= 5 * math.sqrt(expected) + 3, value


def uniform_weights(values) -> dict:
    return dict.fromkeys(values, 1)


def test_stores_follow_location_hierarchy(spark, awkward_dir):
    stores = collect_sorted_rows(store_file_generate(spark, awkward_dir, size=20_000))
    assert sorted(store[0] for store in stores) == list(range(1, 20_001))
    assert all(name == f"Cafe {city}" for _, name, _, city, _ in stores)
    location_weights = {
        ("North", "Town", "Long Way"): 17.5,
        ("North", "town", "Short St"): 17.5,
        ("South", "Port", "Quay"): 45,
    }
    assert_matches_distribution(
        (
            (region, city, address.partition(" ")[2])
            for _, _, address, city, region in stores
        ),
        location_weights,
    )
    assert_matches_distribution(
        (int(store[2].partition(" ")[0]) for store in stores),
        uniform_weights(range(1, 801)),
    )


def test_customer_columns_are_uniform_and_independent(spark, awkward_dir):
    customers = collect_sorted_rows(
        customer_file_generate(spark, awkward_dir, size=30_000, first_id=50)
    )
    ids, names, phones, tiers, timestamps = zip(*customers)
    assert sorted(ids) == list(range(50, 30_050))
    assert_matches_distribution(
        names, uniform_weights(row[1] for row in awkward.tables()["customers"])
    )
    assert all(re.fullmatch("[0-9]{9}", phone) for phone in phones)
    first_digits = (phone[0] for phone in phones)
    assert_matches_distribution(
        zip(tiers, first_digits),
        uniform_weights((tier, str(n)) for tier in TIERS for n in range(10)),
    )
    assert SIGN_UP_PERIOD[0] <= min(timestamps) <= max(timestamps) <= SIGN_UP_PERIOD[1]
    start_day, end_day = (ts.toordinal() for ts in SIGN_UP_PERIOD)
    assert_matches_distribution(
        (ts.month for ts in timestamps),
        Counter(date.fromordinal(n).month for n in range(start_day, end_day)),
    )


def test_customer_append_adds_new_customers_after_existing_ones(spark, awkward_dir):
    def normalize_csv_null(text: str) -> str | None:
        return None if text in ("", "\\N") else text

    source_rows = awkward.tables()["customers"]
    first_id = max(row[0] for row in source_rows) + 1
    new_rows = collect_sorted_rows(
        customer_file_generate(spark, awkward_dir, size=40, first_id=first_id)
    )
    existing_rows = [
        (key, name, phone, None, ts and ts.replace(microsecond=0))
        for key, name, phone, ts in source_rows
    ]
    expected = [
        (key, normalize_csv_null(name), normalize_csv_null(phone), *rest)
        for key, name, phone, *rest in existing_rows + new_rows
    ]
    assert_same_rows(
        collect_sorted_rows(customer_append(spark, awkward_dir, size=40)), expected
    )


def test_orders_are_valid_correctly_priced_and_match_distributions(
    spark, awkward_dir, tmp_path
):
    source = awkward.tables()
    prices = {row[0]: row[3] for row in source["products"]}
    lines = collect_sorted_rows(
        order_generate(spark, awkward_dir, str(tmp_path), size=20_000)
    )
    baskets = defaultdict(list)
    for order_id, product_id, *header, quantity, subtotal in lines:
        assert subtotal == prices[product_id] * quantity
        baskets[order_id, *header].append(product_id)
    assert len(baskets) == len({header[0] for header in baskets}) == 20_000
    for (order_id, ordered_at, *_, num_product), products in baskets.items():
        assert UUID4_PATTERN.fullmatch(order_id)
        assert (ordered_at.date(), ordered_at.microsecond) == (date(2026, 6, 1), 0)
        assert len(products) == len(set(products)) == num_product
    for column_index, table in enumerate(("stores", "customers", "payment_methods"), 2):
        assert_matches_distribution(
            (header[column_index] for header in baskets),
            uniform_weights(row[0] for row in source[table]),
        )
    assert_matches_distribution(map(len, baskets.values()), BASKET_SIZE_WEIGHTS)
    assert_matches_distribution((line[1] for line in lines), uniform_weights(prices))
    assert_matches_distribution((line[-2] for line in lines), QUANTITY_WEIGHTS)
    details_df = Warehouse(spark, str(tmp_path))[ORDER_DETAILS.name]
    assert details_df.dtypes == [
        (field.name, field.data_type) for field in ORDER_DETAILS.fields
    ]
    assert collect_sorted_rows(
        details_df.select("discount_percent", "is_suggestion").distinct()
    ) == [(0, False)]


def test_sampling_without_replacement_is_uniform_over_permutations(spark):
    samples_df = spark.range(60_000).select(
        DeterministicRandom(7, ("id",)).distinct_below("pick", 5, 4)
    )
    assert_matches_distribution(
        (sample for sample, in collect_sorted_rows(samples_df)),
        uniform_weights(permutations(range(5), 4)),
    )


def test_basket_size_is_capped_at_product_count(spark, tmp_path):
    tables = awkward.tables()
    data_dir = awkward.write_tables(
        tmp_path, {**tables, "products": tables["products"][:2]}
    )
    lines_df = order_generate(spark, data_dir, size=2000, start=datetime(2027, 1, 1))
    assert_matches_distribution(
        (size for _, size in collect_sorted_rows(lines_df.groupBy("order_id").count())),
        {1: 50, 2: 50},
    )


def test_order_with_subtotal_overflow_is_rejected_with_exact_value_preserved(
    spark, tmp_path
):
    products = [("P", "Gold Leaf", 1, 2**31 - 1, None)]
    data_dir = awkward.write_tables(
        tmp_path, {**awkward.tables(), "products": products}
    )
    lines_df = order_generate(spark, data_dir, str(tmp_path / "out"), size=200)
    assert collect_sorted_rows(lines_df.select("quantity", "subtotal").distinct()) == [
        (n, n * (2**31 - 1)) for n in QUANTITY_WEIGHTS
    ]
    snapshot = Warehouse(spark, str(tmp_path / "out")).snapshot()
    assert dict(snapshot[ORDER_DETAILS.name].dtypes)["subtotal"] == "int"
    assert (
        snapshot["order_headers"].count()
        == snapshot[ORDER_DETAILS.name].count()
        == lines_df.filter("quantity = 1").count()
    )
    assert collect_sorted_rows(snapshot[REJECTED_LINES]) == collect_sorted_rows(
        lines_df.filter("quantity > 1")
    )


def test_generators_raise_on_empty_source_tables(spark, empty_dir):
    for generate in (store_file_generate, customer_file_generate, order_generate):
        with pytest.raises(ValueError):
            generate(spark, empty_dir, size=1)


@pytest.mark.parametrize(
    "generate",
    [store_file_generate, customer_file_generate, order_generate, order_sample],
)
def test_output_depends_on_seed_but_not_partitioning(spark, small_dir, generate):
    baseline_rows = collect_sorted_rows(generate(spark, small_dir))
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "5",
        },
    ):
        assert collect_sorted_rows(generate(spark, small_dir)) == baseline_rows
    assert collect_sorted_rows(generate(spark, small_dir, seed=7)) != baseline_rows


def test_generated_files_load(spark, small_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    create_tables(warehouse)
    store_file_generate(spark, small_dir, str(tmp_path / "stores"), size=300)
    report_df = load_files(warehouse, [("stores", str(tmp_path / "stores"))])
    assert collect_sorted_rows(report_df.select("n_loaded", "n_invalid")) == [(300, 0)]


def test_sample_takes_ten_percent_per_store_and_adds_no_foreign_key_violations(
    spark, small_dir, tmp_path
):
    sampled_orders = collect_sorted_rows(order_sample(spark, small_dir, str(tmp_path)))
    columns = "id, store_id, customer_id, ordered_at, n_lines, order_total"
    orders = (
        connect_duckdb(small_dir)
        .sql(f"SELECT {columns} FROM ({load_expected_sql('priced_orders')})")
        .fetchall()
    )
    assert set(sampled_orders) <= set(orders)
    counts_by_store = Counter(order[1] for order in orders)
    assert Counter(order[1] for order in sampled_orders) == {
        store: math.ceil(n / 10) for store, n in counts_by_store.items()
    }
    month_weights = Counter()
    for order in orders:
        month_weights[order[3].month] += (
            math.ceil(counts_by_store[order[1]] / 10) / counts_by_store[order[1]]
        )
    assert_matches_distribution(
        (order[3].month for order in sampled_orders), month_weights
    )
    sample_violations, source_violations = (
        set(collect_sorted_rows(foreign_key_check(spark, data_dir).drop("n_rows")))
        for data_dir in (str(tmp_path), small_dir)
    )
    assert sample_violations <= source_violations
