"""Test that the cost of a small batch does not grow with the amount of stored data. All rows are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, md5

from tests import awkward
from tests.support import collect_sorted_rows
from tillflow.functions.times import seconds_interval, timestamp_ntz_lit
from tillflow.plans.orders.intake import JOURNAL, take_in
from tillflow.schema import CUSTOMERS, ORDER_DETAILS, ORDER_HEADERS
from tillflow.scratch import materialize
from tillflow.sources import key_filters
from tillflow.sources.dataset import FEED_SCHEMAS, open_tables
from tillflow.sources.dated_tables import (
    DAY_COLUMN,
    append_sorted,
    to_day_partition,
    remove_rows,
    read_candidate_rows,
)
from tillflow.sources.key_filters import update_key_filters, prune_by_key_filters
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.readiness import publish_ready_orders, ready_topic


def number() -> Column:
    return col("number")


def orders(spark, start: int, end: int, **overrides: Column) -> DataFrame:
    """Generate single-line orders one minute apart, with hashed IDs and both header and detail columns."""
    order_id = md5(number().cast("string"))
    default_value = lit(1)
    columns = {
        name: default_value for name in (*ORDER_HEADERS.columns, *ORDER_DETAILS.columns)
    }
    columns |= {
        "id": order_id,
        "order_id": order_id,
        "product_id": lit("P"),
        "status": lit("new"),
    }
    columns |= {
        "ordered_at": timestamp_ntz_lit(awkward.DST_GAP_START)
        + number() * seconds_interval(60),
        "is_suggestion": lit(False),
    }
    return (
        spark.range(start, end, numPartitions=4)
        .toDF("number")
        .withColumns(columns | overrides)
    )


def file_sizes(directory: Path) -> dict[Path, int]:
    """Return file sizes by path, excluding state store snapshots, which upload in the background rather than per batch."""
    files = (
        path
        for path in directory.rglob("*")
        if path.suffix in (".parquet", ".changelog", ".json")
    )
    return {path: path.stat().st_size for path in files}


def bytes_added(directory: Path, sizes_before: dict[Path, int]) -> int:
    return sum(
        size for path, size in file_sizes(directory).items() if path not in sizes_before
    )


def test_changing_oldest_and_newest_customers_scans_small_fraction_of_snapshot(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    table_name = CUSTOMERS.name
    customers_df = spark.range(300_000).withColumn(
        DAY_COLUMN, to_day_partition(timestamp_ntz_lit(awkward.DST_GAP_START))
    )
    with warehouse.transaction() as txn:
        append_sorted(txn, table_name, customers_df, ["id"], 300_000)
    changed_df = customers_df.filter("id IN (1, 150000) OR id >= 299000")

    candidates_df = read_candidate_rows(
        warehouse.snapshot(), table_name, changed_df, ["id"]
    )
    assert len(candidates_df.collect()) == 1002
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 30_000
    with warehouse.transaction() as txn:
        remove_rows(txn, table_name, changed_df, ["id"])
    assert collect_sorted_rows(
        customers_df.exceptAll(warehouse[table_name])
    ) == collect_sorted_rows(changed_df)


def test_new_orders_scan_no_stored_ids_and_late_duplicates_are_rejected(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_filters, "KEYS_PER_FILTER", 25_002)
    source = open_tables(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path / "a b"))
    history_df = orders(spark, 0, 100_000).select(*ORDER_HEADERS.columns)
    existing_id = warehouse.overwrite(ORDER_HEADERS.name, history_df).first().id

    def submit_orders(first_request_no: int, *order_ids: str) -> list[str]:
        rows = [
            (n, order_id, awkward.EPOCH, 1, 1, 1, [("A", 1)])
            for n, order_id in enumerate(order_ids, first_request_no)
        ]
        with warehouse.transaction() as txn:
            take_in(
                txn,
                materialize(
                    spark.createDataFrame(rows, FEED_SCHEMAS["order_requests"])
                ),
                source,
            )
        return [
            row.outcome for row in sorted(warehouse[JOURNAL].collect())[-len(rows) :]
        ]

    def count_scanned_rows(keys_df: DataFrame) -> int:
        return prune_by_key_filters(
            warehouse.snapshot(), ORDER_HEADERS, keys_df.select("id")
        ).count()

    assert submit_orders(0, "a") == ["accepted"]
    assert submit_orders(10, "b", "a") == ["accepted", "existing"]
    assert submit_orders(20, existing_id, "a", "b", "c") == [
        "existing",
        "existing",
        "existing",
        "accepted",
    ]
    assert count_scanned_rows(orders(spark, 100_000, 105_000)) == 0
    assert count_scanned_rows(orders(spark, 30_000, 30_001)) == 25_000
    assert count_scanned_rows(orders(spark, 0, 1, id=lit("c"))) == 1


def test_key_filters_have_no_false_negatives_after_unindexed_writes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    keys_df = spark.range(3000).select(col("id").cast("int"))
    for start, should_update_filters in ((0, True), (1000, False), (2000, True)):
        with warehouse.transaction() as txn:
            txn.append(CUSTOMERS.name, spark.range(start, start + 1000))
            if should_update_filters:
                update_key_filters(txn, CUSTOMERS)
        for key in range(7, start + 1000, 1000):
            candidates_df = prune_by_key_filters(
                warehouse.snapshot(), CUSTOMERS, keys_df.filter(col("id") == key)
            )
            assert not candidates_df.filter(col("id") == key).isEmpty()
