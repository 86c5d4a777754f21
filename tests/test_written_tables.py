"""Tests for the output tables and idempotency of the batch jobs."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from tests.support import assert_matches_sql, collect_sorted_rows
from tillflow.plans.changes.merging import (
    DAILY_REVENUE,
    daily_revenue_refresh,
    detail_changes_merge,
    order_changes_merge,
    revenue_by_day,
)
from tillflow.plans.integrity.constraints import cascade_delete, foreign_key_check
from tillflow.plans.orders.intake import REJECTED_REQUESTS, order_intake
from tillflow.plans.reports.sales import order_fact_build
from tillflow.schema import ORDER_DETAILS, ORDER_HEADERS
from tillflow.sources.dataset import open_tables
from tillflow.sources.files import replace_partitions
from tillflow.sources.warehouse import Warehouse
from tillflow.statements import load_expected_sql


@pytest.fixture(scope="module")
def source(spark, awkward_dir):
    return open_tables(spark, awkward_dir)


def test_intake_stores_complete_orders_once_and_records_rejected_requests(
    spark, awkward_dir, source, tmp_path
):
    journal_df, rerun_df = (
        order_intake(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(journal_df)
    snapshot = Warehouse(spark, str(tmp_path)).snapshot()
    headers_df, lines_df = (
        snapshot[name].exceptAll(source[name])
        for name in (ORDER_HEADERS.name, ORDER_DETAILS.name)
    )
    accepted_df = journal_df.filter(col("outcome") == "accepted")
    assert collect_sorted_rows(
        headers_df.select("id", "ordered_at", "num_product", "status")
    ) == collect_sorted_rows(
        accepted_df.select("order_id", "ordered_at", "num_product", lit(None))
    )
    assert collect_sorted_rows(
        lines_df.groupBy("order_id").agg(count("*"), F.sum("subtotal"))
    ) == collect_sorted_rows(
        accepted_df.select("order_id", "num_product", "order_total")
    )
    assert collect_sorted_rows(
        lines_df.select("discount_percent", "is_suggestion").distinct()
    ) == [(0, False)]
    rejected_df = snapshot[REJECTED_REQUESTS]
    assert rejected_df.count() + accepted_df.count() == source["order_requests"].count()
    assert rejected_df.filter(
        (col("outcome") == "invalid") != (size("problems") > 0)
    ).isEmpty()


def test_foreign_key_check_preserves_all_rows_and_flags_orphans(
    spark, awkward_dir, source, tmp_path
):
    foreign_key_check(spark, awkward_dir, str(tmp_path))
    lines_df = Warehouse(spark, str(tmp_path))["checked_order_details"]
    assert collect_sorted_rows(
        lines_df.select(*ORDER_DETAILS.columns)
    ) == collect_sorted_rows(source[ORDER_DETAILS.name])
    valid_df = lines_df.filter(~col("is_orphan"))
    assert valid_df.join(
        source["products"], col("id") == col("product_id"), "left_anti"
    ).isEmpty()


def test_cascade_delete_reconciles_row_counts_and_creates_no_orphans(
    spark, awkward_dir, source, tmp_path
):
    deleted_counts = dict(
        collect_sorted_rows(
            cascade_delete(spark, awkward_dir, str(tmp_path))
            .groupBy("table_name")
            .sum("n_rows")
        )
    )
    snapshot = Warehouse(spark, str(tmp_path)).snapshot()
    for name, n_deleted in deleted_counts.items():
        assert snapshot[name].count() + n_deleted == source[name].count()
    for key in ORDER_DETAILS.foreign_keys:
        deleted_keys_df = (
            source[key.parent]
            .subtract(snapshot[key.parent])
            .select(col("id").alias(key.name))
        )
        assert snapshot[ORDER_DETAILS.name].join(deleted_keys_df, key.name).isEmpty()


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    headers_df = order_changes_merge(spark, awkward_dir)
    lines_df = detail_changes_merge(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    for expect_changes in (True, False):
        assert (
            daily_revenue_refresh(spark, awkward_dir, str(tmp_path)).isEmpty()
            != expect_changes
        )
        assert collect_sorted_rows(warehouse[DAILY_REVENUE]) == collect_sorted_rows(
            revenue_by_day(headers_df, lines_df)
        )
        assert collect_sorted_rows(
            warehouse[ORDER_HEADERS.name]
        ) == collect_sorted_rows(headers_df.drop("action"))
        assert collect_sorted_rows(
            warehouse[ORDER_DETAILS.name]
        ) == collect_sorted_rows(lines_df.drop("from_log"))


@pytest.mark.parametrize(
    "run", [order_fact_build, order_changes_merge, detail_changes_merge]
)
def test_rerun_to_same_output_dir_does_not_duplicate_rows(
    spark, awkward_dir, tmp_path, run
):
    run(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        run(spark, awkward_dir, str(tmp_path)),
        load_expected_sql(run.__name__),
        awkward_dir,
    )


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    schema = "order_date date, subtotal int"
    day1, day2 = date(2026, 1, 1), date(2026, 1, 2)
    for rows in ([(day1, 1), (day2, 2), (day2, 3)], [(day2, 4)], []):
        replace_partitions(
            spark.createDataFrame(rows, schema), str(tmp_path), "order_date"
        )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).select("order_date", "subtotal")
    ) == [(day1, 1), (day2, 4)]
