"""Query plans push down filters, prune columns and avoid shuffles for row-level transformations."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests.awkward import DST_GAP_START
from tests.support import collect_sorted_rows
from tillflow import scratch
from tillflow.operators.row_log import extract_table_changes
from tillflow.plans.reports import sales
from tillflow.plans.reports.revenue import store_daily_revenue
from tillflow.registry import get_all_jobs
from tillflow.schema import CUSTOMERS
from tillflow.session import settings
from tillflow.sources.dataset import open_tables
from tillflow.sources.files import replace_partitions


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_extract_table_changes_pushes_down_filters_and_prunes_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(
        extract_table_changes(open_tables(spark, small_dir)["binlog_rows"], CUSTOMERS)
    )
    [pushed_filters], [read_schema] = re.findall(
        "PushedFilters: (.*)", plan
    ), re.findall("ReadSchema: (.*)", plan)
    assert "EqualTo(db_name,cafe)" in pushed_filters
    assert "EqualTo(table_name,customers)" in pushed_filters
    assert set(re.findall(r"(\w+):struct<(?!customers)", read_schema)) == {"customers"}


def test_report_reads_only_required_columns(spark, small_dir, plan_of):
    schemas = re.findall(
        "ReadSchema: (.*)", plan_of(store_daily_revenue(spark, small_dir))
    )
    assert sorted(re.findall(r"(\w+):", schema) for schema in schemas) == [
        ["id", "ordered_at", "store_id", "customer_id"],
        ["order_id", "subtotal"],
    ]


def test_order_fact_build_scans_each_fact_table_once_without_broadcast_joins(
    spark, awkward_dir, plan_of, monkeypatch
):
    plans = []

    def spy_replace_partitions(df: DataFrame, *args: str) -> None:
        plans.append(plan_of(df))
        replace_partitions(df, *args)

    monkeypatch.setattr(sales, "replace_partitions", spy_replace_partitions)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        sales.order_fact_build(spark, awkward_dir)
    scanned_tables = re.findall(r"Location: .*/(\w+)\.parquet", plans[0])
    assert (
        scanned_tables.count("order_headers")
        == scanned_tables.count("order_details")
        == 1
    )


def test_order_documents_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = collect_sorted_rows(
        sales.order_documents(spark, awkward_dir, str(tmp_path / "receipts"))
    )
    assert (
        collect_sorted_rows(
            sales.order_documents(spark, awkward_dir, str(tmp_path / "receipts"))
        )
        == first_run
    )


@pytest.mark.parametrize(
    "name",
    [
        "change_chain_audit",
        "message_violations",
        "orders_as_of",
        "order_status_transitions",
        "topic_delivery_audit",
    ],
)
def test_audit_leaves_no_row_level_intermediates_in_scratch_dir(
    spark, small_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    result_df = get_all_jobs()[name](spark, small_dir)
    remaining_schemas = [
        spark.read.parquet(str(path)).columns for path in tmp_path.iterdir()
    ]
    assert remaining_schemas
    assert all(
        columns == result_df.columns or not {"id", "row_id", "position"} & set(columns)
        for columns in remaining_schemas
    )
