"""An incremental refresh finds the affected rows and their files in a single scan. All rows are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests import awkward
from tests.support import collect_sorted_rows
from tillflow.plans.changes.merging import (
    DAILY_REVENUE,
    daily_revenue_refresh,
    refresh_daily_revenue,
    revenue_by_day,
)
from tillflow.schema import ORDER_DETAILS, ORDER_HEADERS
from tillflow.session import settings
from tillflow.sources.dataset import open_tables
from tillflow.sources.warehouse import Warehouse

TABLE_NAMES = (ORDER_HEADERS.name, ORDER_DETAILS.name)


@pytest.fixture
def source_dir(tmp_path):
    """Write source tables whose binlog deletes order B and product Q.

    Order A has a duplicate header, order Z has no header, and two order lines have a null key column.
    """
    order_stores = [("A", 1), ("A", 1), ("B", 2), ("C", 3), ("D", None), (None, 4)]
    lines = [
        ("A", "P", 1),
        ("A", "Q", 10),
        ("A", "Q", 10),
        ("A", None, 100),
        ("B", "P", 5),
        ("C", "P", 7),
    ]
    lines += [("D", "Q", 3), ("Z", "Q", 3), (None, "Q", 3)]
    deletes = [("orders", "B"), ("products", "Q")]
    tables = {
        ORDER_HEADERS.name: [
            (order_id, awkward.EPOCH, store_id, 1, 1, 1, None)
            for order_id, store_id in order_stores
        ],
        ORDER_DETAILS.name: [
            (order_id, product_id, 1, 0, amount, False)
            for order_id, product_id, amount in lines
        ],
        "binlog_rows": [
            (
                1,
                position,
                0,
                awkward.EPOCH,
                "cafe",
                name,
                "d",
                {name: {"id": row_id}},
                None,
            )
            for position, (name, row_id) in enumerate(deletes)
        ],
    }
    return awkward.write_tables(tmp_path / "source", tables)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_refresh_matches_full_rebuild_with_null_keys_and_duplicates(
    spark, source_dir, tmp_path, broadcast_limit
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        changed_df = daily_revenue_refresh(spark, source_dir, warehouse.root.path)
    assert collect_sorted_rows(changed_df.drop("order_date")) == [
        (1, 2, 2, 242, 202),
        (2, 1, 0, 5, 0),
    ]
    remaining_keys = collect_sorted_rows(
        warehouse[ORDER_DETAILS.name].select(*ORDER_DETAILS.row_key)
    )
    assert remaining_keys == [("A", "P"), ("A", None), ("C", "P"), (None, "Q")]
    assert collect_sorted_rows(warehouse[DAILY_REVENUE]) == collect_sorted_rows(
        revenue_by_day(*(warehouse[name] for name in TABLE_NAMES))
    )


def test_order_tables_are_scanned_once_for_lookup_and_once_for_rewrite(
    spark, source_dir, tmp_path, monkeypatch
):
    source, reads = open_tables(spark, source_dir), []
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).start_from(
        source, *TABLE_NAMES
    )
    warehouse.overwrite(
        DAILY_REVENUE, revenue_by_day(*(warehouse[name] for name in TABLE_NAMES))
    )
    dataframe_cls = type(spark.range(0))

    def record_reads(df):
        reads.extend(
            name
            for name in TABLE_NAMES
            if any(f"/{name}/" in file for file in df.inputFiles())
        )

    def spy_parquet(self, *args, original_parquet=DataFrameWriter.parquet, **options):
        record_reads(self._df)
        original_parquet(self, *args, **options)

    def spy_collect(self, original_collect=dataframe_cls.collect):
        record_reads(self)
        return original_collect(self)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    with warehouse.transaction() as txn:
        refresh_daily_revenue(txn, source["binlog_rows"])
    assert Counter(reads) == dict.fromkeys(TABLE_NAMES, 2)
