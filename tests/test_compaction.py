"""Test that small-file compaction preserves data and does not affect readers. All rows are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_sorted_rows
from tillflow.cli import main
from tillflow.schema import CUSTOMERS
from tillflow.sources import key_filters
from tillflow.sources.compaction import Compaction, compact_tables
from tillflow.sources.key_filters import update_key_filters, prune_by_key_filters
from tillflow.sources.warehouse import Warehouse

EAGER_COMPACTION = Compaction(min_files=2, spared_commits=0)


def test_compacts_only_older_small_files_in_partitions_with_enough_files(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "a b"))
    batches = [
        (0, 50_000, "x:y"),
        (50_000, 50_010, "alone"),
        *((n, n + 10, "x:y") for n in range(60_000, 60_040, 10)),
    ]
    for start, end, period in batches:
        with warehouse.transaction() as txn:
            txn.append(
                "t",
                spark.range(start, end, 1, 1).withColumn("period", lit(period)),
                ["period"],
            )
    before_df = warehouse["t"]
    policy = Compaction(small_bytes=10_000, min_files=2, spared_commits=1)

    assert compact_tables(warehouse, ["t"], policy) == {"t": 3}
    assert collect_sorted_rows(warehouse["t"]) == collect_sorted_rows(before_df)
    (compacted_file,) = {*warehouse["t"].inputFiles()} - {*before_df.inputFiles()}
    compacted_df = warehouse["t"].filter(
        col("_metadata.file_name") == compacted_file.rpartition("/")[2]
    )
    assert [row.id for row in compacted_df.collect()] == list(range(60_000, 60_030))
    assert (
        len(warehouse["t"].inputFiles()) == 4 and len(warehouse.obsolete_files()) == 3
    )


def test_large_partition_is_compacted_by_multiple_tasks(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    before_df = warehouse.overwrite(
        "t", spark.range(0, 40_000, 1, 40).withColumn("period", lit(1)), ["period"]
    )
    compact_tables(
        warehouse,
        ["t"],
        Compaction(small_bytes=10_000, target_bytes=50_000, spared_commits=0),
    )
    assert 2 < len(warehouse["t"].inputFiles()) < 8
    assert collect_sorted_rows(warehouse["t"]) == collect_sorted_rows(before_df)


def test_plain_directory_table_is_compacted_only_when_specified(
    spark, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.overwrite("t", spark.range(0, 50, 1, 5))
    for options, expected_counts, expected_version in (
        ([], {}, 1),
        (["--tables", "t"], {"t": 5}, 2),
        (["--tables", "t"], {"t": 0}, 2),
    ):
        main(["compact", str(tmp_path), "--spare", "0", *options])
        assert json.loads(capsys.readouterr().out) == {"files_merged": expected_counts}
        assert (
            warehouse.snapshot().version == expected_version
            and warehouse["t"].count() == 50
        )
    with pytest.raises(ValueError, match="no table u"):
        compact_tables(warehouse, ["u"])


def test_compaction_updates_key_filters(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_filters, "KEYS_PER_FILTER", 1000)
    warehouse = Warehouse(spark, str(tmp_path))
    for start, end in (
        (0, 20_000),
        (20_000, 20_600),
        (20_600, 21_200),
        (21_200, 21_800),
    ):
        with warehouse.transaction() as txn:
            txn.append(CUSTOMERS.name, spark.range(start, end, 1, 1))
            update_key_filters(txn, CUSTOMERS)
    policy = Compaction(small_bytes=10_000, min_files=2, spared_commits=0)
    assert (
        compact_tables(warehouse, list(warehouse.snapshot()), policy)[CUSTOMERS.name]
        == 3
    )

    snapshot = warehouse.snapshot()
    assert collect_sorted_rows(
        snapshot["customers_key_filters"].select("filter_no").distinct()
    ) == [(0,), (3,), (4,)]
    for key in (7, 20_007, 20_607, 21_207):
        assert (
            prune_by_key_filters(snapshot, CUSTOMERS, spark.range(key, key + 1))
            .filter(col("id") == key)
            .count()
            == 1
        )
