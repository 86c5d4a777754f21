"""Tests for atomic commits, snapshot isolation and shared scratch storage on clusters."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, col, date_from_unix_date, lit

from tests import awkward
from tests.support import collect_sorted_rows
from tillflow.scratch import (
    SCRATCH_DIR_CONF_KEY,
    materialize,
    new_scratch_path,
    staging,
)
from tillflow.sources.dataset import open_tables
from tillflow.sources.dated_tables import (
    DAY_COLUMN,
    append_rows,
    replace_rows,
    read_matching_rows,
)
from tillflow.sources.files import Folder
from tillflow.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"))


def test_failed_write_rolls_back_transaction(spark, warehouse):
    warehouse.overwrite("a", spark.range(1))
    with pytest.raises(PySparkException), warehouse.transaction() as txn:
        txn.append("a", spark.range(5))
        txn.append("b", spark.range(5).select((1 / (col("id") - 3)).alias("fails")))
    assert collect_sorted_rows(warehouse["a"]) == [(0,)]
    assert "b" not in warehouse.snapshot()


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as stale_txn:
        stale_txn.append("a", spark.range(1))
        warehouse.overwrite("a", spark.range(7, 8))
    assert collect_sorted_rows(warehouse["a"]) == [(7,)]


def test_reads_are_isolated_from_later_commits(spark, warehouse):
    versions = [
        warehouse.overwrite("a", spark.range(size, numPartitions=1))
        for size in range(1, 7)
    ]
    assert [version.count() for version in versions] == [1, 2, 3, 4, 5, 6]
    assert (warehouse.snapshot().version, warehouse.snapshot(3)["a"].count()) == (6, 3)
    assert (
        spark.read.parquet(*warehouse.obsolete_files(n_versions_kept=3)).count()
        == 1 + 2 + 3
    )


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, warehouse):
    warehouse.overwrite("a", spark.range(2))
    assert spark.read.parquet(warehouse.root / "a").count() == 2
    warehouse.overwrite("a", spark.range(3))
    with pytest.raises(Py4JJavaError, match="HOLDS_EARLIER_VERSIONS"):
        spark.read.parquet(warehouse.root / "a")


def test_files_from_interrupted_commit_are_removed_from_table(
    spark, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "publish_text", lambda *_: 1 / 0)
        warehouse.overwrite("a", spark.range(5))
    assert (
        warehouse.overwrite("a", spark.range(2)).count()
        == spark.read.parquet(warehouse.root / "a").count()
        == 2
    )


def test_copied_table_is_self_contained_relocatable_parquet(spark, tmp_path):
    source = open_tables(
        spark, awkward.write_tables(tmp_path / "source", awkward.tables())
    )
    original_rows = collect_sorted_rows(source["stores"])
    with Warehouse(spark, str(tmp_path / "copy")).start_from(
        source, "stores"
    ).transaction() as txn:
        txn.append("stores", source["stores"].withColumn("id", col("id") + 100))
    assert collect_sorted_rows(source["stores"]) == original_rows
    (tmp_path / "source").rename(tmp_path / "elsewhere")
    moved_dir = (tmp_path / "copy").rename(tmp_path / "moved")
    assert open_tables(spark, str(moved_dir))["stores"].count() == 2 * len(
        original_rows
    )
    assert spark.read.parquet(str(moved_dir / "stores")).count() == 2 * len(
        original_rows
    )


@pytest.mark.parametrize("period", [DAY_COLUMN, None])
def test_replace_rows_rewrites_only_affected_files(spark, tmp_path, period):
    def add_day_column(df):
        return df.withColumn(
            DAY_COLUMN,
            date_from_unix_date(coalesce(col("key") % 3, lit(0)).cast("int")),
        )

    warehouse = Warehouse(spark, str(tmp_path / "a b%20é"))
    expected = dict.fromkeys(range(40), -1)
    with warehouse.transaction() as txn:
        initial_df = add_day_column(
            spark.range(40, numPartitions=4).toDF("key").withColumn("v", lit(-1))
        )
        txn.append("t", initial_df, [period] if period else [])
    initial_files = set(warehouse["t"].inputFiles())
    for step, (upsert_key, delete_key) in enumerate(
        [(None, 0), (1, 2), (2, None), (0, 1)]
    ):
        keys_df = add_day_column(
            spark.createDataFrame(
                [(upsert_key, step), (delete_key, None)], "key bigint, v int"
            ).coalesce(1)
        )
        matched_df = read_matching_rows(
            warehouse.snapshot(), "t", keys_df, ["key"]
        ).drop(DAY_COLUMN)
        assert dict(collect_sorted_rows(matched_df)) == {
            key: expected[key] for key in (upsert_key, delete_key) if key in expected
        }
        with warehouse.transaction() as txn:
            replace_rows(txn, "t", keys_df, ["key"], keys_df.dropna(subset="v"), period)
        expected[upsert_key] = step
        expected.pop(delete_key)
        assert collect_sorted_rows(warehouse["t"].drop(DAY_COLUMN)) == sorted(
            expected.items(), key=repr
        )
    assert (
        len(initial_files & set(warehouse["t"].inputFiles()))
        == len(initial_files) * 3 // 4
    )


def test_day_filter_uses_partition_pruning(spark, warehouse):
    with warehouse.transaction() as txn:
        append_rows(
            txn,
            "t",
            spark.range(3).withColumn(
                DAY_COLUMN, date_from_unix_date(col("id").cast("int"))
            ),
        )
    filtered_df = warehouse["t"].filter(f"{DAY_COLUMN} = '1970-01-03'")
    assert (
        "PartitionFilters: [isnotnull(day"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert filtered_df.first().id == 2


def test_append_preserves_existing_partitions(spark, warehouse):
    for n in range(3):
        row_df = spark.range(n, n + 1, numPartitions=1).select(
            (col("id") % 2).alias("half"), "id"
        )
        with warehouse.transaction() as txn:
            txn.append("t", row_df, partition_by=["half"])
    assert collect_sorted_rows(warehouse["t"]) == sorted((n % 2, n) for n in range(3))


def test_staging_cleans_up_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3, numPartitions=1))
    with staging(spark) as stage:
        [staged_file] = stage(materialized_df).inputFiles()
        assert Folder(spark, staged_file).exists()
    assert not Folder(spark, staged_file).exists()
    assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_scratch_dir(master):
    def make_fake_session(conf: dict[str, str]):
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: conf.get(SCRATCH_DIR_CONF_KEY)
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_fake_session({SCRATCH_DIR_CONF_KEY: "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_CONF_KEY):
        new_scratch_path(make_fake_session({}), "x")
