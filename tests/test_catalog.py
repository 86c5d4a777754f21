"""Test that the seven tables are registered in the SQL catalog and inserts use column defaults. All rows are synthetic."""

from __future__ import annotations

import uuid

from tests.support import assert_matches_sql, collect_sorted_rows
from tillflow.plans.loading.sql_tables import sql_catalog_tables, create_and_load_tables
from tillflow.schema import ORDER_DETAILS, TABLES
from tillflow.sources.catalog import SqlDatabase
from tillflow.sources.dataset import open_tables
from tillflow.statements import load_expected_sql


def unique_database_name() -> str:
    return f"cafe_{uuid.uuid4().hex}"


def test_insert_applies_column_defaults_and_create_is_idempotent(spark, tmp_path):
    database = SqlDatabase(
        spark, db_name := unique_database_name(), str(tmp_path / "it's here")
    )
    assert database.create() == list(TABLES)
    for table in TABLES:
        expected_dtypes = [
            (field.source_name, field.data_type) for field in table.fields
        ]
        assert spark.table(f"{db_name}.{table.source_name}").dtypes == expected_dtypes
    spark.sql(
        f"INSERT INTO {db_name}.order_details (subtotal, order_id, product_id, quantity) VALUES (500, 'A', 'P', 2)"
    )
    spark.sql(
        f"INSERT INTO {db_name}.orders VALUES ('A', TIMESTAMP_NTZ'2026-03-08 02:30:00', 1, 1, 1, 1, DEFAULT)"
    )
    assert database.create() == []
    join_sql = f"SELECT status, d.* FROM {db_name}.orders JOIN {db_name}.order_details d ON id = order_id"
    assert collect_sorted_rows(spark.sql(join_sql)) == [
        (None, "A", "P", 2, 0, 500, False)
    ]

    same_location_database = SqlDatabase(
        spark, unique_database_name(), database.location
    )
    same_location_database.create()
    assert same_location_database.read(ORDER_DETAILS).count() == 1


def test_rerun_after_partial_or_complete_load_inserts_no_duplicates(
    spark, awkward_dir, tmp_path
):
    create_and_load_tables(
        SqlDatabase(spark, db_name := unique_database_name(), str(tmp_path)),
        open_tables(spark, awkward_dir),
    )
    for _ in range(2):
        result_df = sql_catalog_tables(spark, awkward_dir, str(tmp_path), db_name)
        assert_matches_sql(
            result_df, load_expected_sql("sql_catalog_tables"), awkward_dir
        )
