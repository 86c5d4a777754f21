"""Create the seven warehouse tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from tillflow.registry import job
from tillflow.schema import PRODUCT_CATEGORIES, PRODUCTS, TABLES
from tillflow.sources.dataset import open_tables
from tillflow.sources.warehouse import (
    Snapshot,
    StoredTable,
    Warehouse,
    open_output_warehouse,
)

log = logging.getLogger(__name__)

# Constraints to report, as (field attribute, data type, output column).
_CONSTRAINT_ATTRIBUTES = (
    ("max_length", "int", "max_length"),
    ("required", "boolean", "required"),
    ("default", "string", "default_value"),
    ("parent", "string", "parent_table"),
)


def create_tables(warehouse: Warehouse) -> dict[str, str]:
    """Create the missing tables, parents first, with their keys, lengths, defaults and delete rules.

    Returns `created` or `already there` for each table. Existing tables are never modified.
    """
    with warehouse.transaction() as txn:
        report = {
            table.name: "created" if txn.create(table) else "already there"
            for table in TABLES
        }
    for name, outcome in report.items():
        log.info("Table %s: %s", name, outcome)
    return report


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return one row per column of the declared tables, with each table's row count.

    Column names, order and types are read from the data files. Parquet doesn't store lengths, defaults or keys, so
    those come from the stored table definition, and are null for columns it doesn't include.
    """

    def describe(name: str, table: StoredTable) -> DataFrame:
        df = snapshot.spark.read.parquet(*table.paths)
        fields = {field["name"]: field for field in table.declaration["fields"]}
        columns = [
            struct(
                lit(column).alias("column_name"),
                lit(ordinal).alias("ordinal"),
                lit(data_type).alias("data_type"),
                *(
                    lit(fields.get(column, {}).get(attr)).cast(attr_type).alias(alias)
                    for attr, attr_type, alias in _CONSTRAINT_ATTRIBUTES
                ),
            )
            for ordinal, (column, data_type) in enumerate(df.dtypes, 1)
        ]
        row_count = df.agg(count("*").alias("table_rows"))
        return row_count.select(
            lit(name).alias("table_name"), inline(array(*columns)), "table_rows"
        )

    descriptions = (
        describe(name, table)
        for name, table in snapshot.tables.items()
        if table.declaration
    )
    return reduce(DataFrame.unionByName, descriptions)


@job
def schema_bootstrap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize a warehouse seeded with an existing product catalog, and describe its columns.

    Table creation runs at every deployment, so it is run twice here to verify idempotency: the second run must find
    all seven tables and change none.
    """
    warehouse = open_output_warehouse(spark, out_dir)
    warehouse.start_from(
        open_tables(spark, data_dir), PRODUCT_CATEGORIES.name, PRODUCTS.name
    )
    create_tables(warehouse)
    if "created" in create_tables(warehouse).values():
        raise RuntimeError(
            f"The tables created under {warehouse.root.path} could not be found again"
        )
    return describe_tables(warehouse.snapshot())
