"""The jobs' input dataset: a folder with the seven tables and their ingestion and change feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tillflow.schema import (
    CUSTOMERS,
    CDC_TABLES,
    BACK_OFFICE_TABLES,
    PRODUCTS,
    STORES,
    TABLES,
    Table,
)
from tillflow.sources.warehouse import Snapshot, StoredTable, Warehouse

# The binlog feeds, in tie-break order for equal log positions.
BINLOG_TABLES = ("binlog_office_rows", "binlog_rows")


def _build_log_schema(tables: Sequence[Table]) -> str:
    row_type = (
        "struct<"
        + ", ".join(f"{table.source_name} struct<{table.ddl}>" for table in tables)
        + ">"
    )
    return (
        "log_file bigint, log_pos bigint, log_row int, committed_at timestamp_ntz, db_name string, "
        f"table_name string, op string, old_row {row_type}, new_row {row_type}"
    )


FEED_SCHEMAS = {
    # Later exports of the dimension tables. Payment methods and categories share one, distinguished by `table_name`.
    "customers_resync": CUSTOMERS.ddl,
    "stores_resync": STORES.ddl,
    "products_resync": PRODUCTS.ddl,
    "lookups_resync": "table_name string, id bigint, name string, bank string, updated_at timestamp_ntz",
    # Orders from the tills, before pricing and validation.
    "order_requests": (
        "request_no bigint, order_id string, ordered_at timestamp_ntz, store_id bigint, customer_id bigint, "
        "payment_method_id bigint, basket array<struct<product_id string, quantity bigint>>"
    ),
    # Delivered CSV files, one row per line.
    "csv_lines": "file_name string, line_no bigint, target_table string, line_text string",
    # The source database's binlog: row changes from the tills and from the back office.
    "binlog_rows": _build_log_schema(CDC_TABLES),
    "binlog_office_rows": _build_log_schema(BACK_OFFICE_TABLES),
    # Archived CDC topics.
    "topic_messages": (
        "topic string, msg_partition int, msg_offset bigint, msg_time timestamp_ntz, msg_key string, msg_value string"
    ),
}


def open_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open the tables in `data_dir`, each a file or folder `<name>.parquet`. Only those a job reads need to exist.

    If `data_dir` is a warehouse, its committed tables take precedence, so jobs can run on each other's output.
    """
    warehouse = Warehouse(spark, data_dir)
    source_tables = {
        table.name: StoredTable.declared(
            table, [warehouse.root / f"{table.name}.parquet"]
        )
        for table in TABLES
    }
    feeds = {
        name: StoredTable(ddl, [warehouse.root / f"{name}.parquet"])
        for name, ddl in FEED_SCHEMAS.items()
    }
    tables = source_tables | feeds
    for name, table in warehouse.snapshot().tables.items():
        # Read replicas and archives with the source schema, which excludes their bookkeeping columns.
        tables[name] = (
            replace(table, ddl=tables[name].ddl)
            if table.partition_by and name in tables
            else table
        )
    return Snapshot(spark, tables)
