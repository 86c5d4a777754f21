"""Load the seven tables into a SQL database, and insert new orders from the binlog using plain SQL statements."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.operators.integrity import Tables
from tillflow.operators.keyed import (
    first_per_key,
    semi_join,
    except_all,
    filter_new_rows,
)
from tillflow.operators.listing import listed_rows
from tillflow.operators.row_log import INSERT, once, position, extract_table_changes
from tillflow.registry import job
from tillflow.schema import ORDER_DETAILS, ORDER_HEADERS, TABLES, Table
from tillflow.scratch import run_in_parallel, new_scratch_path
from tillflow.sources.catalog import SqlDatabase
from tillflow.sources.dataset import open_tables


def create_and_load_tables(database: SqlDatabase, source: Tables) -> list[Table]:
    """Create the seven tables, load only the empty ones from `source`, and return the tables that were loaded."""
    database.create()
    empty_tables = [
        table
        for table in TABLES
        if not database.read(table).inputFiles() or database.read(table).isEmpty()
    ]
    run_in_parallel(
        database.spark,
        lambda table: database.insert(table, source[table.name].select(*table.columns)),
        empty_tables,
    )
    return empty_tables


def extract_log_inserts(binlog: DataFrame, table: Table) -> DataFrame:
    """Return the deduplicated binlog inserts for `table`, selecting only required columns without a default.

    Rows with a null in any of these columns are dropped. For each primary key, the first insert in log order is kept.
    """
    required_columns = [
        field.name for field in table.fields if field.required and not field.default
    ]
    inserts = (
        extract_table_changes(binlog, table)
        .filter(col("op") == INSERT)
        .dropna(subset=required_columns)
    )
    deduplicated = (
        first_per_key(inserts, table.row_key, position())
        if table.has_primary_key
        else once(inserts)
    )
    return deduplicated.select(*required_columns)


def insert_orders_from_log(
    database: SqlDatabase, binlog: DataFrame, baseline_lines: DataFrame | None = None
) -> None:
    """Insert new order headers and then lines from the binlog, using defaults for status, discount and suggestion.

    Headers with an existing id are skipped. Lines have no key to deduplicate on, so if an earlier run may have inserted
    some, pass the lines from before that run as `baseline_lines`. Lines added since then are not inserted again.
    """
    headers, lines = extract_log_inserts(binlog, ORDER_HEADERS), extract_log_inserts(
        binlog, ORDER_DETAILS
    )
    database.insert(
        ORDER_HEADERS,
        filter_new_rows(headers, database.read(ORDER_HEADERS), ORDER_HEADERS.row_key),
    )
    if baseline_lines is not None:
        versions = database.read(ORDER_DETAILS), baseline_lines
        already_inserted = except_all(
            *(
                semi_join(df.select(*lines.columns), lines, ["order_id"])
                for df in versions
            )
        )
        lines = except_all(lines, already_inserted)
    database.insert(ORDER_DETAILS, lines)


@job
def sql_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the seven tables in the SQL catalog, insert the orders from the binlog, and list every row as text.

    Analysts can then query and insert with plain SQL, as on the source database. Files are stored in `out_dir`, and the
    default `database` name is derived from that path. Reruns are idempotent. See `insert_orders_from_log`.
    """
    source = open_tables(spark, data_dir)
    location = out_dir or new_scratch_path(spark, "database")
    sql_db = SqlDatabase(
        spark,
        database or f"cafe_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex[:12]}",
        location,
    )
    is_first_run = ORDER_DETAILS in create_and_load_tables(sql_db, source)
    insert_orders_from_log(
        sql_db,
        source["binlog_rows"],
        None if is_first_run else source[ORDER_DETAILS.name],
    )
    return reduce(
        DataFrame.unionByName,
        (listed_rows(sql_db.read(table), table) for table in TABLES),
    )
