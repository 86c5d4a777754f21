"""Bulk-load input CSV files into the dimension tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, size, struct, when

from tillflow.functions.labels import first_matching_label
from tillflow.functions.times import resolve_load_time
from tillflow.operators.conform import (
    bind_by_position,
    conform_to_schema,
    cut_columns,
    is_refused,
    format_violations,
    with_load_timestamp,
)
from tillflow.operators.integrity import Tables, with_dangling_keys
from tillflow.operators.keyed import filter_new_rows, with_key_conflicts
from tillflow.registry import job
from tillflow.schema import CUSTOMERS, DIMENSIONS, LOAD_TIMESTAMP_COLUMN, STORES, Table
from tillflow.scratch import Stage, run_in_parallel, materialize
from tillflow.sources.csv_files import read_records
from tillflow.sources.dataset import open_tables
from tillflow.sources.key_filters import update_key_filters, prune_by_key_filters
from tillflow.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    open_output_warehouse,
)

REJECTED_LINES = "refused_lines"
OUTCOMES = ("loaded", "invalid", "orphan", "existing", "duplicate")
# The jobs below default to a fixed load timestamp so that their results are reproducible.
DEFAULT_LOAD_TIME = datetime(2026, 6, 1)

_LINE_COLUMNS = ("file_name", "line_no", "target_table", "line_text")


def has_outcome(*outcomes: str) -> Column:
    return col("outcome").isin(*outcomes)


def filter_lines_for_table(lines: DataFrame, table: Table) -> DataFrame:
    return lines.filter(col("target_table") == table.name)


def classify_lines(
    lines: DataFrame, table: Table, snapshot: Snapshot, parents: Tables, stage: Stage
) -> DataFrame:
    """Map each record for `table` to columns by position, and assign its `outcome` based on `snapshot` and `parents`.

    A line is `invalid` if a field is null or unparseable, `orphan` if its parent is missing, `existing` if its id is
    stored, `duplicate` if an earlier line loads the same id, and otherwise `loaded`. Overlong text is truncated, and
    its column listed in `cut_columns`. `is_stored` is true if the table already has a row with identical values.
    """
    records = conform_to_schema(
        bind_by_position(filter_lines_for_table(lines, table), table), table
    )
    records = stage(
        with_dangling_keys(records, table, parents).select(
            *_LINE_COLUMNS,
            *table.data_columns,
            format_violations().alias("problems"),
            cut_columns().alias("cut_columns"),
            is_refused(cut_text=True).alias("is_invalid"),
            (size("dangling") > 0).alias("is_orphan"),
        )
    )
    is_invalid = col("is_invalid")
    is_orphan = col("is_orphan")
    with_conflicts = with_key_conflicts(
        records,
        prune_by_key_filters(snapshot, table, records.select("id")).select(
            *table.data_columns
        ),
        "id",
        arrival=struct("file_name", "line_no"),
        eligible=~is_invalid & ~is_orphan,
    )
    stored_row = col("stored_row")
    outcome = first_matching_label(
        {
            "invalid": is_invalid,
            "orphan": is_orphan,
            "existing": stored_row.isNotNull(),
            "duplicate": ~col("is_first"),
        },
        otherwise="loaded",
    )
    return with_conflicts.select(
        *_LINE_COLUMNS,
        *table.data_columns,
        "problems",
        "cut_columns",
        outcome.alias("outcome"),
        stored_row.eqNullSafe(struct(*table.data_columns)).alias("is_stored"),
    )


def load_lines(
    txn: Transaction,
    lines: DataFrame,
    tables: Sequence[Table],
    loaded_at: datetime,
    stage: Stage = materialize,
) -> dict[str, DataFrame]:
    """Load input lines into `tables` within a transaction, and return each table's classified lines.

    Lines whose values are neither loaded nor already stored go to `refused_lines`, deduplicated across loads. The raw
    text of loaded lines is dropped.
    """
    snapshot = txn.before
    current_tables = {
        table.name: snapshot[table.name]
        for table in DIMENSIONS
        if table.name in snapshot
    }
    classified: dict[str, DataFrame] = {}

    def load_table(table: Table, input_lines: DataFrame) -> None:
        table_lines = classify_lines(
            input_lines, table, snapshot, current_tables, txn.stage
        )
        line_text = when(~has_outcome("loaded"), col("line_text"))
        classified[table.name] = stage(table_lines.withColumn("line_text", line_text))
        new_rows = with_load_timestamp(
            classified[table.name].filter(has_outcome("loaded")), loaded_at
        ).select(*table.columns)
        txn.append(table.name, new_rows)
        current_tables[table.name] = current_tables[table.name].unionByName(new_rows)

    def load_table_group(group: Sequence[Table]) -> None:
        input_lines = lines.filter(
            col("target_table").isin(*(table.name for table in group))
        )
        input_lines = txn.stage(input_lines) if len(group) > 1 else input_lines
        # Only products have a foreign key, so two phases are enough to load categories before them.
        for phase_tables in (
            [t for t in group if not t.foreign_keys],
            [t for t in group if t.foreign_keys],
        ):
            run_in_parallel(
                txn.spark, partial(load_table, input_lines=input_lines), phase_tables
            )

    # Most lines are customers, so extract the rest in one scan and load both groups in parallel.
    groups = [t for t in tables if t == CUSTOMERS], [
        t for t in tables if t != CUSTOMERS
    ]
    run_in_parallel(txn.spark, load_table_group, filter(None, groups))
    rejected = reduce(
        DataFrame.unionByName,
        (
            result.filter(~has_outcome("loaded") & ~col("is_stored")).select(
                *_LINE_COLUMNS, col("outcome").alias("reason"), "problems"
            )
            for result in classified.values()
        ),
    )
    txn.append(
        REJECTED_LINES,
        filter_new_rows(
            rejected, snapshot.or_empty(REJECTED_LINES, like=rejected), _LINE_COLUMNS
        ),
    )
    return classified


def build_load_report(
    classified: dict[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Return per-table counts of lines by outcome, loaded lines with truncated text, and rows after the load."""
    outcome_counts = [
        count_if(has_outcome(outcome)).alias(f"n_{outcome}") for outcome in OUTCOMES
    ]
    n_truncated = count_if(has_outcome("loaded") & (size("cut_columns") > 0)).alias(
        "n_cut"
    )
    snapshot = warehouse.snapshot()
    reports = (
        lines.agg(*outcome_counts, n_truncated).select(
            lit(name).alias("target_table"),
            "*",
            snapshot[name].agg(count("*")).scalar().alias("rows_after"),
        )
        for name, lines in classified.items()
    )
    return reduce(DataFrame.unionByName, reports)


def load_files(
    warehouse: Warehouse,
    input_files: Iterable[tuple[str, str]],
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load CSV files, given as (table name, path) pairs, in one commit. See `build_load_report` for the result."""
    input_files = list(input_files)
    tables = [table for table in DIMENSIONS if table.name in dict(input_files)]
    if unknown_tables := dict(input_files).keys() - {table.name for table in tables}:
        raise ValueError(f"Not a dimension table: {', '.join(sorted(unknown_tables))}")
    with warehouse.transaction() as txn:
        lines = read_records(warehouse.spark, input_files, txn.stage)
        classified = load_lines(txn, lines, tables, resolve_load_time(loaded_at))
        if CUSTOMERS in tables:
            update_key_filters(txn, CUSTOMERS)
    return build_load_report(classified, warehouse)


def _load_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    tables: Sequence[Table],
    loaded_at: datetime,
) -> tuple[Warehouse, dict[str, DataFrame]]:
    source = open_tables(spark, data_dir)
    warehouse = open_output_warehouse(spark, out_dir)
    with warehouse.transaction() as txn:
        txn.copy(source, *(table.name for table in tables))
        classified = load_lines(txn, source["csv_lines"], tables, loaded_at)
    return warehouse, classified


@job
def dimension_batch_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load the input lines into copies of all five dimension tables in one commit, and count the outcomes.

    The load is atomic and idempotent: readers never see a product without its new category, and reloading the same
    lines adds nothing. See `classify_lines` for the outcomes.
    """
    warehouse, classified = _load_delivery(
        spark, data_dir, out_dir, DIMENSIONS, loaded_at
    )
    return build_load_report(classified, warehouse)


@job
def customer_file_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load the customer files into a copy of the customers table, and return it with the new rows flagged.

    The first three fields are id, name and phone, regardless of the header. Existing rows are never updated, the first
    line for each new id is kept, and rejected lines go to `refused_lines`.
    """
    warehouse, classified = _load_delivery(
        spark, data_dir, out_dir, [CUSTOMERS], loaded_at
    )
    loaded = (
        classified[CUSTOMERS.name]
        .filter(has_outcome("loaded"))
        .select("id", lit(True).alias("is_new"))
    )
    return (
        warehouse[CUSTOMERS.name].join(loaded, "id", "left").fillna({"is_new": False})
    )


@job
def store_file_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load the store files into a copy of the stores table, and return the new rows with any truncated columns listed.

    Fields are mapped by position, so the file's city is loaded into `district` and its region into `city`.
    """
    warehouse, classified = _load_delivery(
        spark, data_dir, out_dir, [STORES], loaded_at
    )
    loaded = (
        classified[STORES.name]
        .filter(has_outcome("loaded"))
        .select("id", "cut_columns")
    )
    return (
        warehouse[STORES.name]
        .join(loaded, "id")
        .select(*STORES.data_columns, LOAD_TIMESTAMP_COLUMN, "cut_columns")
    )
