"""Read change events from the source database's row-based binlog.

Events are ordered by log position, never by commit time (which can tie) or arrival order (which is arbitrary). The log
replays ranges of rows after a reconnect, so rows with the same position are duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, shiftright, struct, when

from tillflow.functions.labels import first_matching_label
from tillflow.operators.keyed import filter_new_rows
from tillflow.operators.sequences import Ordering
from tillflow.schema import CDC_TABLES, Table

DATABASE = "cafe"
POSITION_COLUMNS = ("log_file", "log_pos", "log_row")

SNAPSHOT = "r"
INSERT = "c"
UPDATE = "u"
DELETE = "d"


def position() -> Column:
    return struct(*POSITION_COLUMNS)


def is_after(log_position: Sequence[int]) -> Column:
    """Check whether a row comes after `log_position`. The `log_file` predicate is pushed down to the scan."""
    literals = (
        lit(value).cast(dtype).alias(name)
        for value, dtype, name in zip(
            log_position, ("long", "long", "int"), POSITION_COLUMNS
        )
    )
    return (col("log_file") >= log_position[0]) & (position() > struct(*literals))


def log_ordering(*key: str) -> Ordering:
    """Order each key's changes by log position. Each block covers 16 MiB of one log file, bounding its row count."""
    return Ordering(key, position(), struct("log_file", shiftright("log_pos", 24)))


def is_delete() -> Column:
    return col("op") == DELETE


def image(table: Table) -> Column:
    """Return the row image of a log row: the before image for deletes and the after image otherwise."""
    return when(is_delete(), col(f"old_row.{table.source_name}")).otherwise(
        col(f"new_row.{table.source_name}")
    )


def _has_key(table: Table) -> Column:
    def has_non_null_key(side: str) -> Column:
        return expr(
            " AND ".join(
                f"{side}.{table.source_name}.{name} IS NOT NULL"
                for name in table.row_key
            )
        )

    return when(is_delete(), has_non_null_key("old_row")).otherwise(
        has_non_null_key("new_row")
    )


def dispatch_by_table(
    build_expr: Callable[[Table], Column], tables: Sequence[Table] = CDC_TABLES
) -> Column:
    """Return `build_expr(table)` for the table matching the row's `table_name`, or null if none matches."""
    first_table, *other_tables = tables
    case_expr = when(
        col("table_name") == first_table.source_name, build_expr(first_table)
    )
    for table in other_tables:
        case_expr = case_expr.when(
            col("table_name") == table.source_name, build_expr(table)
        )
    return case_expr


def skip_reason(database: str = DATABASE) -> Column:
    """Return the reason to skip a log row, or null if it is a valid row change in `database`."""
    return first_matching_label(
        {
            "other_database": col("db_name") != database,
            "schema_change": ~col("op").isin(INSERT, UPDATE, DELETE),
            "no_key": ~coalesce(dispatch_by_table(_has_key), lit(False)),
        }
    )


def log_supports_table(log_df: DataFrame, table: Table) -> bool:
    """Check whether the log schema has a row image field for `table`."""
    return table.source_name in log_df.schema["new_row"].dataType.names


def is_change(table: Table, database: str = DATABASE) -> Column:
    """Check whether a log row changes `table` in `database`. The simple predicates are pushed down to the scan."""
    return (
        (col("db_name") == database)
        & (col("table_name") == table.source_name)
        & col("op").isin(INSERT, UPDATE, DELETE)
        & _has_key(table)
    )


def filter_table_log(
    log_df: DataFrame, table: Table, database: str = DATABASE
) -> DataFrame:
    """Return the log rows that change `table` in `database`, including duplicates."""
    return log_df.filter(is_change(table, database))


def extract_table_changes(
    log_df: DataFrame,
    table: Table,
    *,
    with_before: bool = False,
    database: str = DATABASE,
) -> DataFrame:
    """Return one table's changes, including duplicates: log position, `committed_at`, `op` and the image columns.

    `with_before` adds the before image as the struct `before`.
    """
    table_name = table.source_name
    row_columns = [
        expr(
            f"IF(op = '{DELETE}', old_row.{table_name}.{column}, new_row.{table_name}.{column}) AS {column}"
        )
        for column in table.columns
    ]
    before_columns = (
        [col(f"old_row.{table_name}").alias("before")] if with_before else []
    )
    return filter_table_log(log_df, table, database).select(
        *POSITION_COLUMNS, "committed_at", "op", *row_columns, *before_columns
    )


def once(changes_df: DataFrame) -> DataFrame:
    """Deduplicate changes by log position."""
    return changes_df.dropDuplicates(list(POSITION_COLUMNS))


def get_log_file_range(changes_df: DataFrame) -> tuple[int, int]:
    """Return the first and last log file in `changes_df`, or an empty range if there are no changes."""
    first_file, last_file = changes_df.agg(F.min("log_file"), F.max("log_file")).first()
    return (0, -1) if first_file is None else (first_file, last_file)


def filter_new_changes(
    existing_df: DataFrame, changes_df: DataFrame, key: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Return the changes missing from `existing_df`, however late they arrive. Reads `changes_df` more than once.

    The lookup is limited to the log file range of `changes_df`, so Parquet statistics skip the rest of the history.
    """
    return filter_new_rows(
        changes_df,
        existing_df.filter(col("log_file").between(*get_log_file_range(changes_df))),
        key,
    )
