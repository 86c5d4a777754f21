"""Conform rows to a declared table schema and report schema violations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    exists,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tillflow.functions.barrier import pushdown_barrier
from tillflow.functions.csv_fields import field_at, parse_integer, split_fields
from tillflow.functions.labels import first_matching_label
from tillflow.functions.times import round_to_second, timestamp_ntz_lit
from tillflow.schema import LOAD_TIMESTAMP_COLUMN, Field, Table

TOO_LONG = "too_long"
_CAST_ERRORS_BY_TYPE = {
    "int": "not_integer",
    "bigint": "not_integer",
    "boolean": "not_boolean",
    "timestamp_ntz": "not_time",
}


def bind_by_position(
    lines: DataFrame, table: Table, columns: Sequence[str | None] | None = None
) -> DataFrame:
    """Parse raw CSV lines and add their fields as string columns of `table`.

    Header rows are skipped, and fields are mapped to columns by position. Extra fields are dropped and missing ones
    are null. `columns` overrides the column layout; use None to skip a field.
    """
    records = lines.filter(col("line_no") != 1).withColumn(
        "_fields", split_fields(col("line_text"))
    )
    field_cols = [
        field_at(col("_fields"), i).alias(name)
        for i, name in enumerate(columns or table.data_columns)
        if name
    ]
    return records.select(*lines.columns, pushdown_barrier(*field_cols))


def with_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add the columns of `table` that are missing from `df`, with their defaults. Existing nulls are preserved."""
    missing_fields = [field for field in table.fields if field.name not in df.columns]
    return df.withColumns(
        {
            field.name: lit(field.default).cast(field.data_type)
            for field in missing_fields
        }
    )


def with_load_timestamp(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Set the load timestamp, overwriting any value from the source."""
    return df.withColumn(LOAD_TIMESTAMP_COLUMN, timestamp_ntz_lit(loaded_at))


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast the columns of `table` that are present in `df` to their declared types, and add `violations`.

    Overlong strings are truncated, unparseable values become null and timestamps are rounded to seconds. Each
    violation has the `column_name`, the `problem` and the original `field_text`. No rows are dropped; filtering is
    left to the caller.
    """
    fields = [field for field in table.fields if field.name in df.columns]
    violations = array_compact(array(*(_detect_violation(field) for field in fields)))
    return df.withColumns(
        {
            "violations": violations,
            **{field.name: _cast_to_declared_type(field) for field in fields},
        }
    )


def is_refused(cut_text: bool) -> Column:
    """Return whether a conformed row must be rejected. Bulk loads allow truncation (`cut_text`); single inserts don't."""
    if cut_text:
        return exists("violations", lambda violation: violation["problem"] != TOO_LONG)
    return size("violations") > 0


def cut_columns() -> Column:
    """Return the sorted names of the columns that were truncated in a conformed row."""
    return sort_array(
        F.filter("violations", lambda violation: violation["problem"] == TOO_LONG)[
            "column_name"
        ]
    )


def format_violations() -> Column:
    """Format a row's violations as sorted, distinct `column: problem` strings."""
    messages = transform(
        "violations",
        lambda violation: concat_ws(
            ": ", violation["column_name"], violation["problem"]
        ),
    )
    return sort_array(array_distinct(messages))


def union_by_name(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union two DataFrames by column name, filling missing columns with null."""
    return existing_df.unionByName(new_df, allowMissingColumns=True)


def _cast_to_declared_type(field: Field) -> Column:
    value = col(field.name)
    if field.data_type == "string":
        return substring(value, 1, field.max_length)
    if field.data_type == "timestamp_ntz":
        return round_to_second(value.try_cast(field.data_type))
    if field.data_type == "boolean":
        return value.try_cast(field.data_type)
    return parse_integer(value.cast("string"), field.data_type)


def _detect_violation(field: Field) -> Column:
    text = col(field.name).cast("string")
    checks = {"null": text.isNull()} if field.required else {}
    if field.data_type == "string":
        checks[TOO_LONG] = length(text) > field.max_length
    else:
        checks[_CAST_ERRORS_BY_TYPE[field.data_type]] = (
            text.isNotNull() & _cast_to_declared_type(field).isNull()
        )
    problem = first_matching_label(checks)
    violation = struct(
        lit(field.name).alias("column_name"),
        problem.alias("problem"),
        text.alias("field_text"),
    )
    return when(problem.isNotNull(), violation)
