"""Profile and validate input CSV files before loading them."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, inline, posexplode

from tillflow.functions.csv_fields import (
    field_value,
    parse_header,
    is_decimal,
    parse_integer,
    split_fields,
)
from tillflow.functions.labels import first_matching_label
from tillflow.functions.numbers import zero_if_null
from tillflow.operators.conform import bind_by_position, conform_to_schema
from tillflow.plans.loading.dimensions import filter_lines_for_table
from tillflow.registry import job
from tillflow.schema import DIMENSIONS
from tillflow.sources.csv_files import read_records
from tillflow.sources.dataset import open_tables
from tillflow.sources.warehouse import Warehouse


def ingest_raw_files(
    warehouse: Warehouse, input_files: Iterable[tuple[str, str]]
) -> DataFrame:
    """Overwrite `csv_lines` with raw CSV files, given as (table name, path) pairs. Target tables are not loaded."""
    with warehouse.transaction() as txn:
        txn.overwrite(
            "csv_lines", read_records(warehouse.spark, input_files, txn.stage)
        )
    return warehouse["csv_lines"]


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Parse the column `names` from the first line of each file."""
    header_lines = lines.filter(col("line_no") == 1)
    return header_lines.select(
        "file_name", parse_header(col("line_text")).alias("names")
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Split each line into raw `fields`, skipping headers and empty lines."""
    data_lines = lines.filter((col("line_no") != 1) & (col("line_text") != ""))
    return data_lines.withColumn("fields", split_fields(col("line_text")))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """For each column in a file's header, count its values by type and infer the narrowest type that fits them all."""
    value = col("value")
    ordinal = (col("place") + 1).alias("ordinal")
    value_type = first_matching_label(
        {
            "null": value.isNull(),
            "integer": parse_integer(value).isNotNull(),
            "decimal": is_decimal(value),
        },
        "text",
    )
    type_counts = (
        parse_records(lines)
        .select("file_name", posexplode("fields").alias("place", "field"))
        .withColumn("value", field_value(col("field")))
        .select("file_name", ordinal, value_type.alias("kind"))
        .groupBy("file_name", "ordinal")
        .agg(
            *(
                count_if(col("kind") == name).alias(f"n_{name}")
                for name in ("integer", "decimal", "text")
            )
        )
    )
    record_counts = (
        parse_records(lines).groupBy("file_name").agg(count("*").alias("n_records"))
    )
    columns = (
        parse_file_headers(lines)
        .join(record_counts, "file_name", "left")
        .select(
            "file_name", "n_records", posexplode("names").alias("place", "column_name")
        )
        .select("file_name", ordinal, "column_name", "n_records")
    )
    n_integer, n_decimal, n_text = (
        zero_if_null(f"n_{name}") for name in ("integer", "decimal", "text")
    )
    n_non_null = n_integer + n_decimal + n_text
    inferred_type = first_matching_label(
        {"string": (n_text > 0) | (n_non_null == 0), "double": n_decimal > 0},
        otherwise="bigint",
    )
    return columns.join(type_counts, ["file_name", "ordinal"], "left").select(
        "file_name",
        "ordinal",
        "column_name",
        inferred_type.alias("inferred_type"),
        (zero_if_null("n_records") - n_non_null).alias("n_null"),
        n_integer.alias("n_integer"),
        n_decimal.alias("n_decimal"),
        n_text.alias("n_text"),
    )


@job
def csv_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in the input files from all of its values.

    Use this to profile files before defining a table for them. A single text value makes a column `string`, so the
    counts by type help distinguish an outlier from a real text column.
    """
    return infer_column_types(open_tables(spark, data_dir)["csv_lines"])


@job
def csv_line_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every input field that is null, not a valid integer or too long for its target column.

    Data providers can use this list to correct a whole batch before it is loaded. Fields are mapped by position, as in
    a load. Primary and foreign keys aren't checked.
    """
    lines = open_tables(spark, data_dir)["csv_lines"]
    violations = (
        conform_to_schema(
            bind_by_position(filter_lines_for_table(lines, table), table), table
        ).select("file_name", "line_no", "target_table", inline("violations"))
        for table in DIMENSIONS
    )
    return reduce(DataFrame.unionByName, violations).select(
        "file_name", "line_no", "column_name", "target_table", "problem", "field_text"
    )
