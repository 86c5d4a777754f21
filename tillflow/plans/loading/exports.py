"""Export tables as CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, instr, substring

from tillflow.functions.barrier import pushdown_barrier
from tillflow.functions.csv_fields import field_at, unquote_field
from tillflow.operators.integrity import Tables
from tillflow.operators.joins import join_many_to_one, materialize_if_large
from tillflow.plans.loading.dimensions import filter_lines_for_table
from tillflow.plans.loading.inspection import parse_file_headers, parse_records
from tillflow.registry import job
from tillflow.schema import CUSTOMERS, DIMENSIONS, Table
from tillflow.scratch import run_in_parallel, materialize, new_scratch_path, staging
from tillflow.sources.csv_files import read_csv, read_records, write_csv
from tillflow.sources.dataset import open_tables

CUSTOMER_FILE_COLUMNS = ("id", "name", "phone_number", "tier", "updated_at")
# The header row of each dimension's input files.
DELIVERY_HEADERS = {
    "stores": "shop_id,shop_name,address,city,region",
    "payment_methods": "id,method_name,bank",
    "product_categories": "id,name",
    "products": "id,name,category,unit_price",
    "customers": "id,name,phone_number",
}


def bind_by_name(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `columns` to each record as strings, using the first field with a matching header name, or null if absent."""
    positions = parse_file_headers(lines).select(
        "file_name",
        *(
            (array_position("names", name) - 1).cast("int").alias(f"_{name}_at")
            for name in columns
        ),
    )
    mapped_columns = (
        field_at(col("fields"), col(f"_{name}_at")).alias(name) for name in columns
    )
    records = join_many_to_one(
        parse_records(lines), materialize_if_large(positions), "file_name", "left"
    )
    return records.select(*lines.columns, pushdown_barrier("fields", *mapped_columns))


def combine_customer_files(lines: DataFrame, path: str) -> DataFrame:
    """Write the records of all files as one CSV dataset, aligned by column name, then read it back and return it.

    Values remain strings to preserve leading zeros in phone numbers. Records are not validated or deduplicated.
    """
    combined = bind_by_name(lines, CUSTOMER_FILE_COLUMNS).select(*CUSTOMER_FILE_COLUMNS)
    write_csv(combined, path)
    return read_csv(lines.sparkSession, path, combined.schema)


def append_customer_files(
    spark: SparkSession, path: str, new_paths: Sequence[str]
) -> DataFrame:
    """Append the records from `new_paths` to the dataset at `path`, rewriting it in place."""
    input_files = [(CUSTOMERS.name, source_path) for source_path in (path, *new_paths)]
    with staging(spark) as stage:
        return combine_customer_files(read_records(spark, input_files, stage), path)


def export_table(
    df: DataFrame, table: Table, path: str, *, byte_order_mark: bool = False
) -> DataFrame:
    """Overwrite the export at `path` with `df`, and return the rows read back with the table's schema."""
    write_csv(df.select(*table.columns), path, byte_order_mark=byte_order_mark)
    return read_csv(df.sparkSession, path, table.ddl)


def export_deliveries(
    source: Tables,
    tables: Sequence[Table],
    target_dir: str,
    *,
    byte_order_mark: bool = True,
) -> None:
    """Export each dimension table to `<target_dir>/<table>` in the loader's input format, without load timestamps."""

    def export(table: Table) -> None:
        df = (
            source[table.name]
            .select(*table.data_columns)
            .toDF(*DELIVERY_HEADERS[table.name].split(","))
        )
        write_csv(
            df,
            f"{target_dir}/{table.name}",
            byte_order_mark=byte_order_mark,
            delivery=target_dir,
        )

    run_in_parallel(source[tables[0].name].sparkSession, export, tables)


@job
def dimension_files_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the five dimension tables as CSV files with a byte-order mark (BOM), and list the written records.

    Spreadsheets need the BOM to display accents, and the loader can re-import the files. Each record includes its
    file's header and first three bytes in hexadecimal. Any previous export in `out_dir` is overwritten.
    """
    target_dir = out_dir or new_scratch_path(spark, "dimension-files")
    export_deliveries(open_tables(spark, data_dir), DIMENSIONS, target_dir)
    table_paths = [(table.name, f"{target_dir}/{table.name}") for table in DIMENSIONS]
    content = col("content")
    header = substring(
        content, 4, instr(substring(content, 4, 200).cast("string"), "\n") - 1
    ).cast("string")
    files = (
        spark.read.format("binaryFile")
        .load([path for _, path in table_paths])
        .select(
            col("_metadata.file_path").alias("file_name"),
            F.hex(substring(content, 1, 3)).alias("file_start"),
            header.alias("header"),
        )
    )
    with staging(spark) as stage:
        records = join_many_to_one(
            parse_records(read_records(spark, table_paths, stage)),
            stage(files),
            "file_name",
        )
        row_id = unquote_field(col("fields")[0]).alias("row_id")
        return materialize(
            records.select(
                "target_table",
                row_id,
                "file_start",
                "header",
                col("line_text").alias("record_text"),
            )
        )


@job
def customer_file_extend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the input customer files into one CSV dataset, regardless of their column order.

    Unlike a load, which maps fields by position and drops the tier, this keeps all columns. Values remain strings,
    missing columns are null, and duplicates are kept. The returned rows are read back from the written files.
    """
    lines = filter_lines_for_table(open_tables(spark, data_dir)["csv_lines"], CUSTOMERS)
    return combine_customer_files(
        lines, out_dir or new_scratch_path(spark, "customer-file")
    )


@job
def csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the customers as CSV, and return the rows read back from the files.

    Empty strings and the null marker are read back as null, and timestamps have second precision. The files are plain
    UTF-8 with a header, for spreadsheets and for the loader. Any previous export in `out_dir` is overwritten.
    """
    customers = open_tables(spark, data_dir)[CUSTOMERS.name]
    return export_table(
        customers, CUSTOMERS, out_dir or new_scratch_path(spark, "customer-export")
    )
