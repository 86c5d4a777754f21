"""Read-only dry runs of the steps in a customer load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.conform import (
    bind_by_position,
    conform_to_schema,
    is_refused,
    format_violations,
    with_load_timestamp,
)
from tillflow.operators.keyed import filter_new_rows
from tillflow.plans.loading.dimensions import DEFAULT_LOAD_TIME, filter_lines_for_table
from tillflow.registry import job
from tillflow.schema import CUSTOMERS
from tillflow.sources.dataset import open_tables


@job
def csv_positional_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Preview each input customer line after casting, truncation and timestamping, and flag rejected lines.

    This is a dry run: it writes nothing and doesn't check for existing ids.
    """
    lines = filter_lines_for_table(open_tables(spark, data_dir)["csv_lines"], CUSTOMERS)
    conformed = with_load_timestamp(
        conform_to_schema(bind_by_position(lines, CUSTOMERS), CUSTOMERS), loaded_at
    )
    return conformed.select(
        "file_name",
        "line_no",
        *CUSTOMERS.columns,
        format_violations().alias("problems"),
        is_refused(cut_text=True).alias("is_refused"),
    )


@job
def insert_ignore_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that reloading from the resync export would insert.

    Reloads are insert-only, so existing ids are skipped even if their values have changed.
    """
    tables = open_tables(spark, data_dir)
    return filter_new_rows(
        tables["customers_resync"], tables[CUSTOMERS.name], CUSTOMERS.row_key
    )
