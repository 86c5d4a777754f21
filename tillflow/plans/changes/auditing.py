"""Audit the binlog for internal consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tillflow.functions.labels import first_matching_label
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.pricing import catalog
from tillflow.operators.row_log import (
    INSERT,
    POSITION_COLUMNS,
    SNAPSHOT,
    log_ordering,
    is_delete,
    once,
    extract_table_changes,
)
from tillflow.plans.changes.history import with_previous_state
from tillflow.registry import job
from tillflow.schema import CUSTOMERS, ORDER_DETAILS, ORDER_HEADERS, PRODUCTS, Table
from tillflow.scratch import run_in_parallel, materialize, staging
from tillflow.sources.dataset import open_tables


def find_inconsistent_changes(
    export_df: DataFrame, log_df: DataFrame, table: Table
) -> DataFrame:
    """Return a keyed table's changes that conflict with the state replayed from the export and earlier changes."""
    compare_columns = [name for name in table.data_columns if name != "id"]
    op, state = col("op"), col("state")
    before_image = struct("before.id", *(f"before.{name}" for name in compare_columns))
    expected_image = struct("id", *(f"state.{name}" for name in compare_columns))
    problem = first_matching_label(
        {
            "insert_of_live_row": (op == INSERT) & state.isNotNull(),
            "change_of_missing_row": (op != INSERT) & state.isNull(),
            "image_mismatch": (op != INSERT) & ~before_image.eqNullSafe(expected_image),
        }
    )
    with staging(log_df.sparkSession) as stage:
        changes_df = stage(once(extract_table_changes(log_df, table, with_before=True)))
        return materialize(
            with_previous_state(export_df, changes_df, compare_columns)
            .filter((op != SNAPSHOT) & problem.isNotNull())
            .select(
                *POSITION_COLUMNS,
                lit(table.source_name).alias("table_name"),
                col("id").cast("string").alias("row_id"),
                "op",
                problem.alias("problem"),
            )
        )


@job
def change_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost order and customer changes by checking each before image against the replayed state.

    This is the only way to detect a gap in the log. Problems are reported as `insert_of_live_row`,
    `change_of_missing_row` or `image_mismatch`; the load timestamp isn't compared. An inconsistent change is still
    applied before checking the next one, so each loss is reported once.
    """
    tables = open_tables(spark, data_dir)
    order_issues_df, customer_issues_df = run_in_parallel(
        spark,
        lambda table: find_inconsistent_changes(
            tables[table.name], tables["binlog_rows"], table
        ),
        [ORDER_HEADERS, CUSTOMERS],
    )
    return order_issues_df.unionByName(customer_issues_df)


@job
def price_as_of_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each inserted order line against its product's price as of that log position.

    A line is `stale` if it was charged the exported price after a price change, for example by a till that loads the
    catalog only once.
    """
    tables = open_tables(spark, data_dir)
    log_df = tables["binlog_rows"]
    lines_df = extract_table_changes(log_df, ORDER_DETAILS).filter(col("op") == INSERT)
    price_changes_df = extract_table_changes(log_df, PRODUCTS).select(
        *POSITION_COLUMNS,
        col("id").alias("product_id"),
        struct(when(~is_delete(), col("unit_price")).alias("price")).alias("repricing"),
    )
    line_columns = [*POSITION_COLUMNS, "order_id", "product_id", "quantity", "subtotal"]
    events_df = once(
        lines_df.select(*line_columns).unionByName(
            price_changes_df, allowMissingColumns=True
        )
    )
    as_of_df = (
        log_ordering("product_id")
        .previous(events_df, "last", col("repricing"))
        .filter(col("repricing").isNull())
    )

    effective_price = when(col("last").isNull(), col("unit_price")).otherwise(
        col("last.price")
    )
    quantity = col("quantity").cast("bigint")
    subtotal = col("subtotal")
    price_status = first_matching_label(
        {
            "unpriced": effective_price.isNull()
            | quantity.isNull()
            | subtotal.isNull(),
            "ok": subtotal == effective_price * quantity,
            "stale": subtotal == col("unit_price") * quantity,
        },
        otherwise="wrong",
    )
    return join_many_to_one(
        as_of_df, catalog(tables["products"]), "product_id", "left"
    ).select(
        *line_columns,
        effective_price.alias("price_in_force"),
        price_status.alias("verdict"),
    )
