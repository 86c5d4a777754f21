"""Merge row log changes into exported tables and incrementally refresh their aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tillflow.functions.labels import all_matching_labels, first_matching_label
from tillflow.functions.numbers import zero_if_null, total
from tillflow.functions.times import as_date
from tillflow.operators.events import table_diff
from tillflow.operators.joins import join_many_to_one, materialize_if_large
from tillflow.operators.merge import (
    Cascade,
    apply_changes,
    apply_line_changes,
    last_changes,
    parent_deletes,
)
from tillflow.operators.pricing import with_order_totals
from tillflow.operators.row_log import DELETE, INSERT, UPDATE
from tillflow.registry import job
from tillflow.schema import CUSTOMERS, ORDER_DETAILS, ORDER_HEADERS
from tillflow.scratch import materialize
from tillflow.sources.dataset import open_tables
from tillflow.sources.dated_tables import replace_rows, with_file_path
from tillflow.sources.warehouse import Transaction, open_output_warehouse

DAILY_REVENUE = "daily_revenue"
_STORE_DAY_KEY = ["store_id", "order_date"]


@job
def order_changes_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the log into a new version of the order table, labeling each row `kept`, `updated` or `inserted`.

    This brings an export up to date without re-exporting. Only each order's latest change in log order is applied, so
    merging twice yields the same values.
    """
    source = open_tables(spark, data_dir)
    latest_changes = last_changes(source["binlog_rows"], ORDER_HEADERS)

    def pack_rows(df: DataFrame, name: str) -> DataFrame:
        return df.select("id", struct(*df.columns).alias(name))

    stored, logged = col("stored"), col("logged")
    action = first_matching_label(
        {"kept": logged.isNull(), "updated": stored.isNotNull()}, otherwise="inserted"
    )
    values = (
        when(logged.isNull(), stored[name]).otherwise(logged[name]).alias(name)
        for name in ORDER_HEADERS.columns
    )
    merged = (
        pack_rows(source[ORDER_HEADERS.name], "stored")
        .join(pack_rows(latest_changes, "logged"), "id", "full")
        .filter(logged.isNull() | ~logged["is_deleted"])
        .select(*values, action.alias("action"))
    )
    return open_output_warehouse(spark, out_dir).overwrite(ORDER_HEADERS.name, merged)


@job
def detail_changes_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the log into a new version of the order line table, including the cascading deletes that the log omits.

    The table has no primary key, so a change replaces all rows for its order and product. Deleting an order or product
    deletes the lines it had at that point. `from_log` flags rows whose values come from a change.
    """
    source = open_tables(spark, data_dir)
    log = source["binlog_rows"]
    with (warehouse := open_output_warehouse(spark, out_dir)).transaction() as txn:
        latest_changes, deletes = txn.stage_all(
            last_changes(log, ORDER_DETAILS), parent_deletes(log)
        )
        txn.overwrite(
            ORDER_DETAILS.name,
            apply_line_changes(
                source[ORDER_DETAILS.name], latest_changes, Cascade(deletes)
            ),
        )
    return warehouse[ORDER_DETAILS.name]


@job
def replica_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the customer replica built from the log with a fresh export, and list the rows to upsert or delete.

    Use this to repair drift after a gap in the log. Each row is `missing`, `extra` or `different`, and includes the
    export's values. `drift_repair_publish` publishes the repairs to consumers.
    """
    tables = open_tables(spark, data_dir)
    replica = apply_changes(
        tables["customers"], last_changes(tables["binlog_rows"], CUSTOMERS), CUSTOMERS
    )
    value_columns = CUSTOMERS.value_columns
    op = col("op")
    mismatches = {
        name: (op == UPDATE) & ~col(f"before.{name}").eqNullSafe(col(f"after.{name}"))
        for name in value_columns
    }
    return table_diff(replica, tables["customers_resync"], CUSTOMERS).select(
        "id",
        first_matching_label(
            {"missing": op == INSERT, "extra": op == DELETE}, otherwise="different"
        ).alias("drift"),
        all_matching_labels(mismatches).alias("differing_columns"),
        *(f"after.{name}" for name in value_columns),
    )


def revenue_by_day(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate order count and revenue per store and date. Headers with a null store or order time are excluded."""
    dated_orders = headers.select(
        "id", "store_id", as_date("ordered_at").alias("order_date")
    ).dropna()
    return (
        with_order_totals(dated_orders, lines)
        .groupBy(*_STORE_DAY_KEY)
        .agg(count("*").alias("n_orders"), F.sum("order_total").alias("revenue"))
    )


def _find_affected_orders(
    header_changes: DataFrame, line_changes: DataFrame
) -> DataFrame:
    """Return the `order_id` of each order with a header or line change in the log."""
    return (
        header_changes.select(col("id").alias("order_id"))
        .union(line_changes.select("order_id"))
        .distinct()
    )


def _find_affected_lines(
    lines: DataFrame, orders: DataFrame, cascade: Cascade
) -> DataFrame:
    """Return the `lines` of `orders`, which include deleted orders, plus other orders' lines for deleted products.

    The remaining lines of those other orders contribute the same daily revenue before and after, so they are skipped.
    """
    deleted_products = materialize_if_large(cascade.of("product_id")).select(
        "product_id", lit(True).alias("_loses_product")
    )
    flagged = join_many_to_one(
        lines.dropna(subset="order_id"), deleted_products, "product_id", "left"
    )
    flagged = join_many_to_one(
        flagged,
        orders.withColumn("_is_touched", lit(True)),
        "order_id",
        "left",
        keys_like=lines,
    )
    return flagged.filter(col("_is_touched") | col("_loses_product")).select(
        *lines.columns
    )


def _compute_changed_days(
    summary: DataFrame, old_totals: DataFrame, new_totals: DataFrame
) -> DataFrame:
    """Return before and after values for the days of `summary` that change when `new_totals` replaces `old_totals`."""
    retractions = old_totals.withColumns(
        {name: -col(name) for name in ("n_orders", "revenue")}
    )
    deltas = (
        new_totals.unionByName(retractions)
        .groupBy(*_STORE_DAY_KEY)
        .agg(
            total("n_orders").alias("more_orders"),
            total("revenue").alias("more_revenue"),
        )
        .filter((col("more_orders") != 0) | (col("more_revenue") != 0))
    )
    old_orders = zero_if_null("n_orders")
    old_revenue = zero_if_null("revenue")
    return deltas.join(summary, _STORE_DAY_KEY, "left").select(
        *_STORE_DAY_KEY,
        old_orders.alias("old_orders"),
        (old_orders + col("more_orders")).alias("new_orders"),
        old_revenue.alias("old_revenue"),
        (old_revenue + col("more_revenue")).alias("new_revenue"),
    )


def refresh_daily_revenue(txn: Transaction, log: DataFrame) -> DataFrame:
    """Apply the log to the stored orders, lines and daily summary, and return the days that changed.

    Only the affected orders are re-aggregated, before and after, and only the files that contain them are rewritten.
    The orders and the summary are updated in the same commit, so the refresh is idempotent.
    """
    stored = txn.before
    headers = with_file_path(stored[ORDER_HEADERS.name])
    lines = with_file_path(stored[ORDER_DETAILS.name])
    header_changes, line_changes, deletes = txn.stage_all(
        last_changes(log, ORDER_HEADERS),
        last_changes(log, ORDER_DETAILS),
        parent_deletes(log),
    )
    cascade = Cascade(deletes)
    changed_order_ids = txn.stage(_find_affected_orders(header_changes, line_changes))
    old_lines = txn.stage(_find_affected_lines(lines, changed_order_ids, cascade))
    affected_order_ids = changed_order_ids.union(
        old_lines.select("order_id")
    ).distinct()
    old_headers = txn.stage(
        headers.join(affected_order_ids.toDF("id"), "id", "left_semi")
    )
    new_headers = apply_changes(old_headers, header_changes, ORDER_HEADERS)
    new_lines = apply_line_changes(old_lines, line_changes, cascade)
    old_totals = revenue_by_day(old_headers, old_lines)
    new_totals = revenue_by_day(new_headers, new_lines)
    changed_days = materialize(
        _compute_changed_days(stored[DAILY_REVENUE], old_totals, new_totals)
    )

    day_upserts = changed_days.withColumnsRenamed(
        {"new_orders": "n_orders", "new_revenue": "revenue"}
    )
    replace_rows(
        txn,
        DAILY_REVENUE,
        day_upserts,
        _STORE_DAY_KEY,
        day_upserts.filter(col("n_orders") > 0),
        period=None,
    )
    line_upserts = txn.stage(cascade.line_upserts(old_lines, line_changes, "position"))
    for table, upserts, old_rows in (
        (ORDER_HEADERS, header_changes, old_headers),
        (ORDER_DETAILS, line_upserts, old_lines),
    ):
        new_rows = upserts.filter(~col("is_deleted"))
        replace_rows(
            txn,
            table.name,
            upserts,
            table.row_key,
            new_rows,
            period=None,
            among=old_rows,
        )
    return changed_days


@job
def daily_revenue_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the revenue summary by store and day if missing, refresh it from the log, and report the changed days.

    Corrections can affect any past day, and this finds those days without a full recompute. Each changed day is
    returned with its order count and revenue before and after.
    """
    source = open_tables(spark, data_dir)
    warehouse = open_output_warehouse(spark, out_dir).start_from(
        source, ORDER_HEADERS.name, ORDER_DETAILS.name
    )
    stored = warehouse.snapshot()
    if DAILY_REVENUE not in stored:
        warehouse.overwrite(
            DAILY_REVENUE,
            revenue_by_day(stored[ORDER_HEADERS.name], stored[ORDER_DETAILS.name]),
        )
    with warehouse.transaction() as txn:
        return refresh_daily_revenue(txn, source["binlog_rows"])
