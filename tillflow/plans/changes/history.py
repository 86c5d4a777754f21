"""Reconstruct version history and point-in-time table state from the row log."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lead,
    lit,
    struct,
    when,
)

from tillflow.functions.labels import first_matching_label
from tillflow.functions.numbers import ceil_div, zero_if_null
from tillflow.functions.times import as_date, seconds_between, format_timestamp
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.keyed import last_per_key, semi_join, anti_join
from tillflow.operators.row_log import (
    INSERT,
    POSITION_COLUMNS,
    SNAPSHOT,
    UPDATE,
    log_ordering,
    is_delete,
    once,
    position,
    extract_table_changes,
)
from tillflow.operators.sequences import with_counts_below
from tillflow.registry import job
from tillflow.schema import CUSTOMERS, CDC_TABLES, ORDER_HEADERS, Field, Table
from tillflow.scratch import Stage, materialize, staging
from tillflow.sources.dataset import open_tables
from tillflow.sources.warehouse import open_output_warehouse

_SNAPSHOT_POSITION = -(2**63)


def with_previous_state(
    exported: DataFrame, changes: DataFrame, columns: list[str]
) -> DataFrame:
    """Add `state` to each change of a keyed table: the row's `columns` before the change, or null if it didn't exist.

    The exported rows of the changed ids are included as snapshot events, ordered before all changes.
    """
    snapshot_rows = semi_join(
        exported.select("id", *columns), changes, ["id"]
    ).withColumns(
        {
            "op": lit(SNAPSHOT),
            "log_file": lit(_SNAPSHOT_POSITION),
            "log_pos": lit(0),
            "log_row": lit(0),
        }
    )
    events = changes.unionByName(snapshot_rows, allowMissingColumns=True)
    state_after = struct(when(~is_delete(), struct(*columns)).alias("row"))
    return (
        log_ordering("id")
        .previous(events, "state", state_after)
        .withColumn("state", col("state.row"))
    )


def build_version_history(
    exported: DataFrame, log: DataFrame, table: Table, stage: Stage
) -> DataFrame:
    """Return one row per version of each row of a keyed table, with its validity period. No-op updates are ignored."""
    columns = [name for name in table.data_columns if name != "id"]
    changes = stage(
        once(
            extract_table_changes(log, table).select(
                *POSITION_COLUMNS, "committed_at", "op", "id", *columns
            )
        )
    )
    previous_state = col("state")
    opens_version = ~is_delete() & ~previous_state.eqNullSafe(struct(*columns))
    closes_version = previous_state.isNotNull() & (is_delete() | opens_version)
    transitions = stage(
        with_previous_state(exported, changes, columns)
        .withColumns({"opens": opens_version, "closes": closes_version})
        .filter(col("opens") | col("closes"))
        .drop("state")
    )
    transitions = log_ordering("id").sum_before(
        transitions, "n_opened", col("opens").cast("int")
    )

    # A transition can close the latest version and open the next, so grouping by version pairs its start and end.
    n_opened = col("n_opened")
    version_numbers = array(
        when(col("closes"), n_opened), when(col("opens"), n_opened + 1)
    )
    is_start = col("version_no") > n_opened
    closed_by = first_matching_label({"delete": is_delete()}, otherwise="update")
    changed = (
        transitions.withColumn("version_no", explode(array_compact(version_numbers)))
        .groupBy("id", col("version_no").cast("int").alias("version_no"))
        .agg(
            *(F.max(when(is_start, col(name))).alias(name) for name in columns),
            F.max(when(is_start, col("committed_at"))).alias("valid_from"),
            F.max(when(~is_start, col("committed_at"))).alias("valid_to"),
            bool_and(is_start).alias("is_current"),
            F.max(when(~is_start, closed_by)).alias("closed_by"),
        )
    )
    unchanged = anti_join(exported, changes, ["id"]).select(
        "id", lit(1).alias("version_no"), *columns, lit(True).alias("is_current")
    )
    return changed.unionByName(unchanged, allowMissingColumns=True)


@job
def customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the customers as an SCD Type 2 dimension, with a validity period for each name and phone.

    The source table keeps only the latest values, so join historical orders to this one instead. Exported rows have
    a null `valid_from`, as their start is unknown. `closed_by` distinguishes an update from a delete.
    """
    source = open_tables(spark, data_dir)
    with (warehouse := open_output_warehouse(spark, out_dir)).transaction() as txn:
        versions = build_version_history(
            source["customers"], source["binlog_rows"], CUSTOMERS, txn.stage
        )
        txn.overwrite("customer_history", versions)
    return warehouse["customer_history"]


def _build_order_deltas(
    exported: DataFrame, daily_changes: DataFrame, first_day: date | None
) -> DataFrame:
    """Return (`day`, `state`, `sign`) deltas whose running total gives the order table at the end of any day.

    `daily_changes` has each order's last change per day, so the window size is bounded by the number of days. A change
    that precedes an earlier day's change in the log is superseded and produces no delta.
    """
    earlier_days = (
        Window.partitionBy("id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_change = col("reached")
    deltas = (
        daily_changes.withColumn(
            "reached", F.max(struct("position", "new")).over(earlier_days)
        )
        .filter(prior_change.isNull() | (col("position") > prior_change["position"]))
        .join(exported, "id", "left")
        .withColumn(
            "old",
            when(prior_change.isNull(), col("exported")).otherwise(prior_change["new"]),
        )
        .select("day", expr("stack(2, old, -1, new, 1) AS (state, sign)"))
        .filter(col("state").isNotNull())
    )
    return deltas.union(
        exported.select(lit(first_day).cast("date"), "exported", lit(1))
    )


@job
def orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders by store and status as of the end of each day in the log.

    Changes are converted to signed deltas and summed cumulatively, which avoids rebuilding the table for each day.
    """
    tables = open_tables(spark, data_dir)
    group_columns = ["store_id", "status"]
    state = struct(
        *group_columns, zero_if_null("num_product").cast("bigint").alias("n_products")
    )
    changes = extract_table_changes(tables["binlog_rows"], ORDER_HEADERS).select(
        "id",
        as_date("committed_at").alias("day"),
        position().alias("position"),
        when(~is_delete(), state).alias("new"),
    )
    exported = tables["order_headers"].select("id", state.alias("exported"))
    day_window = Window.partitionBy(*group_columns).orderBy("day")
    with staging(spark) as stage:
        daily_changes = stage(last_per_key(changes, ["id", "day"], col("position")))
        days = sorted(
            row.day for row in daily_changes.select("day").distinct().collect()
        )
        running_totals = materialize(
            _build_order_deltas(exported, daily_changes, min(days, default=None))
            .groupBy("state.store_id", "state.status", "day")
            .agg(
                F.sum("sign").alias("n_orders"),
                F.sum(col("sign") * col("state.n_products")).alias("n_products"),
            )
            .withColumns(
                {
                    name: F.sum(name).over(day_window)
                    for name in ("n_orders", "n_products")
                }
            )
            .withColumn("next_day", lead("day").over(day_window))
        )

    def is_valid_on(day: Column) -> Column:
        return (day >= col("day")) & coalesce(day < col("next_day"), lit(True))

    as_of_date = explode(F.filter(lit(days).cast("array<date>"), is_valid_on)).alias(
        "as_of_date"
    )
    return running_totals.filter(col("n_orders") > 0).select(
        as_of_date, *group_columns, "n_orders", "n_products"
    )


def _format_as_string(value: Column, field: Field) -> Column:
    return (
        format_timestamp(value)
        if field.data_type == "timestamp_ntz"
        else value.cast("string")
    )


@job
def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full-row updates to an audit trail: one row per changed column, with old and new values as strings.

    The log stores full row images, which obscures what an update changed. The load timestamp is excluded, so an update
    that changes nothing else produces no rows.
    """
    log = open_tables(spark, data_dir)["binlog_rows"]

    def build_audit_trail(table: Table) -> DataFrame:
        def diff_column(name: str) -> Column:
            old, new = col(f"before.{name}"), col(name)
            formatted = _format_as_string(old, table[name]).alias(
                "old_value"
            ), _format_as_string(new, table[name]).alias("new_value")
            return when(
                ~old.eqNullSafe(new), struct(lit(name).alias("column_name"), *formatted)
            )

        changes = extract_table_changes(log, table, with_before=True)
        return changes.filter((col("op") == UPDATE) & col("before").isNotNull()).select(
            *POSITION_COLUMNS,
            "committed_at",
            lit(table.source_name).alias("table_name"),
            col(table.message_key).cast("string").alias("row_id"),
            (col("product_id") if "product_id" in table.row_key else lit(None))
            .cast("string")
            .alias("product_id"),
            inline(array_compact(array(*map(diff_column, table.data_columns)))),
        )

    columns = [
        "column_name",
        "committed_at",
        "table_name",
        "row_id",
        "product_id",
        "old_value",
        "new_value",
    ]
    return (
        reduce(DataFrame.unionByName, map(build_audit_trail, CDC_TABLES))
        .select(*POSITION_COLUMNS, *columns)
        .distinct()
    )


@job
def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions, with exact percentiles of the seconds spent in the previous status.

    This shows where orders get stuck. Null is treated as a regular status, and an update that leaves the status
    unchanged doesn't reset the wait time.
    """
    log = open_tables(spark, data_dir)["binlog_rows"]
    changes = once(
        extract_table_changes(log, ORDER_HEADERS).select(
            *POSITION_COLUMNS, "committed_at", "op", "id", "status"
        )
    )
    by_order = log_ordering("id")
    existed_before = coalesce(~col("last.is_deleted"), lit(False))
    is_transition = (col("op") == UPDATE) & existed_before
    is_same_status = existed_before & col("status").eqNullSafe(col("last.status"))
    transition_key = ["from_status", "to_status"]
    with staging(spark) as stage:
        status_changes = stage(
            by_order.previous(
                changes, "last", struct(is_delete().alias("is_deleted"), "status")
            )
            .filter((col("op") == INSERT) | (~is_delete() & ~is_same_status))
            .select(
                *POSITION_COLUMNS,
                "committed_at",
                "id",
                "status",
                is_transition.alias("is_move"),
            )
        )
        wait_counts = materialize(
            by_order.previous(
                status_changes, "entered", struct("status", "committed_at")
            )
            .filter("is_move")
            .groupBy(
                col("entered.status").alias("from_status"),
                col("status").alias("to_status"),
                seconds_between(col("entered.committed_at"), col("committed_at")).alias(
                    "wait"
                ),
            )
            .agg(count("*").alias("n"))
        )
    statuses = struct(*transition_key).alias("statuses")
    transition_counts = wait_counts.groupBy(statuses).agg(
        F.sum("n").alias("n_transitions")
    )
    ranked = join_many_to_one(
        with_counts_below(wait_counts, transition_key, "wait", "n").select(
            "*", statuses
        ),
        transition_counts,
        "statuses",
    )

    def wait_percentile(percent: int) -> Column:
        rank = ceil_div(col("n_transitions") * percent, 100)
        return F.min(when(col("n_below") + col("n") >= rank, col("wait")))

    return ranked.groupBy(*transition_key, "n_transitions").agg(
        wait_percentile(50).alias("median_wait"),
        wait_percentile(95).alias("p95_wait"),
        F.max("wait").alias("max_wait"),
    )
