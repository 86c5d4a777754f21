"""Restore deleted orders. The log records each deleted header, but not the lines removed by the cascading delete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    max_by,
    sort_array,
    when,
)

from tillflow.functions.numbers import zero_if_null, total
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.keyed import last_per_key, anti_join
from tillflow.operators.row_log import (
    POSITION_COLUMNS,
    log_ordering,
    is_delete,
    once,
    position,
    extract_table_changes,
)
from tillflow.registry import job
from tillflow.schema import ORDER_DETAILS, ORDER_HEADERS, PRODUCTS
from tillflow.scratch import Stage, materialize
from tillflow.sources.dataset import open_tables
from tillflow.sources.warehouse import Transaction, open_output_warehouse

RESTORED_HEADERS = "restored_order_headers"
RESTORED_LINES = "restored_order_details"
WITHHELD_LINES = "withheld_order_details"


def find_deleted_orders(log: DataFrame) -> DataFrame:
    """Return the row image, position and `committed_at` of each order's latest change, if it is a delete."""
    return last_per_key(
        extract_table_changes(log, ORDER_HEADERS), ORDER_HEADERS.row_key, position()
    ).filter(is_delete())


def find_cascade_deleted_lines(
    lines: DataFrame, log: DataFrame, deletes: DataFrame, stage: Stage
) -> DataFrame:
    """Return the lines removed by `deletes`, which has at most one row per order. `lines` is the table before the log.

    These are the latest rows for each of the order's line keys before the delete, excluding any already removed by an
    earlier delete of the order or the product.
    """
    key = ORDER_DETAILS.row_key
    delete_position = col("gone_at")
    write_position = col("set_at")
    delete_positions = stage(
        deletes.select(col("id").alias("order_id"), position().alias("gone_at"))
    )

    def filter_before_delete(changes: DataFrame) -> DataFrame:
        return join_many_to_one(changes, delete_positions, "order_id").filter(
            position() < delete_position
        )

    latest_changes = stage(
        last_per_key(
            filter_before_delete(extract_table_changes(log, ORDER_DETAILS)),
            key,
            position(),
        )
    )
    logged_lines = latest_changes.filter(~is_delete()).select(
        *ORDER_DETAILS.columns, delete_position, position().alias("set_at")
    )
    exported_lines = anti_join(
        join_many_to_one(
            lines.select(*ORDER_DETAILS.columns), delete_positions, "order_id"
        ),
        latest_changes,
        key,
    )
    candidates = logged_lines.unionByName(exported_lines, allowMissingColumns=True)

    order_deletes = (
        extract_table_changes(log, ORDER_HEADERS)
        .filter(is_delete())
        .withColumnRenamed("id", "order_id")
    )
    prior_order_deletes = (
        filter_before_delete(order_deletes)
        .groupBy("order_id")
        .agg(F.max(position()).alias("order_gone_at"))
    )
    candidates = stage(
        join_many_to_one(candidates, stage(prior_order_deletes), "order_id", "left")
    )
    lookup_key = ["product_id", "gone_at"]
    enriched = join_many_to_one(
        candidates,
        stage(_find_prior_product_deletes(candidates.select(*lookup_key), log)),
        lookup_key,
        "left",
    )
    prior_delete_position = greatest("order_gone_at", "product_gone_at")
    return enriched.filter(
        prior_delete_position.isNull() | (prior_delete_position < write_position)
    ).select(*ORDER_DETAILS.columns)


def _find_prior_product_deletes(lookups: DataFrame, log: DataFrame) -> DataFrame:
    """For each `product_id` and position `gone_at`, return the product's latest prior delete as `product_gone_at`."""
    deletes = once(
        extract_table_changes(log, PRODUCTS)
        .filter(is_delete())
        .select(col("id").alias("product_id"), *POSITION_COLUMNS)
    )
    timeline = (
        lookups.distinct()
        .select("*", "gone_at.*")
        .unionByName(deletes, allowMissingColumns=True)
    )
    is_lookup = col("gone_at").isNotNull()
    resolved = log_ordering("product_id").previous(
        timeline, "product_gone_at", when(~is_lookup, position())
    )
    return resolved.filter(is_lookup & col("product_gone_at").isNotNull()).drop(
        *POSITION_COLUMNS
    )


def restore_orders(
    txn: Transaction, lines: DataFrame, log: DataFrame, deletes: DataFrame
) -> None:
    """Write the headers and lines that `deletes` removed, overwriting any previous restore.

    A line whose product is also deleted would be orphaned, so it is written to `withheld_order_details` instead.
    """
    changes_by_product = extract_table_changes(log, PRODUCTS).groupBy(
        col("id").alias("product_id")
    )
    product_states = txn.stage(
        changes_by_product.agg(max_by(is_delete(), position()).alias("is_gone"))
    )
    deleted_lines = find_cascade_deleted_lines(lines, log, deletes, txn.stage)
    deleted_lines = txn.stage(
        join_many_to_one(deleted_lines, product_states, "product_id", "left")
    )
    is_withheld = col("is_gone").eqNullSafe(True)
    txn.overwrite(RESTORED_HEADERS, deletes.select(*ORDER_HEADERS.columns))
    txn.overwrite(
        RESTORED_LINES,
        deleted_lines.filter(~is_withheld).select(*ORDER_DETAILS.columns),
    )
    txn.overwrite(
        WITHHELD_LINES, deleted_lines.filter(is_withheld).select(*ORDER_DETAILS.columns)
    )


@job
def deleted_order_restore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore every order whose latest logged change is a delete, with its lines, and summarize the written output.

    The restored tables have the same columns as the order tables, so they can be reinserted after an accidental delete.
    The report gives each order's `deleted_at` time, restored products and their total. See `restore_orders`.
    """
    source = open_tables(spark, data_dir)
    warehouse = open_output_warehouse(spark, out_dir)
    deletes = materialize(find_deleted_orders(source["binlog_rows"]))
    with warehouse.transaction() as txn:
        restore_orders(txn, source[ORDER_DETAILS.name], source["binlog_rows"], deletes)
    snapshot = warehouse.snapshot()

    def aggregate_by_order(table_name: str, **metrics: Column) -> DataFrame:
        return (
            snapshot[table_name]
            .groupBy("order_id")
            .agg(*(metric.alias(alias) for alias, metric in metrics.items()))
        )

    product_ids = sort_array(collect_list("product_id"))
    restored = aggregate_by_order(
        RESTORED_LINES,
        n_restored=count("*"),
        product_ids=product_ids,
        order_total=total("subtotal"),
    )
    headers = snapshot[RESTORED_HEADERS].join(
        deletes.select("id", col("committed_at").alias("deleted_at")), "id"
    )
    headers = headers.withColumnRenamed("id", "order_id")
    return (
        headers.join(restored, "order_id", "left")
        .join(
            aggregate_by_order(WITHHELD_LINES, n_withheld=count("*")),
            "order_id",
            "left",
        )
        .select(
            *headers.columns,
            *(zero_if_null(name).alias(name) for name in ("n_restored", "n_withheld")),
            coalesce("product_ids", array()).alias("product_ids"),
            zero_if_null("order_total").alias("order_total"),
        )
    )
