"""Enrich each new order with its store, customer and payment method as of the order's log position."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, lit, struct, when

from tillflow.operators.integrity import Tables
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.keyed import semi_join
from tillflow.operators.row_log import (
    INSERT,
    POSITION_COLUMNS,
    log_supports_table,
    log_ordering,
    is_delete,
    position,
    extract_table_changes,
)
from tillflow.registry import job
from tillflow.schema import CUSTOMERS, ORDER_HEADERS, PAYMENT_METHODS, STORES, Table
from tillflow.sources.dataset import BINLOG_TABLES, open_tables
from tillflow.sources.dated_tables import replace_rows
from tillflow.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    open_output_warehouse,
)
from tillflow.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    read_table_stream,
    commit_batches,
)
from tillflow.streaming.state import deduplicate_stream

ENRICHED_ORDERS = "enriched_orders"

# Maps each order foreign key to its dimension table and the columns to look up (source name -> output name).
_DIMENSION_LOOKUPS: dict[str, tuple[Table, dict[str, str]]] = {
    "store_id": (
        STORES,
        {"name": "store_name", "district": "district", "city": "city"},
    ),
    "customer_id": (CUSTOMERS, {"name": "customer_name"}),
    "payment_method_id": (
        PAYMENT_METHODS,
        {"method_name": "method_name", "bank": "bank"},
    ),
}
_ORDER_COLUMNS = (*POSITION_COLUMNS, "order_id", *_DIMENSION_LOOKUPS)
_DIMENSION_KEY = ("id", "reference")
# Tables holding the initial dimension snapshot and the later versions read from the log.
_EXPORTED = "exported_parents"
_LOGGED = "logged_parent_versions"
_INITIAL_LOG_POSITION = -(2**63)


def enrich_orders(
    logs: Sequence[DataFrame],
    source: Tables,
    warehouse: Warehouse,
    interval: str | None = None,
) -> None:
    """Incrementally update `enriched_orders` from binlog streams, using `source` as the initial snapshot.

    Results follow log order, not arrival order: a late-arriving dimension change corrects only the orders logged after
    it. A null or unmatched foreign key leaves that dimension's columns null.
    """
    if _EXPORTED not in warehouse.snapshot():
        initial_log_columns = dict(
            zip(
                (*POSITION_COLUMNS, "op"),
                (lit(_INITIAL_LOG_POSITION), lit(0).cast("long"), lit(0), lit(INSERT)),
            )
        )
        initial_versions = (
            _build_dimension_versions(
                source[table.name].withColumns(initial_log_columns), key
            )
            for key, (table, _) in _DIMENSION_LOOKUPS.items()
        )
        with warehouse.transaction() as changes:
            changes.append(_EXPORTED, reduce(DataFrame.unionByName, initial_versions))

    def union_table_changes(table: Table) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (
                extract_table_changes(log, table)
                for log in logs
                if log_supports_table(log, table)
            ),
        )

    events = (
        union_table_changes(ORDER_HEADERS)
        .filter(col("op") == INSERT)
        .withColumnRenamed("id", "order_id")
        .select(*_ORDER_COLUMNS)
    )
    for key, (table, _) in _DIMENSION_LOOKUPS.items():
        events = events.unionByName(
            _build_dimension_versions(union_table_changes(table), key),
            allowMissingColumns=True,
        )
    commit_batches(
        deduplicate_stream(events),
        warehouse,
        "enrichment",
        _upsert_enriched_orders,
        interval,
        owned=[ENRICHED_ORDERS, _LOGGED],
    )


def _build_dimension_versions(changes: DataFrame, foreign_key: str) -> DataFrame:
    """Return one version per dimension change, with the lookup columns in a `details` array (empty for deletes)."""
    values = array(*_DIMENSION_LOOKUPS[foreign_key][1])
    details = when(is_delete(), array().cast("array<string>")).otherwise(values)
    return changes.select(
        "id",
        lit(foreign_key).alias("reference"),
        *POSITION_COLUMNS,
        details.alias("details"),
    )


def _upsert_enriched_orders(changes: Transaction, batch: DataFrame) -> None:
    snapshot = changes.before
    is_order = col("reference").isNull()
    new_versions = batch.filter(~is_order).select(*snapshot[_EXPORTED].columns)
    orders = batch.filter(is_order).select(*_ORDER_COLUMNS)
    stale_orders = (
        changes.stage(_find_stale_orders(snapshot, new_versions))
        if ENRICHED_ORDERS in snapshot
        else orders.limit(0)
    )
    orders = orders.unionByName(stale_orders)

    lookup_keys = orders.unpivot(
        list(POSITION_COLUMNS), list(_DIMENSION_LOOKUPS), "reference", "id"
    ).dropna(subset="id")
    versions = new_versions.unionByName(snapshot[_EXPORTED]).unionByName(
        snapshot.or_empty(_LOGGED, like=new_versions)
    )
    details = _lookup_details_as_of(
        lookup_keys, changes.stage(semi_join(versions, lookup_keys, _DIMENSION_KEY))
    )
    changes.append(_LOGGED, new_versions)
    replace_rows(
        changes,
        ENRICHED_ORDERS,
        stale_orders,
        POSITION_COLUMNS,
        orders.join(details, [*POSITION_COLUMNS], "left"),
        "log_file",
    )


def _find_stale_orders(snapshot: Snapshot, versions: DataFrame) -> DataFrame:
    """Return stored orders logged at or after a matching dimension change in `versions`, pruning partitions by log file."""
    min_log_file = versions.agg(F.min("log_file")).first()[0]
    recent_orders = snapshot.partitions(
        ENRICHED_ORDERS,
        lambda log_file: min_log_file is not None and int(log_file) >= min_log_file,
    )
    lookup_keys = recent_orders.select(
        *_ORDER_COLUMNS, inline(array(*map(_build_dimension_key, _DIMENSION_LOOKUPS)))
    )
    earliest_changes = versions.groupBy(*_DIMENSION_KEY).agg(
        F.min(position()).alias("since")
    )
    return (
        join_many_to_one(lookup_keys, earliest_changes, _DIMENSION_KEY)
        .filter(position() >= col("since"))
        .select(*_ORDER_COLUMNS)
        .distinct()
    )


def _build_dimension_key(key: str) -> Column:
    return struct(col(key).alias("id"), lit(key).alias("reference"))


def _lookup_details_as_of(lookup_keys: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the lookup columns from the latest version of each dimension as of each order's log position."""
    is_order = col("details").isNull()
    # A change from the other log can share an order's position. On a tie, the change sorts first.
    ordering = log_ordering(*_DIMENSION_KEY).then_by(is_order)
    timeline = ordering.previous(
        lookup_keys.unionByName(versions, allowMissingColumns=True),
        "found",
        col("details"),
    )
    aggregations = (
        F.max(when(col("reference") == key, get("found", index))).alias(name)
        for key, (_, column_mapping) in _DIMENSION_LOOKUPS.items()
        for index, name in enumerate(column_mapping.values())
    )
    return timeline.filter(is_order).groupBy(*POSITION_COLUMNS).agg(*aggregations)


@job
def order_enrich_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream both binlogs and return each inserted order with its dimension attributes as of its log position.

    A receipt should show the store and bank names at order time, not their current names. See `enrich_orders`.
    """
    source = open_tables(spark, data_dir)
    warehouse = open_output_warehouse(spark, out_dir)
    enrich_orders(
        [
            read_table_stream(source, name, warehouse.root, files_per_batch)
            for name in BINLOG_TABLES
        ],
        source,
        warehouse,
    )
    return warehouse[ENRICHED_ORDERS]
