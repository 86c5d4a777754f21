"""Incremental streaming aggregations. Each micro-batch updates only the affected groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)

from tillflow.functions.numbers import zero_if_null
from tillflow.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    epoch_micros,
    seconds_interval,
    slot,
    slot_start,
    truncate_timestamp,
)
from tillflow.operators.assembly import (
    PART_KEY,
    assemble_orders,
    deduplicate_parts,
    extract_order_parts,
)
from tillflow.operators.keyed import last_per_key, semi_join
from tillflow.operators.messages import change_messages, image_columns, log_order
from tillflow.operators.row_log import (
    INSERT,
    POSITION_COLUMNS,
    is_delete,
    extract_table_changes,
)
from tillflow.registry import job
from tillflow.schema import ORDER_DETAILS, ORDER_HEADERS
from tillflow.sources.dataset import open_tables
from tillflow.sources.dated_tables import (
    DAY_COLUMN,
    to_day_partition,
    replace_rows,
    read_matching_rows,
)
from tillflow.sources.warehouse import Transaction, Warehouse, open_output_warehouse
from tillflow.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    add_to_totals,
    read_table_stream,
    commit_batches,
    negate_values,
)
from tillflow.streaming.state import (
    append_history,
    deduplicate_stream,
    track_order_versions,
)

HOURLY_REVENUE = "hourly_store_revenue"
STATUS_COUNTS = "status_counts"
TRENDING = "trending_products"
VISITS = "customer_visits"

TREND_WINDOW_SECONDS = SECONDS_PER_HOUR
TREND_SLIDE_SECONDS = 15 * SECONDS_PER_MINUTE
TREND_TOP_N = 5
VISIT_GAP_SECONDS = 30 * SECONDS_PER_MINUTE

_SALE_ORDER_PARTS = "rung_up_order_parts"
_ORDER_STATES = "order_states"
_VISITOR_KEY = ("customer_id", "store_id")


def track_store_revenue(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> None:
    """Incrementally update `hourly_store_revenue` from the first inserted version of each header and line.

    A line may arrive long before or after its header, so each micro-batch retracts the previous contribution of every
    affected order and adds the updated one.
    """
    group_columns = [DAY_COLUMN, "window_start", "store_id"]

    def compute_metrics(parts: DataFrame) -> DataFrame:
        return (
            assemble_orders(parts, ["store_id", "ordered_at"])
            .dropna(subset=["store_id", "ordered_at"])
            .select(
                "store_id",
                truncate_timestamp("ordered_at", SECONDS_PER_HOUR).alias(
                    "window_start"
                ),
                to_day_partition("ordered_at"),
                lit(1).alias("n_orders"),
                col("lines_seen").alias("n_lines"),
                col("order_total").alias("revenue"),
            )
        )

    def update_revenue(changes: Transaction, batch: DataFrame) -> None:
        existing_parts, new_parts = append_history(changes, _SALE_ORDER_PARTS, batch)
        previous_metrics, current_metrics = (
            compute_metrics(deduplicate_parts(parts))
            for parts in (existing_parts, existing_parts.unionByName(new_parts))
        )
        add_to_totals(
            changes,
            HOURLY_REVENUE,
            group_columns,
            current_metrics.unionByName(negate_values(previous_metrics, group_columns)),
        )

    parts = extract_order_parts(
        messages, ["store_id", "ordered_at"], ["subtotal"], ops=[INSERT]
    )
    earliest_parts = track_order_versions(parts, PART_KEY, col("log_order"))
    commit_batches(
        earliest_parts,
        warehouse,
        "store-revenue",
        update_revenue,
        interval,
        owned=[HOURLY_REVENUE, _SALE_ORDER_PARTS],
    )


def track_status_counts(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> None:
    """Incrementally update `status_counts`, the order counts per store and status.

    Retractions use the order's stored state rather than the message's before image, so lost messages are tolerated.
    """
    group_columns = ["store_id", "status"]

    def compute_metrics(orders: DataFrame) -> DataFrame:
        n_products = zero_if_null("num_product").cast("bigint").alias("n_products")
        return orders.filter(~col("is_deleted")).select(
            *group_columns, lit(1).alias("n_orders"), n_products
        )

    def update_counts(changes: Transaction, batch: DataFrame) -> None:
        existing_states, new_states = append_history(changes, _ORDER_STATES, batch)
        previous_metrics = compute_metrics(
            last_per_key(existing_states, ["order_id"], col("log_order"))
        )
        add_to_totals(
            changes,
            STATUS_COUNTS,
            group_columns,
            compute_metrics(new_states).unionByName(
                negate_values(previous_metrics, group_columns)
            ),
        )

    states = change_messages(
        messages, [ORDER_HEADERS], [*group_columns, "num_product"]
    ).select(
        col("row_id").alias("order_id"),
        log_order().alias("log_order"),
        is_delete().alias("is_deleted"),
        "committed_at",
        *image_columns(ORDER_HEADERS, [*group_columns, "num_product"]),
    )
    latest_states = track_order_versions(
        states, ["order_id"], col("log_order"), last=True
    )
    commit_batches(
        latest_states,
        warehouse,
        "status-counts",
        update_counts,
        interval,
        owned=[STATUS_COUNTS, _ORDER_STATES],
    )


def track_trending_products(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> None:
    """Incrementally update `trending_products`, the top sellers per one-hour sliding window, from a binlog stream.

    The state store is used to deduplicate log rows and aggregate sales per product and window.
    """
    key_columns = ["window_start", "product_id"]

    def update_rankings(changes: Transaction, totals: DataFrame) -> None:
        # Unit totals only increase, so a window's new top N comes from its previous top N and the products in this batch.
        previous_top_products = read_matching_rows(
            changes.before, TRENDING, totals, key_columns[:1]
        ).select(*totals.columns)
        candidates = last_per_key(
            totals.unionByName(previous_top_products), key_columns, col("n_lines")
        )
        rank = row_number().over(
            Window.partitionBy("window_start").orderBy(desc("units"), "product_id")
        )
        ranked_products = candidates.select(
            "window_start",
            rank.alias("sales_rank"),
            "product_id",
            "units",
            "n_lines",
            DAY_COLUMN,
        )
        replace_rows(
            changes,
            TRENDING,
            totals,
            key_columns[:1],
            ranked_products.filter(col("sales_rank") <= TREND_TOP_N),
        )

    sales = (
        extract_table_changes(log, ORDER_DETAILS)
        .filter((col("op") == INSERT) & (col("quantity") > 0))
        .select(
            *POSITION_COLUMNS,
            slot("committed_at", TREND_SLIDE_SECONDS).alias("slide"),
            "product_id",
            "quantity",
        )
    )
    window_start_slots = sequence(
        col("slide") - (TREND_WINDOW_SECONDS // TREND_SLIDE_SECONDS - 1), "slide"
    )
    window_totals = (
        deduplicate_stream(sales)
        .withColumn("first_slide", explode(window_start_slots))
        .groupBy(
            slot_start(col("first_slide"), TREND_SLIDE_SECONDS).alias(key_columns[0]),
            key_columns[1],
        )
        .agg(count("*").alias("n_lines"), F.sum("quantity").alias("units"))
    )
    commit_batches(
        window_totals.select("*", to_day_partition("window_start")),
        warehouse,
        "trending",
        update_rankings,
        interval,
        owned=[TRENDING],
    )


def _aggregate_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    """Merge time intervals into one row per visitor and `group_key`."""
    return (
        intervals.groupBy(*_VISITOR_KEY, group_key.alias("_part"))
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("n_products").alias("n_products"),
        )
        .drop("_part")
    )


def _sessionize_visits(intervals: DataFrame) -> DataFrame:
    """Merge each visitor's intervals that overlap or are at most `VISIT_GAP_SECONDS` apart."""
    visitor_window = Window.partitionBy(*_VISITOR_KEY).orderBy(
        "visit_start", "visit_end"
    )
    max_previous_end = F.max("visit_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = coalesce(
        col("visit_start") > max_previous_end + seconds_interval(VISIT_GAP_SECONDS),
        lit(True),
    )
    flagged = intervals.withColumn("is_new_visit", is_new_visit)
    return _aggregate_intervals(
        flagged.withColumn("visit_no", count_if("is_new_visit").over(visitor_window)),
        col("visit_no"),
    )


def track_visits(
    headers: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> None:
    """Incrementally update `customer_visits` from an order stream. A late order may extend a visit or merge two visits.

    Visits are partitioned by end date, so a micro-batch can skip those that ended too early to merge with its orders.
    """
    key_columns = [*_VISITOR_KEY, "visit_start"]

    def upsert_visits(changes: Transaction, batch: DataFrame) -> None:
        # Orders in one gap-sized time bucket share a visit. Pre-aggregating leaves one row per bucket, even for the hot walk-in account.
        batch_intervals = _aggregate_intervals(
            batch, slot("visit_start", VISIT_GAP_SECONDS)
        )
        candidate_visits = batch_intervals.limit(0).select(
            "*", to_day_partition("visit_end")
        )
        if VISITS in changes.before:
            batch_intervals = changes.stage(batch_intervals)
            cutoff = F.min("visit_start") - seconds_interval(VISIT_GAP_SECONDS)
            cutoff_micros, cutoff_day = batch_intervals.agg(
                epoch_micros(cutoff), to_day_partition(cutoff).cast("string")
            ).first()
            recent_visits = changes.before.partitions(
                VISITS, lambda day: day >= cutoff_day
            )
            visits_since_cutoff = recent_visits.filter(
                epoch_micros("visit_end") >= lit(cutoff_micros)
            )
            candidate_visits = changes.stage(
                semi_join(visits_since_cutoff, batch_intervals, _VISITOR_KEY)
            )
        # Replace all candidate visits: they are merged into the new ones, which may change their `visit_start` key.
        visits = _sessionize_visits(
            batch_intervals.unionByName(candidate_visits.drop(DAY_COLUMN))
        )
        replace_rows(
            changes,
            VISITS,
            candidate_visits,
            key_columns,
            visits.select("*", to_day_partition("visit_end")),
        )

    orders = headers.select(
        *_VISITOR_KEY,
        col("ordered_at").alias("visit_start"),
        col("ordered_at").alias("visit_end"),
        lit(1).alias("n_orders"),
        col("num_product").alias("n_products"),
    )
    commit_batches(
        orders,
        warehouse,
        "visits",
        upsert_visits,
        interval,
        owned=[VISITS],
        staged=False,
    )


@job
def store_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the archived topics and return hourly revenue per store, based on orders as first inserted.

    Makes revenue available within minutes, well ahead of the daily report. See `track_store_revenue`.
    """
    warehouse = open_output_warehouse(spark, out_dir)
    messages = read_table_stream(
        open_tables(spark, data_dir), "topic_messages", warehouse.root, files_per_batch
    )
    track_store_revenue(messages, warehouse)
    return warehouse[HOURLY_REVENUE].drop(DAY_COLUMN)


@job
def status_counts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the archived topics and return the final order counts per store and status.

    Lets each store monitor its order backlog. See `track_status_counts`.
    """
    warehouse = open_output_warehouse(spark, out_dir)
    messages = read_table_stream(
        open_tables(spark, data_dir), "topic_messages", warehouse.root, files_per_batch
    )
    track_status_counts(messages, warehouse)
    return warehouse[STATUS_COUNTS]


@job
def trending_products_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the binlog and return the top five products per one-hour window, sliding every 15 minutes.

    Used to choose products for store counters and screens. Products are ranked by units in newly inserted lines. See
    `track_trending_products`.
    """
    warehouse = open_output_warehouse(spark, out_dir)
    log = read_table_stream(
        open_tables(spark, data_dir), "binlog_rows", warehouse.root, files_per_batch
    )
    track_trending_products(log, warehouse)
    return warehouse[TRENDING].drop(DAY_COLUMN)


@job
def customer_visit_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream orders and return visits, sessionized per customer and store with a 30-minute inactivity gap.

    Visits measure foot traffic better than orders, since customers may order several times per visit. See `track_visits`.
    """
    warehouse = open_output_warehouse(spark, out_dir)
    headers = read_table_stream(
        open_tables(spark, data_dir),
        ORDER_HEADERS.name,
        warehouse.root,
        files_per_batch,
    )
    track_visits(headers, warehouse)
    return warehouse[VISITS].drop(DAY_COLUMN)
