"""Streaming ingestion of order requests and customer files."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tillflow.functions.times import resolve_load_time
from tillflow.operators.integrity import Tables
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.pricing import join_lines_to_headers
from tillflow.plans.loading.dimensions import has_outcome, load_lines
from tillflow.plans.orders.intake import take_in
from tillflow.registry import job
from tillflow.schema import CUSTOMERS, ORDER_DETAILS, ORDER_HEADERS
from tillflow.sources.csv_files import assemble_records, stream_files
from tillflow.sources.dataset import open_tables
from tillflow.sources.key_filters import update_key_filters
from tillflow.sources.warehouse import Transaction, Warehouse, open_output_warehouse
from tillflow.streaming.runner import read_table_stream, commit_batches

LOAD_JOURNAL = "customer_load_journal"
FILES_PER_BATCH = 1000


def take_in_orders(
    requests: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    referenced: Tables | None = None,
) -> None:
    """Validate, price and store a stream of requests with `take_in`. Each micro-batch reads the current catalog."""
    commit_batches(
        requests,
        warehouse,
        "order-intake",
        partial(take_in, referenced=referenced),
        interval,
        staged=False,
    )


def ingest_customer_files(
    landing_dir: str,
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
    interval: str | None = None,
) -> None:
    """Load each new CSV file in `landing_dir` into the customers table once, and record it in the load journal.

    Files within a micro-batch are loaded in file name order. Quoted fields may span multiple lines.
    """

    def load_batch(changes: Transaction, batch: DataFrame) -> None:
        records = assemble_records(batch, changes.stage)
        classified = load_lines(
            changes, records, [CUSTOMERS], resolve_load_time(loaded_at), changes.stage
        )[CUSTOMERS.name]
        outcome_counts = classified.groupBy("file_name").agg(
            count_if(has_outcome("loaded")).alias("n_loaded"),
            count_if(has_outcome("existing", "duplicate")).alias("n_skipped"),
            count_if(has_outcome("invalid")).alias("n_invalid"),
        )
        file_stats = join_many_to_one(
            records.select("file_name").distinct(), outcome_counts, "file_name", "left"
        ).fillna(0)
        # An unpartitioned window is safe: there is one row per file and at most FILES_PER_BATCH files per batch.
        cumulative_loaded = F.sum("n_loaded").over(Window.orderBy("file_name"))
        initial_row_count = changes.before[CUSTOMERS.name].count()
        changes.append(
            LOAD_JOURNAL,
            file_stats.withColumn("rows_after", cumulative_loaded + initial_row_count),
        )
        update_key_filters(changes, CUSTOMERS)

    file_stream = stream_files(
        warehouse.spark, landing_dir, CUSTOMERS.name, FILES_PER_BATCH
    )
    commit_batches(
        file_stream, warehouse, "customer-files", load_batch, interval, staged=False
    )


@job
def order_intake_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream requests into the order tables and return the stored order lines.

    Applies the same rules as `order_intake`. Requests are deduplicated by order ID, however late a retry arrives. All
    pending files are processed in one micro-batch, because precedence is determined by request number, not by file.
    """
    source = open_tables(spark, data_dir)
    warehouse = open_output_warehouse(spark, out_dir)
    with warehouse.transaction() as changes:
        changes.copy(source, ORDER_HEADERS.name)
        update_key_filters(changes, ORDER_HEADERS)
    take_in_orders(
        read_table_stream(source, "order_requests", warehouse.root),
        warehouse,
        referenced=source,
    )
    snapshot = warehouse.snapshot()
    lines = snapshot[ORDER_DETAILS.name].select(
        "order_id", "line_no", "product_id", "quantity", "subtotal"
    )
    return join_lines_to_headers(
        lines, snapshot[ORDER_HEADERS.name], "ordered_at", "num_product"
    )
