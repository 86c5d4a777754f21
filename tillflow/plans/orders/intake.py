"""Ingest order requests atomically and idempotently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, size, when

from tillflow.functions.labels import first_matching_label
from tillflow.functions.times import round_to_second
from tillflow.operators.conform import is_refused, format_violations, with_defaults
from tillflow.operators.integrity import Tables
from tillflow.operators.keyed import filter_new_rows, with_key_conflicts
from tillflow.plans.orders.requests import validate_requests
from tillflow.registry import job
from tillflow.schema import ORDER_DETAILS, ORDER_HEADERS
from tillflow.sources.dataset import open_tables
from tillflow.sources.key_filters import update_key_filters, prune_by_key_filters
from tillflow.sources.warehouse import Transaction, open_output_warehouse

JOURNAL = "intake_journal"
REJECTED_REQUESTS = "refused_requests"
REFERENCED_TABLES = ("stores", "customers", "payment_methods", "products")


def is_accepted() -> Column:
    return col("outcome") == "accepted"


def take_in(
    changes: Transaction, requests: DataFrame, referenced: Tables | None = None
) -> None:
    """Validate and price requests, and append the accepted ones to the order tables in a single transaction.

    A request is `invalid` if it fails validation, `existing` if its order id is stored, `duplicate` if an earlier
    valid request has the same id, and otherwise `accepted`. Every outcome is recorded in the journal, and requests
    already there are skipped, so reruns are idempotent. Rejected requests are saved in full, with their reasons.

    Lines are written with their `line_no` unless the order line table exists without that column. The
    `REFERENCED_TABLES` are read from `referenced` if given, otherwise from the warehouse. Bloom filters on the stored
    order ids avoid reading those ids for a batch of new orders.
    """
    snapshot = changes.before
    if JOURNAL in snapshot:
        # Request numbers increase monotonically, so Parquet statistics prune all but the end of the journal.
        min_request_no = requests.agg(F.min("request_no")).first()[0]
        recent_entries = snapshot[JOURNAL].filter(
            col("request_no") >= lit(min_request_no)
        )
        requests = changes.stage(
            filter_new_rows(requests, recent_entries, ["request_no"])
        )
    validated = changes.stage(validate_requests(requests, referenced or snapshot))
    is_valid = ~is_refused(cut_text=False)
    candidate_headers = prune_by_key_filters(
        snapshot, ORDER_HEADERS, validated.filter(is_valid).select("order_id")
    )
    stored_ids = candidate_headers.select(col("id").alias("order_id"))
    with_conflicts = with_key_conflicts(
        validated, stored_ids, "order_id", col("request_no"), eligible=is_valid
    )
    outcome = first_matching_label(
        {
            "invalid": ~is_valid,
            "existing": col("stored_row").isNotNull(),
            "duplicate": ~col("is_first"),
        },
        otherwise="accepted",
    )
    classified = changes.stage(
        with_conflicts.select(*validated.columns, outcome.alias("outcome"))
    )

    header_values = {
        "ordered_at": round_to_second(col("ordered_at")),
        "num_product": size("basket"),
        "order_total": col("order_total"),
    }
    accepted = classified.filter(is_accepted())
    headers = accepted.withColumns({"id": col("order_id"), **header_values})
    lines = accepted.select("order_id", inline("priced_lines"))
    lines = with_defaults(
        lines.withColumn("quantity", col("quantity").cast("int")), ORDER_DETAILS
    )
    changes.append(ORDER_HEADERS.name, with_defaults(headers, ORDER_HEADERS))
    changes.append(ORDER_DETAILS.name, lines.select(*ORDER_DETAILS.columns, "line_no"))
    changes.append(
        REJECTED_REQUESTS,
        classified.filter(~is_accepted()).select(
            *requests.columns, "outcome", format_violations().alias("problems")
        ),
    )
    accepted_values = (
        when(is_accepted(), value).alias(name) for name, value in header_values.items()
    )
    changes.append(
        JOURNAL,
        classified.select("request_no", "order_id", "outcome", *accepted_values),
    )
    update_key_filters(changes, ORDER_HEADERS)


@job
def order_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest pending requests into copies of the order tables, and return the outcome of each.

    Accepted orders include their timestamp rounded to the second, line count and total. See `take_in` for the
    outcomes.
    """
    source = open_tables(spark, data_dir)
    warehouse = open_output_warehouse(spark, out_dir)
    with warehouse.transaction() as changes:
        changes.copy(source, ORDER_HEADERS.name, ORDER_DETAILS.name)
        take_in(changes, source["order_requests"], source)
    return warehouse[JOURNAL]
