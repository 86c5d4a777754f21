"""Validate and price order requests without persisting them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    col,
    collect_list,
    concat,
    count,
    flatten,
    inline,
    length,
    lit,
    size,
    struct,
    when,
)

from tillflow.functions.equality import EXACT, collate_key
from tillflow.functions.labels import first_matching_label
from tillflow.operators.conform import TOO_LONG, with_defaults
from tillflow.operators.integrity import Tables, with_dangling_keys
from tillflow.operators.keyed import first_per_key
from tillflow.operators.pricing import (
    explode_basket_entries,
    catalog,
    price_lines,
    summarize_orders,
)
from tillflow.registry import job
from tillflow.schema import ORDER_DETAILS, ORDER_HEADERS
from tillflow.sources.dataset import open_tables

_HEADER_COLUMNS = ("ordered_at", "store_id", "customer_id", "payment_method_id")


def _build_violations(line_no: Column, checks: dict[str, dict[str, Column]]) -> Column:
    """Build an array of (`line_no`, `column_name`, `problem`) structs with the first violation of each column."""
    problems = {
        name: first_matching_label(conditions) for name, conditions in checks.items()
    }
    violations = (
        when(
            problem.isNotNull(),
            struct(
                line_no.alias("line_no"),
                lit(name).alias("column_name"),
                problem.alias("problem"),
            ),
        )
        for name, problem in problems.items()
    )
    return array_compact(array(*violations))


def check_headers(requests: DataFrame, tables: Tables) -> DataFrame:
    """Add each request's header-level `violations`, all with line number 0."""
    checks = {
        name: {"null": col(name).isNull()}
        for name in ("order_id", *_HEADER_COLUMNS, "basket")
    }
    checks["order_id"][TOO_LONG] = length("order_id") > ORDER_HEADERS["id"].max_length
    checks["basket"]["empty"] = size("basket") == 0
    for foreign_key in ORDER_HEADERS.foreign_keys:
        checks[foreign_key.name]["unknown"] = array_contains(
            "dangling", foreign_key.name
        )
    checked_df = with_dangling_keys(requests, ORDER_HEADERS, tables)
    return checked_df.select(
        *requests.columns, _build_violations(lit(0), checks).alias("violations")
    )


def check_entries(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return one priced row per basket entry, with its `request_no` and `violations`."""
    checks = {
        "product_id": {
            "null": col("product_id").isNull(),
            "unknown": col("unit_price").isNull(),
        },
        "quantity": {"null": col("quantity").isNull(), "overflow": col("overflows")},
    }
    priced_df = price_lines(
        explode_basket_entries(requests, "request_no"), tables["products"]
    )
    return priced_df.withColumn("violations", _build_violations(col("line_no"), checks))


def validate_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """Add `violations`, `priced_lines` and `order_total`. The last two are valid only if there are no violations.

    Both arrays are collected per request, so their size is bounded by the basket, which already fits in one row.
    """
    baskets_df = (
        check_entries(requests, tables)
        .groupBy("request_no")
        .agg(
            F.sum("subtotal").alias("order_total"),
            collect_list(struct("line_no", "product_id", "quantity", "subtotal")).alias(
                "priced_lines"
            ),
            flatten(collect_list("violations")).alias("in_basket"),
        )
    )
    violations = when(col("in_basket").isNull(), col("violations")).otherwise(
        concat("violations", "in_basket")
    )
    checked_df = check_headers(requests, tables).join(baskets_df, "request_no", "left")
    return checked_df.withColumn("violations", violations).drop("in_basket")


@job
def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, name and price of every product, as used for point-of-sale (POS) pricing."""
    return catalog(open_tables(spark, data_dir)["products"])


@job
def order_line_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every basket entry from the catalog, apply the line defaults, and report pricing errors.

    A subtotal is price times quantity, with no discount or tax. Headers aren't validated and no entry is dropped:
    entries with a `problem` have a null subtotal.
    """
    tables = open_tables(spark, data_dir)
    priced_df = price_lines(
        explode_basket_entries(tables["order_requests"], "request_no", "order_id"),
        tables["products"],
    )
    return with_defaults(priced_df, ORDER_DETAILS).select(
        "request_no",
        "line_no",
        "order_id",
        "product_id",
        "product_name",
        "quantity",
        "unit_price",
        "subtotal",
        "discount_percent",
        "is_suggestion",
        "problem",
    )


@job
def order_request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each request's rule violations, so that a POS terminal can fix them all at once.

    `line_no` is 0 for header columns, otherwise the entry's position in the basket. Duplicate order ids are not
    violations here; `order_intake` handles them.
    """
    tables = open_tables(spark, data_dir)
    requests = tables["order_requests"]
    header_violations_df, entry_violations_df = (
        check(requests, tables).select("request_no", inline("violations"))
        for check in (check_headers, check_entries)
    )
    return header_violations_df.unionByName(entry_violations_df)


@job
def primary_key_dedup(
    spark: SparkSession, data_dir: str, equality: str = EXACT
) -> DataFrame:
    """Deduplicate requests by order id. More than one version indicates a conflict rather than an identical retry.

    POS terminals retry when a response is lost. The first request is kept intact, including nulls, and requests with
    a null id are dropped. With `equality=source`, ids that differ only in case or accents are versions of one key.
    """
    versions_df = (
        open_tables(spark, data_dir)["order_requests"]
        .filter(col("order_id").isNotNull())
        .groupBy("order_id", *_HEADER_COLUMNS, "basket")
        .agg(F.min("request_no").alias("request_no"), count("*").alias("n_sent"))
        .select(
            "order_id",
            "request_no",
            *_HEADER_COLUMNS,
            array_size("basket").alias("n_entries"),
            "n_sent",
        )
    )
    count_exprs = F.sum("n_sent").alias("n_requests"), count("*").alias("n_versions")
    keyed_df = versions_df.withColumn("key", collate_key("order_id", equality))
    return first_per_key(keyed_df, ["key"], col("request_no"), *count_exprs).drop(
        "key", "n_sent"
    )


@job
def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line, product and unit counts and the total amount of each stored order.

    As in the order header, `num_product` counts lines, not units. All stored lines are counted, including
    duplicates and orphans with no header.
    """
    return summarize_orders(open_tables(spark, data_dir)["order_details"])
