"""Foreign key checks, delete rules and order line deduplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    get,
    inline,
    lit,
    replace,
    size,
    struct,
    when,
)

from tillflow.functions.equality import EXACT
from tillflow.operators.integrity import (
    find_delete_blockers,
    foreign_keys_to,
    with_dangling_keys,
    with_deleted_parents,
)
from tillflow.operators.merge import parent_deletes
from tillflow.registry import job
from tillflow.schema import (
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCTS,
    RESTRICT,
    TABLES,
    Table,
)
from tillflow.scratch import run_in_parallel, materialize
from tillflow.sources.dataset import open_tables
from tillflow.sources.warehouse import Transaction, open_output_warehouse


@job
def foreign_key_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    equality: str = EXACT,
) -> DataFrame:
    """Split each child table into valid and orphan rows, and count the rows for each dangling foreign key value.

    Each table is written as `checked_<table>`, partitioned by `is_orphan`. Checks are not transitive, so a parent
    that is itself an orphan still counts as present. With `equality=source`, text keys ignore case and accents.
    """
    tables = open_tables(spark, data_dir)
    child_tables = [table for table in TABLES if table.foreign_keys]
    warehouse = open_output_warehouse(spark, out_dir)
    with warehouse.transaction() as txn:
        for table in child_tables:
            checked = with_dangling_keys(tables[table.name], table, tables, equality)
            flagged = checked.withColumn("is_orphan", size("dangling") > 0)
            txn.overwrite(f"checked_{table.name}", flagged, partition_by=["is_orphan"])
    snapshot = warehouse.snapshot()

    def get_dangling_references(table: Table) -> DataFrame:
        orphans = snapshot[f"checked_{table.name}"].filter("is_orphan")
        references = [
            struct(
                lit(key.name).alias("child_column"),
                col(key.name).cast("string").alias("missing_value"),
                lit(key.parent).alias("parent_table"),
            )
            for key in table.foreign_keys
        ]
        return (
            orphans.select(
                lit(table.name).alias("child_table"),
                inline(array(*references)),
                "dangling",
            )
            .filter(array_contains("dangling", col("child_column")))
            .drop("dangling")
        )

    violations = reduce(
        DataFrame.unionByName, map(get_dangling_references, child_tables)
    )
    return violations.groupBy(*violations.columns).agg(count("*").alias("n_rows"))


def delete_with_lines(
    txn: Transaction, order_ids: DataFrame, product_ids: DataFrame
) -> DataFrame:
    """Delete orders and products by `id`, cascading to their lines. Return the deleted row keys with their cause.

    An id that doesn't exist deletes nothing, even if order lines reference it.
    """
    snapshot = txn.before
    requested_ids = {ORDER_HEADERS.name: order_ids, PRODUCTS.name: product_ids}
    matched_ids = run_in_parallel(
        txn.spark,
        lambda name: materialize(
            snapshot[name].select("id").join(requested_ids[name], "id", "left_semi")
        ),
        requested_ids,
    )
    deleted_ids = dict(zip(requested_ids, matched_ids))
    for name, ids in deleted_ids.items():
        txn.overwrite(name, snapshot[name].join(ids, "id", "left_anti"))
    lines = with_deleted_parents(
        snapshot[ORDER_DETAILS.name], ORDER_DETAILS, deleted_ids
    )
    n_deleted_parents = size("deleted_parents")
    txn.overwrite(ORDER_DETAILS.name, lines.filter(n_deleted_parents == 0))

    cause = when(n_deleted_parents > 1, "both").otherwise(
        replace(get("deleted_parents", 0), lit("_id"))
    )
    deleted_lines = materialize(
        lines.filter(n_deleted_parents > 0)
        .groupBy(
            lit(ORDER_DETAILS.name).alias("table_name"),
            *ORDER_DETAILS.row_key,
            cause.alias("cause"),
        )
        .agg(count("*").alias("n_rows"))
        .select("table_name", *ORDER_DETAILS.row_key, "n_rows", "cause")
    )
    deleted_parents = (
        deleted_ids[key.parent].select(
            lit(key.parent).alias("table_name"),
            col("id").alias(key.name),
            lit(1).cast("bigint").alias("n_rows"),
            lit("requested").alias("cause"),
        )
        for key in ORDER_DETAILS.foreign_keys
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        deleted_parents,
        deleted_lines,
    )


@job
def cascade_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the binlog's order and product deletes to copies of the tables, cascading to order lines.

    Parquet doesn't enforce delete rules, so deleting only the parent would leave orphan lines. All three tables change
    in one commit. Returns each deleted row key with its row count and the parent that caused the delete.
    """
    source = open_tables(spark, data_dir)
    deletes = parent_deletes(source["binlog_rows"])
    order_ids, product_ids = (
        deletes.filter(col("foreign_key") == key).select("id")
        for key in ORDER_DETAILS.row_key
    )
    with open_output_warehouse(spark, out_dir).transaction() as txn:
        txn.copy(source, ORDER_HEADERS.name, PRODUCTS.name, ORDER_DETAILS.name)
        return delete_with_lines(txn, order_ids, product_ids)


@job
def restrict_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ON DELETE RESTRICT blocks deleting each store, customer, payment method and category.

    These rows can't be deleted while a child row references them. `first_child` identifies one such row to investigate.
    """
    tables = open_tables(spark, data_dir)
    blocker_reports = (
        find_delete_blockers(
            tables, table.name, tables[table.name].select("id")
        ).select(lit(table.name).alias("table_name"), "*")
        for table in TABLES
        if foreign_keys_to(table.name, RESTRICT)
    )
    return reduce(DataFrame.unionByName, blocker_reports)


@job
def order_line_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one order line per order and product, dropping exact duplicates and merging the remaining rows.

    The table has no primary key, so this enforces the key that CDC messages assume. Merging sums quantities and
    subtotals and keeps the maximum discount.
    """
    lines = open_tables(spark, data_dir)[ORDER_DETAILS.name]
    merged = (
        lines.groupBy(*ORDER_DETAILS.columns)
        .agg(count("*").alias("n_copies"))
        .groupBy(*ORDER_DETAILS.row_key)
        .agg(
            F.sum("quantity").alias("quantity"),
            F.max("discount_percent").alias("discount_percent"),
            F.sum("subtotal").alias("subtotal"),
            bool_or("is_suggestion").alias("is_suggestion"),
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_distinct"),
        )
    )
    return open_output_warehouse(spark, out_dir).overwrite(
        "clean_order_details", merged
    )
