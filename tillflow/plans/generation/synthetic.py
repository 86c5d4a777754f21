"""Generate synthetic files and tables modeled on the source data. `size` defaults to the source row count."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, instr, substr

from tillflow.functions.numbers import fits_int32
from tillflow.operators.conform import union_by_name, with_defaults
from tillflow.operators.generate import (
    FIRST_CUSTOMER_ID,
    generate_baskets,
    generate_customers,
    generate_orders,
    generate_stores,
)
from tillflow.registry import job
from tillflow.schema import ORDER_DETAILS, ORDER_HEADERS
from tillflow.scratch import materialize, new_scratch_path
from tillflow.sources.csv_files import read_csv, write_csv
from tillflow.sources.dataset import open_tables
from tillflow.sources.warehouse import open_output_warehouse

DEFAULT_SEED = 42
DEFAULT_START = datetime(2026, 6, 1)
REJECTED_LINES = "refused_order_lines"


def extract_store_locations(stores: DataFrame) -> DataFrame:
    """Extract each store's region, city and street. A positional load left the region in the `city` column."""
    first_space = instr("address", " ")
    street = substr("address", first_space + 1).alias("street")
    return stores.filter(first_space > 0).select(
        col("city").alias("region"), col("district").alias("city"), street
    )


@job
def store_file_generate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a CSV of synthetic stores using the regions, cities and streets of the existing stores.

    Provides any number of stores for load tests, in the layout of a real source file. The output is deterministic
    for a given seed on any cluster.
    """
    stores = open_tables(spark, data_dir)["stores"]
    generated_df = generate_stores(
        extract_store_locations(stores), stores.count() if size is None else size, seed
    )
    write_csv(generated_df, out_dir or new_scratch_path(spark, "store-file"))
    return generated_df


@job
def customer_file_generate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int | None = None,
    first_id: int = FIRST_CUSTOMER_ID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a CSV of synthetic customers with names based on the existing ones.

    Provides any number of customers for load tests and demos without exposing real phone numbers. Phone, tier and
    timestamp are uniformly distributed, and the output is deterministic for a given seed on any cluster.
    """
    customers = open_tables(spark, data_dir)["customers"]
    generated_df = generate_customers(
        customers, customers.count() if size is None else size, seed, first_id
    )
    write_csv(generated_df, out_dir or new_scratch_path(spark, "customer-file"))
    return generated_df


@job
def customer_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Union existing and synthetic customers by column name, write them to CSV, and read the result back.

    New ids start after the highest existing id. The table has no `tier` column, so it is null for existing customers.
    """
    customers = open_tables(spark, data_dir)["customers"]
    n_existing, max_id = customers.agg(count("*"), F.max("id")).first()
    generated_df = generate_customers(
        customers,
        n_existing if size is None else size,
        seed,
        first_id=(max_id or 0) + 1,
    )
    combined_df = union_by_name(customers, generated_df).select(*generated_df.columns)
    path = out_dir or new_scratch_path(spark, "customer-file")
    write_csv(combined_df, path)
    return read_csv(spark, path, combined_df.schema)


@job
def order_generate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int | None = None,
    start: datetime = DEFAULT_START,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write one day of priced orders from `start` to header and line tables, and return each line with its header.

    The tables use their declared schemas. If a subtotal overflows int32, the entire order is quarantined in
    `refused_order_lines` instead, but is still included in the returned DataFrame.
    """
    source = open_tables(spark, data_dir)
    size = source[ORDER_HEADERS.name].count() if size is None else size
    with open_output_warehouse(spark, out_dir).transaction() as txn:
        orders = txn.stage(
            generate_orders(
                source, size, seed, start, start + timedelta(days=1, seconds=-1)
            )
        )
        lines = materialize(generate_baskets(orders, source["products"], seed))
        rejected_ids = txn.stage(
            lines.filter(~fits_int32(col("subtotal"))).select("order_id")
        )
        valid_by_table = {
            ORDER_HEADERS: orders.join(rejected_ids.toDF("id"), "id", "left_anti"),
            ORDER_DETAILS: lines.join(rejected_ids, "order_id", "left_anti"),
        }
        for table, valid_df in valid_by_table.items():
            txn.create(table)
            txn.overwrite(table.name, with_defaults(valid_df, table))
        txn.overwrite(REJECTED_LINES, lines.join(rejected_ids, "order_id", "left_semi"))
    return lines
