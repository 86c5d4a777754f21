"""Sample a small, referentially consistent database from the source database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, shiftright, struct

from tillflow.functions.draws import DeterministicRandom
from tillflow.functions.numbers import ceil_div
from tillflow.operators.joins import join_many_to_one, materialize_if_large
from tillflow.operators.pricing import with_order_totals
from tillflow.operators.sequences import Ordering
from tillflow.plans.generation.synthetic import DEFAULT_SEED
from tillflow.registry import job
from tillflow.schema import ORDER_DETAILS, ORDER_HEADERS, TABLES
from tillflow.sources.dataset import open_tables
from tillflow.sources.warehouse import open_output_warehouse


def sample_per_store(headers: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Return a stratified sample: the first 1/`one_in` of each store's orders, rounded up, in seeded random order."""
    random_key = DeterministicRandom(seed, ("id",)).bits("sample")
    ranked = Ordering(
        ["store_id"], struct(random_key, "id"), shiftright(random_key, 54)
    ).number(headers, "place")
    quotas = materialize_if_large(
        headers.groupBy("store_id").agg(ceil_div(count("*"), one_in).alias("quota"))
    )
    return (
        join_many_to_one(ranked, quotas, "store_id")
        .filter(col("place") < col("quota"))
        .select(*headers.columns)
    )


@job
def order_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    one_in: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a sample of each store's orders with their lines and referenced parent rows, and return those orders.

    The sample, 10% by default, is a test database that covers every store with orders and introduces no orphaned
    foreign keys. Sampling is deterministic for a given seed.
    """
    source = open_tables(spark, data_dir)
    with (warehouse := open_output_warehouse(spark, out_dir)).transaction() as txn:
        headers = txn.stage(sample_per_store(source[ORDER_HEADERS.name], one_in, seed))
        lines = join_many_to_one(
            source[ORDER_DETAILS.name],
            headers.select("id").toDF("order_id"),
            "order_id",
            "left_semi",
        )
        sample = {ORDER_HEADERS.name: headers, ORDER_DETAILS.name: txn.stage(lines)}
        # Child tables are visited before their parents, and each dimension is referenced by only one table.
        for table in reversed(TABLES):
            for foreign_key in table.foreign_keys:
                if foreign_key.parent not in sample:
                    referenced_ids = (
                        sample[table.name]
                        .select(col(foreign_key.name).alias("id"))
                        .distinct()
                    )
                    sample[foreign_key.parent] = source[foreign_key.parent].join(
                        referenced_ids, "id", "left_semi"
                    )
            txn.create(table)
            txn.overwrite(table.name, sample[table.name])
    snapshot = warehouse.snapshot()
    return with_order_totals(
        snapshot[ORDER_HEADERS.name], snapshot[ORDER_DETAILS.name]
    ).select(
        col("id").alias("order_id"),
        "store_id",
        "customer_id",
        "ordered_at",
        "n_lines",
        "order_total",
    )
