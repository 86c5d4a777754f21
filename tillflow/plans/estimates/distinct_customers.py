"""Estimate distinct customers and overlap with sketches, which merge across tasks, days and stores and keep no ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    sequence,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from tillflow.functions.numbers import zero_if_null, total
from tillflow.functions.times import as_date, date_sequence, truncate_to_month
from tillflow.operators.joins import join_many_to_one
from tillflow.registry import job
from tillflow.scratch import materialize
from tillflow.sources.dataset import open_tables
from tillflow.sources.dated_tables import to_day_partition, replace_rows
from tillflow.sources.warehouse import Transaction, open_output_warehouse

DAILY_SKETCHES = "daily_region_customers"

# 2^14 registers: a standard error of 0.8% in at most 8 KiB.
HLL_PRECISION = 14
# A theta sketch is exact up to 2^12 customers. Beyond that, similarity estimates are accurate to about 0.01.
THETA_PRECISION = 12

MIN_STORE_CUSTOMERS = 10
MIN_SIMILARITY = 0.2
# Each band randomly splits the customers into three parts and takes the MinHash of each, so two stores need three
# distinct common customers to share a bucket. A pair with similarity 0.3 shares one with probability above 0.98.
MINHASH_BANDS = 256
_PARTS_PER_BAND = 3


@job
def approx_store_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's distinct customers per month, and overall by merging the monthly sketches.

    No customer ids are kept, so the sketches stay small regardless of cardinality. `period` is a month or `all`.
    Order counts are exact.
    """
    monthly_sketches = (
        open_tables(spark, data_dir)["order_headers"]
        .groupBy("store_id", truncate_to_month("ordered_at").alias("month"))
        .agg(
            count("*").alias("n_orders"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        )
    )
    periods = array(substring(col("month").cast("string"), 1, 7), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("store_id", "period")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def write_daily_sketches(
    txn: Transaction, headers: DataFrame, stores: DataFrame
) -> None:
    """Upsert an order count and customer sketch per region and day. `headers` must contain complete days.

    Orders from unknown stores are grouped under a null region, so that their dates are still recorded.
    """
    regions = stores.select(col("id").alias("store_id"), col("city").alias("region"))
    sketches = (
        join_many_to_one(headers, regions, "store_id", "left")
        .groupBy("region", as_date("ordered_at").alias("day"))
        .agg(
            count("*").alias("n_orders"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        )
    )
    sketches = txn.stage(
        sketches.withColumn("month", truncate_to_month(to_day_partition("day")))
    )
    replace_rows(txn, DAILY_SKETCHES, sketches, ["day", "region"], sketches, "month")


def estimate_rolling_customers(sketches: DataFrame) -> DataFrame:
    """Return each region's orders and trailing 7- and 28-day distinct customers for every date the sketches span."""
    first_day, last_day = (
        sketches.agg(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    regional_sketches = sketches.filter(col("region").isNotNull())
    age = col("age")

    def estimate_trailing_customers(days: int) -> Column:
        return zero_if_null(
            hll_sketch_estimate(hll_union_agg(when(age < days, col("customers"))))
        )

    windowed_sketches = regional_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(27)))
    ).withColumn("as_of_date", date_add("day", age))
    date_spine = (
        regional_sketches.select("region")
        .distinct()
        .select("region", first_day.alias("first"), last_day.alias("last"))
        .select(
            "region",
            explode(date_sequence(col("first"), col("last"))).alias("as_of_date"),
        )
    )
    return (
        date_spine.join(windowed_sketches, ["region", "as_of_date"], "left")
        .groupBy("region", "as_of_date")
        .agg(
            total(when(age == 0, col("n_orders"))).alias("n_orders"),
            estimate_trailing_customers(7).alias("approx_7d"),
            estimate_trailing_customers(28).alias("approx_28d"),
        )
    )


@job
def approx_rolling_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch per region and day, and estimate 7- and 28-day active customers from the sketches alone.

    Distinct counts aren't additive across days, but sketches are mergeable, so a new day doesn't require rescanning
    older orders. Every date from the first order to the last has a row.
    """
    source = open_tables(spark, data_dir)
    with (warehouse := open_output_warehouse(spark, out_dir)).transaction() as txn:
        write_daily_sketches(txn, source["order_headers"], source["stores"])
    return estimate_rolling_customers(warehouse[DAILY_SKETCHES])


def find_candidate_store_pairs(store_customers: DataFrame) -> DataFrame:
    """Return pairs `store_id` < `other_store_id` that share a MinHash bucket, given distinct store-customer rows."""
    # Hash the band last: mixing it into the customer's hash gives each band an independent ordering.
    hashes = store_customers.select(
        "*", explode(sequence(lit(1), lit(MINHASH_BANDS))).alias("band")
    ).select("store_id", "band", xxhash64("customer_id", "band").alias("lot"))
    minhash_columns = [f"winner_{part}" for part in range(_PARTS_PER_BAND)]
    part = pmod("lot", lit(_PARTS_PER_BAND))
    buckets = (
        hashes.groupBy("store_id", "band")
        .agg(
            *(
                F.min(when(part == index, col("lot"))).alias(name)
                for index, name in enumerate(minhash_columns)
            )
        )
        .dropna()
        .select("store_id", xxhash64(*minhash_columns).alias("bucket"))
    )
    return (
        buckets.join(buckets.withColumnRenamed("store_id", "other_store_id"), "bucket")
        .filter(col("store_id") < col("other_store_id"))
        .select("store_id", "other_store_id")
        .distinct()
    )


@job
def similar_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of stores whose customer sets have an estimated Jaccard similarity of at least 0.2.

    MinHash LSH generates candidate pairs and theta sketches estimate their similarity. A candidate pair needs at least
    three common customers, so the walk-in account doesn't match every store with every other.
    """
    store_customers = (
        open_tables(spark, data_dir)["order_headers"]
        .select("store_id", "customer_id")
        .distinct()
    )
    stores = materialize(
        store_customers.groupBy("store_id")
        .agg(
            count("*").alias("n_customers"),
            theta_sketch_agg("customer_id", THETA_PRECISION).alias("sketch"),
        )
        .filter(col("n_customers") >= MIN_STORE_CUSTOMERS)
    )
    candidates = find_candidate_store_pairs(store_customers)
    other_stores = stores.toDF(*(f"other_{name}" for name in stores.columns))
    union_sketch = theta_union("sketch", "other_sketch", THETA_PRECISION)
    # Intersect with the union so that both estimates use the same sample of hashes.
    intersection_sketch = theta_intersection(
        theta_intersection("sketch", "other_sketch"), union_sketch
    )
    similarity = theta_sketch_estimate(intersection_sketch) / theta_sketch_estimate(
        union_sketch
    )
    return (
        candidates.join(stores, "store_id")
        .join(other_stores, "other_store_id")
        .select(
            "store_id",
            "other_store_id",
            "n_customers",
            "other_n_customers",
            similarity.alias("approx_similarity"),
        )
        .filter(col("approx_similarity") >= MIN_SIMILARITY)
    )
