"""Generate synthetic stores, customers and orders at any scale. The same seed gives the same rows on any cluster."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dense_rank,
    explode,
    least,
    lit,
    lpad,
    row_number,
    when,
)

from tillflow.functions.draws import DeterministicRandom
from tillflow.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    timestamp_ntz_lit,
)
from tillflow.operators.integrity import Tables
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.sequences import with_dense_index
from tillflow.schema import ORDER_HEADERS
from tillflow.scratch import run_in_parallel, materialize, run_with_metrics

# Distribution parameters for store locations, customer sign-ups and order contents. Weights are percentages.
REGION_WEIGHTS = {"North": 35, "Central": 20, "South": 45}
HOUSE_NUMBERS = (1, 800)
FIRST_CUSTOMER_ID = 1_000_001
PHONE_DIGITS = 9
TIERS = ("regular", "gold", "silver")
SIGN_UP_PERIOD = (datetime(2025, 8, 1), datetime(2026, 6, 1))
BASKET_SIZE_WEIGHTS = {1: 50, 2: 25, 3: 15, 4: 10}
QUANTITY_WEIGHTS = {1: 65, 2: 20, 3: 10, 4: 5}


@dataclass(frozen=True)
class SamplingPool:
    """Rows to sample from, with a zero-based index in the `_ticket` column. They need not fit on one machine."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> SamplingPool:
        """Build a sampling pool from `df`, whose first column must be unique."""
        indexed = with_dense_index(df, [], df.columns[0], "_ticket")
        materialized, metrics = run_with_metrics(
            indexed, materialize, size=F.count("*")
        )
        return cls(materialized, metrics["size"])

    def take(self, df: DataFrame, index: Column) -> DataFrame:
        """Join each row of `df` to the pool row at `index`."""
        if not self.size:
            if not df.isEmpty():
                raise ValueError(f"There is no {self.rows.columns[0]} to draw from")
            index = lit(0)
        return join_many_to_one(
            df.withColumn("_ticket", index), self.rows, "_ticket"
        ).drop("_ticket")


def _random_timestamp(
    rng: DeterministicRandom, purpose: str, start: datetime, end: datetime
) -> Column:
    offset = rng.between(purpose, 0, int((end - start).total_seconds()))
    return from_epoch_micros(
        epoch_micros(timestamp_ntz_lit(start)) + offset * MICROS_PER_SECOND
    )


def generate_stores(
    locations: DataFrame,
    size: int,
    seed: int,
    brand: str = "Cafe",
    weights: Mapping[str, int] = REGION_WEIGHTS,
) -> DataFrame:
    """Generate rows for a store file from a reference table of `region`, `city` and `street`.

    A region is sampled by weight from those in `locations`, then a city in that region, then a street in that city.
    """
    region_window = Window.partitionBy("region")
    city_window = Window.partitionBy("region", "city")
    streets = materialize(
        locations.filter(col("region").isin(*weights))
        .distinct()
        .withColumns(
            {
                "city_no": dense_rank().over(region_window.orderBy("city")) - 1,
                "street_no": row_number().over(city_window.orderBy("street")) - 1,
            }
        )
    )
    city_counts = dict(streets.groupBy("region").agg(F.max("city_no") + 1).collect())
    if size and not city_counts:
        raise ValueError(f"There are no places in {', '.join(weights)}")
    city_counts = city_counts or dict.fromkeys(weights, 1)
    cities = streets.groupBy("region", "city_no").agg(F.count("*").alias("n_streets"))

    rng = DeterministicRandom(seed, ("shop_id",))
    region = rng.weighted(
        "region",
        {name: weight for name, weight in weights.items() if name in city_counts},
    )
    region_city_count = coalesce(
        *(when(col("region") == name, count) for name, count in city_counts.items())
    )
    stores = (
        locations.sparkSession.range(1, size + 1)
        .toDF("shop_id")
        .withColumn("region", region)
    )
    stores = stores.withColumn("city_no", rng.below("city", region_city_count))
    stores = join_many_to_one(stores, cities, ["region", "city_no"])
    stores = stores.withColumn("street_no", rng.below("street", col("n_streets")))
    return join_many_to_one(stores, streets, ["region", "city_no", "street_no"]).select(
        "shop_id",
        concat_ws(" ", lit(brand), "city").alias("shop_name"),
        concat_ws(" ", rng.between("house", *HOUSE_NUMBERS), "street").alias("address"),
        "city",
        "region",
    )


def generate_customers(
    names: DataFrame, size: int, seed: int, first_id: int = FIRST_CUSTOMER_ID
) -> DataFrame:
    """Generate rows for a customer file, sampling each `name` from the distinct values in `names`."""
    name_pool = SamplingPool.of(names.select("name").distinct())
    rng = DeterministicRandom(seed, ("id",))
    ids = names.sparkSession.range(first_id, first_id + size)
    return name_pool.take(ids, rng.below("name", name_pool.size)).select(
        "id",
        "name",
        lpad(
            rng.below("phone", 10**PHONE_DIGITS).cast("string"), PHONE_DIGITS, "0"
        ).alias("phone_number"),
        rng.weighted("tier", dict.fromkeys(TIERS, 1)).alias("tier"),
        _random_timestamp(rng, "sign-up", *SIGN_UP_PERIOD).alias("updated_at"),
    )


def generate_orders(
    tables: Tables, size: int, seed: int, start: datetime, end: datetime
) -> DataFrame:
    """Generate order headers from `start` through `end`, with stores, customers and payment methods from `tables`."""
    products = tables["products"]
    spark = products.sparkSession
    foreign_keys = ORDER_HEADERS.foreign_keys
    pools = run_in_parallel(
        spark,
        lambda key: SamplingPool.of(
            tables[key.parent].select(col("id").alias(key.name))
        ),
        foreign_keys,
    )
    # Include the start time in the RNG key so that orders for different days are independent.
    rng = DeterministicRandom(seed, ("start", "serial"))
    orders = spark.range(size).select(
        lit(start.isoformat()).alias("start"), col("id").alias("serial")
    )
    for key, pool in zip(foreign_keys, pools):
        orders = pool.take(orders, rng.below(key.name, pool.size))
    return orders.select(
        rng.uuid("order").alias("id"),
        _random_timestamp(rng, "time", start, end).alias("ordered_at"),
        *(key.name for key in foreign_keys),
        least(rng.weighted("size", BASKET_SIZE_WEIGHTS), lit(products.count())).alias(
            "num_product"
        ),
    )


def generate_baskets(orders: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """Expand each order into `num_product` distinct lines with `order_id`, `product_id`, `quantity` and `subtotal`.

    The order's other columns are preserved.
    """
    product_pool = SamplingPool.of(
        products.select(col("id").alias("product_id"), "unit_price")
    )
    product_indices = DeterministicRandom(seed, ("id",)).distinct_below(
        "product", product_pool.size, min(max(BASKET_SIZE_WEIGHTS), product_pool.size)
    )
    basket = F.slice(product_indices, 1, col("num_product"))
    lines = orders.withColumn("pick", explode(basket)).withColumnRenamed(
        "id", "order_id"
    )
    quantity = DeterministicRandom(seed, ("order_id", "product_id")).weighted(
        "quantity", QUANTITY_WEIGHTS
    )
    return product_pool.take(lines, col("pick")).select(
        "order_id",
        "product_id",
        *(name for name in orders.columns if name != "id"),
        quantity.alias("quantity"),
        (col("unit_price").cast("bigint") * quantity).alias("subtotal"),
    )
