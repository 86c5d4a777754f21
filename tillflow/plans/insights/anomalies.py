"""Detect anomalies in complete orders and flag them for manual review."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    log,
    log1p,
    signum,
    struct,
)

from tillflow.functions.numbers import zero_if_null
from tillflow.operators.assembly import (
    assemble_orders,
    deduplicate_parts,
    is_order_complete,
    extract_order_parts,
)
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.pricing import catalog, with_order_totals
from tillflow.registry import job
from tillflow.scratch import run_in_parallel, materialize
from tillflow.sources.dataset import open_tables

# Weight of the global prior, in orders, when smoothing per-store and per-customer statistics.
PRIOR_ORDERS = 10
# Variance floor for log order values, so that a constant history doesn't cause every small deviation to be flagged.
MIN_VARIANCE = 0.01
# Expected relative deviation of a normal order's total from its catalog total.
PRICE_TOLERANCE = 0.1
# About four standard deviations on a single signal.
REVIEW_THRESHOLD = 8.0

_HOURS_PER_DAY = 24
_MOMENT_COLUMNS = ("n", "sum", "squares")


@dataclass(frozen=True)
class _GlobalBaseline:
    """Statistics across all stores: the moments of log order values and the order count for each hour of the day."""

    n: int
    sum: float
    squares: float
    orders_by_hour: Mapping[int, int]

    @classmethod
    def of(cls, store_hour_moments: DataFrame) -> _GlobalBaseline:
        hourly = _sum_moments(store_hour_moments, "hour").collect()
        return cls(
            *(sum(row[name] for row in hourly) for name in _MOMENT_COLUMNS),
            {row.hour: row.n for row in hourly},
        )

    def value_surprise(self, moments_col: str) -> Column:
        """Return half the squared z-score of the log order value against `moments_col`, smoothed by the global prior."""
        if not self.n:
            return lit(0.0)
        n = zero_if_null(f"{moments_col}.n") + PRIOR_ORDERS
        mean = (
            zero_if_null(f"{moments_col}.sum") + PRIOR_ORDERS * self.sum / self.n
        ) / n
        mean_square = (
            zero_if_null(f"{moments_col}.squares")
            + PRIOR_ORDERS * self.squares / self.n
        ) / n
        variance = greatest(mean_square - mean * mean, lit(MIN_VARIANCE))
        return F.pow(_signed_log1p("order_total") - mean, 2) / (2 * variance)

    def hour_surprise(self) -> Column:
        """Score how rare an order's hour is at its store, relative to a uniform distribution over hours."""
        shares = [
            (self.orders_by_hour.get(hour, 0) + 1) / (self.n + _HOURS_PER_DAY)
            for hour in range(_HOURS_PER_DAY)
        ]
        prior = get(lit(shares), col("hour")) * PRIOR_ORDERS
        share = (zero_if_null("store_hour.n") + prior) / (
            zero_if_null("store.n") + PRIOR_ORDERS
        )
        return greatest(-log(share * _HOURS_PER_DAY), lit(0.0))


def _signed_log1p(amount_col: str) -> Column:
    return signum(amount_col) * log1p(F.abs(amount_col))


def _compute_moments(history: DataFrame, *group_keys: str) -> DataFrame:
    """Compute the count, sum and sum of squares of log order values, grouped by `group_keys`."""
    log_total = _signed_log1p("order_total")
    moments = count("*"), F.sum(log_total), F.sum(log_total * log_total)
    return history.groupBy(*group_keys).agg(
        *(moment.alias(name) for moment, name in zip(moments, _MOMENT_COLUMNS))
    )


def _sum_moments(moments: DataFrame, group_key: str) -> DataFrame:
    return moments.groupBy(group_key).agg(
        *(F.sum(name).alias(name) for name in _MOMENT_COLUMNS)
    )


def score_orders(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Score orders against `history`, adding four signals, their sum `anomaly_score`, `main_signal` and `needs_review`.

    Both DataFrames have `store_id`, `customer_id`, `ordered_at` and `order_total`; `orders` also has `catalog_total`.
    Each signal is a negative log-likelihood, close to 0 for a normal order. They cover the order's value for its
    store, its value for its customer, its hour at its store, and its price against the catalog.
    """
    spark = orders.sparkSession
    hour = F.hour("ordered_at").alias("hour")
    history = history.select("store_id", "customer_id", hour, "order_total")
    orders, past_orders = run_in_parallel(spark, materialize, [orders, history])
    store_hour_moments, customer_moments = run_in_parallel(
        spark,
        materialize,
        [
            _compute_moments(past_orders, "store_id", "hour"),
            _compute_moments(past_orders, "customer_id"),
        ],
    )
    lookups = {
        "store": (_sum_moments(store_hour_moments, "store_id"), ["store_id"]),
        "store_hour": (store_hour_moments, ["store_id", "hour"]),
        "customer": (customer_moments, ["customer_id"]),
    }
    enriched = orders.select("*", hour)
    for name, (moments, keys) in lookups.items():
        enriched = join_many_to_one(
            enriched,
            moments.select(*keys, struct(*_MOMENT_COLUMNS).alias(name)),
            keys,
            "left",
        )

    baseline = _GlobalBaseline.of(store_hour_moments)
    log_price_diff = _signed_log1p("order_total") - _signed_log1p("catalog_total")
    signals = {
        "value_for_store": baseline.value_surprise("store"),
        "value_for_customer": baseline.value_surprise("customer"),
        "hour_for_store": baseline.hour_surprise(),
        "price_for_catalog": F.pow(log_price_diff / PRICE_TOLERANCE, 2) / 2,
    }
    top_signal = greatest(
        *(struct(col(name).alias("size"), lit(name).alias("name")) for name in signals)
    )
    return (
        enriched.select(
            *orders.columns,
            *(zero_if_null(signal).alias(name) for name, signal in signals.items()),
        )
        .withColumns(
            {
                "anomaly_score": sum(map(col, signals), lit(0.0)),
                "main_signal": top_signal["name"],
            }
        )
        .withColumn("needs_review", col("anomaly_score") >= REVIEW_THRESHOLD)
    )


@job
def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete published order against its store's and customer's order history, and the catalog.

    Manual review capacity is limited, so `needs_review` flags the most anomalous orders and `main_signal` names the
    largest contributor to the score. See `score_orders`.
    """
    tables = open_tables(spark, data_dir)
    header_cols = ["store_id", "customer_id", "ordered_at", "num_product"]
    parts = deduplicate_parts(
        extract_order_parts(
            tables["topic_messages"], header_cols, ["quantity", "subtotal"]
        )
    )
    # Fall back to the reported subtotal for products missing from the catalog.
    list_price = coalesce(
        col("unit_price").cast("double") * col("quantity"), "subtotal"
    )
    priced = join_many_to_one(parts, catalog(tables["products"]), "product_id", "left")
    complete = assemble_orders(
        priced, header_cols, zero_if_null(F.sum(list_price)).alias("catalog_total")
    ).filter(is_order_complete())
    history = with_order_totals(
        tables["order_headers"], tables["order_details"]
    ).filter(col("n_lines") > 0)
    return score_orders(
        complete.select("order_id", *header_cols[:3], "order_total", "catalog_total"),
        history,
    )
