"""Forecast demand and customer retention. Each job trains on data before a cutoff and reports the actuals after it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    explode,
    get,
    lit,
    log1p,
    when,
)

from tillflow.functions.numbers import zero_if_null
from tillflow.functions.times import as_date, date_sequence
from tillflow.operators.pricing import join_lines_to_headers
from tillflow.registry import job
from tillflow.scratch import materialize, run_with_metrics
from tillflow.sources.dataset import open_tables

DEFAULT_FORECAST_START = date(2026, 5, 18)
FORECAST_DAYS = 14
# Half-life of the exponential decay applied to daily demand when estimating a product's level.
HALF_LIFE_DAYS = 28

DEFAULT_RETURN_MONTH = date(2026, 5, 1)
LOOKBACK_DAYS = (30, 90)
# Smoothing term added to a customer's active period, so that two same-day orders don't inflate their order rate.
PRIOR_ACTIVE_DAYS = 30
RIDGE_PENALTY = 1e-3


def forecast_demand(
    demand: DataFrame,
    products: DataFrame,
    start: date,
    horizon_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Compute a `forecast` per product and `forecast_date` from `start`, given the `demand` per product and `day`.

    The forecast is the product's exponentially weighted level times a global day-of-week factor, as per-product sales
    are too sparse to estimate weekly seasonality. Missing days count as 0, starting from the first day with any demand.
    """
    history = demand.filter(col("day") < lit(start))
    by_weekday = (
        history.groupBy(F.weekday("day")).agg(F.sum("demand"), F.min("day")).collect()
    )
    history_start = min((first_day for _, _, first_day in by_weekday), default=start)
    calendar = [
        history_start + timedelta(offset)
        for offset in range((start - history_start).days)
    ]
    n_dates = [
        sum(day.weekday() == weekday for day in calendar) for weekday in range(7)
    ]
    weekday_demand = {weekday: n_lines for weekday, n_lines, _ in by_weekday}
    daily_mean = sum(weekday_demand.values()) / max(len(calendar), 1)
    factors = [
        weekday_demand.get(weekday, 0) / n if n else daily_mean
        for weekday, n in enumerate(n_dates)
    ]
    exposure = sum(
        0.5 ** ((start - day).days / HALF_LIFE_DAYS) * factors[day.weekday()]
        for day in calendar
    )

    weight = F.pow(0.5, datediff(lit(start), "day") / HALF_LIFE_DAYS)
    levels = history.groupBy("product_id").agg(
        (F.sum(col("demand") * weight) / (exposure or 1)).alias("level")
    )
    factor = get(lit([float(factor) for factor in factors]), F.weekday("forecast_date"))
    return (
        products.select(col("id").alias("product_id"))
        .join(levels, "product_id", "left")
        .withColumn(
            "forecast_date",
            explode(date_sequence(start, start + timedelta(horizon_days - 1))),
        )
        .select(
            "product_id",
            "forecast_date",
            (zero_if_null("level") * factor).alias("forecast"),
        )
    )


@job
def product_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = DEFAULT_FORECAST_START
) -> DataFrame:
    """Forecast each product's daily order lines for two weeks, alongside actuals and a seasonal naive baseline.

    Used to plan purchasing and baking. The model is fitted only on days before `start`; `actual` and `baseline` (the
    same weekday in the week before `start`) are included for evaluation. See `forecast_demand`.
    """
    tables = open_tables(spark, data_dir)
    lines = join_lines_to_headers(
        tables["order_details"],
        tables["order_headers"],
        as_date("ordered_at").alias("day"),
    )
    demand = materialize(
        lines.groupBy("product_id", "day").agg(count("*").alias("demand"))
    )
    baseline_date = date_add(
        lit(start - timedelta(7)), datediff("forecast_date", lit(start)) % 7
    )
    return (
        forecast_demand(demand, tables["products"], start)
        .withColumn("baseline_date", baseline_date)
        .join(
            demand.toDF("product_id", "forecast_date", "actual"),
            ["product_id", "forecast_date"],
            "left",
        )
        .join(
            demand.toDF("product_id", "baseline_date", "baseline"),
            ["product_id", "baseline_date"],
            "left",
        )
        .withColumns({name: zero_if_null(name) for name in ("actual", "baseline")})
        .select("product_id", "forecast_date", "actual", "baseline", "forecast")
    )


def _shift_months(month: date, offset: int) -> date:
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def build_customer_features(headers: DataFrame, month: date) -> DataFrame:
    """Build `features` from each customer's orders before `month`, and a `returned` label for ordering during it."""
    order_date = as_date("ordered_at")
    order_age = datediff(lit(month), order_date)
    past_order_age = when(order_age > 0, order_age)
    customer_stats = (
        headers.filter(order_date < lit(_shift_months(month, 1)))
        .groupBy("customer_id")
        .agg(
            count(past_order_age).alias("n_orders"),
            F.min(past_order_age).alias("recency_days"),
            F.max(past_order_age).alias("tenure_days"),
            *(
                count_if(past_order_age <= days).alias(f"n_within_{days}")
                for days in LOOKBACK_DAYS
            ),
            bool_or(order_age <= 0).alias("returned"),
        )
        .filter(col("n_orders") > 0)
    )
    # Inactivity is a stronger churn signal for frequent customers, so estimate the orders missed since their last one.
    active_days = col("tenure_days") - col("recency_days") + PRIOR_ACTIVE_DAYS
    missed_orders = (col("n_orders") - 1) * col("recency_days") / active_days
    feature_cols = [
        "n_orders",
        "recency_days",
        "tenure_days",
        *(f"n_within_{days}" for days in LOOKBACK_DAYS),
        missed_orders,
    ]
    features = array(*map(log1p, feature_cols)).alias("features")
    return customer_stats.select(
        "customer_id", "n_orders", "recency_days", "returned", features
    )


@job
def customer_return_prediction(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_RETURN_MONTH
) -> DataFrame:
    """Predict which customers will order in `month`, using a logistic regression trained on the previous month.

    Customers with a low probability are win-back targets. Training uses only orders before `month`; `returned` holds
    the actual outcome for model evaluation.
    """
    headers = open_tables(spark, data_dir)["order_headers"]
    label = col("returned").cast("double").alias("label")
    train_df = build_customer_features(headers, _shift_months(month, -1)).select(
        "features", label
    )
    train_df, metrics = run_with_metrics(
        train_df, materialize, n=count("*"), n_returned=count_if(col("label") > 0)
    )
    if 0 < metrics["n_returned"] < metrics["n"]:
        model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-5).fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        terms = (
            col("features")[i] * float(weight)
            for i, weight in enumerate(model.coefficients)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        # The training set is empty or has a single class, so fall back to the Laplace-smoothed base rate.
        probability = lit((metrics["n_returned"] + 1) / (metrics["n"] + 2))
    return (
        build_customer_features(headers, month)
        .withColumn("return_probability", probability)
        .drop("features")
    )
