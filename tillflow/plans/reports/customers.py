"""Customer value (RFM) and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    first,
    lead,
    lit,
    sequence,
    unix_date,
    weekday,
    when,
)

from tillflow.functions.numbers import trunc_div
from tillflow.functions.times import as_date
from tillflow.operators.sequences import with_counts_below
from tillflow.plans.reports.revenue import priced_orders
from tillflow.registry import job
from tillflow.scratch import materialize, run_with_metrics
from tillflow.sources.dataset import open_tables

SCORE_LEVELS = 5


@job
def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and spend (RFM).

    Scores are quintiles based on the fraction of customers with a strictly worse value. The four thresholds of each
    score are derived from value counts, which avoids ranking individual customers.
    """
    customer_metrics_df = (
        priced_orders(open_tables(spark, data_dir))
        .groupBy("customer_id")
        .agg(
            F.max(unix_date("order_date")).alias("last_day"),
            count("*").alias("n_orders"),
            F.sum("order_total").alias("spend"),
        )
    )
    customers_df, global_stats = run_with_metrics(
        customer_metrics_df, materialize, n=count("*"), last_day=F.max("last_day")
    )
    measures = {
        "recency_score": "last_day",
        "frequency_score": "n_orders",
        "spend_score": "spend",
    }
    value_counts_df = (
        customers_df.unpivot([], list(measures.values()), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    quintile = trunc_div(col("n_below") * SCORE_LEVELS, global_stats["n"]) + 1
    thresholds = (
        with_counts_below(value_counts_df, ["measure"], "value", "count")
        .groupBy("measure", quintile.cast("int").alias("level"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def build_score(measure: str) -> Column:
        buckets = sorted(
            ((row.level, row.lowest) for row in thresholds if row.measure == measure),
            reverse=True,
        )
        return coalesce(
            *(when(col(measure) >= min_value, score) for score, min_value in buckets),
            lit(1),
        )

    scores = (build_score(measure).alias(name) for name, measure in measures.items())
    recency = (lit(global_stats["last_day"]) - col("last_day")).alias("recency_days")
    return customers_df.select("customer_id", recency, "n_orders", "spend", *scores)


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts, defined by the week of the first order.

    Used to compare the retention of newer and older cohorts. Weeks start on Monday, and weeks in which a cohort
    has no orders are included.
    """
    headers_df = open_tables(spark, data_dir)["order_headers"]
    order_date = as_date("ordered_at")
    week_start = date_sub(order_date, weekday(order_date))
    # Aggregating first limits each window partition to one row per week.
    activity_df = (
        headers_df.groupBy("customer_id", week_start.alias("week"))
        .agg(count("*").alias("n_orders"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            trunc_div(datediff("week", "cohort_week"), 7)
            .cast("int")
            .alias("active_week"),
        )
        .agg(count("*").alias("n_active"), F.sum("n_orders").alias("n_orders"))
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("active_week")
    last_week = trunc_div(
        datediff(headers_df.agg(F.max(week_start)).scalar(), "cohort_week"), 7
    ).cast("int")
    # Fill gaps by expanding each active week to cover the inactive weeks that follow it.
    weeks_df = activity_df.withColumns(
        {
            "cohort_size": first("n_active").over(cohort_window),
            "through": coalesce(lead("active_week").over(cohort_window) - 1, last_week),
        }
    ).withColumn("week_no", explode(sequence("active_week", "through")))
    n_active, n_orders = (
        when(col("week_no") == col("active_week"), col(name)).otherwise(0)
        for name in ("n_active", "n_orders")
    )
    return weeks_df.select(
        "cohort_week",
        "week_no",
        "cohort_size",
        n_active.alias("n_active"),
        n_orders.alias("n_orders"),
        (n_active / col("cohort_size")).alias("retention"),
    )
