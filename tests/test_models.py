"""Models outperform their baselines on held-out orders and do not leak data from after their cutoff."""

from __future__ import annotations

import shutil
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, floor, lit

from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows
from tillflow.plans.insights.anomalies import score_orders
from tillflow.plans.insights.baskets import product_flow_rank
from tillflow.plans.insights.forecasts import (
    customer_return_prediction,
    product_demand_forecast,
)
from tillflow.plans.insights.tastes import (
    PRIOR_LINES,
    customer_segments,
    product_recommendations,
)
from tillflow.plans.reports.revenue import priced_orders
from tillflow.sources.dataset import open_tables

MAY = datetime(2026, 5, 1)


def load_order_lines(data_dir: str) -> pd.DataFrame:
    return (
        connect_duckdb(data_dir)
        .sql(
            """SELECT customer_id, order_id, ordered_at, product_id, category_id
        FROM order_details JOIN order_headers h ON h.id = order_id JOIN products p ON p.id = product_id"""
        )
        .df()
    )


def load_product_categories(data_dir: str) -> dict[str, int]:
    return dict(
        connect_duckdb(data_dir)
        .sql("SELECT id, category_id FROM products ORDER BY id")
        .fetchall()
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_recommendations_are_top_scoring_unpurchased_products(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    category_by_product = load_product_categories(data_dir)
    train_lines = load_order_lines(data_dir).query("ordered_at < @MAY")
    buyer_counts = Counter(
        train_lines.drop_duplicates(["customer_id", "product_id"]).product_id
    )
    category_totals = {
        category: sum(
            buyer_counts[p]
            for p in category_by_product
            if category_by_product[p] == category
        )
        for category in set(category_by_product.values())
    }
    actual_by_customer = defaultdict(list)
    for customer_id, _, product_id, score in sorted(
        collect_sorted_rows(product_recommendations(spark, data_dir))
    ):
        actual_by_customer[customer_id].append((product_id, score))
    for customer_id, customer_lines in train_lines.groupby("customer_id"):
        category_counts = Counter(customer_lines.category_id)
        affinity = {
            category: category_counts[category] / max(n, 1)
            + PRIOR_LINES / buyer_counts.total()
            for category, n in category_totals.items()
        }
        scores = {
            p: buyer_counts[p]
            * affinity[category]
            / (len(customer_lines) + PRIOR_LINES)
            for p, category in category_by_product.items()
            if p not in set(customer_lines.product_id)
        }
        recommended = actual_by_customer.pop(customer_id, [])
        assert [score for _, score in recommended] == pytest.approx(
            sorted(scores.values(), reverse=True)[:5]
        )
        assert [scores[p] for p in dict(recommended)] == pytest.approx(
            [score for _, score in recommended]
        )
    assert not actual_by_customer


def test_recommendations_outperform_best_seller_baseline(spark, large_dir):
    lines = load_order_lines(large_dir)
    train_lines = lines[lines.ordered_at < MAY]
    holdout_lines = lines[lines.ordered_at >= MAY]
    holdout_purchases = set(zip(holdout_lines.customer_id, holdout_lines.product_id))
    buyer_counts = Counter(
        train_lines.drop_duplicates(["customer_id", "product_id"]).product_id
    )
    best_sellers = sorted(buyer_counts, key=lambda p: (-buyer_counts[p], p))
    baseline_hits = sum(
        (customer_id, p) in holdout_purchases
        for customer_id, purchased in train_lines.groupby("customer_id")
        .product_id.agg(set)
        .items()
        for p in [p for p in best_sellers if p not in purchased][:5]
    )
    recommended = collect_sorted_rows(
        product_recommendations(spark, large_dir).select("customer_id", "product_id")
    )
    assert sum(pair in holdout_purchases for pair in recommended) >= 1.1 * baseline_hits


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_segments_converge_with_inertia_at_most_top_category_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    lines = load_order_lines(data_dir)
    counts = pd.crosstab(lines.customer_id, lines.category_id)
    counts = counts[counts.sum(axis=1) >= 5]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        customer_segments(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert result.n_lines.to_dict() == counts.sum(axis=1).to_dict()
    assert result.top_category_id.to_dict() == counts.idxmax(axis=1).to_dict()
    assert set(result.segment) == set(range(6))

    def compute_centroid_distances(labels: pd.Series) -> np.ndarray:
        return np.linalg.norm(
            profiles - profiles.groupby(labels).transform("mean"), axis=1
        )

    assert result.distance.to_numpy() == pytest.approx(
        compute_centroid_distances(result.segment), abs=1e-9
    )
    centroids = profiles.groupby(result.segment).mean().to_numpy()
    min_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert np.mean(result.distance <= min_distances + 1e-9) >= 0.99
    assert (
        np.sum(result.distance**2)
        <= np.sum(compute_centroid_distances(result.top_category_id) ** 2) + 1e-9
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_dir):
    lines = load_order_lines(large_dir)
    demand = Counter(zip(lines.product_id, lines.ordered_at.dt.date))
    rows = collect_sorted_rows(product_demand_forecast(spark, large_dir))
    assert len(rows) == 14 * len(load_product_categories(large_dir))
    for product_id, day, actual, baseline, forecast in rows:
        assert actual == demand[product_id, day]
        assert (
            baseline == demand[product_id, day - timedelta(7 if day.day < 25 else 14)]
        )
        assert forecast >= 0
    assert sum(abs(row[4] - row[2]) for row in rows) <= 0.9 * sum(
        abs(row[3] - row[2]) for row in rows
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_return_probabilities_outperform_recency_baseline_and_are_calibrated(
    spark, large_dir
):
    result_df = customer_return_prediction(spark, large_dir)
    expected = connect_duckdb(large_dir).sql(
        """SELECT customer_id, count(*) FILTER (ordered_at < '2026-05-01') AS n,
            DATE '2026-05-01' - max(ordered_at::DATE) FILTER (ordered_at < '2026-05-01'),
            bool_or(strftime(ordered_at, '%Y-%m') = '2026-05')
        FROM order_headers GROUP BY customer_id HAVING n > 0"""
    )
    assert_same_rows(
        collect_sorted_rows(result_df.drop("return_probability")), expected.fetchall()
    )
    customers = result_df.toPandas()
    assert roc_auc(customers.return_probability, customers.returned) > roc_auc(
        -customers.recency_days, customers.returned
    )
    assert customers.return_probability.mean() == pytest.approx(
        customers.returned.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    ("predict", "cutoff", "outcomes"),
    [
        (product_recommendations, "2026-05-01", []),
        (customer_return_prediction, "2026-05-01", ["returned"]),
        (product_demand_forecast, "2026-05-18", ["actual"]),
    ],
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, predict, cutoff, outcomes
):
    for name in ("order_details", "products"):
        shutil.copy(Path(small_dir) / f"{name}.parquet", tmp_path)
    pre_cutoff_orders = connect_duckdb(small_dir).sql(
        f"FROM order_headers WHERE ordered_at < '{cutoff}'"
    )
    pre_cutoff_orders.write_parquet(str(tmp_path / "order_headers.parquet"))
    assert_same_rows(
        *(
            collect_sorted_rows(predict(spark, data_dir).drop(*outcomes))
            for data_dir in (small_dir, str(tmp_path))
        )
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_flow_rank_matches_page_rank_over_consecutive_orders(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    product_index = {
        product_id: n for n, product_id in enumerate(load_product_categories(data_dir))
    }
    known_customer_lines = load_order_lines(data_dir).query("customer_id != 1")
    baskets = known_customer_lines.groupby(
        ["customer_id", "ordered_at", "order_id"]
    ).product_id
    weights = np.zeros((len(product_index), len(product_index)))
    previous_baskets = {}
    for (customer_id, _, _), products in baskets.agg(set).items():
        for source in previous_baskets.get(customer_id, ()):
            weights[
                product_index[source],
                [product_index[target] for target in products - {source}],
            ] += 1
        previous_baskets[customer_id] = products
    transition_matrix = np.where(weights.sum(axis=1, keepdims=True) > 0, weights, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected_scores = np.linalg.solve(
        np.eye(len(product_index)) - 0.85 * transition_matrix.T,
        np.full(len(product_index), 0.15 / len(product_index)),
    )
    ranked = collect_sorted_rows(product_flow_rank(spark, data_dir))
    assert len(ranked) == len(product_index)
    for product_id, in_weight, score in ranked:
        assert in_weight == weights[:, product_index[product_id]].sum()
        assert score == pytest.approx(
            expected_scores[product_index[product_id]], abs=1e-9
        )


def test_detects_anomalies_injected_into_held_out_orders(spark, large_dir):
    orders_df = priced_orders(open_tables(spark, large_dir)).where(
        col("order_total") > 0
    )
    is_train = col("order_month") < lit(MAY.date())
    holdout_df = orders_df.where(~is_train).withColumn(
        "catalog_total", col("order_total")
    )
    perturbations = {
        "none": {},
        "value": {name: col(name) * 50 for name in ("order_total", "catalog_total")},
        "price": {"order_total": floor(col("order_total") / 2)},
        "hour": {
            "ordered_at": col("order_date").cast("timestamp_ntz")
            + expr("INTERVAL 3 HOURS")
        },
    }
    variants = [
        holdout_df.withColumns({**overrides, "altered": lit(name)})
        for name, overrides in perturbations.items()
    ]
    scored = score_orders(
        variants[0].union(variants[1]).union(variants[2]).union(variants[3]),
        orders_df.where(is_train),
    )
    scored = scored.select(
        "altered", "anomaly_score", "main_signal", "needs_review"
    ).toPandas()
    assert scored[scored.altered == "none"].needs_review.mean() < 0.03
    for name in ("value", "price", "hour"):
        eval_set = scored[scored.altered.isin(["none", name])]
        assert roc_auc(eval_set.anomaly_score, eval_set.altered == name) > 0.9
        assert (
            scored[scored.altered == name].main_signal.str.startswith(name).mean() > 0.9
        )


def test_segments_raise_when_max_categories_is_exceeded(spark, small_dir):
    with pytest.raises(ValueError, match="more than 2 categories"):
        customer_segments(spark, small_dir, max_categories=2)
