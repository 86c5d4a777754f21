"""Product recommendations and customer segmentation based on category preferences."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
)

from tillflow.functions.numbers import zero_if_null
from tillflow.functions.times import timestamp_ntz_lit
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.pricing import join_lines_to_headers
from tillflow.operators.sequences import Ordering
from tillflow.registry import job
from tillflow.scratch import materialize, run_with_metrics
from tillflow.sources.dataset import open_tables

NUM_RECOMMENDATIONS = 5
DEFAULT_CUTOFF = datetime(2026, 5, 1)
# Weight of the global prior, in order lines, when smoothing a customer's category preferences.
PRIOR_LINES = 4

NUM_SEGMENTS = 6
MIN_PROFILE_LINES = 5
MAX_CATEGORIES = 1000
# K-means stops when at most this fraction of customers would still change segment.
CONVERGENCE_THRESHOLD = 0.005

Centroid = Sequence[float]


def customer_lines(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the `customer_id`, `product_id` and `category_id` of each line with a header and a catalog product."""
    categories = products.select(col("id").alias("product_id"), "category_id")
    purchase_lines = join_many_to_one(
        join_lines_to_headers(lines, headers, "customer_id"), categories, "product_id"
    )
    return purchase_lines.select("customer_id", "product_id", "category_id")


def _rank_products_by_popularity(
    products: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute each product's `n_buyers`, its share of the category total, and its 0-based overall and category ranks."""
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("n_buyers"))
    product_stats = (
        products.select(col("id").alias("product_id"), "category_id")
        .join(buyer_counts, "product_id", "left")
        .withColumn("n_buyers", zero_if_null("n_buyers"))
    )
    sort_key = -col("n_buyers")
    category_window = Window.partitionBy("category_id")
    return (
        Ordering([], struct(sort_key, "product_id"), sort_key)
        .number(product_stats, "overall_place")
        .withColumns(
            {
                "category_place": row_number().over(
                    category_window.orderBy("overall_place")
                )
                - 1,
                "category_share": try_divide(
                    "n_buyers", F.sum("n_buyers").over(category_window)
                ),
            }
        )
    )


def _purchased_in_category() -> Column:
    """Filter a customer's `mix` array to the entries matching the row's `category_id`."""
    return F.filter("mix", lambda entry: entry["category_id"] == col("category_id"))


def _generate_candidates(
    preferences: DataFrame, ranked_products: DataFrame, top_k: int
) -> DataFrame:
    """Generate candidates covering each customer's `top_k` unpurchased products, per purchased category and overall."""

    def explode_top_ranks(purchased: Column) -> Column:
        return explode(sequence(lit(0), size(purchased) + (top_k - 1)))

    category_candidates = (
        preferences.withColumn(
            "category_id", explode(array_distinct("mix.category_id"))
        )
        .withColumn("category_place", explode_top_ranks(_purchased_in_category()))
        .join(ranked_products, ["category_id", "category_place"])
    )
    global_candidates = (
        preferences.withColumn("overall_place", explode_top_ranks(col("tried")))
        .join(ranked_products, "overall_place")
        .filter(size(_purchased_in_category()) == 0)
    )
    return category_candidates.unionByName(global_candidates).filter(
        ~array_contains("tried", col("product_id"))
    )


def recommend_products(
    purchase_lines: DataFrame, products: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the `top_k` unpurchased products for each customer, given the output of `customer_lines`.

    A product's score is the customer's smoothed share of lines in its category, times its share of that category's
    buyers. The top-scoring products are therefore the most popular either in a category the customer has bought from
    or overall. Only those candidates are scored, which avoids a cross join of customers and products.
    """
    purchases = purchase_lines.groupBy("customer_id", "category_id", "product_id").agg(
        count("*").alias("n_lines")
    )
    purchases, metrics = run_with_metrics(purchases, materialize, n=count("*"))
    # A customer has at most one row per catalog product, which bounds these lists and the window below.
    preferences = purchases.groupBy("customer_id").agg(
        collect_list("product_id").alias("tried"),
        collect_list(struct("category_id", "n_lines")).alias("mix"),
        F.sum("n_lines").alias("n_lines"),
    )
    category_lines = aggregate(
        _purchased_in_category(),
        lit(0).cast("bigint"),
        lambda acc, entry: acc + entry["n_lines"],
    )
    expected_lines = (
        category_lines * zero_if_null("category_share")
        + col("n_buyers") / metrics["n"] * PRIOR_LINES
    )
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    )
    return (
        _generate_candidates(
            preferences,
            materialize(_rank_products_by_popularity(products, purchases)),
            top_k,
        )
        .select(
            "customer_id",
            "product_id",
            (expected_lines / (col("n_lines") + PRIOR_LINES)).alias("score"),
        )
        .select("customer_id", rank.alias("rec_rank"), "product_id", "score")
        .filter(col("rec_rank") <= top_k)
    )


@job
def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend five unpurchased products to each customer, training only on orders before `cutoff`.

    Later orders are held out for evaluation. See `recommend_products` for the model.
    """
    tables = open_tables(spark, data_dir)
    train_headers = tables["order_headers"].filter(
        col("ordered_at") < timestamp_ntz_lit(cutoff)
    )
    return recommend_products(
        customer_lines(train_headers, tables["order_details"], tables["products"]),
        tables["products"],
    )


def _squared_distance(centre: Centroid) -> str:
    # Passing the centroid as an array literal keeps the generated code identical across iterations.
    array_sql = f"array({', '.join(f'{value!r}D' for value in centre)})"
    return " + ".join(
        f"pow(profile[{i}] - {array_sql}[{i}], 2)" for i in range(len(centre))
    )


def _centroid_distances(centroids: Sequence[Centroid]) -> Column:
    return expr(f"array({', '.join(map(_squared_distance, centroids))})")


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _centroid_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _run_kmeans(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Run k-means from the initial `centroids`, and add each profile's `segment` and `distance` to its centroid.

    MLlib's Python API doesn't accept initial centroids. Each iteration is one aggregation with a row per segment.
    """
    mean = array(*(avg(col("profile")[i]) for i in range(len(centroids[0]))))
    prev_centroids = None
    while True:
        is_reassigned = (
            lit(True)
            if prev_centroids is None
            else col("segment") != _nearest_centroid(prev_centroids)
        )
        segments = (
            profiles.withColumn("segment", _nearest_centroid(centroids))
            .groupBy("segment")
            .agg(
                mean.alias("mean"),
                count("*").alias("n"),
                count_if(is_reassigned).alias("n_moved"),
            )
            .collect()
        )
        if sum(row.n_moved for row in segments) <= CONVERGENCE_THRESHOLD * sum(
            row.n for row in segments
        ):
            distance = sqrt(get(_centroid_distances(centroids), col("segment")))
            return profiles.withColumn(
                "segment", _nearest_centroid(prev_centroids)
            ).withColumn("distance", distance)
        means = {row.segment: row.mean for row in segments}
        prev_centroids, centroids = centroids, [
            means.get(i, centroid) for i, centroid in enumerate(centroids)
        ]


def segment_customers(
    purchase_lines: DataFrame, categories: Sequence[int], n_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster the customers with enough `customer_lines` by their share of lines in each of the sorted `categories`.

    Centroids are initialized from the most common top categories, and k-means can only reduce the within-cluster
    variance of that grouping.
    """
    counts = array(
        *(count_if(col("category_id") == category) for category in categories)
    ).cast("array<bigint>")
    top_category = get(
        lit(categories).cast("array<bigint>"),
        array_position("counts", array_max("counts")) - 1,
    )
    profiles = materialize(
        purchase_lines.groupBy("customer_id")
        .agg(count("*").alias("n_lines"), counts.alias("counts"))
        .filter(col("n_lines") >= MIN_PROFILE_LINES)
        .select(
            "customer_id",
            "n_lines",
            top_category.alias("top_category_id"),
            transform("counts", lambda n: n / col("n_lines")).alias("profile"),
        )
    )
    mean = array(*(avg(col("profile")[i]) for i in range(len(categories))))
    groups = profiles.groupBy("top_category_id").agg(
        count("*").alias("n"), mean.alias("mean")
    )
    centroids = [
        row.mean
        for row in groups.orderBy(desc("n"), "top_category_id").take(n_segments)
    ]
    if not centroids:
        return profiles.withColumns({"segment": lit(0), "distance": lit(0.0)}).drop(
            "profile"
        )
    while len(centroids) < n_segments:
        max_sq_distance, profile = profiles.agg(
            F.max(struct(array_min(_centroid_distances(centroids)), "profile"))
        ).first()[0]
        if not max_sq_distance:
            break
        centroids.append(profile)
    return _run_kmeans(profiles, centroids).drop("profile")


@job
def customer_segments(
    spark: SparkSession, data_dir: str, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Cluster regular customers into six segments by the category distribution of their orders.

    The segments are used to target offers. Regular customers have at least five order lines, and `distance` measures
    how far each is from their segment's centroid. Profiles and centroids have one dimension per category, so a
    catalog with more than `max_categories` categories raises a ValueError.
    """
    tables = open_tables(spark, data_dir)
    products = tables["products"]
    categories = sorted(
        row.category_id
        for row in products.select("category_id").distinct().take(max_categories + 1)
    )
    if len(categories) > max_categories:
        raise ValueError(
            f"The products have more than {max_categories} categories; raise max_categories"
        )
    return segment_customers(
        customer_lines(tables["order_headers"], tables["order_details"], products),
        categories,
    )
