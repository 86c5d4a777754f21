"""Connected components and PageRank, implemented as iterative joins."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillflow.operators.joins import join_many_to_one
from tillflow.scratch import checkpoint, materialize, run_with_metrics, staging

_EDGE_COLUMNS = ("a", "b")
_STEPS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a `component`, identified by one of that component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the
    lowest hash. The graph shrinks by a constant factor per iteration regardless of its topology, so even long chains
    converge in few iterations.
    """
    with staging(edges.sparkSession) as stage:
        merge_mappings = []
        for iteration in count():
            edges, metrics = run_with_metrics(
                _deduplicate_edges(edges), stage, n=F.count("*")
            )
            if not metrics["n"]:
                break
            merge_mappings.append(
                stage(_find_min_hash_neighbours(edges, seed=iteration))
            )
            edges = _contract_edges(edges, merge_mappings[-1])

        # Replay the merges in reverse, giving each node the final label of the node it merged into.
        labels = (
            merge_mappings.pop() if merge_mappings else edges.toDF("node", "component")
        )
        for merge_mapping in reversed(merge_mappings):
            relabelled = join_many_to_one(
                merge_mapping, labels.toDF("component", "final"), "component", "left"
            )
            labels = stage(
                relabelled.select(
                    "node", coalesce("final", "component").alias("component")
                )
            )
        return materialize(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter(col("a") != col("b")).select(
        least(*_EDGE_COLUMNS), greatest(*_EDGE_COLUMNS)
    )
    return canonical_edges.toDF(*_EDGE_COLUMNS).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `component` it merges into: whichever of itself and its neighbours has the lowest hash."""
    hashed_endpoints = (
        struct(xxhash64(endpoint, lit(seed)).alias("lot"), col(endpoint).alias("id"))
        for endpoint in _EDGE_COLUMNS
    )
    candidates = edges.select(
        explode(array(*_EDGE_COLUMNS)).alias("node"),
        least(*hashed_endpoints).alias("lower"),
    )
    return candidates.groupBy("node").agg(F.min("lower")["id"].alias("component"))


def _contract_edges(edges: DataFrame, merge_mapping: DataFrame) -> DataFrame:
    for endpoint in _EDGE_COLUMNS:
        relabelled = join_many_to_one(
            edges, merge_mapping.withColumnRenamed("node", endpoint), endpoint
        )
        edges = relabelled.withColumn(endpoint, col("component")).drop("component")
    return edges


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges with `source`, `target` and `weight`. Scores sum to 1.

    Random jumps and transitions from dangling nodes are routed through a virtual hub node. Each iteration is then one
    join and one aggregation, with no global sum in between, so several iterations run as one Spark job.
    """
    uniform_prob = 1 / max(nodes.count(), 1)
    transitions = materialize(
        _build_transitions_with_hub(nodes, edges, damping, uniform_prob)
    )
    hub_mass = nodes.limit(1).select(_hub_node(nodes), lit((1 - damping) / damping))
    initial_mass = (
        nodes.select("node", lit(uniform_prob)).union(hub_mass).toDF("node", "mass")
    )
    initial_mass = initial_mass.withColumn("node", _place("node"))

    # The update is linear, so the per-iteration delta can be propagated along with the mass without an extra join.
    incoming_mass = _propagate_scores(initial_mass, transitions).select(
        "node", lit(0.0).alias("mass"), col("mass").alias("change")
    )
    mass = (
        initial_mass.withColumn("change", -col("mass"))
        .unionByName(incoming_mass)
        .groupBy("node")
        .agg(F.sum("mass").alias("mass"), F.sum("change").alias("change"))
    )
    is_real_node = col("node.id").isNotNull()
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            mass = _propagate_scores(mass, transitions)
        mass, metrics = run_with_metrics(
            mass,
            checkpoint,
            change=F.sum(F.abs("change")),
            on_nodes=F.sum(when(is_real_node, col("mass"))),
        )
        if not metrics["change"] or metrics["change"] < tolerance:
            score = col("mass") / lit(metrics["on_nodes"]).cast("double")
            return mass.filter(is_real_node).select(
                col("node.id").alias("node"), score.alias("score")
            )


def _hub_node(nodes: DataFrame) -> Column:
    return lit(None).cast(nodes.schema["node"].dataType)


def _place(node_col: str) -> Column:
    """Wrap a node id in a struct to get a null-safe join key, since the hub's id is null."""
    return struct(col(node_col).alias("id")).alias(node_col)


def _build_transitions_with_hub(
    nodes: DataFrame, edges: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Compute the probability (`chance`) of each `source` to `target` transition, including to and from the hub."""
    hub = _hub_node(nodes)
    out_weight = col("out_weight")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    edge_transitions = join_many_to_one(edges, out_weights, "source").select(
        "source", "target", col("weight") / out_weight * damping
    )
    to_hub = (
        nodes.toDF("source")
        .join(out_weights, "source", "left")
        .select("source", hub, when(out_weight.isNull(), 1.0).otherwise(1 - damping))
    )
    # A self-loop on the hub prevents oscillation without changing the relative scores.
    from_hub = nodes.select(hub, "node", lit(damping * uniform_prob))
    hub_self_loop = nodes.limit(1).select(hub, hub, lit(1 - damping))
    transitions = (
        edge_transitions.union(to_hub)
        .union(from_hub)
        .union(hub_self_loop)
        .toDF("source", "target", "chance")
    )
    return transitions.select(_place("source"), _place("target"), "chance")


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Propagate each `node`'s score columns along its outgoing transitions, weighted by probability."""
    return (
        transitions.join(scores.withColumnRenamed("node", "source"), "source")
        .groupBy(col("target").alias("node"))
        .agg(
            *(
                F.sum(col(name) * col("chance")).alias(name)
                for name in scores.columns
                if name != "node"
            )
        )
    )
