"""Tests that the pruned vector search matches brute-force pairwise scoring. All vectors are synthetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.samples import SCHEMAS, create_df
from tests.support import collect_sorted_rows
from tillflow.llm.angular_index import (
    HIGHEST,
    LOWEST,
    AngularIndex,
    VectorSearcher,
    compute_norms_and_angles,
    fit_directions,
)
from tillflow.llm.hard_negatives import SearchConfig, mine_hard_negatives


def brute_force_triples(rows: list[tuple], every: int) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and abs(256 * x) < 2**63 for x in vector
        ):
            row = label, [math.floor(256 * float(np.float32(x))) for x in vector]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triples = []
    for anchor, (label, vector) in (
        (vec_id, row) for vec_id, row in valid_rows.items() if vec_id % every == 0
    ):
        scores = {
            other: sum(a * b for a, b in zip(vector, row[1]))
            for other, row in valid_rows.items()
            if other != anchor
        }
        ranked = sorted(
            (n for n in scores if LOWEST <= scores[n] <= HIGHEST),
            key=lambda n: (-scores[n], n),
        )
        for positive in [n for n in ranked if valid_rows[n][0] == label][:5]:
            pos_score = scores[positive]
            negatives = [
                n
                for n in ranked
                if valid_rows[n][0] != label
                and 80 * pos_score <= 100 * scores[n] <= 100 * pos_score
            ]
            triples += [
                (anchor, positive, rank, n, pos_score, scores[n])
                for rank, n in enumerate(negatives[:5], 1)
            ]
    return sorted(triples, key=repr)


def make_clustered_vectors(n_rows: int, width: int, cluster_std: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(6, width))[
        rng.integers(6, size=n_rows)
    ] + cluster_std * rng.normal(size=(n_rows, width))


def build_index(vectors: np.ndarray) -> AngularIndex:
    norms, angles = compute_norms_and_angles(vectors, fit_directions(vectors[:500], 8))
    return AngularIndex(np.arange(len(vectors)), vectors, norms, angles.T.copy())


@pytest.mark.parametrize("width", [1, 2, 64])
def test_bounds_hold_for_parallel_opposite_and_zero_vectors(width):
    vectors = np.floor(make_clustered_vectors(200, width, 0.2) * 256).astype(np.int64)
    index = build_index(
        np.concatenate([vectors, -vectors, 100_000 * vectors, 0 * vectors[:1]])
    )
    for row, vector in enumerate(index.vectors):
        lower, upper = index.bounds(index.norms[row], index.angles[:, row])
        assert (
            (lower <= index.vectors @ vector) & (index.vectors @ vector <= upper)
        ).all()


def test_search_prunes_most_rows_in_other_clusters():
    index = build_index(
        np.floor(make_clustered_vectors(6000, 64, 0.2) * 256).astype(np.int64)
    )
    searcher = VectorSearcher(
        index, index.vectors[0], index.norms[0], index.angles[:, 0], np.ones(6000, bool)
    )
    ids, _ = searcher.best(LOWEST, HIGHEST, 5)
    assert (
        ids.tolist()
        == np.argsort(-(index.vectors @ index.vectors[0]), kind="stable")[:5].tolist()
    )
    assert searcher.n_scored < 1500


@pytest.mark.parametrize(
    "layout",
    [SearchConfig(), SearchConfig(3, 20, 300)],
    ids=["one block", "many blocks"],
)
def test_triples_match_brute_force_with_ties_and_edge_cases(spark, layout):
    rng = random.Random(0)
    rows = [
        (n - 20, vector, rng.randrange(3))
        for n, vector in enumerate(make_clustered_vectors(200, 5, 0.5).tolist())
    ]
    rows += [(200 + n, [0.5] * 5, n % 2) for n in range(100)]
    edge_cases = [
        None,
        [],
        [0.0] * 5,
        [1.0, None],
        [math.nan] * 5,
        [math.inf],
        [1.0],
        [0.4] * 9,
        [1e30],
        [3e7] * 5,
        [2e7] * 5,
    ]
    rows += [(300 + 10 * n, vector, 1) for n, vector in enumerate(edge_cases)]
    rows += [
        (None, [1.0] * 5, 0),
        (500, [1.0] * 5, None),
        (510, [1.0] * 5, 77),
        rows[20],
        (10, [-9.0] * 5, 0),
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("vector", "norm", "tile", "row")
    }
    embeddings_df = create_df(spark, rows, SCHEMAS["embeddings"]).withColumns(
        conflicting_columns
    )
    expected = brute_force_triples(rows, every=10)
    assert len(expected) > 400
    assert (
        collect_sorted_rows(
            mine_hard_negatives(embeddings_df, col("vec_id") % 10 == 0, layout=layout)
        )
        == expected
    )
