"""Tests that the Jaccard join finds the same connected components as brute force. All texts are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_df,
    generate_prose,
    extract_words,
)
from tests.support import collect_sorted_rows
from tillflow.llm import jaccard_join
from tillflow.llm.jaccard_join import drop_near_duplicates, jaccard_clusters
from tillflow.session import settings


def shingles(text: str | None, width: int) -> frozenset:
    words = extract_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_clusters(
    texts: list[str | None], width: int, percent: int
) -> tuple[list[frozenset], list[int]]:
    shingle_sets, component_ids = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return shingle_sets, component_ids


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts of varying length by editing earlier ones, so similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    shared_passage = generate_prose(99, 30).split()
    texts = []
    for length in (1, 3, 6, 10, 17, 33, 60, 150, 400):
        variants = [
            generate_prose(seed + length, length).split()
            + shared_passage * (length > 30)
        ]
        for _ in range(24):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 40)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 2)] = [
                    f"w{rng.randrange(9)}"
                ] * rng.randint(0, 2)
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 50), (2, 100)])
def test_components_match_brute_force(spark, width, percent):
    texts = [*make_near_duplicate_texts(percent), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    shingle_sets, expected_components = brute_force_clusters(texts, width, percent)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1" if width == 4 else "10m"}
    ):
        clusters = jaccard_clusters(documents(spark, texts), width, percent)
    results = collect_by_doc_id(clusters.members)
    assert [results[n]["n_shingles"] for n in range(len(texts))] == list(
        map(len, shingle_sets)
    )
    assert [
        results[n]["component_id"] for n in range(len(texts))
    ] == expected_components
    for a, b, jaccard in collect_sorted_rows(clusters.links):
        assert jaccard == pytest.approx(
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
        )


def test_every_link_option_returns_all_similar_pairs_of_distinct_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SHINGLES", 4000)
    texts = make_near_duplicate_texts(seed=3)
    first_doc_id_by_set = {
        shingles(text, 3): doc_id
        for doc_id, text in reversed([*enumerate(texts)])
        if text
    }
    expected = [
        sorted((first_doc_id_by_set[left], first_doc_id_by_set[right]))
        for left, right in combinations(first_doc_id_by_set, 2)
        if 100 * len(left & right) >= 70 * len(left | right)
    ]
    links = jaccard_clusters(
        documents(spark, texts), width=3, percent=70, every_link=True
    ).links
    assert sorted(map(sorted, collect_sorted_rows(links.select("a", "b")))) == sorted(
        expected
    )


def test_link_count_is_linear_in_cluster_size(spark):
    words = generate_prose(1, 300).split()
    near_duplicates = [
        " ".join([*words[:position], f"edit{position}", *words[position + 1 :]])
        for position in range(300)
    ]
    clusters = jaccard_clusters(
        documents(spark, near_duplicates + near_duplicates[:1] * 500)
    )
    assert collect_sorted_rows(clusters.members.groupBy("component_id").count()) == [
        (0, 800)
    ]
    assert clusters.links.count() < 2 * len(near_duplicates)


def test_verifies_few_candidate_pairs_for_long_texts_below_threshold(
    spark, monkeypatch
):
    rng = random.Random(0)
    template = generate_prose(1, 2000).split()
    candidate_counts = []
    texts = []
    for doc_id in range(200):
        edit_positions = set(rng.sample(range(2000), rng.randint(26, 42)))
        texts.append(
            " ".join(
                f"w{doc_id}" if position in edit_positions else word
                for position, word in enumerate(template)
            )
        )
    texts += [f"{text} more" for text in texts[:20]]

    def count_and_verify(pairs, *args, original_verify=jaccard_join._verified):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    monkeypatch.setattr(jaccard_join, "_BLOCK_SHINGLES", 100_000)
    results = collect_by_doc_id(
        jaccard_clusters(documents(spark, texts), width=4, percent=85).members
    )
    assert [
        results[n]["component_id"] for n in range(len(texts))
    ] == brute_force_clusters(texts, 4, 85)[1]
    assert sum(candidate_counts) < 1.5 * len(texts)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = generate_prose(1, 200_000)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (None, "x"),
        (8, None),
        (9, None),
    ]
    docs = create_df(spark, [*rows, (7, "b"), (7, "a")], DOCUMENTS_SCHEMA).withColumn(
        "component_id", lit("mine")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(
        deduplicated_df.select("doc_id", F.right("text", lit(4)), "component_id")
    ) == [
        (3, "more", "mine"),
        (7, "a", "mine"),
        (8, None, "mine"),
        (9, None, "mine"),
    ]
