"""Tests that source mixing meets exact word targets using full, evenly interleaved blocks. All texts are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import DOCUMENTS_SCHEMA, create_df, generate_prose, extract_words
from tests.support import collect_sorted_rows
from tillflow.llm.mixing import (
    mix_sources,
    get_mixed_documents,
    assign_round_robin_weights,
)

BLOCK_SIZE = 32
WEIGHTS_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})
# In code point order, the source weights are B 3, a 1, b 2, é 3 and null 1. With a budget of 1.5 * 16,105 words, é hits
# its cap immediately and B after the first redistribution, leaving 18,147.5 words for a total weight of 4.
DOC_SIZES_BY_SOURCE = {
    "B": [100] * 30,
    "a": [7, 93] * 40,
    "b": [5000, 0, 100],
    "é": [5],
    None: [40] * 100,
}
TARGETS_BY_SOURCE = {"B": 6000, "a": 4536.875, "b": 9073.75, "é": 10, None: 4536.875}


@pytest.fixture(scope="module")
def rows():
    doc_sizes = [
        (source, size)
        for source, sizes in DOC_SIZES_BY_SOURCE.items()
        for size in sizes
    ]
    return [
        (n, generate_prose(n, size) if size else None, None, source)
        for n, (source, size) in enumerate(doc_sizes)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    return mix_sources(
        docs,
        assign_round_robin_weights(docs, [3, 1, 2]),
        total_share=1.5,
        block_words=BLOCK_SIZE,
    )


def test_sources_meet_capped_targets_within_two_epochs(rows, mix):
    assert dict(
        collect_sorted_rows(mix.sizes.select("source", "target").distinct())
    ) == pytest.approx(TARGETS_BY_SOURCE)
    sampled_words = [
        (doc_id, epoch, word_index)
        for _, _, doc_id, epoch, first_word, n_words in collect_sorted_rows(mix.pieces)
        for word_index in range(first_word, first_word + n_words)
    ]
    assert len(set(sampled_words)) == len(sampled_words) and {
        epoch for _, epoch, _ in sampled_words
    } == {0, 1}
    assert Counter(rows[doc_id][3] for doc_id, _, _ in sampled_words) == {
        name: round(n) for name, n in TARGETS_BY_SOURCE.items()
    }


def test_slots_are_full_blocks_and_every_prefix_preserves_source_proportions(rows, mix):
    offsets_by_slot = defaultdict(list)
    source_by_slot = {}
    for slot, offset, doc_id, _, _, n_words in sorted(collect_sorted_rows(mix.pieces)):
        offsets_by_slot[slot] += range(offset, offset + n_words)
        assert source_by_slot.setdefault(slot, rows[doc_id][3]) == rows[doc_id][3]
    assert all(
        offsets == list(range(len(offsets))) for offsets in offsets_by_slot.values()
    )
    assert sum(
        len(offsets) < BLOCK_SIZE for offsets in offsets_by_slot.values()
    ) <= len(TARGETS_BY_SOURCE)
    prefix_counts = Counter()
    total_counts = Counter(source_by_slot.values())
    for prefix_length, source in enumerate(source_by_slot.values(), 1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[name] - prefix_length * n / len(offsets_by_slot)) < 4
            for name, n in total_counts.items()
        )


def test_mix_is_independent_of_partitioning_duplicates_and_column_name_collisions(
    spark, rows, mix
):
    docs = create_df(
        spark, [*rows, *rows[:5], (None, "no id", None, "a")], DOCUMENTS_SCHEMA
    ).repartition(7)
    docs = docs.withColumns({"size": lit(1), "epoch": lit("clash"), "key": lit(2)})
    recomputed_mix = mix_sources(
        docs,
        assign_round_robin_weights(docs, [3, 1, 2]),
        total_share=1.5,
        block_words=BLOCK_SIZE,
    )
    assert collect_sorted_rows(recomputed_mix.pieces) == collect_sorted_rows(mix.pieces)
    mixed_rows = collect_sorted_rows(
        get_mixed_documents(docs, recomputed_mix).select(
            "doc_id", "text", "n_words", "size"
        )
    )
    assert all(
        rows[n][1].startswith(text) and len(extract_words(text)) == n_words
        for n, text, n_words, _ in mixed_rows
    )
    assert sum(n_words for _, _, n_words, _ in mixed_rows) == sum(
        map(round, TARGETS_BY_SOURCE.values())
    )


def test_excludes_sources_without_positive_weight_and_caps_the_rest(spark, rows):
    weights = create_df(
        spark, [("B", 1.0), ("a", None), ("b", -1.0), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    mix = mix_sources(
        create_df(spark, rows, DOCUMENTS_SCHEMA), weights, total_share=1, max_epochs=1.5
    )
    assert collect_sorted_rows(
        mix.pieces.join(mix.sizes, "doc_id").groupBy("source").sum("n_words")
    ) == [("B", 4500)]
