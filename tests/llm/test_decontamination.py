"""Tests of the FM-index against naive search, and of span merging and removal. All texts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    collect_by_doc_id,
    documents,
    create_df,
    generate_prose,
    extract_words,
)
from tests.support import collect_sorted_rows
from tillflow.llm.decontamination import decontaminate
from tillflow.llm.fm_index import PADDING, FMIndex, suffix_array
from tillflow.llm.words import ALPHANUMERIC_WORD_PATTERN

token_sequences = st.lists(st.integers(1, 5), max_size=150)


@given(token_sequences)
def test_suffix_array_is_sorted(tokens):
    terminated = [*tokens, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )


@given(
    token_sequences,
    st.lists(st.lists(st.integers(0, 9), min_size=1, max_size=3), min_size=1),
    st.integers(1, 9),
)
def test_fm_index_locates_all_occurrences(tokens, phrases, sample_interval):
    padded = np.array([phrase + [PADDING] * (3 - len(phrase)) for phrase in phrases])
    matches = FMIndex(np.array(tokens, np.int32), sample_interval).locate(padded)
    assert sorted(zip(*matches)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(tokens))
        if tokens[start : start + len(phrase)] == phrase
    ]


def test_merges_and_removes_spans_within_each_document(spark):
    docs = documents(
        spark, ["Keep. A b c d; é f! Keep a b c", "a b c", "d é", "f x a-b-c", None]
    )
    benchmark = create_df(
        spark,
        [(2, "a b c d"), (10, "É f"), (11, "é f"), (None, "x")],
        SCHEMAS["benchmark"],
    )
    rows_by_id = collect_by_doc_id(decontaminate(docs, benchmark, window=3))
    assert [
        [tuple(span.values()) for span in rows_by_id[n]["spans"]] for n in range(5)
    ] == [
        [(1, 6, 6, 19), (8, 3, 26, 31)],
        [(0, 3, 0, 5)],
        [],
        [(1, 4, 2, 9)],
        [],
    ]
    assert [rows_by_id[n]["clean_text"] for n in range(5)] == [
        "Keep. ! Keep ",
        "",
        "d é",
        "f ",
        None,
    ]
    assert [rows_by_id[n]["item_ids"] for n in range(5)] == [
        ["11", "2"],
        ["2"],
        [],
        ["2"],
        [],
    ]


@pytest.mark.parametrize(
    "limits", [{"shard_bytes": 300}, {"shard_bytes": 2000, "max_benchmark_bytes": 500}]
)
def test_result_is_independent_of_sharding_and_benchmark_chunking(spark, limits):
    items = [generate_prose(seed, 40) for seed in range(5)]
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(
                f"{generate_prose(9, 30)} {a} {b[50:]} end"
                for a in items
                for b in items
            ),
        ],
    )
    benchmark = create_df(spark, list(enumerate(items)), SCHEMAS["benchmark"])
    sharded_df = decontaminate(docs, benchmark, **limits)
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        decontaminate(docs, benchmark)
    )
    assert sharded_df.inputFiles() == []


def test_removes_matches_created_by_earlier_removals(spark):
    benchmark = create_df(spark, [(1, "a b c"), (2, "x y z")], SCHEMAS["benchmark"])
    result_df = decontaminate(
        documents(spark, ["Keep a x a b c y z b c this"]), benchmark, window=3
    )
    assert collect_sorted_rows(result_df.select("n_hit", "item_ids", "clean_text")) == [
        (3, ("1",), "Keep  this")
    ]


def test_finds_passage_at_end_of_long_text(spark):
    item = generate_prose(1, 25, "de")
    filler = generate_prose(2, 500) * 800
    result_df = decontaminate(
        documents(spark, [f"{filler} {item}"]),
        create_df(spark, [(1, item)], SCHEMAS["benchmark"]),
    )
    [(n_words, n_hit, is_removed)] = collect_sorted_rows(
        result_df.select("n_words", "n_hit", col("clean_text") == f"{filler} .")
    )
    assert (n_words, n_hit, is_removed) == (
        len(extract_words(filler, ALPHANUMERIC_WORD_PATTERN)) + 25,
        25,
        True,
    )


def test_empty_benchmark_preserves_duplicate_rows_and_extra_columns(spark):
    docs = documents(spark, ["a b"]).withColumns({"N_HIT": lit("clash"), "a.b": lit(1)})
    result_df = decontaminate(
        docs.union(docs), create_df(spark, [], SCHEMAS["benchmark"])
    )
    assert (
        collect_sorted_rows(result_df.select("n_hit", "`a.b`", "clean_text"))
        == [(0, 1, "a b")] * 2
    )
