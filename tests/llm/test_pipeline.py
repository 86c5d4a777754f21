"""Tests that each pipeline stage removes only the content it targets. All documents are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_prose,
    extract_words,
    write_tables,
)
from tillflow.llm.queries import read_table
from tillflow.scratch import materialize

CLEAN_DOCS = {number: generate_prose(number, 150) for number in range(30)}
PASSAGE = generate_prose(500, 60)
PLANTED_DOCS = {
    40: " | ".join(generate_prose(40, 150).split()),
    41: generate_prose(41, 150, "de"),
    42: CLEAN_DOCS[0],
    43: CLEAN_DOCS[1] + " One more.",
    44: f"{generate_prose(44, 150)}\n{PASSAGE}",
    45: PASSAGE,
    46: f"Home | Shop | Help\n{generate_prose(46, 150)}",
    47: generate_prose(47, 30_000),
}


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = {**CLEAN_DOCS, **PLANTED_DOCS, **dict(enumerate(EDGE_CASE_TEXTS, 100))}
    rows = [
        (n, text, None, [None, "a", "b"][n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    labels = [*((n, 1) for n in (*CLEAN_DOCS, 44, 45, 47)), (41, 0)]
    data_dir = write_tables(
        tmp_path, documents=rows + rows[5:6], benchmark=[(1, PASSAGE)], labels=labels
    )
    colliding_columns = {
        name: lit("mine")
        for name in ("kept", "selected", "n_hit", "clean_text", "size", "a.b")
    }
    docs = input_df = read_table(spark, data_dir, "documents").withColumns(
        colliding_columns
    )

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows_before = collect_by_doc_id(docs)
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        removed_ids.append(sorted(rows_before.keys() - collect_by_doc_id(docs).keys()))
    assert removed_ids == [
        [40, *range(100, 100 + len(EDGE_CASE_TEXTS))],
        [41],
        [42, 43],
        [45],
    ]
    remaining = collect_by_doc_id(docs)
    assert docs.count() == len(remaining)
    assert all(
        remaining[n]["text"] == text
        for n, text in {
            **CLEAN_DOCS,
            44: generate_prose(44, 150) + "\n.",
            46: generate_prose(46, 150),
        }.items()
    )
    assert all(
        row["n_chars"] == len(row["text"]) and row["kept"] == row["a.b"] == "mine"
        for row in remaining.values()
    )

    mixed_rows = (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).toArrow().to_pylist()
    )
    n_words = sum(len(extract_words(row["text"])) for row in remaining.values())
    assert (
        abs(sum(len(extract_words(row["text"])) for row in mixed_rows) - 1.5 * n_words)
        < 2
    )


@pytest.mark.parametrize(
    ("name", "keeps_wordless"),
    list(zip(dict(corpus_pipeline.STAGES), [False, False, True, True, False])),
)
def test_each_stage_handles_null_and_empty_texts_without_length_column(
    spark, tmp_path, name, keeps_wordless
):
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, CLEAN_DOCS[0]),
        (3, CLEAN_DOCS[0]),
        (None, None),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=rows,
        benchmark=[(1, PASSAGE), (None, None)],
        labels=[(0, 1), (3, 1)],
    )
    docs = read_table(spark, data_dir, "documents").drop("n_chars")
    remaining = collect_by_doc_id(
        dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    )
    assert remaining.keys() - {None} == ({0, 1, 2, 3} if keeps_wordless else {3})


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
