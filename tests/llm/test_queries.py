"""Test the queries against their reference SQL and on edge-case and empty tables. All texts are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    generate_prose,
    extract_words,
    write_tables,
)
from tillflow.llm import queries
from tillflow.session import settings
from tillflow.statements import load_expected_sql

QUERIES_WITH_SQL = {
    queries.benchmark_overlap: "benchmark_overlap",
    queries.license_labels: "license_mentions",
    queries.url_verdicts: "url_verdicts",
    queries.similar_document_groups: "similar_document_groups",
    queries.line_quality: "quality_measures",
    queries.phrase_collocations: "phrase_collocations",
    queries.hard_negatives: "hard_negatives",
}
QUERIES_WITHOUT_SQL = [
    queries.language_model_scores,
    queries.document_languages,
    queries.source_mix,
    queries.quality_selection,
    queries.personal_data_spans,
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    benchmark_text = generate_prose(1, 30)
    long_text = generate_prose(2, 4000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " end",
        f"{generate_prose(3, 20)} {benchmark_text.upper()} {generate_prose(4, 9)} {benchmark_text[:70]}",
        "MIT\nlicense, mit-LICENSE; the General  Public License and an apache licensee",
        "a b a b a b a\na b\n\na b\n a b",
        "#*$%&|<> ONE two",
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        "http://net",
        "http://net/",
        "HTTP://WWW.Example.NET/en/x?q=/de/#a",
        "https://example.net/EN/",
        "https://badexample.net/en/",
        "https://example.com/de",
        "https://a.b.example.com/de/?u=http://org/fr/",
        "x://org#/fr/",
        "https://example.net:443/en/",
        "://.org/fr/\n",
        "http://" + "a." * 5000 + "net" + "/" * 5000,
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=[
            (7 * n - 20, text, ["en", None][n % 2], [None, "a", "b"][n % 3])
            for n, text in enumerate(texts)
        ],
        benchmark=[
            (9, benchmark_text),
            (10, benchmark_text),
            (10, benchmark_text),
            (2, "one"),
            (3, None),
            (4, "..."),
            (None, "a b a"),
        ],
        labels=[(-20, None), (106, 1), (127, 0)],
        pages=[(n, url, None) for n, url in enumerate(urls + urls)],
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_reference_sql(
        query(spark, data_dir), load_expected_sql(QUERIES_WITH_SQL[query]), data_dir
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=lambda query: query.__name__)
def test_query_without_sql_returns_one_row_per_edge_case_document(
    spark, odd_dir, query
):
    expected = sorted(
        queries.read_table(spark, odd_dir, "documents").select("doc_id").collect()
    )
    assert sorted((row.doc_id,) for row in query(spark, odd_dir).collect()) == expected


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_language_models_score_each_row_once_with_duplicate_or_null_ids(
    spark, tmp_path, threshold
):
    # ID 1 is held out, so the training set is only the 55 tokens of ID 2.
    rows = [
        *[(2, generate_prose(1, 10))] * 3,
        (2, generate_prose(2, 20)),
        (2, None),
        *[(None, generate_prose(3, 30))] * 2,
        (1, generate_prose(1, 10)),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        scored_rows = queries.language_model_scores(
            spark, write_tables(tmp_path, documents=rows)
        ).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in scored_rows) == Counter(
        (doc_id, len(extract_words(text)) + 1) for doc_id, text in rows
    )
    assert len(
        {(row.n_tokens, row.base_score, row.score) for row in scored_rows}
    ) == len({text for _, text in rows})
    assert {
        (row.held_out, row.train_tokens) for row in scored_rows if row.doc_id is None
    } == {(None, 55)}


@pytest.mark.parametrize(
    "query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL], ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
