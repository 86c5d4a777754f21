"""Tests that the containment join finds every pair and license notices are located correctly. All documents are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, size

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_df,
    generate_prose,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillflow.llm.containment_join import containment_join
from tillflow.llm.licenses import LICENSE_TEMPLATES, scan_licenses


@pytest.mark.parametrize("percent", [35, 80, 100])
def test_containment_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    templates = [
        set(),
        {29},
        *(set(rng.sample(range(30), rng.randint(2, 14))) for _ in range(25)),
    ]
    token_sets = [rng.sample(range(30), rng.randint(0, 30)) for _ in range(300)]
    df = create_df(
        spark,
        list(enumerate(token_sets)),
        pa.schema({"id": pa.int64(), "tokens": pa.list_(pa.int32())}),
    )
    expected = [
        (row_id, template_id, len(template & set(tokens)) / len(template))
        for row_id, tokens in enumerate(token_sets)
        for template_id, template in enumerate(templates)
        if template and 100 * len(template & set(tokens)) >= percent * len(template)
    ]
    assert_same_rows(
        collect_sorted_rows(containment_join(df, templates, percent)), expected
    )


def test_matches_wrapped_and_reworded_notices_but_not_scattered_words(spark):
    texts = [
        "Intro.\n# Permission is hereby granted, free of charge,\r\n# to any person obtaining a copy of this library.",
        "Licensed under the.\nApache.\n\nLicense, Version 2.0",
        f"{generate_prose(1, 300_000)}\nLicensed under CC BY-NC 4.0.",
        "It ends in MIT",
        "license comes first here",
    ]
    results = collect_by_doc_id(scan_licenses(documents(spark, texts)))
    assert results[0]["matches"] == [
        {"first_word": 1, "n_words": 16, "label": "mit", "containment": 14 / 15}
    ]
    assert (results[1]["matches"], results[1]["mentions"]) == (
        [],
        [{"first_word": 3, "label": "apache"}],
    )
    assert [
        (match["first_word"], match["label"]) for match in results[2]["matches"]
    ] == [(300_000, "cc-by-nc")]
    assert results[3]["mentions"] == results[4]["mentions"] == []


def test_notices_match_exact_license_and_not_more_permissive_variants(spark):
    expected_labels = {
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
        "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "CC BY-NC-ND 4.0": ["cc-by-nc-nd"],
        "CC BY-SA 3.0": ["cc-by-sa"],
        "Creative Commons Attribution 4.0 International, https://creativecommons.org/licenses/by/4.0/": [
            "cc-by"
        ],
        "Text under CC BY-ND 2.0, code under the GNU Affero General Public License": [
            "agpl",
            "cc-by-nd",
        ],
        "Send a cc by mail": [],
        **{text: [label] for label, text in LICENSE_TEMPLATES},
    }
    results = collect_by_doc_id(scan_licenses(documents(spark, list(expected_labels))))
    assert {
        text: [match["label"] for match in results[n]["matches"]]
        for n, text in enumerate(expected_labels)
    } == expected_labels


def test_returns_one_result_per_row_for_edge_cases_and_duplicates(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "All rights reserved"]).withColumns(
        {"row": lit(1), "matches": lit(2)}
    )
    null_id_docs = docs.withColumn("doc_id", lit(None).cast("long"))
    counts_df = (
        scan_licenses(null_id_docs.union(null_id_docs)).groupBy(size("matches")).count()
    )
    assert collect_sorted_rows(counts_df) == [(0, 2 * len(EDGE_CASE_TEXTS)), (1, 2)]


def test_empty_templates_and_phrases_return_no_matches(spark):
    assert collect_sorted_rows(
        scan_licenses(documents(spark, ["MIT License"]), [], [])
    ) == [(0, 2, (), ())]
