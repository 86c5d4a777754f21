"""Tests that only failing lines are removed and documents losing too much text are rejected. Generated texts are synthetic."""

from __future__ import annotations

import textwrap

from pyspark.sql.functions import avg, col, lit

from tests.llm.samples import collect_by_doc_id, documents, generate_prose
from tests.support import collect_sorted_rows
from tillflow.llm.line_rules import clean_lines
from tillflow.llm.queries import line_quality, read_table

FAILING_LINES = {
    "Home | News | Contact us.": "navigation",
    "BUY!! NOW!! CHEAP!!": "noise",
    "This site uses cookies.": "boilerplate",
    "tags cloud words": "unpunctuated",
}
PASSING_LINES = [
    "Yes.",
    "",
    " \r",
    "It rose 5% to $3. Then it fell",
    "雨です。",
    "The privacy policy " + generate_prose(1, 60)[:190],
]


def test_each_rule_removes_only_matching_lines(spark):
    body = generate_prose(2, 200)
    [row] = collect_by_doc_id(
        clean_lines(
            documents(spark, ["\n".join([*FAILING_LINES, *PASSING_LINES, body])])
        )
    ).values()
    assert [tuple(line.values()) for line in row["removed_lines"]] == list(
        enumerate(FAILING_LINES.values())
    )
    assert (row["clean_text"], row["kept"]) == ("\n".join([*PASSING_LINES, body]), True)


def test_preserves_wrapped_prose_unless_sentence_is_unterminated(spark):
    unpunctuated_text = " ".join(generate_prose(1, 80).replace(".", "").split())
    texts = [
        textwrap.fill(f"{unpunctuated_text}. {unpunctuated_text}.", width)
        for width in (40, 70, 120)
    ]
    results = collect_by_doc_id(
        clean_lines(
            documents(
                spark, [*texts, f"{textwrap.fill(unpunctuated_text)}\n\nThe end."]
            )
        )
    )
    assert [results[n]["clean_text"] for n in range(4)] == [*texts, "\nThe end."]


def test_rejects_documents_by_removed_fraction_length_or_repetition(spark):
    menu = " | ".join(generate_prose(3, 60).split())
    texts = [
        f"{generate_prose(1, 60)}\n{menu}",
        generate_prose(1, 49),
        generate_prose(1, 50),
        generate_prose(1, 40) + " " + generate_prose(1, 40),
        None,
        "",
    ]
    results = collect_by_doc_id(clean_lines(documents(spark, texts)))
    assert [(results[n]["base_failed"], results[n]["kept"]) for n in range(6)] == [
        (False, False),
        (True, False),
        (False, True),
        *[(True, False)] * 3,
    ]
    assert (results[4]["clean_text"], results[5]["clean_text"]) == (None, "")


def test_counts_all_words_in_long_repetitive_text(spark):
    docs = documents(spark, ["first " + "la la li " * 100_000 + "last"]).withColumn(
        "kept", lit("clash")
    )
    result_df = clean_lines(docs.union(docs)).select(
        "n_words", "n_repeat_words", "kept"
    )
    assert collect_sorted_rows(result_df) == [(300_002, 300_000, False)] * 2


def test_line_quality_matches_labels_without_shuffle_or_python_udfs(spark, small_dir):
    quality_df = line_quality(spark, small_dir)
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    labelled_df = quality_df.filter(col("n_words") >= 50).join(
        read_table(spark, small_dir, "labels"), "doc_id"
    )
    assert (
        labelled_df.agg(
            avg((col("kept") == (col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.98
    )
