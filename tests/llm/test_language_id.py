"""Tests for CRF forward-backward and for tagging held-out and code-switched text. Generated texts are synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    create_df,
    generate_prose,
)
from tests.support import collect_sorted_rows
from tillflow.llm import crf as crf_module
from tillflow.llm.arrays import lengths_to_bounds
from tillflow.llm.crf import ChainCRF, WordFeatures, fit_crf
from tillflow.llm.language_id import (
    N_FEATURES,
    UNDETERMINED,
    LanguageTagger,
    fit_tagger,
    tag_languages,
)
from tillflow.llm.queries import document_languages, read_table


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_prose(seed, 300, lang), lang)
        for lang in SYLLABLES
        for seed in range(12)
    ]
    return create_df(
        spark,
        [*rows, (1, None, "xx"), (2, "123", "yy"), (3, "unlabelled", None)],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def tagger(labelled):
    return fit_tagger(labelled, sample_bytes=30_000)


@pytest.mark.parametrize("chunk_words", [1, 2, 1024])
def test_expectations_match_brute_force(monkeypatch, chunk_words):
    monkeypatch.setattr(crf_module, "_CHUNK_WORDS", chunk_words)
    rng = np.random.default_rng(0)
    bounds = lengths_to_bounds(np.array([2, 0, 5, 1, 5, 3]))
    scores = rng.normal(size=(bounds[-1], 3))
    crf = ChainCRF(np.zeros((3, 1)), rng.normal(size=(3, 3)))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for start, end in zip(bounds, bounds[1:]):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        positions = np.arange(start, end)
        path_weights = np.exp(
            [
                scores[positions, path].sum()
                + crf.transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual_marginals, actual_transition_counts = crf.expectations(scores, bounds)
    assert np.allclose(actual_marginals, marginals) and np.allclose(
        actual_transition_counts, transition_counts
    )
    assert np.allclose(crf.marginals(scores, bounds), marginals)


def test_training_uses_every_word_of_large_sample():
    words = np.arange(500_000)
    crf = fit_crf(
        WordFeatures(words, np.arange(len(words) + 1)),
        words,
        words // 7 % 2,
        (2, len(words)),
    )
    assert crf.weights.any(axis=0).all()


def test_ties_resolve_to_first_language(spark):
    untrained_tagger = LanguageTagger(
        ["de", "en"], [], ChainCRF(np.zeros((2, N_FEATURES)), np.zeros((2, 2)))
    )
    assert collect_sorted_rows(
        tag_languages(documents(spark, ["a b"]), untrained_tagger).select(
            "lang_pred", "score"
        )
    ) == [("de", 0.5)]


def test_predicts_language_of_held_out_documents(spark, small_dir):
    predictions_df = document_languages(spark, small_dir).join(
        read_table(spark, small_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg((col("lang") == col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )


def test_detects_language_switches_at_word_level(spark, tagger):
    parts = [
        (generate_prose(50, 20, "de"), "de"),
        (generate_prose(51, 60, "en"), "en"),
        (generate_prose(52, 20, "ru").upper(), "ru"),
    ]
    text = " ".join(part for part, _ in parts)
    [row] = collect_by_doc_id(tag_languages(documents(spark, [text]), tagger)).values()
    spans = [
        (text.encode()[start:end].decode(), lang)
        for start, end, _, lang in map(dict.values, row["lang_spans"])
    ]
    assert spans == [(part.removesuffix("."), lang) for part, lang in parts]
    assert (row["lang_pred"], row["score"]) == ("en", pytest.approx(0.6, abs=0.01))


def test_learned_transitions_favor_same_language(tagger):
    assert tagger.languages == ["de", "en", "ru"]
    assert (tagger.crf.transitions.argmax(axis=1) == np.arange(3)).all()


def test_training_is_deterministic_across_row_orders(labelled, tagger):
    refitted_tagger = fit_tagger(labelled.repartition(5, "text"), sample_bytes=30_000)
    assert np.array_equal(refitted_tagger.crf.weights, tagger.crf.weights)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, tagger
):
    texts = [
        None,
        "",
        "12 € … \U0001f600",
        generate_prose(1, 20_000, "en") + generate_prose(2, 30_000, "de"),
    ]
    docs = documents(spark, texts).withColumn("score", lit("clash"))
    result_df = tag_languages(docs.union(docs), tagger).select(
        "doc_id", "lang_pred", F.round("score", 1)
    )
    assert collect_sorted_rows(result_df) == sorted(
        [*((n, UNDETERMINED, 0.0) for n in range(3)), (3, "de", 0.6)] * 2
    )


def test_returns_undetermined_without_training_labels(spark):
    docs = documents(spark, ["words"])
    assert collect_sorted_rows(
        tag_languages(docs, fit_tagger(docs)).select("lang_pred", "score")
    ) == [(UNDETERMINED, 0.0)]
