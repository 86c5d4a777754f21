"""Tests for the unigram baseline and the context mixing language model. All texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    extract_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillflow.llm import context_mixing
from tillflow.llm.context_mixing import MixerConfig, context_mixing_scores
from tillflow.llm.unigram import unigram_scores

CORPUS = [generate_prose(seed, 400) for seed in range(40)]


@pytest.mark.parametrize(
    "common_share", [0, 0.004, 1], ids=["all broadcast", "some joined", "all joined"]
)
def test_unigram_scores_match_reference(spark, common_share):
    texts = [*EDGE_CASE_TEXTS, *CORPUS[:9], *EDGE_CASE_TEXTS, CORPUS[0] * 1000]
    tokens = [[*extract_words(text), None] for text in texts]
    counts = Counter(token for doc_tokens in tokens[1::2] for token in doc_tokens)
    results = collect_by_doc_id(
        unigram_scores(documents(spark, texts), col("doc_id") % 2 == 1, common_share)
    )
    for doc_id, doc_tokens in enumerate(tokens):
        score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        n_in_vocab = sum(token in counts for token in doc_tokens)
        assert list(results[doc_id].values())[1:] == [
            len(doc_tokens),
            n_in_vocab,
            counts.total(),
            pytest.approx(score),
        ]


def test_ngrams_contain_each_byte_with_its_preceding_context():
    grams, bounds = context_mixing._extract_grams(
        pa.array(["Ab \t c", None, " é"]), order=3
    )
    gram_bytes = [int(gram).to_bytes(4) for gram in grams]
    assert bounds.tolist() == [0, 6, 7, 11]
    assert gram_bytes[:7] == [
        b"   a",
        b"  ab",
        b" ab ",
        b"ab c",
        b"b c ",
        b" c \n",
        b"   \n",
    ]
    assert gram_bytes[-1] == "é \n".encode()


def test_next_byte_probabilities_sum_to_one():
    grams, counts = np.unique(
        context_mixing._extract_grams(pa.array(CORPUS), order=5)[0], return_counts=True
    )
    model = context_mixing._ShardModel(MixerConfig(), {0: np.ones((8, 2), np.float32)})
    for batch in zip(np.array_split(grams, 20), np.array_split(counts, 20)):
        model.learn(*batch)
    for context in (b" ther", b"ing. ", b"\xff\0q7z"):
        next_bytes = int.from_bytes(context) << 8 | np.arange(256)
        assert (2 ** -model.cost(next_bytes)).sum() == pytest.approx(1)


def test_held_out_prose_has_fewer_bits_per_byte_than_shuffled_or_foreign_text(spark):
    held_out_text = generate_prose(100, 400)
    eval_texts = [
        held_out_text,
        "".join(random.Random(0).sample(held_out_text, len(held_out_text))),
        generate_prose(101, 400, "de"),
        None,
    ]
    scores = collect_by_doc_id(
        context_mixing_scores(
            documents(spark, eval_texts + CORPUS), col("doc_id") >= len(eval_texts)
        )
    )
    # The generated text has an entropy of about 1.45 bits per byte.
    assert 1.3 < scores[0]["bits_per_byte"] < 1.9
    assert min(scores[1]["bits_per_byte"], scores[2]["bits_per_byte"]) > 5
    assert (scores[0]["n_bytes"], scores[3]["n_bytes"]) == (len(held_out_text) + 2, 1)


def test_scores_are_independent_of_held_out_rows_partitioning_task_size_and_broadcast(
    spark, monkeypatch
):
    is_training = col("doc_id") < len(CORPUS)
    expected_df = context_mixing_scores(documents(spark, CORPUS), is_training)
    monkeypatch.setattr(context_mixing, "_GRAMS_PER_TASK", 1000)
    extended_docs = documents(
        spark, CORPUS + [generate_prose(7, 3000, "de"), *EDGE_CASE_TEXTS]
    ).repartition(5)
    result_df = context_mixing_scores(extended_docs, is_training, common_share=1e-4)
    assert_same_rows(
        collect_sorted_rows(result_df.filter(is_training)),
        collect_sorted_rows(expected_df),
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs = documents(spark, ["some words", None]).withColumns(
        {"bits": lit("clash"), "key": lit(1)}
    )
    scores = context_mixing_scores(docs.union(docs), lit(None).cast("boolean"))
    assert_same_rows(
        collect_sorted_rows(scores), [(0, 12, 96.0, 8.0), (1, 1, 8.0, 8.0)] * 2
    )
