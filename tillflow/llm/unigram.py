"""Word-level unigram model with add-one smoothing, used as a baseline for evaluating other language models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from tillflow.llm.frames import workspace
from tillflow.llm.key_tables import HOT_KEY_FRACTION, count_keys, sum_over_keys
from tillflow.llm.words import WHITESPACE_WORD_PATTERN, split_words, hash_strings


def unigram_scores(
    docs: DataFrame, training: Column, common_share: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Score every row of `docs` with a unigram model fitted on the rows where `training` is true.

    Text is split on ASCII whitespace and lowercased (ASCII only), and tokens are identified by a 64-bit hash. An
    end-of-text token is appended, which is the only token of a null or empty text. Given N training tokens and a
    vocabulary of size V, a token seen c times has probability (c + 1) / (N + V + 1).

    Returns `doc_id`, `n_tokens`, `n_known` (tokens with c > 0), `train_tokens` (N) and `log10_probability` for each
    input row, including duplicates.
    """
    with workspace(docs.sparkSession) as stage:
        counts_df = stage(count_keys(docs, _tokenize, training))
        is_known = col("n_train") > 0
        n_train, vocab_size = counts_df.agg(
            coalesce(F.sum("n_train"), lit(0)), count_if(is_known)
        ).first()
        log10_p = log10((col("n_train") + 1) / (n_train + vocab_size + 1)).alias(
            "log10_p"
        )
        token_scores_df = counts_df.select(
            "key", "n_all", is_known.cast("double").alias("known"), log10_p
        )
        doc_scores_df = sum_over_keys(
            docs, _tokenize, token_scores_df, stage, common_share
        )
    return doc_scores_df.select(
        "doc_id",
        col("n_keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(n_train).cast("long").alias("train_tokens"),
        col("log10_p").alias("log10_probability"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, WHITESPACE_WORD_PATTERN)
    # Use the empty string as the end-of-text token, since it never occurs as a word.
    keys = np.insert(words.hashes(), words.bounds[1:], hash_strings(pa.array([b""]))[0])
    return keys.view(np.int64), words.bounds + np.arange(len(texts) + 1)
