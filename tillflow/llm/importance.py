"""Select the documents most similar to a target set using importance resampling (Xie et al., 2023).

Two generative models over hashed unigrams and bigrams are fitted, one on all target texts and one on all raw texts. A
document's importance weight is the ratio of its probabilities under the two models. Taking the top k log ratios after
adding Gumbel noise samples k documents without replacement, in proportion to that ratio.

The method assumes fixed-length passages. Over a long document, small model errors would accumulate and dominate the
weight, so the log weight of a document longer than one passage is normalized to its per-passage average.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from tillflow.llm.arrays import GOLDEN_GAMMA, list_sums, mix64
from tillflow.llm.frames import blockwise_arrow_udf, workspace
from tillflow.llm.key_tables import count_keys
from tillflow.llm.words import WHITESPACE_WORD_PATTERN, split_words

N_BUCKETS = 10_000
PASSAGE_WORDS = 256
# Fixed buckets for the start-of-text bigram and for all bigrams that repeat the same word.
_START_BUCKET, _STUTTER_BUCKET = 0, 1
_MAX_SORT_ROWS = 100_000


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the `text` of `target` to its probability in `raw`.

    Target counts are smoothed towards the raw model, so an empty target gives every bucket a ratio of 1.
    """
    raw_counts = _count_buckets(raw, n_buckets)
    target_counts = _count_buckets(target, n_buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    target_probs = (target_counts + n_buckets * raw_probs) / (
        target_counts.sum() + n_buckets
    )
    return np.log(target_probs / raw_probs)


def resample(
    raw: DataFrame,
    target: DataFrame,
    k: int,
    seed: int = 0,
    n_buckets: int = N_BUCKETS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Sample `k` rows of `raw`, which has `doc_id` and `text`, weighted towards the text distribution of `target`.

    Adds or overwrites `log_weight`, `gumbel_key` (the log weight plus noise) and `selected`; all rows and other columns
    are preserved. Texts that are null or have no words get a null weight and are never selected. If fewer than `k` rows
    are eligible, all of them are selected. The noise is a hash of the seed, id and text, so results are deterministic,
    and duplicate rows tie and are selected together. Texts are never truncated; an empty `raw` returns no rows.

    Only the Gumbel keys are materialized to find the k-th largest. The result recomputes the weights to avoid
    shuffling the texts for a join.
    """
    log_ratios = raw.sparkSession.sparkContext.broadcast(
        fit_log_ratios(raw, target, n_buckets)
    )

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        buckets, bounds = _hash_to_buckets(texts, n_buckets)
        n_words = np.diff(bounds) // 2
        n_passages = np.maximum(n_words / passage_words, 1)
        return pa.array(
            list_sums(log_ratios.value[buckets], bounds) / n_passages, mask=n_words == 0
        )

    weighted_df = raw.withColumn(
        "log_weight",
        explode(array(blockwise_arrow_udf(compute_log_weights, "double")("text"))),
    )
    keyed_df = weighted_df.withColumn(
        "gumbel_key", col("log_weight") + gumbel_noise(lit(seed), "doc_id", "text")
    )
    with workspace(raw.sparkSession) as stage:
        threshold = kth_largest(stage(keyed_df.select("gumbel_key").dropna()), k)
    return keyed_df.withColumn(
        "selected", coalesce(col("gumbel_key") >= threshold, lit(False))
    )


def gumbel_noise(*cols: Column | str) -> Column:
    """Return a standard Gumbel variate derived deterministically from the values of `cols`."""
    uniform = (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2**52
    return -log(-log(uniform))


def kth_largest(
    values: DataFrame, k: int, sortable_rows: int = _MAX_SORT_ROWS
) -> float:
    """Return the exact k-th largest value in a single column of doubles.

    Returns infinity if `k` is 0 or the input is empty, and otherwise the minimum if there are fewer than `k` rows.
    Uses quickselect with approximate quantiles as pivots. Each pass keeps about 2% of the rows.
    """
    value, df = col("value"), values.toDF("value")
    n_rows = df.count()
    k = min(k, n_rows)
    if k < 1:
        return float("inf")
    while n_rows > sortable_rows:
        quantile = 1 - k / n_rows
        low, high = df.approxQuantile(
            "value", [max(quantile - 0.01, 0.0), min(quantile + 0.01, 1.0)], 0.002
        )
        conditions = (value > high, value >= high, value > low, value >= low)
        n_gt_high, n_ge_high, n_gt_low, n_ge_low = df.agg(
            *map(count_if, conditions)
        ).first()
        if n_gt_high < k <= n_ge_high:
            return high
        if n_gt_low < k <= n_ge_low:
            return low
        if k <= n_gt_high:
            df, n_rows = df.filter(value > high), n_gt_high
        elif k <= n_gt_low:
            df = df.filter((value > low) & (value < high))
            n_rows = n_gt_low - n_ge_high
            k = k - n_ge_high
        else:
            df = df.filter(value < low)
            n_rows = n_rows - n_ge_low
            k = k - n_ge_low
    return df.orderBy(value.desc()).limit(k).agg(F.min(value)).first()[0]


def _count_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    counts = (
        count_keys(docs, partial(_hash_to_buckets, n_buckets=n_buckets), lit(True))
        .select("key", "n_all")
        .toArrow()
    )
    return np.bincount(counts["key"].to_numpy(), counts["n_all"].to_numpy(), n_buckets)


def _hash_to_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two buckets per word (its unigram and the bigram ending in it), and the bounds of each text's buckets."""
    words = split_words(texts, WHITESPACE_WORD_PATTERN)
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    buckets = np.column_stack(
        [hashes, mix64(prev_hashes * GOLDEN_GAMMA + hashes)]
    ) % np.uint64(n_buckets)
    # Use one bucket for repeated-word bigrams; keyword stuffing would otherwise spread over one bucket per keyword.
    buckets[prev_hashes == hashes, 1] = _STUTTER_BUCKET
    buckets[words.bounds[:-1][words.counts > 0], 1] = _START_BUCKET
    return buckets.ravel().view(np.int64), words.bounds * 2
