"""Mine collocations, such as names and fixed expressions, for each language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    desc,
    explode,
    flatten,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
)

from tillflow.functions.numbers import trunc_div
from tillflow.llm.frames import workspace
from tillflow.llm.phrase_counts import find_frequent_phrases
from tillflow.operators.joins import join_many_to_one
from tillflow.scratch import materialize

MAX_SCORE = 1_000_000
# Take the top k within this many hash buckets first, so that no single task sorts all of a language's phrases.
_TOP_K_BUCKETS = 256


def mine_collocations(
    docs_df: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """Rank the `top` collocations in `text` per `lang`. See `find_frequent_phrases` for tokenization and edge cases.

    Returns `lang`, a 1-based `rank`, the space-separated `phrase`, and the counts and score from `score_phrases`. Ties
    in `score` are broken by higher frequency, then by UTF-8 byte order.
    """
    with workspace(docs_df.sparkSession) as stage:
        scored_df = stage(
            score_phrases(
                find_frequent_phrases(docs_df, max_words, min_count), nested_percent
            )
        )
        ranked_df = scored_df.withColumn("phrase", array_join("words", " "))
        for partition_keys in (
            ["lang", pmod(F.hash("phrase"), lit(_TOP_K_BUCKETS))],
            ["lang"],
        ):
            rank_window = Window.partitionBy(*partition_keys).orderBy(
                desc("score"), desc("n_occurrences"), "phrase"
            )
            ranked_df = ranked_df.withColumn(
                "rank", row_number().over(rank_window)
            ).filter(col("rank") <= top)
        return materialize(
            ranked_df.select(
                "lang", col("rank").cast("long"), "phrase", *scored_df.columns[2:]
            )
        )


def score_phrases(counts_df: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Score each multi-word phrase in a materialized `find_frequent_phrases` result by its lowest-scoring split.

    A split gives two parts that occur `n_left` and `n_right` times, and scores
    `floor(MAX_SCORE * n_occurrences**2 / (n_left * n_right))`, so `MAX_SCORE` means the parts only occur together. Ties
    go to the leftmost split. A phrase is dropped if a longer phrase containing it accounts for at least
    `nested_percent` of its occurrences. Returns `lang`, `words`, those three counts, `n_lang_words` and `score`.
    """
    words = col("words")
    size = F.size("words")
    count = col("n_occurrences")
    phrases_df = counts_df.filter(size > 1)
    nested_counts_df = (
        phrases_df.select("lang", explode(_subphrases(words)).alias("words"), count)
        .groupBy("lang", "words")
        .agg(F.max(count).alias("n_in_longer"))
    )
    is_nested = (
        _to_decimal(col("n_in_longer")) * 100 >= _to_decimal(count) * nested_percent
    )
    splits_df = phrases_df.withColumn(
        "cut", explode(sequence(lit(1), size - 1))
    ).withColumns(
        {
            "left": F.slice(words, 1, col("cut")),
            "right": F.slice(words, col("cut") + 1, size),
        }
    )
    joined_df = splits_df.join(nested_counts_df, ["lang", "words"], "left").filter(
        ~coalesce(is_nested, lit(False))
    )
    for side in ("left", "right"):
        side_counts_df = counts_df.select(
            "lang", words.alias(side), count.alias(f"n_{side}")
        )
        joined_df = join_many_to_one(
            joined_df, side_counts_df, ["lang", side], keys_like=splits_df
        )
    score = trunc_div(
        _to_decimal(count) * count * MAX_SCORE,
        _to_decimal(col("n_left")) * col("n_right"),
    )
    min_score_split = F.min(
        struct(score.alias("score"), "cut", "n_left", "n_right")
    ).alias("weakest")
    return (
        joined_df.groupBy("lang", "words", "n_occurrences", "n_lang_words")
        .agg(min_score_split)
        .select(
            "lang",
            "words",
            "n_occurrences",
            "weakest.n_left",
            "weakest.n_right",
            "n_lang_words",
            "weakest.score",
        )
    )


def _subphrases(words: Column) -> Column:
    """Return the distinct n-grams of `words` with at least two words, excluding the full phrase."""
    size = F.size(words)
    ngrams = transform(
        words,
        lambda _, start: transform(
            words, lambda _, i: F.slice(words, start + 1, i + 1)
        ),
    )
    return array_distinct(
        F.filter(flatten(ngrams), lambda ngram: F.size(ngram).between(2, size - 1))
    )


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal to avoid 64-bit overflow in multiplication."""
    return count.cast("decimal(19, 0)")
