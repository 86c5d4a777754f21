"""Tests of trie counts and collocation mining against brute-force references. All texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, repeat

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    ascii_lower,
    generate_prose,
)
from tests.support import collect_sorted_rows
from tillflow.llm import phrase_counts
from tillflow.llm.collocations import mine_collocations, score_phrases
from tillflow.llm.double_array import NO_WORD, PhraseTrie, distinct_rows
from tillflow.llm.phrase_counts import find_frequent_phrases

ROWS = [
    *(
        (n, generate_prose(n, 400, lang), lang)
        for n in range(20)
        for lang in ("en", "ru")
    ),
    *((None, text, None) for text in EDGE_CASE_TEXTS * 4),
    (1, generate_prose(1, 400_000, "de"), "de"),
    (2, "la la la la la la\tLA, la. la", "und"),
    *[(3, "New York City; new york\x0bcity É é \U0001f600 ￮ x", "")] * 5,
    *(
        (4, f"{pair}: new york {n}", "")
        for n in range(3)
        for pair in ("\U0001f600 a", "￮ a")
    ),
]


def reference_phrase_counts(
    rows: list[tuple], max_words: int = 3
) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[start:] for start in range(size)))
                )
    return counts


def brute_force_collocations(
    rows: list[tuple], min_count: int, top: int
) -> list[tuple]:
    collocations = []
    for lang, freq in reference_phrase_counts(rows).items():
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        nested = {
            part
            for words in candidates
            for part in (words[1:], words[:-1])
            if 2 * freq[words] >= freq[part]
        }
        scored = []
        for words in candidates - nested:
            splits = [
                (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (10**6 * freq[words] ** 2 // (a * b), k, a, b) for k, a, b in splits
            )
            scored.append((-score, -freq[words], " ".join(words), left, right))
        n_lang_words = sum(count for words, count in freq.items() if len(words) == 1)
        for rank, (score, count, phrase, left, right) in enumerate(
            sorted(scored)[:top], 1
        ):
            collocations.append(
                (lang, rank, phrase, -count, left, right, n_lang_words, -score)
            )
    return sorted(collocations, key=repr)


@pytest.mark.parametrize("n_words", [1, 15, 16, 17, 5000])
def test_trie_counts_windows_by_phrase_prefix(n_words):
    rng = np.random.default_rng(n_words)
    windows = (rng.integers(-(2**63), 2**63, n_words) | 1)[
        rng.zipf(1.3, (20_000, 3)) % n_words
    ]
    windows[np.arange(3) >= rng.integers(1, 4, (len(windows), 1))] = NO_WORD
    phrases = distinct_rows(windows[:4000])
    weights = rng.integers(1, 9, len(windows))
    expected = Counter()
    for window, weight in zip(windows.tolist(), weights.tolist()):
        expected.update(
            {(*window[:size], *[NO_WORD] * (3 - size)): weight for size in (1, 2, 3)}
        )
    trie = PhraseTrie.of(phrases)
    assert trie.count(windows, weights).tolist() == [
        expected[tuple(phrase)] for phrase in phrases.tolist()
    ]
    assert len(trie.check) < 2 * np.count_nonzero(trie.check >= 0) + 64


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 30, 0], ids=["broadcast", "shuffled"]
)
def test_frequent_phrase_counts_are_exact_across_shards(
    spark, monkeypatch, max_broadcast_bytes
):
    limit_bits = {
        "_BUCKETS_PER_SLICE": 17,
        "_CANDIDATES_PER_TRIE": 13,
        "_WINDOWS_PER_SHARD": 17,
        "_HELD_PER_TASK": 7,
    }
    for name, n_bits in limit_bits.items():
        monkeypatch.setattr(phrase_counts, name, 2**n_bits)
    counts_df = find_frequent_phrases(
        create_df(spark, ROWS, DOCUMENTS_SCHEMA), 4, 2, max_broadcast_bytes
    )
    expected = [
        (lang, words, n)
        for lang, freq in reference_phrase_counts(ROWS, 4).items()
        for words, n in freq.items()
        if n >= 2
    ]
    assert collect_sorted_rows(counts_df.drop("n_lang_words")) == sorted(
        expected, key=repr
    )


def test_collocations_match_brute_force(spark):
    docs = create_df(spark, ROWS, DOCUMENTS_SCHEMA).withColumns(
        {name: lit("mine") for name in ("words", "rank", "key")}
    )
    assert collect_sorted_rows(
        mine_collocations(docs, min_count=3, top=300)
    ) == brute_force_collocations(ROWS, min_count=3, top=300)


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**13
    left = 3 * 10**13 + 1
    right = 6 * 10**13
    rows = [
        ("en", ["a", "b"], count, 0),
        ("en", ["a"], left, 0),
        ("en", ["b"], right, 0),
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, words array<string>, n_occurrences long, n_lang_words long"
    )
    assert (
        score_phrases(counts_df).first().score
        == 10**6 * count * count // (left * right)
        == 499_999
    )


def test_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    original_keyed_blocks = phrase_counts._keyed_blocks

    def keyed_blocks_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 6 << 20:
                raise MemoryError(f"A batch has {batch.nbytes} bytes")
            yield from original_keyed_blocks([batch])

    monkeypatch.setattr(phrase_counts, "_keyed_blocks", keyed_blocks_with_size_check)
    text = concat(lit("new york"), repeat(lit(" "), 100_000))
    docs = spark.range(160, numPartitions=1).select(
        lit("en").alias("lang"), text.alias("text")
    )
    counts_df = find_frequent_phrases(docs).select("words", "n_occurrences")
    assert set(collect_sorted_rows(counts_df)) == {
        (("new",), 160),
        (("york",), 160),
        (("new", "york"), 160),
    }
