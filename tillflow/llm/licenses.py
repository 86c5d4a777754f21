"""Detect license notices in documents by exact matching of license names and fuzzy matching of templates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    exists,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from tillflow.llm.arrays import to_list_array, to_struct_array
from tillflow.llm.containment_join import containment_join
from tillflow.llm.frames import blockwise_arrow_udf, with_struct_fields, workspace
from tillflow.llm.words import (
    ALPHANUMERIC_WORD_PATTERN,
    TokenizedTexts,
    continuation_mask,
    split_words,
)
from tillflow.scratch import materialize

LabelledTexts = Sequence[tuple[str, str]]

# License names, matched as exact word sequences anywhere in a text.
LICENSE_PHRASES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

# Creative Commons terms and their spellings, the licenses that combine them, and the license versions.
_CC_TERMS = {
    "by": ("Attribution",),
    "nc": ("NonCommercial", "Non-Commercial"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "sa": ("ShareAlike", "Share Alike"),
}
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# GNU software licenses and the format strings for their standard notices.
_GNU_LICENSES = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_GNU_NOTICES = (
    "GNU {} Public License",
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free "
    "Software Foundation",
    "You should have received a copy of the GNU {} Public License along with this program",
)


def _creative_commons_phrases() -> Iterator[tuple[str, str]]:
    """Yield (label, text) for each license's short code, URL and full names. Plain "CC BY" requires a version."""
    for code in _CC_LICENSES:
        names = (
            " ".join(terms)
            for terms in product(*(_CC_TERMS[term] for term in code.split("-")))
        )
        codes = (
            [f"CC BY {version}" for version in _CC_VERSIONS]
            if code == "by"
            else [f"CC {code}"]
        )
        for text in (
            *codes,
            f"creativecommons.org/licenses/{code}",
            *(f"Creative Commons {name}" for name in names),
        ):
            yield f"cc-{code}", text


# Characteristic sentences that identify common licenses and notices.
LICENSE_TEMPLATES = (
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc0", "CC0 1.0 Universal"),
    ("cc0", "creativecommons.org/publicdomain/zero"),
    ("cddl", "subject to the terms of the Common Development and Distribution License"),
    ("epl", "Eclipse Public License"),
    ("eupl", "Licensed under the EUPL"),
    ("gfdl", "GNU Free Documentation License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("odbl", "Open Database License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original",
    ),
    *_creative_commons_phrases(),
    *(
        (label, notice.format(name))
        for label, name in _GNU_LICENSES.items()
        for notice in _GNU_NOTICES
    ),
)

_SCAN_SCHEMA = (
    "struct<n_words: bigint, mentions: array<struct<first_word: bigint, label: string>>, "
    "blocks: array<struct<first_word: bigint, n_words: bigint, tokens: array<int>>>>"
)
_MATCHES_SCHEMA = "array<struct<first_word: bigint, n_words: bigint, label: string, containment: double>>"
_BLOCK_DELIMITERS = np.frombuffer(b".!?\n", np.uint8)


@dataclass(frozen=True)
class _CompiledPatterns:
    """Integer-encoded phrases and templates. A token is an index into `pairs`, the templates' word bigrams."""

    vocabulary: pa.Array
    phrases: list[tuple[str, np.ndarray]]
    pairs: np.ndarray
    templates: list[set[int]]


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = LICENSE_TEMPLATES,
    phrases: LabelledTexts = LICENSE_PHRASES,
    percent: int = 80,
) -> DataFrame:
    """Scan the full `text` of each document for `phrases` and `templates`, both given as (label, text) pairs.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, indexed from 0. A block ends
    at a blank line or a line that ends a sentence, so line-wrapped notices aren't split. A block matches a template if
    it contains at least `percent` percent of the template's distinct bigrams, in any order. Only the most specific
    matches are kept: a match is dropped if another covers the same bigrams and more, as "CC BY-NC-SA" does for
    "CC BY-NC".

    Returns one row per input row, including duplicates, with `doc_id`, `n_words`, `mentions` (`first_word` and `label`
    of each phrase found) and `matches` (`first_word`, `n_words`, `label` and `containment` of each block's best
    template per label). Null and empty texts have 0 words and empty arrays. Empty input returns no rows. Only `doc_id`
    and `text` are read.
    """
    patterns = _compile_patterns(templates, phrases)
    scan_udf = blockwise_arrow_udf(
        lambda texts: _scan_texts(texts, patterns), _SCAN_SCHEMA
    )
    labels = lit([label for label, _ in templates]).cast("array<string>")
    with workspace(docs.sparkSession) as stage:
        scanned_df = with_struct_fields(
            docs.select("doc_id", "text"), scan_udf("text")
        ).drop("text")
        scanned_df = stage(scanned_df.withColumn("row", monotonically_increasing_id()))
        blocks_df = scanned_df.select("row", inline("blocks"))
        candidates_df = containment_join(
            blocks_df, patterns.templates, percent, with_common=True
        )
        best_matches_df = _select_most_specific_matches(
            candidates_df.withColumn("label", labels[col("template")])
        )
        match_struct = struct("first_word", "n_words", "label", "containment")
        matches_df = best_matches_df.groupBy("row").agg(
            sort_array(collect_list(match_struct)).alias("matches")
        )
        matches_or_empty = coalesce("matches", array().cast(_MATCHES_SCHEMA)).alias(
            "matches"
        )
        return materialize(
            scanned_df.join(matches_df, "row", "left").select(
                "doc_id", "n_words", "mentions", matches_or_empty
            )
        )


def _select_most_specific_matches(candidates_df: DataFrame) -> DataFrame:
    """Drop matches subsumed by another in the same block, then return the highest containment per block and label."""
    block_keys = ("row", "first_word", "n_words")
    candidates = col("rivals")
    strength = struct(size("common"), "containment").alias("strength")

    def subsumes(other: Column, match: Column) -> Column:
        return (other["strength"] > match["strength"]) & (
            size(array_except(match["common"], other["common"])) == 0
        )

    return (
        candidates_df.groupBy(*block_keys)
        .agg(
            collect_list(struct("label", "containment", "common", strength)).alias(
                "rivals"
            )
        )
        .select(
            *block_keys,
            inline(
                F.filter(
                    candidates,
                    lambda match: ~exists(
                        candidates, lambda other: subsumes(other, match)
                    ),
                )
            ),
        )
        .groupBy(*block_keys, "label")
        .agg(F.max("containment").alias("containment"))
    )


def _compile_patterns(
    templates: LabelledTexts, phrases: LabelledTexts
) -> _CompiledPatterns:
    words = split_words(
        pa.array([text for _, text in (*templates, *phrases)], pa.string()),
        ALPHANUMERIC_WORD_PATTERN,
    )
    sequences = np.split(words.ids.astype(np.int64), words.bounds[1:-1])
    if (
        any(len(sequence) < 2 for sequence in sequences[: len(templates)])
        or 0 in words.counts
    ):
        raise ValueError("A template needs two words at least, and a phrase one")
    template_bigrams = [
        sequence[:-1] * len(words.vocabulary) + sequence[1:]
        for sequence in sequences[: len(templates)]
    ]
    unique_bigrams = np.unique(
        np.concatenate([np.zeros(0, np.int64), *template_bigrams])
    )
    return _CompiledPatterns(
        words.vocabulary,
        [
            (label, sequence)
            for (label, _), sequence in zip(phrases, sequences[len(templates) :])
        ],
        unique_bigrams,
        [
            set(np.searchsorted(unique_bigrams, bigrams).tolist())
            for bigrams in template_bigrams
        ],
    )


def _scan_texts(texts: pa.Array, patterns: _CompiledPatterns) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC_WORD_PATTERN)
    word_ids = words.ids_among(patterns.vocabulary).astype(np.int64)
    return to_struct_array(
        n_words=words.counts,
        mentions=_find_mentions(words, word_ids, patterns),
        blocks=_tokenize_blocks(words, word_ids, patterns),
    )


def _find_mentions(
    words: TokenizedTexts, word_ids: np.ndarray, patterns: _CompiledPatterns
) -> pa.Array:
    mentions = []
    for label, phrase in patterns.phrases:
        starts = np.flatnonzero(word_ids == phrase[0])
        starts = starts[starts + len(phrase) <= words.bounds[words.text_of(starts) + 1]]
        for offset, word_id in enumerate(phrase):
            starts = starts[word_ids[starts + offset] == word_id]
        mentions += [(start, label) for start in starts.tolist()]
    mentions.sort()
    starts = np.array([start for start, _ in mentions], np.int64)
    doc_indices = words.text_of(starts)
    labels = pa.array([label for _, label in mentions], pa.string())
    return to_list_array(
        to_struct_array(first_word=starts - words.bounds[doc_indices], label=labels),
        doc_indices,
        len(words.counts),
    )


def _tokenize_blocks(
    words: TokenizedTexts, word_ids: np.ndarray, patterns: _CompiledPatterns
) -> pa.Array:
    """Return the distinct tokens of each block that has any. Bigrams in no template can't affect containment."""
    bounds = _block_bounds(words)
    positions = np.flatnonzero(
        (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & continuation_mask(bounds)
    )
    bigrams = word_ids[positions] * len(patterns.vocabulary) + word_ids[positions + 1]
    is_token = np.isin(bigrams, patterns.pairs)
    block_ids = np.searchsorted(bounds, positions[is_token], "right") - 1
    block_ids, tokens = np.unique(
        [block_ids, np.searchsorted(patterns.pairs, bigrams[is_token])], axis=1
    )
    unique_block_ids, inverse_indices = np.unique(block_ids, return_inverse=True)
    doc_indices = words.text_of(bounds[unique_block_ids])
    blocks = to_struct_array(
        first_word=bounds[unique_block_ids] - words.bounds[doc_indices],
        n_words=np.diff(bounds)[unique_block_ids],
        tokens=to_list_array(
            tokens.astype(np.int32), inverse_indices, len(unique_block_ids)
        ),
    )
    return to_list_array(blocks, doc_indices, len(words.counts))


def _block_bounds(words: TokenizedTexts) -> np.ndarray:
    data = np.frombuffer(words.data, np.uint8)
    line_ends = np.flatnonzero(data == ord("\n"))
    last_byte_offsets = line_ends - 1 - (data[line_ends - 1] == ord("\r"))
    block_ends = line_ends[np.isin(data[last_byte_offsets], _BLOCK_DELIMITERS)]
    return np.union1d(words.bounds, np.searchsorted(words.starts, block_ends))
