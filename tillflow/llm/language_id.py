"""Word-level language identification with a linear-chain CRF, including for code-switched text.

Training needs only document-level labels: runs of words from a bounded sample are shuffled into synthetic code-switched
text with known word labels. The fitted model is broadcast, so inference is a scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tillflow.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    to_list_array,
    list_sums,
    parent_indices,
    concat_ranges,
    mix64,
    to_struct_array,
)
from tillflow.llm.crf import ChainCRF, WordFeatures, fit_crf
from tillflow.llm.frames import blockwise_arrow_udf, with_struct_fields
from tillflow.llm.words import (
    ALPHABETIC_WORD_PATTERN,
    BLOCK_BYTES,
    TokenizedTexts,
    concat_bytes,
    split_words,
    hash_strings,
)

UNDETERMINED = "und"
N_FEATURES = 1 << 18
_GRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (1, 2, 3, 4)
# Minimum number of occurrences in a language's sample for a word to be included in its lexicon.
_LEXICON_MIN_COUNT = 3
_MEAN_RUN_WORDS = 16
_PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double, "
    "lang_spans: array<struct<start_byte: bigint, end_byte: bigint, n_words: bigint, lang: string>>>"
)


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted model: its `languages`, a lexicon of sorted word hashes for each, and a CRF that predicts them."""

    languages: list[str]
    lexicons: list[np.ndarray]
    crf: ChainCRF


def fit_tagger(
    labelled_df: DataFrame,
    sample_bytes: int = 2 << 20,
    passes: int = 2,
    max_languages: int = 200,
) -> LanguageTagger:
    """Train a tagger on the `text` and `lang` of `labelled_df`, skipping rows with a null `lang` or no letters.

    Whole, distinct texts are sampled in hash order until each language reaches its equal share of `sample_bytes`. The
    sample is therefore independent of row order and exceeds the limit by at most one text per language. The CRF makes
    at least `passes` passes over the full sample. Raises `ValueError` if there are more than `max_languages`
    languages, since each adds a megabyte to the model.
    """
    sample = _sample_training_texts(labelled_df, sample_bytes, max_languages).sort_by(
        [("lang", "ascending"), ("text", "ascending")]
    )
    encoded_langs = sample["lang"].combine_chunks().dictionary_encode()
    languages = encoded_langs.dictionary.to_pylist()
    if not languages:
        return LanguageTagger(
            [], [], ChainCRF(np.zeros((0, N_FEATURES)), np.zeros((0, 0)))
        )
    words = _extract_letter_words(sample["text"].combine_chunks())
    labels = encoded_langs.indices.to_numpy()[parent_indices(words.bounds)]
    hashes = hash_strings(words.vocabulary)[words.ids]
    hash_counts = (
        np.unique(hashes[labels == label], return_counts=True)
        for label in range(len(languages))
    )
    lexicons = [
        unique_hashes[counts >= _LEXICON_MIN_COUNT]
        for unique_hashes, counts in hash_counts
    ]
    shuffled_indices = _shuffle_word_runs(len(labels))
    features = _extract_features(words.vocabulary, lexicons)
    crf = fit_crf(
        features,
        words.ids[shuffled_indices],
        labels[shuffled_indices],
        (len(languages), N_FEATURES),
        passes,
    )
    return LanguageTagger(languages, lexicons, crf)


def tag_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Label each word of `text` with its language of highest marginal probability, treating the text as one sequence.

    Adds or overwrites the following columns. All other columns and all rows, including duplicates, are preserved.

    - `lang_pred`: the language with the highest expected word count, with ties broken by code point order.
    - `score`: that language's expected fraction of the words, from 0 to 1.
    - `lang_spans`: runs of consecutive words in the same language, with 0-based UTF-8 byte offsets.

    Null texts and texts without letters get `und`, a score of 0 and no spans, as do all texts if the tagger has no
    languages. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tagger.languages, tagger.lexicons, vars(tagger.crf))
    )

    def tag_texts(texts: pa.Array) -> pa.Array:
        languages, lexicons, crf_params = broadcast_model.value
        return _tag_block(
            texts, LanguageTagger(languages, lexicons, ChainCRF(**crf_params))
        )

    # Memory per block scales with the number of words times the number of languages.
    block_bytes = min(BLOCK_BYTES, 16 * BLOCK_BYTES // max(len(tagger.languages), 1))
    return with_struct_fields(
        docs,
        blockwise_arrow_udf(tag_texts, _PREDICTION_TYPE, block_bytes)(
            make_valid_utf8("text")
        ),
    )


def _sample_training_texts(
    labelled_df: DataFrame, sample_bytes: int, max_languages: int
) -> pa.Table:
    text = col("text")
    sample_key = col("lot")
    text_bytes = octet_length("text")
    valid_df = labelled_df.select("lang", make_valid_utf8("text").alias("text"))
    valid_df = valid_df.filter(col("lang").isNotNull() & text.rlike(r"\p{L}"))
    valid_df = valid_df.withColumn(
        "lot", shiftrightunsigned(xxhash64(text), 11) / 2**53
    )
    lang_stats = (
        valid_df.groupBy("lang")
        .agg(F.sum(text_bytes), F.min(sample_key))
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_stats) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    byte_budget = sample_bytes / max(len(lang_stats), 1)
    # Before the shuffle, downsample each language to about four times its budget, keeping at least one text.
    thresholds = [
        lit(value)
        for lang, n_bytes, min_key in lang_stats
        for value in (lang, max(4 * byte_budget / n_bytes, min_key))
    ]
    sampled_df = valid_df.filter(
        sample_key <= create_map(*thresholds)[col("lang")] if thresholds else lit(False)
    ).distinct()
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy(sample_key, text)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = sampled_df.withColumn(
        "filled", coalesce(F.sum(text_bytes).over(preceding_window), lit(0))
    )
    return (
        cumulative_df.filter(col("filled") < byte_budget)
        .select("lang", "text")
        .toArrow()
    )


def _extract_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize `texts`, keep the words that contain a letter, and apply Unicode lowercasing to the vocabulary."""
    words = split_words(texts, ALPHABETIC_WORD_PATTERN)
    vocabulary = pc.utf8_lower(words.vocabulary.view(pa.string()))
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    valid_indices = np.flatnonzero(has_letter[words.ids])
    word_fields = {
        name: getattr(words, name)[valid_indices] for name in ("ids", "starts", "ends")
    }
    return replace(
        words,
        vocabulary=vocabulary,
        bounds=np.searchsorted(valid_indices, words.bounds),
        **word_fields,
    )


def _shuffle_word_runs(n_words: int) -> np.ndarray:
    """Return a permutation of the word indices that shuffles contiguous runs of random length."""
    rng = np.random.default_rng(0)
    bounds = np.union1d(
        [0, n_words], np.flatnonzero(rng.random(n_words) < 1 / _MEAN_RUN_WORDS)
    )
    order = rng.permutation(len(bounds) - 1)
    return concat_ranges(bounds[order], np.diff(bounds)[order])


def _extract_features(vocabulary: pa.Array, lexicons: list[np.ndarray]) -> WordFeatures:
    """Return hashed features for each word: character n-grams, prefixes, suffixes and lexicon membership."""
    code_points = np.frombuffer(
        concat_bytes(vocabulary)[0].decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64)
    bounds = lengths_to_bounds(lengths)
    # One entry per feature type: (values, number of values per word).
    feature_groups: list[tuple[np.ndarray, np.ndarray]] = []
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, max(*_GRAM_LENGTHS, *_AFFIX_LENGTHS) + 1):
        ngram_hashes = (
            ngram_hashes[: len(code_points[length - 1 :])] * GOLDEN_GAMMA
            + code_points[length - 1 :]
        )
        has_ngram = lengths >= length
        if length in _GRAM_LENGTHS:
            ngram_counts = np.maximum(lengths - length + 1, 0)
            feature_groups.append(
                (ngram_hashes[concat_ranges(bounds[:-1], ngram_counts)], ngram_counts)
            )
        if length in _AFFIX_LENGTHS:
            feature_groups += [
                (ngram_hashes[bounds[:-1][has_ngram]], has_ngram),
                (ngram_hashes[bounds[1:][has_ngram] - length], has_ngram),
            ]
    word_hashes = hash_strings(vocabulary)
    for lexicon in lexicons:
        in_lexicon = np.isin(word_hashes, lexicon)
        feature_groups.append((np.zeros(in_lexicon.sum(), np.uint64), in_lexicon))

    feature_bounds = lengths_to_bounds(
        sum(counts.astype(np.int64) for _, counts in feature_groups)
    )
    feature_ids = np.empty(feature_bounds[-1], np.int64)
    write_offsets = feature_bounds[:-1].copy()
    for salt, (values, counts) in zip(
        mix64(np.arange(len(feature_groups))), feature_groups
    ):
        feature_ids[concat_ranges(write_offsets, counts.astype(np.int64))] = mix64(
            values ^ salt
        ) & np.uint64(N_FEATURES - 1)
        write_offsets += counts
    return WordFeatures(feature_ids, feature_bounds)


def _tag_block(texts: pa.Array, tagger: LanguageTagger) -> pa.Array:
    words = _extract_letter_words(
        texts if tagger.languages else pa.nulls(len(texts), pa.string())
    )
    marginals = np.zeros((0, 1), np.float32)
    if len(words.ids):
        scores = tagger.crf.scores(_extract_features(words.vocabulary, tagger.lexicons))
        marginals = tagger.crf.marginals(scores[words.ids], words.bounds)
    expected_counts = np.column_stack(
        [list_sums(column.astype(np.float64), words.bounds) for column in marginals.T]
    )
    label_names = pa.array([*tagger.languages, UNDETERMINED])
    return to_struct_array(
        lang_pred=label_names.take(
            np.where(
                words.counts > 0, expected_counts.argmax(axis=1), len(tagger.languages)
            )
        ),
        score=np.minimum(expected_counts.max(axis=1) / np.maximum(words.counts, 1), 1),
        lang_spans=_build_language_spans(words, marginals.argmax(axis=1), label_names),
    )


def _build_language_spans(
    words: TokenizedTexts, labels: np.ndarray, label_names: pa.Array
) -> pa.Array:
    bounds = np.union1d(words.bounds, np.flatnonzero(np.diff(labels)) + 1)
    span_starts = bounds[:-1]
    doc_indices = words.text_of(bounds[:-1])
    spans = to_struct_array(
        start_byte=words.starts[span_starts] - words.text_starts[doc_indices],
        end_byte=words.ends[bounds[1:] - 1] - words.text_starts[doc_indices],
        n_words=np.diff(bounds),
        lang=label_names.take(labels[span_starts]),
    )
    return to_list_array(spans, doc_indices, len(words.counts))
