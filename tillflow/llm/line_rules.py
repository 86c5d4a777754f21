"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much of their text.

All rules are row-level Spark SQL expressions, so the job is a scan with no shuffle and no Python UDFs.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillflow.llm.frames import let, split_on_whitespace, with_struct_fields
from tillflow.llm.words import WHITESPACE_WORD_PATTERN

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
_START_BITS = 31

# Phrases typical of consent banners, footers and share buttons.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "uses cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "skip to content",
    "subscribe to our newsletter",
    "share this",
    "click here",
)

_SENTENCE_END_PATTERN = "[.!?…。！？।؟]"
_NOISE_PATTERN = r"[#*$%&<>]|[!?](?=[!?])"
_MENU_SEPARATOR_PATTERN = r"\s[|»›·•>]\s"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Line-level shares are fractions of the line's characters."""

    # A line is a menu if it has at least this many separators and its average entry length is within this limit.
    min_menu_separators: int = 2
    max_menu_entry_chars: int = 30
    # A line is noise if it has at least this many symbols or repeated punctuation marks and they exceed this share.
    min_noise_marks: int = 3
    max_noise_share: float = 0.08
    # Boilerplate phrases only flag short lines; in a longer line the phrase is probably the topic.
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200
    # A line in this length range may be part of a hard-wrapped sentence.
    min_wrapped_chars: int = 25
    max_wrapped_chars: int = 200
    # Document-level thresholds.
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Apply the quality rules to each line of `text`, then to each document.

    A non-blank line can fail as `navigation` (short entries between separators), `noise` (many symbols or repeated
    punctuation marks), `unpunctuated` (no sentence-ending punctuation anywhere) or `boilerplate` (short, with a
    boilerplate phrase). Wrapped lines that continue into a valid, punctuated line are exempt from `unpunctuated`.
    Texts are never truncated, and empty input returns no rows.

    Adds or overwrites the following columns. All other columns and all rows, including duplicates, are preserved.

    - `clean_text`: the text with failed lines removed and other lines unchanged, or null if `text` is null.
    - `removed_lines`: the 0-based `line_no` and `rule` of each failed line.
    - `lost_share`: the fraction of line characters that were removed.
    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`: metrics of the original text, all 0 for
      null and empty texts.
    - `base_failed`: true if there are too few words, or too many of them are in repeated trigrams.
    - `kept`: true if `base_failed` is false and `lost_share` is at most `max_lost_share`.
    """
    text = coalesce("text", lit(""))
    lines = transform(
        split(text, "\n"),
        lambda line, line_no: struct(
            line.alias("text"),
            line_no.alias("line_no"),
            _first_failed_rule(line, rules).alias("rule"),
        ),
    )
    metrics_df = with_struct_fields(
        docs, let(split_on_whitespace(text), lambda words: _text_metrics(text, words))
    )
    lines = let(
        lines, lambda flagged_lines: _exempt_wrapped_lines(flagged_lines, rules)
    )
    cleaned_df = with_struct_fields(metrics_df, let(lines, _remove_failed_lines))
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    flagged_df = cleaned_df.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    )
    return flagged_df.withColumn(
        "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that `line` fails, or null if it passes."""
    length = F.length(line)
    is_menu = let(
        regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)),
        lambda n: (n >= rules.min_menu_separators)
        & (length <= (n + 1) * rules.max_menu_entry_chars),
    )
    is_noise = let(
        regexp_count(line, lit(_NOISE_PATTERN)),
        lambda n: (n >= rules.min_noise_marks) & (n > length * rules.max_noise_share),
    )
    phrase_pattern = "|".join(map(re.escape, rules.boilerplate)) or "(?!)"
    is_boilerplate = (length <= rules.max_boilerplate_chars) & line.rlike(
        f"(?i)\\b(?:{phrase_pattern})\\b"
    )
    return (
        when(~line.rlike(WHITESPACE_WORD_PATTERN), None)
        .when(is_menu, "navigation")
        .when(is_noise, "noise")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_END_PATTERN), "unpunctuated")
    )


def _exempt_wrapped_lines(lines: Column, rules: QualityRules) -> Column:
    """Clear the failed rule on each run of wrapped lines that is followed by a valid line.

    Each line is encoded as one character: `w` for possibly wrapped, `s` for valid and `x` for neither. In the reversed
    string, each run of `w` inherits the status of the preceding character, so one pass handles all lines.
    """

    def encode_line(line: Column) -> Column:
        in_wrap_range = F.length(line["text"]).between(
            rules.min_wrapped_chars, rules.max_wrapped_chars
        )
        is_valid = line["rule"].isNull() & line["text"].rlike(WHITESPACE_WORD_PATTERN)
        return (
            when((line["rule"] == "unpunctuated") & in_wrap_range, "w")
            .when(is_valid, "s")
            .otherwise("x")
        )

    runs = regexp_extract_all(
        reverse(array_join(transform(lines, encode_line), "")), lit(".w*"), 0
    )
    valid_mask = reverse(
        flatten(
            transform(
                runs, lambda run: array_repeat(run.startswith("s"), F.length(run))
            )
        )
    )
    updated_lines = zip_with(
        lines,
        valid_mask,
        lambda line, is_valid: line.withField("rule", when(~is_valid, line["rule"])),
    )
    return when(array_contains(lines["rule"], "unpunctuated"), updated_lines).otherwise(
        lines
    )


def _remove_failed_lines(lines: Column) -> Column:
    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    passed_lines = F.filter(lines, lambda line: line["rule"].isNull())
    removed_chars, total_chars = (
        F.length(array_join(subset["text"], "")) for subset in (failed_lines, lines)
    )
    return struct(
        when(col("text").isNotNull(), array_join(passed_lines["text"], "\n")).alias(
            "clean_text"
        ),
        transform(failed_lines, lambda line: line.dropFields("text")).alias(
            "removed_lines"
        ),
        (removed_chars / greatest(total_chars, lit(1))).alias("lost_share"),
    )


def _text_metrics(text: Column, words: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
    )
    counts = {
        "n_words": size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW, _count_repeated_words(words)
        ).otherwise(0),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any n-gram that occurs more than once, finding duplicates by sorting in O(n log n).

    Each n-gram is first sorted as a long, with its hash in the high bits and its start index in the low bits. Only
    n-grams that share a hash are then sorted as strings.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [
            words[start + offset if offset else start]
            for offset in range(REPEAT_WINDOW)
        ]

    def unpack_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    packed_keys = transform(
        starts,
        lambda start: shiftleft(xxhash64(*ngram_at(start)), _START_BITS).bitwiseOR(
            start
        ),
    )
    candidates = transform(
        _filter_duplicates(
            packed_keys, lambda packed_key: shiftright(packed_key, _START_BITS)
        ),
        unpack_ngram,
    )
    duplicate_starts = _filter_duplicates(
        candidates, lambda candidate: candidate["words"]
    )["start"]
    covered_indices = transform(
        duplicate_starts, lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return size(array_distinct(flatten(covered_indices)))


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the `items` whose `key` occurs more than once. The items must sort primarily by `key`."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *(key(get(sorted_items, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
