"""Allow and block URLs by host and path, with rule lists of any size.

Each URL is expanded into candidate expressions: a host suffix followed by a path prefix. Candidates are first
filtered against the rules' four-byte hash prefixes, which are small enough to broadcast even for millions of rules.
Only the matches are then verified against the full digests.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    length,
    lit,
    max_by,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from tillflow.llm.frames import temp_column_name, workspace
from tillflow.operators.joins import join_many_to_one
from tillflow.scratch import Stage, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, unlisted: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` for each `url`, replacing any existing columns with those names.

    `rules` follows `RULE_SCHEMA`. A rule matches its host and all subdomains if the URL's path starts with the rule's
    path. The longest matching rule takes precedence; ties go to the longer host, then to a block rule. Rules without
    a host or verdict are ignored, and a null path is treated as empty. `rule` is the selected rule's host and path.
    If no rule matches, it is null and the verdict is `unlisted`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with A-Z lowercased, and the path from there to
    `?`, `#` or the end. A null URL, or one without `://`, has an empty host and path and matches no rule. All rows are
    preserved, including duplicates, and empty input returns no rows.
    """
    url = coalesce("url", lit(""))
    parsed_pages = pages.withColumns(
        {
            "host": _lowercase_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    ).drop("rule", "verdict")
    with workspace(pages.sparkSession) as stage:
        hashed_rules = stage(_hash_rules(rules))
        prefixes = stage(hashed_rules.select(_hash_prefix(prefix_bytes)).distinct())
        expressions = _generate_url_expressions(
            parsed_pages.select("host", "path").distinct(),
            hashed_rules,
            prefix_bytes,
            stage,
        ).withColumns(
            {
                "digest": _digest("expression"),
                "prefix": _hash_prefix(prefix_bytes, _digest("expression")),
            }
        )
        prefix_matches = stage(
            join_many_to_one(expressions, prefixes, "prefix", "left_semi").select(
                "host", "path", "digest"
            )
        )
        precedence = struct(length("rule"), "n_labels")
        match_col = temp_column_name()
        best_matches = materialize(
            join_many_to_one(prefix_matches, hashed_rules, "digest")
            .groupBy("host", "path")
            .agg(max_by(struct("rule", "verdict"), precedence).alias(match_col))
        )
    joined = join_many_to_one(parsed_pages, best_matches, ["host", "path"], "left")
    verdict = coalesce(col(match_col)["verdict"], lit(unlisted))
    return joined.withColumns(
        {"rule": col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _digest(col_name: str) -> Column:
    return unhex(sha2(col_name, 256))


def _hash_prefix(n_bytes: int, digest: Column | str = "digest") -> Column:
    return (
        conv(F.hex(substring(digest, 1, n_bytes)), 16, 10).cast("long").alias("prefix")
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Return one row per distinct `rule`, with its `digest`, `verdict`, `n_labels` and `path_length`."""
    path = coalesce("path", lit(""))
    valid_rules = rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        concat(_lowercase_ascii(col("host")), path).alias("rule"),
        size(split("host", r"\.")).alias("n_labels"),
        length(path).alias("path_length"),
        "verdict",
    )
    strictest_verdict = max_by(
        "verdict", struct(col("verdict") == BLOCK, "verdict")
    ).alias("verdict")
    deduplicated = valid_rules.groupBy("rule").agg(
        strictest_verdict,
        *(F.max(name).alias(name) for name in ("n_labels", "path_length")),
    )
    return deduplicated.withColumn("digest", _digest("rule"))


def _generate_url_expressions(
    urls: DataFrame, hashed_rules: DataFrame, prefix_bytes: int, stage: Stage
) -> DataFrame:
    """Expand each `host` and `path` into one `expression` per host suffix and path length used by that suffix's rules.

    Host suffixes are joined to the rules first, on their own hash prefixes, and only the matches are combined with
    path prefixes. The cost per URL therefore doesn't grow with its number of dots or slashes, or with the rules for
    other hosts.
    """
    label_counts = hashed_rules.agg(collect_set("n_labels")).first()[0]
    rules_with_suffix = hashed_rules.withColumn(
        "suffix", left("rule", length("rule") - col("path_length"))
    )
    suffix_hash = _hash_prefix(prefix_bytes, _digest("suffix"))
    path_lengths_by_suffix = stage(
        rules_with_suffix.groupBy(suffix_hash).agg(
            collect_set("path_length").alias("path_lengths")
        )
    )

    host, dot = col("host"), lit(".")
    host_suffixes = transform(
        _sorted_int_array(label_counts),
        lambda n: call_function("substring_index", host, dot, -n),
    )
    urls_with_suffix = urls.withColumn(
        "suffix", explode(array_distinct(host_suffixes))
    ).select("*", suffix_hash)
    path_prefixes = transform("path_lengths", lambda n: substring("path", lit(1), n))
    return (
        join_many_to_one(urls_with_suffix, path_lengths_by_suffix, "prefix")
        .withColumn("start", explode(array_distinct(path_prefixes)))
        .select("host", "path", concat("suffix", "start").alias("expression"))
    )


def _sorted_int_array(values: list[int]) -> Column:
    return lit(sorted(values)).cast("array<int>")
