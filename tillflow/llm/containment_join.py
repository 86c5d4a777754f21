"""Exact set containment join between token sets and templates, using prefix, length and positional filters."""

from __future__ import annotations

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    explode,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tillflow.llm.frames import with_struct_fields

_TEMPLATE_PREFIX_SCHEMA = pa.schema(
    {
        "token": pa.int32(),
        "template": pa.int32(),
        "template_tokens": pa.list_(pa.int32()),
        "template_left": pa.int32(),
        "needed": pa.int32(),
    }
)


def containment_join(
    sets_df: DataFrame,
    templates: Sequence[Collection[int]],
    percent: int,
    *,
    with_common: bool = False,
) -> DataFrame:
    """Join each row of `sets_df` to every template that its distinct `tokens` cover by at least `percent` percent.

    Tokens are non-negative integer ids, and none may exceed the largest template token. The result has the remaining
    columns of `sets_df`, plus `template` (the index into `templates`) and `containment`. An empty template matches
    nothing. `with_common` adds `common`, the frequency ranks of the shared tokens.

    Tokens are ordered by ascending frequency across `sets_df`, which is scanned twice. The template prefixes are
    broadcast, so the sets are never shuffled.
    """
    token_ranks = _rank_tokens_by_frequency(
        sets_df,
        max((token for template in templates for token in template), default=0) + 1,
    )
    prefixes = []
    for template_id, template in enumerate(templates):
        sorted_ranks = sorted(token_ranks[token] for token in template)
        min_overlap = -(-len(template) * percent // 100)
        for position, token in enumerate(
            sorted_ranks[: len(sorted_ranks) - min_overlap + 1]
        ):
            prefixes.append(
                dict(
                    zip(
                        _TEMPLATE_PREFIX_SCHEMA.names,
                        (
                            token,
                            template_id,
                            sorted_ranks,
                            len(sorted_ranks) - position,
                            min_overlap,
                        ),
                    )
                )
            )
    global_min_overlap = min((prefix["needed"] for prefix in prefixes), default=1)
    prefix_index_df = sets_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(prefixes, _TEMPLATE_PREFIX_SCHEMA)
    )

    tokens = col("tokens")
    set_size = size("tokens")
    rank_lookup = split(lit(",".join(map(str, token_ranks))), ",").cast("array<int>")
    ranked_df = sets_df.filter(set_size >= global_min_overlap).withColumn(
        "tokens", sort_array(transform(tokens, lambda token: rank_lookup[token]))
    )
    probes_df = ranked_df.select(
        "*",
        posexplode(F.slice(tokens, 1, set_size - global_min_overlap + 1)).alias(
            "place", "token"
        ),
    )
    length_filter = set_size >= col("needed")
    positional_filter = least(set_size - col("place"), col("template_left")) >= col(
        "needed"
    )
    candidates_df = probes_df.join(broadcast(prefix_index_df), "token").filter(
        length_filter & positional_filter
    )

    overlaps_df = with_struct_fields(
        candidates_df,
        struct(array_intersect("template_tokens", tokens).alias("common")),
    )
    # A pair can join on several tokens. Keep only its first shared token to deduplicate without a shuffle.
    is_first_shared_token = col("common")[0] == col("token")
    return overlaps_df.filter(
        is_first_shared_token & (size("common") >= col("needed"))
    ).select(
        *(name for name in sets_df.columns if name != "tokens"),
        "template",
        (size("common") / size("template_tokens")).alias("containment"),
        *["common"] * with_common,
    )


def _rank_tokens_by_frequency(sets_df: DataFrame, n_tokens: int) -> list[int]:
    """Return each token's rank in ascending order of frequency."""
    counts = dict(
        sets_df.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    token_ranks = [0] * n_tokens
    for rank, token in enumerate(
        sorted(range(n_tokens), key=lambda token: (counts.get(token, 0), token))
    ):
        token_ranks[token] = rank
    return token_ranks
