"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Given a global shingle order, if two sets share `o` shingles, their first `size - o + m` shingles have at least `m` in
common. A longer prefix therefore matches more pairs, but can require more matches before a pair is verified.

1. Deduplicate identical sets, keeping the smallest id as the representative.
2. Screen the sets using long prefixes in hash order, counting matches without generating pairs, and drop those that
   cannot have a similar set. This shuffles about a fifth of all shingles; only sets that pass are shuffled in full.
3. Sort each remaining set's shingles by ascending frequency, and choose the `m` with the lowest estimated cost.
4. Verify each set against a single leader. This links a cluster of near-duplicates in linear time.
5. Compare sets from different clusters that share a prefix shingle, in tiles of two size-bounded blocks. Each tile
   filters its pairs by prefix match count and bitmap distance; see `jaccard_tiles`. Verify the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillflow.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    list_sums,
    parent_indices,
    concat_ranges,
    mix64,
    to_struct_array,
)
from tillflow.llm.frames import (
    filter_by_ids,
    blockwise_arrow_udf,
    let,
    deduplicate_by_id,
    with_struct_fields,
    workspace,
)
from tillflow.llm.jaccard_tiles import parity_bitmaps, tile_candidates
from tillflow.llm.words import BLOCK_BYTES, WHITESPACE_WORD_PATTERN, split_words
from tillflow.operators.graphs import connected_components
from tillflow.operators.joins import join_many_to_one
from tillflow.scratch import Stage, materialize
from tillflow.session import settings

MAX_MATCHES = 8
# Cost model: verifying this many shingles of a pair costs about as much as one prefix match.
_SHINGLES_PER_MATCH = 16
# Screening requires one additional match per this many shingles.
_SCREEN_STEP = 16
# Target number of shingles per block, and the minimum number that each set counts for.
_BLOCK_SHINGLES, _LEAST_WEIGHT = 1 << 19, 1 << 10
# Keep Arrow batches small: shingles use more memory than their text, and both the JVM and Python hold a batch of each.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BLOCK_BYTES)}
_SHINGLES_TYPE = (
    "struct<n_shingles: bigint, fingerprint: struct<a: bigint, b: bigint>, parities: array<bigint>, "
    "shingles: array<bigint>>"
)


@dataclass(frozen=True)
class Clusters:
    """`members` has `doc_id`, `n_shingles`, `copy_of` and `component_id`. `links` has `a`, `b` and `jaccard`.

    `copy_of` is the smallest id with an identical set, and links are edges between these representatives. By default,
    pairs already connected through their leader are omitted, which does not change the connected components.
    """

    members: DataFrame
    links: DataFrame


def jaccard_clusters(
    docs: DataFrame, width: int = 5, percent: int = 80, *, every_link: bool = False
) -> Clusters:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent`, and label the components.

    A set holds the 64-bit hashes of a text's distinct `width`-word shingles, split on ASCII whitespace with A-Z
    lowercased. A shorter text yields one shingle. A text that is null or has no words yields none and is never linked.
    `component_id` is the smallest `doc_id` in the document's connected component.

    With `every_link`, step 4 is skipped and `links` contains all similar pairs of distinct sets. Their number can grow
    quadratically with the size of a near-duplicate cluster.

    Only `doc_id` and `text` are read. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    minimum text. Each text forms one set regardless of length; empty input returns no rows.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1")
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    with workspace(docs.sparkSession) as stage, settings(
        docs.sparkSession, _SMALL_BATCH_CONF
    ):
        screen_prefixes = stage(
            _compute_shingles(
                texts, width, partial(_screen_prefix_length, percent=percent)
            ).drop("parities")
        )
        copy_mapping = stage(_with_copy_of(screen_prefixes.drop("shingles"), stage))
        candidate_ids = stage(
            _screen_representatives(screen_prefixes, copy_mapping, percent)
        )
        sets = stage(
            _compute_shingles(
                filter_by_ids(texts, candidate_ids, "left_semi"), width
            ).drop("fingerprint")
        )
        prefixes = stage(_build_adaptive_prefixes(sets, percent, stage))

        leader_pairs = stage(_find_leader_pairs(prefixes, stage))
        leader_links = stage(
            _verified(leader_pairs.filter(lit(not every_link)), sets, percent)
        )
        members = stage(_with_groups(sets, leader_pairs, leader_links, stage))
        cross_cluster_links = _verified(
            stage(_generate_candidate_pairs(prefixes, sets, members, percent, stage)),
            sets,
            percent,
        )
        links = materialize(leader_links.unionByName(cross_cluster_links))
        return Clusters(
            materialize(_with_components(copy_mapping, links, stage)), links
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `jaccard_clusters` component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    members = jaccard_clusters(docs, width, percent).members
    duplicate_ids = members.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return filter_by_ids(docs, duplicate_ids, "left_anti")


def _min_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum overlap between a set of `size` and any similar set, which is also that set's minimum size."""
    return (size * percent + 99) // 100


def _screen_prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    return np.minimum(
        size - _min_overlap(size, percent) + 1 + size // _SCREEN_STEP, size
    )


def _min_overlap_col(size: Column, percent: int) -> Column:
    return call_function("div", size * percent + 99, lit(100))


def _compute_shingles(
    texts: DataFrame, width: int, prefix_length: Callable | None = None
) -> DataFrame:
    """Return each `doc_id` with its set size, `fingerprint`, `parities`, and sorted `shingles` or their prefix."""
    shingle_udf = blockwise_arrow_udf(
        partial(_shingle_block, width=width, prefix_length=prefix_length),
        _SHINGLES_TYPE,
    )
    return with_struct_fields(texts, shingle_udf("text")).drop("text")


def _shingle_block(
    texts: pa.Array, width: int, prefix_length: Callable | None
) -> pa.Array:
    words = split_words(texts, WHITESPACE_WORD_PATTERN)
    # Zero-pad each text so that one shorter than `width` still yields a full shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    starts = concat_ranges(
        words.bounds[:-1] + np.arange(len(texts)) * (width - 1), counts
    )
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_GAMMA + padded[starts + offset]
    hashes = mix64(hashes).view(np.int64)
    bounds = lengths_to_bounds(counts)
    for start, end in zip(bounds, bounds[1:]):
        hashes[start:end].sort()

    text_idx = parent_indices(bounds)
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    hashes = hashes[is_distinct]
    sizes = np.bincount(text_idx[is_distinct], minlength=len(texts))
    bounds = lengths_to_bounds(sizes)
    output_sizes = prefix_length(sizes) if prefix_length else sizes
    return to_struct_array(
        n_shingles=sizes,
        fingerprint=to_struct_array(
            a=list_sums(hashes, bounds),
            b=list_sums(mix64(hashes).view(np.int64), bounds),
        ),
        parities=(
            pa.nulls(len(texts), pa.list_(pa.int64()))
            if prefix_length
            else parity_bitmaps(hashes, bounds)
        ),
        shingles=pa.ListArray.from_arrays(
            lengths_to_bounds(output_sizes).astype(np.int32),
            hashes[concat_ranges(bounds[:-1], output_sizes)],
        ),
    )


def _with_copy_of(fingerprints: DataFrame, stage: Stage) -> DataFrame:
    duplicate_groups = (
        fingerprints.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("copy_of"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )
    joined = fingerprints.join(stage(duplicate_groups), "fingerprint", "left")
    return joined.select(
        "doc_id", "n_shingles", coalesce("copy_of", "doc_id").alias("copy_of")
    )


def _screen_representatives(
    screen_prefixes: DataFrame, copy_mapping: DataFrame, percent: int
) -> DataFrame:
    """Return the `doc_id` of each representative whose screening prefix has enough shared shingles to allow a link."""
    singleton_counts = (
        screen_prefixes.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_docs"))
        .filter(col("n_docs") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("n_alone"))
    )
    size = col("n_shingles")
    min_overlap = _min_overlap_col(col("n_shingles"), percent)
    prefix_length = least(size - min_overlap + 1 + floor(size / _SCREEN_STEP), size)
    # The smallest possible similar set has the shortest prefix extension, which limits how many matches can be required.
    min_matches = 1 + floor(min_overlap / _SCREEN_STEP)
    representatives = copy_mapping.filter(
        (col("doc_id") == col("copy_of")) & (size > 0)
    ).join(singleton_counts, "doc_id", "left")
    return representatives.filter(
        prefix_length - coalesce("n_alone", lit(0)) >= min_matches
    ).select("doc_id")


def _build_adaptive_prefixes(sets: DataFrame, percent: int, stage: Stage) -> DataFrame:
    """Return one row for each `shingle` in a set's prefix that also occurs in another set.

    `matches` is the match count the prefix was extended for, `n_own` is the number of shingles unique to the set, and
    `reach` is the maximum size of a similar set for which this shingle still falls within the required prefix.
    """
    postings = sets.select(
        "doc_id", col("n_shingles").alias("size"), explode("shingles").alias("shingle")
    )
    frequencies = stage(
        postings.groupBy("shingle")
        .agg(count("*").alias("n_sets"))
        .filter(col("n_sets") > 1)
    )
    size = col("size")
    shared = col("shared")
    min_overlap = _min_overlap_col(col("size"), percent)
    # Shingles unique to a set are the rarest, so they occupy the start of its prefix and need no rows.
    min_prefix_length = (F.size(shared) - min_overlap + 1).cast("int")
    sorted_sets = (
        postings.join(frequencies, "shingle")
        .groupBy("doc_id", "size")
        .agg(sort_array(collect_list(struct("n_sets", "shingle"))).alias("shared"))
        .filter(min_prefix_length > 0)
        .withColumn(
            "matches",
            _optimal_match_count(
                shared["n_sets"], min_prefix_length, size, min_overlap
            ),
        )
        .withColumn("n_own", size - F.size(shared))
    )
    prefix = F.slice(shared["shingle"], 1, min_prefix_length + col("matches") - 1)
    prefix_postings = sorted_sets.select(
        "doc_id",
        "size",
        "matches",
        "n_own",
        posexplode(prefix).alias("place", "shingle"),
    )
    max_overlap = size - col("n_own") - col("place") + col("matches") - 1
    max_other_size = (
        call_function("div", max_overlap * (100 + percent), lit(percent)) - size
    )
    max_other_size = least(
        max_other_size, call_function("div", size * 100, lit(percent))
    )
    return prefix_postings.select(
        "shingle", "doc_id", "size", "matches", "n_own", max_other_size.alias("reach")
    )


def _optimal_match_count(
    frequencies: Column, min_prefix_length: Column, size: Column, min_overlap: Column
) -> Column:
    """Return the match count that minimizes the estimated cost of prefix matching and candidate verification.

    Each prefix shingle yields one match per other set that contains it, and each candidate takes `m` of those matches.
    """

    def estimate_cost(counts: Column, matches: Column) -> Column:
        total_matches = aggregate(
            F.slice(counts, 1, min_prefix_length + matches - 1),
            lit(0.0),
            lambda acc, n: acc + n - 1,
        )
        return struct(
            (total_matches * (1 + size / _SHINGLES_PER_MATCH / matches)).alias("cost"),
            matches.alias("matches"),
        )

    match_counts = sequence(lit(1), least(min_overlap, lit(MAX_MATCHES)).cast("int"))
    return let(
        frequencies,
        lambda counts: array_min(
            transform(match_counts, lambda m: estimate_cost(counts, m))
        )["matches"],
    )


def _find_leader_pairs(prefixes: DataFrame, stage: Stage) -> DataFrame:
    """Pair each set `a` with its leader `b`: the set with the fewest unique shingles that shares a prefix shingle."""
    leaders = stage(
        prefixes.groupBy("shingle").agg(
            F.min(struct("n_own", "doc_id")).alias("leader")
        )
    )
    return (
        prefixes.join(leaders, "shingle")
        .groupBy(col("doc_id").alias("a"))
        .agg(F.min("leader")["doc_id"].alias("b"))
        .filter(col("a") != col("b"))
    )


def _with_groups(
    sets: DataFrame, leader_pairs: DataFrame, leader_links: DataFrame, stage: Stage
) -> DataFrame:
    """Return each `doc_id` with the cluster it is already linked to (`crowd`) and its candidate generation `group`.

    A group is either a leader and the sets verified against it, or the sets that failed verification against that
    leader. Each group is split into `n_blocks` blocks.
    """
    candidate_leaders = leader_pairs.toDF("doc_id", "tried")
    verified_leaders = leader_links.select("a", "b").toDF("doc_id", "followed")
    leader_id = coalesce("tried", "doc_id")
    cluster_id = coalesce("followed", "doc_id")
    members = stage(
        sets.join(candidate_leaders, "doc_id", "left")
        .join(verified_leaders, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            cluster_id.alias("crowd"),
            leader_id.alias("pivot"),
            (cluster_id == leader_id).alias("is_crowd"),
        )
    )
    n_blocks = ceil(
        F.sum(greatest("n_shingles", lit(_LEAST_WEIGHT))) / _BLOCK_SHINGLES
    ).alias("n_blocks")
    large_groups = stage(
        members.groupBy("pivot", "is_crowd").agg(n_blocks).filter(col("n_blocks") > 1)
    )
    group = struct("pivot", "is_crowd", coalesce("n_blocks", lit(1)).alias("n_blocks"))
    return join_many_to_one(
        members, large_groups, ["pivot", "is_crowd"], "left"
    ).select("doc_id", "crowd", group.alias("group"))


def _generate_candidate_pairs(
    prefixes: DataFrame, sets: DataFrame, members: DataFrame, percent: int, stage: Stage
) -> DataFrame:
    """Return the pairs `a`, `b` from different clusters that pass the `tile_candidates` filters.

    Postings are self-joined at group level, so no task collects a shingle's full posting list and sets in the same
    cluster are never paired. Each set is then replicated to every block of every compatible group, along with the
    prefix shingles it shares with that group.
    """
    postings = stage(prefixes.drop("n_own").join(members, "doc_id"))
    group_aggs = (
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        count("*").alias("n_holders"),
    )
    groups = stage(postings.groupBy("shingle", "group").agg(*group_aggs))
    sizes_compatible = (col("size") <= col("reach_b")) & (col("size_b") <= col("reach"))
    spans_clusters = (col("group") != col("group_b")) | ~col("group.is_crowd") & (
        col("n_holders") > 1
    )
    group_pairs = groups.join(_suffix_columns(groups, "b"), "shingle").filter(
        sizes_compatible & spans_clusters
    )
    probes = (
        postings.join(
            stage(
                group_pairs.select("shingle", "group", "group_b", "size_b", "reach_b")
            ),
            ["shingle", "group"],
        )
        .filter(sizes_compatible)
        .groupBy("doc_id", "size", "matches", "crowd", "group", "group_b")
        .agg(collect_list("shingle").alias("prefix"))
    )

    def make_block_key(group_col: str, block_idx: Column) -> Column:
        return struct(col(group_col).alias("group"), block_idx.alias("number"))

    source_block = make_block_key("group", pmod(xxhash64("doc_id"), "group.n_blocks"))
    target_block = make_block_key("group_b", col("visited"))
    tiled = (
        stage(probes)
        .join(sets.select("doc_id", "parities"), "doc_id")
        .withColumn("visited", explode(sequence(lit(0), col("group_b.n_blocks") - 1)))
        .withColumn("tile", sort_array(array(source_block, target_block)))
        .withColumns(
            {
                "is_first": source_block <= target_block,
                "is_second": source_block >= target_block,
            }
        )
        .drop("group", "group_b", "visited")
    )
    return tiled.groupBy("tile").applyInArrow(
        lambda tile: tile_candidates(tile, percent), _pair_schema(sets)
    )


def _pair_schema(sets: DataFrame) -> str:
    id_type = dict(sets.dtypes)["doc_id"]
    return f"a {id_type}, b {id_type}"


def _suffix_columns(df: DataFrame, end: str) -> DataFrame:
    return df.toDF(
        *(name if name == "shingle" else f"{name}_{end}" for name in df.columns)
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the `pairs` that meet the similarity threshold, with their exact `jaccard` similarity."""
    for end in ("a", "b"):
        pairs = pairs.join(
            _suffix_columns(sets.drop("parities"), end).withColumnRenamed(
                f"doc_id_{end}", end
            ),
            end,
        )
    overlap = col("overlap")
    union = col("n_shingles_a") + col("n_shingles_b") - col("overlap")
    with_overlap = with_struct_fields(
        pairs,
        struct(F.size(array_intersect("shingles_a", "shingles_b")).alias("overlap")),
    )
    similar_pairs = with_overlap.filter(overlap.cast("long") * 100 >= union * percent)
    return similar_pairs.select("a", "b", (overlap / union).alias("jaccard"))


def _with_components(
    copy_mapping: DataFrame, links: DataFrame, stage: Stage
) -> DataFrame:
    labels = connected_components(links.select("a", "b"))
    component_ids = stage(
        labels.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    node_components = labels.join(component_ids, "component").select(
        col("node").alias("copy_of"), "component_id"
    )
    joined = copy_mapping.join(node_components, "copy_of", "left")
    return joined.select(
        "doc_id",
        "n_shingles",
        "copy_of",
        coalesce("component_id", "copy_of").alias("component_id"),
    )
