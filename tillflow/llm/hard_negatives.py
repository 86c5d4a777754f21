"""Mine hard-negative training triples for a retriever: an anchor, a positive, and negatives with a similar score.

Rows and anchors are both partitioned into blocks by id hash, so frequent labels and duplicate vectors cannot cause skew.
Each pair of blocks (a tile) runs an exact search on an `AngularIndex` and emits only the top-k rows per query.
Only the reference directions are broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillflow.functions.numbers import trunc_div
from tillflow.llm.angular_index import (
    HIGHEST,
    LOWEST,
    AngularIndex,
    VectorSearcher,
    compute_norms_and_angles,
    fit_directions,
    to_padded_matrix,
)
from tillflow.llm.arrays import to_struct_array
from tillflow.llm.frames import with_struct_fields, workspace
from tillflow.scratch import materialize, run_with_metrics

_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "anchor_id": pa.int64(),
        "window_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Performance settings for the search. They do not affect the results."""

    n_directions: int = 8
    # Maximum number of rows collected to the driver to fit the directions.
    sample_rows: int = 2048
    # Approximate number of vector components per block. A task holds one row block and one anchor block.
    block_components: int = 1 << 20


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    scale: int = 256,
    layout: SearchConfig = SearchConfig(),
) -> DataFrame:
    """For each anchor-positive pair, return the top rows of other labels within `percent_range` of the positive's score.

    `df` has `vec_id`, `label` and `embedding`. Components are multiplied by `scale` and rounded down, and the score is
    the exact inner product with the anchor. Positives are the top `n_positives` other rows with the anchor's label.
    Ties are broken by the smaller id. Returns `anchor_id`, `positive_id`, `rank` from 1 to `n_negatives`, `negative_id`,
    `positive_score` and `negative_score`.

    Rows are skipped if the id, label, vector or any component is null, or if a component is non-finite or overflows
    64 bits. Pairs whose score overflows are also skipped. Shorter or empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the minimum by label and vector. Other columns are ignored; empty input returns no rows.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= percent_range[0] <= percent_range[1] <= 100
    ):
        raise ValueError(
            "Ask for a positive and a negative at least, within rising percents from 0 to 100"
        )
    with workspace(df.sparkSession) as stage:
        row_size = size("vector") + layout.n_directions
        vectors, component_counts = run_with_metrics(
            _quantize_embeddings(df, is_anchor, scale),
            stage,
            rows=F.sum(row_size),
            anchors=F.sum(when(col("is_anchor"), row_size)),
        )
        block_counts = [
            math.ceil((component_counts[side] or 1) / layout.block_components)
            for side in ("rows", "anchors")
        ]
        index = stage(_with_norms_and_angles(vectors, layout))
        anchors = index.filter("is_anchor")

        full_range = array(_score_window(lit(0), lit(LOWEST), lit(HIGHEST)))
        positives = stage(
            _search_top_k(
                index,
                anchors.withColumn("windows", full_range),
                True,
                n_positives,
                *block_counts,
            )
        )
        window = _score_window(
            col("vec_id"), *_percent_bounds(col("score"), *percent_range)
        )
        windows = positives.groupBy(col("anchor_id")).agg(
            collect_list(window).alias("windows")
        )
        queries = anchors.join(
            windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id"
        )
        negatives = _search_top_k(index, queries, False, n_negatives, *block_counts)

        positives = positives.select("anchor_id", "vec_id", "score").toDF(
            "anchor_id", "positive_id", "positive_score"
        )
        negatives = negatives.toDF(
            "anchor_id", "positive_id", "negative_id", "negative_score", "rank"
        )
        triples = negatives.join(positives, ["anchor_id", "positive_id"])
        return materialize(
            triples.select(
                "anchor_id",
                "positive_id",
                "rank",
                "negative_id",
                "positive_score",
                "negative_score",
            )
        )


def _quantize_embeddings(df: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return valid rows deduplicated by id, with `vec_id`, `label`, the quantized `vector` and `is_anchor`."""
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # This also rejects NaN, which Spark orders above every number, and null components, which make the predicate null.
    is_valid = forall(scaled, lambda component: F.abs(component) < float(2**63))
    row = struct(
        "label",
        transform(scaled, lambda x: floor(x)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    valid_df = df.filter(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_valid
    )
    packed_df = valid_df.select(col("vec_id").cast("long"), row.alias("row"))
    return (
        packed_df.groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


def _with_norms_and_angles(vectors: DataFrame, layout: SearchConfig) -> DataFrame:
    """Add each vector's `norm` and its `angles` to reference directions fitted on a sample."""
    sample = vectors.orderBy(xxhash64("vec_id")).limit(layout.sample_rows).toArrow()
    directions = fit_directions(
        to_padded_matrix(sample["vector"].combine_chunks()), layout.n_directions
    )

    def compute_index_fields(batch: pa.Array) -> pa.Array:
        norms, angles = compute_norms_and_angles(to_padded_matrix(batch), directions)
        bounds = np.arange(len(batch) + 1, dtype=np.int32) * len(directions)
        return to_struct_array(
            norm=norms, angles=pa.ListArray.from_arrays(bounds, angles.ravel())
        )

    return with_struct_fields(
        vectors,
        arrow_udf(compute_index_fields, "struct<norm: double, angles: array<float>>")(
            "vector"
        ),
    )


def _score_window(window_id: Column, low: Column, high: Column) -> Column:
    return struct(
        *(
            value.cast("long").alias(name)
            for name, value in dict(id=window_id, low=low, high=high).items()
        )
    )


def _percent_bounds(
    score: Column, min_percent: int, max_percent: int
) -> tuple[Column, Column]:
    """Return `min_percent` of `score` rounded up and `max_percent` of `score` rounded down."""

    def floor_percent(percent: int) -> Column:
        numerator = score.cast("decimal(19, 0)") * percent
        return trunc_div(numerator - pmod(numerator, lit(100)), 100)

    return floor_percent(min_percent) + (
        score.cast("decimal(19, 0)") * min_percent % 100 != 0
    ).cast("int"), floor_percent(max_percent)


def _search_top_k(
    index: DataFrame,
    anchors: DataFrame,
    same_label: bool,
    k: int,
    n_row_blocks: int,
    n_anchor_blocks: int,
) -> DataFrame:
    """Return the top `k` rows and their `rank` for each of an anchor's score `windows`, excluding the anchor itself."""
    n_tiles = n_row_blocks * n_anchor_blocks

    def replicate_to_tiles(
        df: DataFrame,
        n_blocks: int,
        stride: int,
        n_other_blocks: int,
        other_stride: int,
    ) -> DataFrame:
        first_tile = pmod(xxhash64("vec_id"), lit(n_blocks)) * stride
        tiles = sequence(
            first_tile,
            first_tile + (n_other_blocks - 1) * other_stride,
            lit(other_stride),
        )
        return df.withColumn("tile", explode(tiles)).repartition(
            min(n_tiles, 64 * n_row_blocks), "tile"
        )

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        return (
            _search_tile(rows, queries, same_label, k)
            if len(rows) and len(queries)
            else _SEARCH_RESULT_SCHEMA.empty_table()
        )

    rows = replicate_to_tiles(index, n_row_blocks, 1, n_anchor_blocks, n_row_blocks)
    queries = replicate_to_tiles(
        anchors.toDF(*anchors.columns), n_anchor_blocks, n_row_blocks, n_row_blocks, 1
    )
    results = rows.groupBy("tile").cogroup(queries.groupBy("tile"))
    results = results.applyInArrow(
        search, ", ".join(f"{name} bigint" for name in _SEARCH_RESULT_SCHEMA.names)
    )
    rank_window = Window.partitionBy("anchor_id", "window_id").orderBy(
        desc("score"), "vec_id"
    )
    return results.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _search_tile(
    rows: pa.Table, anchors: pa.Table, same_label: bool, k: int
) -> pa.Table:
    def concat_column(name: str) -> pa.Array:
        return pa.chunked_array(
            [*rows[name].chunks, *anchors[name].chunks]
        ).combine_chunks()

    ids = concat_column("vec_id").to_numpy()
    norms = concat_column("norm").to_numpy()
    labels = concat_column("label").dictionary_encode()
    vectors = to_padded_matrix(concat_column("vector"))
    angles = to_padded_matrix(concat_column("angles"))
    labels = labels.indices.to_numpy()
    row_slice = slice(len(rows))
    index = AngularIndex(
        ids[row_slice], vectors[row_slice], norms[row_slice], angles[row_slice].T.copy()
    )
    results = []
    for anchor_idx, windows in enumerate(anchors["windows"].to_pylist(), len(rows)):
        eligible = ((labels[row_slice] == labels[anchor_idx]) == same_label) & (
            index.ids != ids[anchor_idx]
        )
        searcher = VectorSearcher(
            index, vectors[anchor_idx], norms[anchor_idx], angles[anchor_idx], eligible
        )
        for window in windows:
            top_k = searcher.best(window["low"], window["high"], k)
            results.append(
                np.array(np.broadcast_arrays(ids[anchor_idx], window["id"], *top_k))
            )
    return pa.table(list(np.concatenate(results, axis=1)), _SEARCH_RESULT_SCHEMA)
