"""Count keys extracted from texts, such as words or n-grams, and sum a lookup table's values over each text's keys.

This lets a model be stored as a table with one row per key that scales with the corpus. Neither step shuffles any text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from tillflow.llm.arrays import (
    to_list_array,
    list_sums,
    parent_indices,
    to_struct_array,
)
from tillflow.llm.frames import blockwise_arrow_udf, with_struct_fields
from tillflow.llm.words import block_slices
from tillflow.scratch import Stage, materialize

# Maps a block of texts to a flat array of 64-bit keys and the bounds of each text's keys.
KeyFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Keys above this fraction of all occurrences are broadcast, so there are fewer than 1 / HOT_KEY_FRACTION of them.
HOT_KEY_FRACTION = 2**-23


def count_keys(docs: DataFrame, key_fn: KeyFunction, training: Column) -> DataFrame:
    """Count occurrences of each `key` in `text`, over all rows (`n_all`) and where `training` is true (`n_train`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_training in (True, False):
                texts = batch["text"].filter(
                    batch["training"].to_numpy(zero_copy_only=False) == is_training
                )
                for block in block_slices(texts):
                    keys, counts = np.unique(
                        key_fn(texts[block])[0], return_counts=True
                    )
                    yield pa.record_batch(
                        {"key": keys, "n_all": counts, "n_train": counts * is_training}
                    )

    input_df = docs.select("text", coalesce(training, lit(False)).alias("training"))
    partial_counts = input_df.mapInArrow(
        count_partition, "key bigint, n_all bigint, n_train bigint"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")
    )


def sum_over_keys(
    docs: DataFrame,
    key_fn: KeyFunction,
    table: DataFrame,
    stage: Stage,
    hot_key_fraction: float = HOT_KEY_FRACTION,
) -> DataFrame:
    """Return `doc_id`, `n_keys` and the sum of each value column of `table` over the keys of each row in `docs`.

    `table` must be materialized and contain every `key` in the texts with its `n_all`; its other columns are the values.
    Hot keys are resolved with a broadcast lookup. Only the remaining keys are joined, which avoids skew in the join.
    """
    value_cols = [name for name in table.columns if name not in ("key", "n_all")]
    n_occurrences = table.agg(F.sum("n_all")).first()[0] or 0
    hot_keys = (
        table.where(col("n_all") > n_occurrences * hot_key_fraction)
        .select("key", *value_cols)
        .toArrow()
    )
    lookup = docs.sparkSession.sparkContext.broadcast(
        (
            pd.Index(hot_keys["key"].to_numpy()),
            {name: np.append(hot_keys[name].to_numpy(), 0.0) for name in value_cols},
        )
    )

    def sum_hot_keys(texts: pa.Array) -> pa.Array:
        (keys, bounds), (index, columns) = key_fn(texts), lookup.value
        positions = index.get_indexer(keys)
        is_rare = positions < 0
        sums = {
            name: list_sums(column[positions], bounds)
            for name, column in columns.items()
        }
        return to_struct_array(
            n_keys=np.diff(bounds),
            rare=to_list_array(
                keys[is_rare], parent_indices(bounds)[is_rare], len(texts)
            ),
            **sums,
        )

    value_fields = ", ".join(f"{name}: double" for name in value_cols)
    lookup_result = blockwise_arrow_udf(
        sum_hot_keys, f"struct<n_keys: bigint, rare: array<bigint>, {value_fields}>"
    )("text")
    partial_sums = with_struct_fields(
        docs.select("doc_id", "text"), lookup_result
    ).drop("text")
    partial_sums = stage(partial_sums.withColumn("row", monotonically_increasing_id()))
    rare_key_sums = (
        partial_sums.select("row", explode("rare").alias("key"))
        .join(table, "key")
        .groupBy("row")
        .agg(struct(*(F.sum(name).alias(name) for name in value_cols)).alias("rest"))
    )
    totals = (
        (col(name) + coalesce(col("rest")[name], lit(0))).alias(name)
        for name in value_cols
    )
    return materialize(
        partial_sums.join(rare_key_sums, "row", "left").select(
            "doc_id", "n_keys", *totals
        )
    )
