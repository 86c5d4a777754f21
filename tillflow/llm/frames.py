"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    regexp_extract_all,
    transform,
)

from tillflow.llm.words import BLOCK_BYTES, WHITESPACE_WORD_PATTERN, block_slices
from tillflow.scratch import Stage, materialize, staging

RecordBatches = Iterator[pa.RecordBatch]

# Broadcasting this many ids takes about 40 MB.
MAX_BROADCAST_IDS = 1_000_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def temp_column_name() -> str:
    """Return a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a higher-order array function."""
    return transform(array(value), body)[0]


def split_on_whitespace(text: Column) -> Column:
    """Split `text` into tokens on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WHITESPACE_WORD_PATTERN), 0)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing any columns with the same names.

    The struct goes through `explode` to stop Catalyst from re-evaluating it for each filter on one of its fields.
    """
    temp_col = temp_column_name()
    with_struct_df = df.withColumn(temp_col, explode(array(struct)))
    fields = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def blockwise_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Wrap `func`, which maps Arrow arrays to an Arrow array, as a UDF. Its first argument must be the text column.

    `func` receives about `block_bytes` of whole texts per call. Columns not passed to it never leave the JVM.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        blocks = block_slices(columns[0], block_bytes)
        return pa.concat_arrays(
            [func(*(column[block] for column in columns)) for block in blocks]
        )

    return arrow_udf(process_batch, return_type)


def map_groups_in_arrow(
    df: DataFrame,
    key: str,
    func: Callable[[RecordBatches], RecordBatches],
    schema: str,
    n_tasks: int,
) -> DataFrame:
    """Group by `key` and stream each group through `func` as Arrow record batches.

    The partition count is fixed because adaptive query execution coalesces by data size rather than compute cost.
    """

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(batches)

    return df.repartition(n_tasks, key).groupBy(key).applyInArrow(process_group, schema)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of at most `max_rows` rows; a larger one is shuffled.

    Broadcasting avoids shuffling the texts on the other side of the join.
    """
    return broadcast(df) if df.count() <= max_rows else df


def filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Filter `docs` with a `left_semi` or `left_anti` join on a materialized id column, preserving column order."""
    join_key = temp_column_name()
    return docs.join(
        broadcast_if_small(ids_df.toDF(join_key)), col("doc_id") == col(join_key), how
    )


def deduplicate_by_id(
    docs: DataFrame, tie_break_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop rows with a null `doc_id` and deduplicate on it, keeping the row that sorts first by `tie_break_cols`.

    Finding duplicates shuffles only the ids. Full rows are shuffled only for ids that are duplicated.
    """
    non_null_df = docs.filter(col("doc_id").isNotNull())
    duplicate_ids_df = (
        non_null_df.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return non_null_df
    duplicate_ids_df = materialize(duplicate_ids_df)
    row_col = temp_column_name()
    min_row = min_by(F.struct("*"), F.struct(*tie_break_cols)).alias(row_col)
    deduplicated_df = (
        filter_by_ids(non_null_df, duplicate_ids_df, "left_semi")
        .groupBy("doc_id")
        .agg(min_row)
        .select(f"{row_col}.*")
    )
    return filter_by_ids(non_null_df, duplicate_ids_df, "left_anti").union(
        deduplicated_df
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Like `staging`, but delete each step's shuffle files once its table is written, as they are no longer needed."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with staging(spark) as stage:
            yield stage
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
