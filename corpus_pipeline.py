"""Build a training mix from raw documents: clean, select, deduplicate, decontaminate and mix.

Each stage takes a session, the previous stage's output, and the data directory, from which it reads `labels` or
`benchmark` if needed. All stages but the last return the columns of `documents`. Empty input produces empty output,
and extra columns pass through unchanged, regardless of their names.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lower, struct, when

from tillflow.llm.decontamination import decontaminate
from tillflow.llm.frames import temp_column_name, workspace
from tillflow.llm.jaccard_join import drop_near_duplicates
from tillflow.llm.line_rules import clean_lines
from tillflow.llm.mixing import get_mixed_documents
from tillflow.llm.queries import read_table, resample_by_quality, build_training_mix
from tillflow.llm.words import ALPHANUMERIC_WORD_PATTERN
from tillflow.scratch import materialize
from tillflow.session import build_session

# Fraction of the documents passing the quality rules that the classifier stage samples.
CLASSIFIER_KEEP_FRACTION = 0.97


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail a quality rule and drop rejected documents, including null and empty ones."""
    packed_df, row_col = _pack_rows(docs)
    return _unpack_rows(
        clean_lines(packed_df).filter("kept"), row_col, col("clean_text")
    )


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample `CLASSIFIER_KEEP_FRACTION` of the documents, weighted towards those labelled high quality.

    Documents with no words are never sampled.
    """
    packed_df, row_col = _pack_rows(docs)
    resampled_df = resample_by_quality(
        packed_df, read_table(spark, sf_dir, "labels"), CLASSIFIER_KEEP_FRACTION
    )
    return resampled_df.filter("selected").select(f"{row_col}.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, at a Jaccard threshold of 0.8 on five-word shingles.

    Documents with no words are kept. Ids are unique after this stage: null ids are dropped and repeated ids are
    deduplicated.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all benchmark passages and drop documents that have no words left as a result.

    Documents that had no words to begin with are kept.
    """
    packed_df, row_col = _pack_rows(docs)
    decontaminated_df = decontaminate(packed_df, read_table(spark, sf_dir, "benchmark"))
    should_keep = (col("n_hit") == 0) | lower("clean_text").rlike(
        ALPHANUMERIC_WORD_PATTERN
    )
    return _unpack_rows(
        decontaminated_df.filter(should_keep), row_col, col("clean_text")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix: one row per use of a document, with its `epoch`, `slot` and `n_words`.

    These three columns overwrite any input columns of the same name. Documents with no words are dropped.
    """
    return get_mixed_documents(docs, build_training_mix(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", select_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as checkpoint:
        for _, stage_fn in STAGES[:-1]:
            docs = checkpoint(stage_fn(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def _pack_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """Return a DataFrame of `doc_id`, `text` and the full row as a struct, along with the struct column's name.

    Nesting the row prevents an operator's output columns from overwriting input columns.
    """
    row_col = temp_column_name()
    return docs.select("doc_id", "text", struct("*").alias(row_col)), row_col


def _unpack_rows(packed_df: DataFrame, row_col: str, new_text: Column) -> DataFrame:
    """Flatten the row struct and replace `text`. If `n_chars` is present, recompute it where the text changed."""
    updated_row = col(row_col).withField("text", new_text)
    if "n_chars" in packed_df.schema[row_col].dataType.names:
        n_chars = when(
            new_text.eqNullSafe(col("text")), col(row_col)["n_chars"]
        ).otherwise(length(new_text))
        updated_row = updated_row.withField("n_chars", n_chars)
    return packed_df.select(updated_row.alias(row_col)).select(f"{row_col}.*")


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output_dir)
