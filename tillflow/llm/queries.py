"""Queries that run the operators with production settings, given a Spark session and a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text), `labels`
(doc_id, quality), `pages` (page_id, url) and `embeddings` (vec_id, embedding, label), each as `<name>.parquet`. A
`.sql` file named after a query is the DuckDB reference for the exactly reproducible part of its result.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillflow.llm.collocations import mine_collocations
from tillflow.llm.context_mixing import context_mixing_scores
from tillflow.llm.decontamination import decontaminate
from tillflow.llm.frames import filter_by_ids
from tillflow.llm.hard_negatives import mine_hard_negatives
from tillflow.llm.importance import resample
from tillflow.llm.jaccard_join import jaccard_clusters
from tillflow.llm.language_id import fit_tagger, tag_languages
from tillflow.llm.licenses import scan_licenses
from tillflow.llm.line_rules import clean_lines
from tillflow.llm.mixing import MixPlan, mix_sources, assign_round_robin_weights
from tillflow.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from tillflow.llm.unigram import unigram_scores
from tillflow.llm.url_filter import ALLOW, BLOCK, classify_urls
from tillflow.operators.joins import join_many_to_one
from tillflow.scratch import materialize

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
SOURCE_WEIGHTS = (3, 1, 2)
# Fraction of the raw corpus selected by importance resampling.
RESAMPLE_FRACTION = 0.85


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    overlap_df = decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("spans").cast("long").alias("n_spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram baseline and the context-mixing model.

    One of seven folds is held out. Every row is scored once, even with duplicate IDs. Rows with a null ID are
    excluded from training and have a null `held_out`.
    """
    # Join the two scores on the ID and text hash. Rows with the same composite key have identical scores.
    join_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc_id")
    docs = read_table(spark, data_dir, "documents").select(
        join_key, "text", (~_is_held_out(7)).alias("training")
    )
    baseline_df, context_mixing_df = (
        score_fn(docs, col("training"))
        for score_fn in (unigram_scores, context_mixing_scores)
    )
    return (
        join_many_to_one(
            baseline_df, context_mixing_df.dropDuplicates(["doc_id"]), "doc_id"
        )
        .withColumn("doc_id", col("doc_id")["doc_id"])
        .select(
            "doc_id",
            _is_held_out(7).alias("held_out"),
            "n_tokens",
            "n_known",
            "train_tokens",
            col("log10_probability").alias("base_score"),
            (-col("bits") * math.log10(2)).alias("score"),
            "bits_per_byte",
        )
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes. `score` is the maximum containment, or 1 for an exact name."""
    mentions = col("mentions")
    matches = col("matches")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["first_word"]).alias("first_word"),
        array_max(mentions["first_word"]).alias("last_word"),
        _format_labels(mentions["label"]).alias("base_labels"),
        _format_labels(concat(mentions["label"], matches["label"])).alias("labels"),
        greatest(
            array_max(matches["containment"]), (size(mentions) > 0).cast("double")
        ).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL against `URL_RULES`. URLs that match no rule are allowed."""
    rules_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*URL_RULES))), ["host", "path", "verdict"])
    )
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), rules_df)
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at a Jaccard threshold of 0.85 on four-word shingles."""
    members_df = jaccard_clusters(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    ).members
    return members_df.select("doc_id", "n_shingles", "component_id", "copy_of")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of four folds out of training."""
    docs = read_table(spark, data_dir, "documents")
    tagged_df = tag_languages(
        docs.select("doc_id", "text"), fit_tagger(docs.filter(~_is_held_out(4)))
    )
    n_spans = size("lang_spans").cast("long").alias("n_spans")
    return tagged_df.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score", n_spans
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, how much line cleaning removes, and whether the document is kept."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    n_removed = size("removed_lines").cast("long").alias("n_removed_lines")
    cleaned_df = clean_lines(read_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", *metric_columns, "kept", n_removed, "lost_share")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document into the training mix, including repeats."""
    mix = build_training_mix(read_table(spark, data_dir, "documents"))
    sampled_words_df = mix.pieces.groupBy("doc_id").agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    return mix.sizes.join(sampled_words_df, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "first_slot",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the high-quality documents, and whether it is selected."""
    resampled_df = resample_by_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return resampled_df.select(
        "doc_id", "log_weight", "gumbel_key", col("selected").alias("kept")
    )


def select_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents selected by resampling towards the high-quality documents, with their `log_weight`."""
    resampled_df = resample_by_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return resampled_df.filter("selected").drop("gumbel_key", "selected")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with phrase (a), left/right (l, r) and total word (n) counts."""
    collocations_df = mine_collocations(read_table(spark, data_dir, "documents"))
    return collocations_df.withColumnsRenamed(
        {"n_occurrences": "a", "n_left": "l", "n_right": "r", "n_lang_words": "n"}
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with a count for each of the four base kinds and a digest of those spans."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    spans = col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        coalesce(array_max(spans["score"]), lit(0.0)).alias("score"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_training_triples` on the embeddings table."""
    return build_training_triples(read_table(spark, data_dir, "embeddings"))


def build_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five hard negatives for each of an anchor's top five positives.

    Every hundredth vector is an anchor, and all vectors are searched.
    """
    return mine_hard_negatives(embeddings, is_anchor=col("vec_id") % 100 == 0)


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the word count of `docs`, with round-robin `SOURCE_WEIGHTS` and at most two epochs per source."""
    return mix_sources(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        total_share=1.5,
        max_epochs=2,
    )


def resample_by_quality(
    docs: DataFrame, labels: DataFrame, kept_share: float = RESAMPLE_FRACTION
) -> DataFrame:
    """Resample a `kept_share` fraction of `docs`, rounded up, using documents with `quality` 1 as the target.

    An ID with multiple labels takes the lowest. Sampling is uniform if there are no target documents.
    """
    min_quality_df = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    target_df = filter_by_ids(
        docs,
        materialize(min_quality_df.filter(col("quality") == 1).select("doc_id")),
        "left_semi",
    )
    return resample(docs, target_df, k=math.ceil(kept_share * docs.count()))


def _is_held_out(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 2


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
