"""Tests that resampling selects exactly k rows in proportion to their importance weights. Generated texts are synthetic."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tests.llm.samples import (
    SCHEMAS,
    collect_by_doc_id,
    documents,
    create_df,
    generate_prose,
)
from tests.support import collect_sorted_rows
from tillflow.llm.importance import (
    N_BUCKETS,
    fit_log_ratios,
    gumbel_noise,
    kth_largest,
    resample,
)
from tillflow.llm.queries import read_table, resample_by_quality


def test_kth_largest_is_exact_with_many_ties(spark):
    rng = random.Random(0)
    values = [rng.gauss(0, 1) for _ in range(2000)] + [0.25] * 1000
    df = create_df(spark, [(v,) for v in values], pa.schema({"v": pa.float64()}))
    sorted_values = sorted(values, reverse=True)
    for k in (1, 40, 1200, 2500, 3000):
        assert kth_largest(df, k, sortable_rows=50) == sorted_values[k - 1]
    assert (kth_largest(df, 0), kth_largest(df, 9999)) == (math.inf, sorted_values[-1])


def test_gumbel_keys_sample_in_proportion_to_weights(spark):
    high_weight_key, low_weight_key = (
        math.log(weight) + gumbel_noise("id", lit(weight)) for weight in (3, 1)
    )
    assert spark.range(40_000).agg(
        avg((high_weight_key > low_weight_key).cast("int"))
    ).first()[0] == pytest.approx(0.75, abs=0.01)


def test_selects_texts_similar_to_target(spark):
    texts = [generate_prose(seed, 100, ["en", "de"][seed % 2]) for seed in range(40)]
    raw_df = documents(
        spark, [*texts, generate_prose(1, 300_000, "de"), None, " "]
    ).withColumn("selected", lit("clash"))
    target_df = documents(
        spark, [generate_prose(seed, 300, "de") for seed in range(100, 130)] + [None]
    )
    results = collect_by_doc_id(
        resample(raw_df.filter("doc_id != 40"), target_df, k=20)
    )
    assert [
        doc_id for doc_id, row in sorted(results.items()) if row["selected"]
    ] == list(range(1, 40, 2))
    assert results[41]["log_weight"] is results[42]["log_weight"] is None
    selected_df = resample(raw_df, target_df, k=1000).filter("selected")
    assert selected_df.count() == 41


def test_empty_target_samples_uniformly_and_selects_duplicates_together(spark):
    docs = documents(spark, [generate_prose(seed, 20) for seed in range(10)])
    resampled_df = resample(docs.union(docs), docs.limit(0), k=6)
    assert resampled_df.agg(F.max(F.abs("log_weight"))).first()[0] == pytest.approx(
        0, abs=1e-9
    )
    assert [
        n
        for _, n in collect_sorted_rows(
            resampled_df.filter("selected").groupBy("doc_id").count()
        )
    ] == [2, 2, 2]


def test_selects_requested_fraction_without_negative_labels(spark):
    docs = documents(spark, [generate_prose(seed, 20) for seed in range(10)])
    labels = create_df(spark, [(1, 1), (2, None), (77, 0)], SCHEMAS["labels"])
    assert (
        resample_by_quality(docs, labels, kept_share=0.55).filter("selected").count()
        == 6
    )


def test_model_size_is_independent_of_target_size(spark):
    docs = documents(spark, [generate_prose(seed, 2000) for seed in range(100)])
    assert (
        len(fit_log_ratios(docs, docs.limit(1)))
        == len(fit_log_ratios(docs, docs))
        == N_BUCKETS
    )


def test_selection_is_not_biased_by_text_length(spark):
    target_df = documents(
        spark, [generate_prose(seed, 1000) for seed in range(1000, 1100)]
    )
    raw_df = documents(
        spark, [generate_prose(seed, [300, 5000][seed % 2]) for seed in range(200)]
    )
    assert (
        35
        < resample(raw_df, target_df, k=100)
        .filter("selected AND doc_id % 2 = 1")
        .count()
        < 65
    )


def test_predicts_held_out_labels(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    resampled_df = resample_by_quality(
        read_table(spark, large_dir, "documents"), labels.filter("doc_id % 4 != 0")
    )
    grouped_by_quality = resampled_df.join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    ).groupBy("quality")
    selection_rates = dict(
        collect_sorted_rows(grouped_by_quality.agg(avg(col("selected").cast("int"))))
    )
    assert selection_rates[0] < 0.1 and selection_rates[1] > 0.97
