"""Tests for JDBC transfers, using an embedded Derby database in the test JVM."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import collect_sorted_rows
from tillflow.operators.keyed import except_all
from tillflow.sources.dataset import open_tables

ORDER_TOTALS_SQL = """-- needs: priced_orders
SELECT id AS order_id, ordered_at, status, n_lines, order_total FROM priced_orders
"""


@pytest.fixture(scope="module")
def source(spark, awkward_dir):
    return open_tables(spark, awkward_dir)


def test_except_all_distributes_heavily_duplicated_row_across_partitions(spark):
    incoming_df = spark.range(3000).select(
        when(col("id") < 1995, col("id") % 700).alias("value")
    )
    existing_df = spark.range(-5, 900).select(
        when(col("id") % 9 > 0, col("id")).alias("value")
    )
    missing_df = except_all(incoming_df, existing_df, copies_per_run=10)
    assert collect_sorted_rows(missing_df) == collect_sorted_rows(
        incoming_df.exceptAll(existing_df)
    )
    assert (
        missing_df.filter("value IS NULL")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 4
    )
