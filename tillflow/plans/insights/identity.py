"""Identity resolution: link customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_replace,
    replace,
    substring,
    when,
)

from tillflow.operators.graphs import connected_components
from tillflow.operators.joins import join_many_to_one
from tillflow.operators.row_log import extract_table_changes
from tillflow.registry import job
from tillflow.schema import CUSTOMERS
from tillflow.scratch import materialize
from tillflow.sources.dataset import open_tables

MIN_PHONE_DIGITS = 7


def normalize_phone(phone_number: Column) -> Column:
    """Strip non-digits from a phone number. Return null for placeholders: too short, or a single repeated digit."""
    digits = regexp_replace(phone_number, "[^0-9]", "")
    has_mixed_digits = replace(digits, substring(digits, 1, 1)) != ""
    return when((length(digits) >= MIN_PHONE_DIGITS) & has_mixed_digits, digits)


def cluster_accounts(account_phones: DataFrame) -> DataFrame:
    """Cluster accounts by shared `phone_number`, returning each `id` with its cluster's minimum id and size."""
    accounts = materialize(
        account_phones.select(
            "id", normalize_phone(col("phone_number")).alias("phone")
        ).distinct()
    )
    phones = accounts.filter(col("phone").isNotNull())
    # Linking each account to the lowest id sharing its phone connects them all with only one edge each.
    phone_stats = phones.groupBy("phone").agg(
        F.min("id").alias("b"), count("*").alias("n_holders")
    )
    edges = join_many_to_one(
        phones, phone_stats.filter(col("n_holders") > 1), "phone"
    ).select(col("id").alias("a"), "b")
    components = connected_components(edges).withColumnRenamed("node", "id")
    clusters = components.groupBy("component").agg(
        F.min("id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return (
        accounts.select("id")
        .distinct()
        .join(join_many_to_one(components, clusters, "component"), "id", "left")
        .select(
            "id",
            coalesce("cluster_id", "id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


@job
def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link accounts that ever shared a phone number in either export or the binlog, directly or transitively.

    Duplicate sign-ups inflate the customer count. Separators in phone numbers are ignored, and placeholder numbers
    never match. Each cluster is identified by its minimum account id.
    """
    tables = open_tables(spark, data_dir)
    customers_df, resync_df, binlog_df = (
        df.select("id", "phone_number")
        for df in (
            tables["customers"],
            tables["customers_resync"],
            extract_table_changes(tables["binlog_rows"], CUSTOMERS),
        )
    )
    return cluster_accounts(customers_df.union(resync_df).union(binlog_df))
