"""Monitor the CDC topics for delivery quality, schema drift and constraint violations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    json_object_keys,
    lit,
    sha2,
    shiftright,
    unhex,
    when,
)

from tillflow.functions.numbers import zero_if_null
from tillflow.operators.conform import conform_to_schema
from tillflow.operators.messages import (
    MESSAGE_ID_COLUMNS,
    change_messages,
    image_value_columns,
    select_table_rows,
    with_image_json,
    value_columns,
)
from tillflow.operators.row_log import (
    INSERT,
    SNAPSHOT,
    UPDATE,
    dispatch_by_table,
    is_delete,
    position,
)
from tillflow.operators.sequences import Ordering
from tillflow.registry import job
from tillflow.schema import CDC_TABLES, TABLES
from tillflow.scratch import materialize, staging
from tillflow.sources.dataset import open_tables

_PARTITION_KEY = ["topic", "msg_partition"]
# Scan each topic partition in blocks of 2^14 offsets, so even a single partition is processed in parallel.
_BLOCK_BITS = 14


@job
def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure redeliveries, out-of-order messages and key skew in every topic partition.

    These metrics show what a consumer must tolerate. A message is redelivered if an earlier message had the same key
    and value, and out of order if an earlier message had a higher log position.
    """
    messages_df = open_tables(spark, data_dir)["topic_messages"]
    offset = col("msg_offset")
    has_key = col("msg_key").isNotNull()
    # Compare values by SHA-256 digest to avoid shuffling the payloads.
    key_stats_df = messages_df.groupBy(*_PARTITION_KEY, "msg_key").agg(
        count("*").alias("n_messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count("msg_value").alias("n_values"),
        count_distinct(unhex(sha2("msg_value", 256))).alias("n_distinct_values"),
    )
    partition_stats_df = key_stats_df.groupBy(*_PARTITION_KEY).agg(
        F.sum("n_messages").alias("n_messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum(col("n_messages") - col("n_values")).alias("n_tombstones"),
        count_if(has_key).alias("n_keys"),
        zero_if_null(F.max(when(has_key, col("n_messages")))).alias("top_key_messages"),
        F.sum(col("n_values") - col("n_distinct_values")).alias("n_redelivered"),
    )
    with staging(spark) as stage:
        positions_df = stage(
            change_messages(messages_df).select(
                *MESSAGE_ID_COLUMNS, position().alias("position")
            )
        )
        out_of_order_df = (
            Ordering(_PARTITION_KEY, offset, shiftright(offset, _BLOCK_BITS))
            .max_before(positions_df, "reached", col("position"))
            .groupBy(*_PARTITION_KEY)
            .agg(count_if(col("position") < col("reached")).alias("n_out_of_order"))
        )
        audit_df = partition_stats_df.join(out_of_order_df, _PARTITION_KEY, "left")
        return materialize(
            audit_df.withColumn("n_out_of_order", zero_if_null("n_out_of_order"))
        )


@job
def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each declared or unexpected field in a table's row images, and report when it was first and last seen.

    Schema changes aren't published, so added or dropped columns can only be detected from the row images.
    """
    changes_df = with_image_json(
        change_messages(open_tables(spark, data_dir)["topic_messages"])
    )
    image_json = when(is_delete(), col("before_json")).otherwise(col("after_json"))
    observed_schemas_df = materialize(
        changes_df.groupBy(
            "table_name", json_object_keys(image_json).alias("members")
        ).agg(
            count("*").alias("n"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    declared_fields = dispatch_by_table(
        lambda table: lit([field.source_name for field in table.fields]), TABLES
    )
    is_present = array_contains("members", col("member_name"))
    field_stats_df = (
        observed_schemas_df.select(
            "*", explode(array_union("members", declared_fields)).alias("member_name")
        )
        .groupBy(
            "table_name",
            "member_name",
            array_contains(declared_fields, col("member_name")).alias("is_declared"),
        )
        .agg(
            zero_if_null(F.sum(when(is_present, col("n")))).alias("n_present"),
            F.min(when(is_present, col("first_seen"))).alias("first_seen"),
            F.max(when(is_present, col("last_seen"))).alias("last_seen"),
        )
    )
    message_counts_df = observed_schemas_df.groupBy("table_name").agg(
        F.sum("n").alias("n_messages")
    )
    n_absent = (col("n_messages") - col("n_present")).alias("n_absent")
    return field_stats_df.join(message_counts_df, "table_name").select(
        "table_name",
        "member_name",
        "is_declared",
        "n_present",
        n_absent,
        "first_seen",
        "last_seen",
    )


@job
def message_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List schema violations in change messages: missing required values and strings that exceed the length limit.

    A Parquet replica silently accepts such rows, but a relational replica rejects them. A field of the wrong type
    counts as missing. Deletes write no values, so they aren't validated.
    """
    messages_df = open_tables(spark, data_dir)["topic_messages"]
    id_columns = [*MESSAGE_ID_COLUMNS, "table_name"]
    upserts_df = change_messages(
        messages_df, CDC_TABLES, list(value_columns()), ops=[SNAPSHOT, INSERT, UPDATE]
    )
    with staging(spark) as stage:
        changes_df = stage(
            upserts_df.select(
                *id_columns, "row_id", "product_id", *image_value_columns()
            )
        )
        violation_dfs = (
            conform_to_schema(
                select_table_rows(changes_df, table, *id_columns), table
            ).select(*id_columns, inline("violations"))
            for table in CDC_TABLES
        )
        return materialize(reduce(DataFrame.unionByName, violation_dfs))
