"""Resynchronize the CDC topics with the source database after a gap in its binlog.

A second snapshot would republish every row and still miss deletes. Diffing the published state against a fresh export
captures deletes, and the diff is no larger than the gap.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline

from tillflow.functions.labels import all_matching_labels
from tillflow.functions.times import resolve_load_time
from tillflow.operators.events import (
    SNAPSHOT_POSITION,
    TOPIC_PREFIX,
    diff_events,
    encode,
    table_diff,
)
from tillflow.operators.integrity import Tables
from tillflow.operators.key_ranges import differing_parts
from tillflow.operators.listing import listed_rows
from tillflow.operators.merge import apply_changes, last_changes
from tillflow.operators.row_log import DATABASE, POSITION_COLUMNS, UPDATE, position
from tillflow.registry import job
from tillflow.schema import CUSTOMERS, DIMENSIONS, Table
from tillflow.scratch import run_in_parallel, new_scratch_path, staging
from tillflow.sources.dataset import open_tables
from tillflow.sources.topics import TopicFolder


def next_log_position(log_df: DataFrame) -> tuple[int, int, int]:
    """Return a position just past the end of the log. No future row can have it, as rows are longer than one byte."""
    log_file, log_pos, _ = log_df.agg(F.max(position())).first()[0] or SNAPSHOT_POSITION
    return log_file, log_pos + 1, 0


def publish_diff(
    topics: TopicFolder,
    published_df: DataFrame,
    export_df: DataFrame,
    table: Table,
    repair_position: Sequence[int],
    exported_at: datetime,
    database: str = DATABASE,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Publish the change events that turn `published_df` into `export_df`, and return those messages.

    All events share `repair_position`, which must fall within the log gap. The call is idempotent: nothing is
    published if the topic already contains that position.
    """
    log_file, log_pos, log_row = repair_position
    is_repair = (col("log_pos") == log_pos) & (col("log_row") == log_row)

    def read_repair_messages() -> DataFrame:
        messages_df = topics.read_log_files(log_file, log_file)
        return messages_df.filter(
            is_repair & (col("topic") == f"{prefix}.{database}.{table.source_name}")
        )

    if read_repair_messages().isEmpty():
        with staging(topics.spark) as stage:
            events_df = stage(
                diff_events(
                    published_df,
                    export_df,
                    table,
                    repair_position,
                    exported_at,
                    database,
                )
            )
            topics.publish(encode(events_df, prefix), order=["msg_key", "is_tombstone"])
    return read_repair_messages()


def read_resync_export(source_tables: Tables, table: Table) -> DataFrame:
    """Read the second (resync) export of a dimension table."""
    if (resync_name := f"{table.name}_resync") in source_tables:
        return source_tables[resync_name]
    lookups_df = source_tables["lookups_resync"].filter(
        col("table_name") == table.source_name
    )
    return lookups_df.withColumn("method_name", col("name")).select(*table.columns)


@job
def dimension_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both exports of all five dimension tables using key range checksums, and list the rows that differ.

    This shows the impact of a log gap before anything is published. Each row includes its `op`, its latest version as
    text and, for updates, its `changed_columns`. See `differing_parts`.
    """
    source_tables = open_tables(spark, data_dir)

    def diff_exports(table: Table) -> DataFrame:
        diff_df = table_diff(
            *differing_parts(
                source_tables[table.name],
                read_resync_export(source_tables, table),
                table,
            ),
            table,
        )
        before = col("before")
        after = col("after")
        is_update = col("op") == UPDATE
        changed_columns = all_matching_labels(
            {
                name: is_update & ~before[name].eqNullSafe(after[name])
                for name in table.value_columns
            }
        )
        changed_rows_df = diff_df.select(
            inline(array(coalesce(after, before))),
            "op",
            changed_columns.alias("changed_columns"),
        )
        return listed_rows(changed_rows_df, table, col("op"), col("changed_columns"))

    return reduce(
        DataFrame.unionByName, run_in_parallel(spark, diff_exports, DIMENSIONS)
    )


@job
def drift_repair_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the change events that reconcile the customer state replayed from the log with the resync export.

    `out_dir` is the topics directory written by the capture job.
    """
    tables = open_tables(spark, data_dir)
    log_df = tables["binlog_rows"]
    replayed_df = apply_changes(
        tables[CUSTOMERS.name], last_changes(log_df, CUSTOMERS), CUSTOMERS
    )
    topics = TopicFolder(spark, out_dir or new_scratch_path(spark, "topics"))
    repairs_df = publish_diff(
        topics,
        replayed_df,
        tables["customers_resync"],
        CUSTOMERS,
        next_log_position(log_df),
        resolve_load_time(),
    )
    return repairs_df.select(
        "topic", "msg_key", "is_tombstone", "op", *POSITION_COLUMNS
    )
