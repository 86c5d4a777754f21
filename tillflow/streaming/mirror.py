"""Keep a full database mirror in sync using only its CDC topics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.operators.integrity import Tables
from tillflow.operators.listing import listed_rows
from tillflow.registry import job
from tillflow.schema import TABLES, Table, get_tables_by_name, with_cascading_parents
from tillflow.session import settings
from tillflow.sources.dataset import BINLOG_TABLES, open_tables
from tillflow.sources.topics import TopicFolder
from tillflow.sources.warehouse import Warehouse, open_output_warehouse
from tillflow.streaming.capture import OfferedLog, capture_changes
from tillflow.streaming.replica import sync_replica
from tillflow.streaming.runner import DEFAULT_FILES_PER_BATCH, read_table_stream

# Every step writes its output, so shuffle files can be deleted immediately instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def open_mirror_topics(warehouse: Warehouse) -> TopicFolder:
    return TopicFolder(warehouse.spark, warehouse.root / "change_topics")


def mirror_tables(
    logs: Sequence[DataFrame],
    source: Tables,
    warehouse: Warehouse,
    tables: Sequence[Table] = TABLES,
    available_log: OfferedLog | None = None,
) -> None:
    """Publish new changes from the binlog streams, then sync `tables` in `warehouse` from the CDC topics.

    Both steps resume from their checkpoints. Orders and products are captured whenever order lines are mirrored, since
    deletes that cascade from them to lines aren't logged. `source` and `available_log` are passed to `capture_changes`.
    """
    topics = open_mirror_topics(warehouse)
    with settings(warehouse.spark, _SHUFFLE_CLEANUP_CONF):
        capture_changes(
            logs, source, topics, available_log, tables=with_cascading_parents(tables)
        )
        sync_replica(
            topics.read_stream(), warehouse, tables=tables, keep_repeated_lines=True
        )


@job
def database_mirror(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: str = "",
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Mirror the database from a snapshot and both binlogs, and return every mirrored row as text.

    `tables` is a comma-separated list of tables to mirror (default: all seven). Unchanged snapshot rows are preserved,
    including duplicate order lines. `from_log` flags the rows that came from the log. See `mirror_tables`.
    """
    source = open_tables(spark, data_dir)
    warehouse = open_output_warehouse(spark, out_dir)
    selected_tables = get_tables_by_name(tables.split(",")) if tables else TABLES
    logs = [
        read_table_stream(
            source, name, open_mirror_topics(warehouse).root, files_per_batch
        )
        for name in BINLOG_TABLES
    ]
    mirror_tables(logs, source, warehouse, selected_tables)
    snapshot = warehouse.snapshot()
    from_log = col("log_order.is_change").alias("from_log")
    return reduce(
        DataFrame.unionByName,
        (
            listed_rows(snapshot[table.name], table, from_log)
            for table in selected_tables
        ),
    )
