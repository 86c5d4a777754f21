"""Write streams to a warehouse, and read archived tables as streams."""

from __future__ import annotations

import re
import threading
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillflow.scratch import run_with_metrics
from tillflow.session import settings
from tillflow.sources.compaction import compact_tables, find_rewritten_tables
from tillflow.sources.dated_tables import DAY_COLUMN, replace_rows, read_matching_rows
from tillflow.sources.files import Folder, build_file_stream_reader
from tillflow.sources.warehouse import (
    MIXED_VERSIONS_NOTICE,
    Snapshot,
    Transaction,
    Warehouse,
    table_folder,
)
from tillflow.streaming.state import (
    BATCH_TIME_COLUMN,
    STATE_STORE_CONF,
    with_batch_time,
)

DEFAULT_FILES_PER_BATCH = 10_000
CHECKPOINTS_DIR = "_checkpoints"
BATCHES_PER_COMPACTION = 64

# A query copies the session config on startup, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


def run_micro_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> None:
    """Process the data available since the last run and stop, or trigger a micro-batch every `interval` if set."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, settings(stream.sparkSession, STATE_STORE_CONF):
        query = writer.option("checkpointLocation", checkpoint_dir).start()
    query.awaitTermination()


def commit_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    *,
    owned: Sequence[str] = (),
    checkpoint_dir: str | None = None,
    staged: bool = True,
) -> None:
    """Apply each micro-batch in a single transaction, with exactly-once semantics.

    Spark replays a batch if the query stopped before checkpointing its completion. The batch ID is committed with the
    tables, so replays are detected and skipped. If `staged`, each batch is materialized first, so that any state is
    updated exactly once, whether `apply` reads the batch multiple times or is skipped.

    The `owned` tables and marks are tied to the checkpoint: this stream must be their only writer, and deleting the
    checkpoint resets them and reprocesses the whole source. Owned tables whose rows get replaced are compacted every
    `BATCHES_PER_COMPACTION` batches, since no other writer can compact them while the stream is running.
    """
    mark_key = f"last batch of {name}"
    initial_snapshot = warehouse.snapshot()
    if mark_key not in initial_snapshot.marks and (
        conflicts := [table for table in owned if table in initial_snapshot]
    ):
        raise FileExistsError(
            f"{warehouse.root.path} has a table {conflicts[0]} that the stream {name} didn't write"
        )
    _check_clock_monotonic(
        time.time_ns() // 1000, initial_snapshot.marks.get(mark_key, {})
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with warehouse.transaction() as txn:
            last_batch, metrics = txn.marks.get(mark_key, {}), {"time": None}
            if staged:
                batch_df, metrics = run_with_metrics(
                    batch_df, txn.stage, time=F.max(BATCH_TIME_COLUMN)
                )
            if query_id != last_batch.get("query_id"):
                txn.start_over(*owned)
            elif batch_id <= last_batch["batch_no"]:
                return
            _check_clock_monotonic(metrics["time"], last_batch)
            apply(txn, batch_df.drop(BATCH_TIME_COLUMN))
            txn.marks[mark_key] = {
                "query_id": query_id,
                "batch_no": batch_id,
                "time": metrics["time"] or last_batch.get("time"),
            }
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact_tables(warehouse, find_rewritten_tables(warehouse, owned))

    checkpoint_dir = checkpoint_dir or warehouse.root / f"{CHECKPOINTS_DIR}/{name}"
    run_micro_batches(with_batch_time(stream), checkpoint_dir, process_batch, interval)
    if mark_key not in warehouse.snapshot().marks:
        # A source with no files triggers no batch, but readers still expect the tables to exist.
        with warehouse.transaction() as txn:
            apply(txn, warehouse.spark.read.schema(stream.schema).parquet().limit(0))
            txn.marks[mark_key] = {}


def _check_clock_monotonic(now_micros: int | None, last_batch: dict) -> None:
    """Raise if the clock has not advanced past the last batch time, which would make existing state keys look new."""
    if now_micros and now_micros <= (last_batch.get("time") or 0):
        raise RuntimeError(
            f"The clock is {(last_batch['time'] - now_micros) / 1e6:.3f} s behind the last committed batch"
        )


def read_table_stream(
    source: Snapshot, name: str, root: Folder, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table `name` as a file stream, for a consumer that keeps its checkpoint under `root`.

    Files are read in place and tracked by path: a new file is read once regardless of its modification time, and
    expired files have no effect. A file rewritten since an earlier run raises an error, because its rows can't be
    distinguished from those already processed. To rebuild from such an archive, delete the checkpoints.
    """
    table, spark = source.tables[name], source.spark
    if not table.paths:
        root.make("_nothing")
    location = table_folder(table.paths[0]) if table.paths else root / "_nothing"
    if Folder(spark, location).exists(MIXED_VERSIONS_NOTICE):
        raise ValueError(
            f"Rows of {name} have been replaced, so its files are no archive"
        )
    # Spark can only stream a single file if its path is a glob pattern.
    path_glob = re.sub(r"([\\*?\[\]{}])", r"\\\1", location[:-1]) + f"[{location[-1]}]"

    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path_glob)
    )
    files = listing.select("path", struct("length", "modificationTime").alias("now"))
    manifest_path = f"{CHECKPOINTS_DIR}/files-of-{name}"
    if root.exists(manifest_path):
        joined_df = files.join(
            spark.read.schema(files.schema)
            .parquet(root / manifest_path)
            .toDF("path", "then"),
            "path",
            "left",
        )
        if modified_file := joined_df.filter(col("now") != col("then")).first():
            raise ValueError(
                f"{modified_file.path} has changed; to read everything again, remove {root / CHECKPOINTS_DIR}"
            )
        files = joined_df.filter(col("then").isNull()).drop("then")
    files.coalesce(1).write.mode("append").parquet(root / manifest_path)

    reader_options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        build_file_stream_reader(spark)
        .options(**reader_options)
        .schema(table.ddl)
        .parquet(path_glob)
    )


def add_to_totals(
    txn: Transaction, name: str, key: Sequence[str], deltas: DataFrame
) -> None:
    """Add the value columns of `deltas` to a summary table, which is partitioned by `day` if `key` includes it.

    The first value column must be a count; groups whose count drops to 0 are deleted.
    """
    value_columns = [column for column in deltas.columns if column not in key]

    def sum_by_key(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*key)
            .agg(*(F.sum(column).alias(column) for column in value_columns))
            .select(*deltas.columns)
        )

    net_deltas = txn.stage(sum_by_key(deltas))
    totals = sum_by_key(
        read_matching_rows(txn.before, name, net_deltas, key).unionByName(net_deltas)
    )
    replace_rows(
        txn,
        name,
        net_deltas,
        key,
        totals.filter(col(value_columns[0]) != 0),
        DAY_COLUMN if DAY_COLUMN in key else None,
    )


def negate_values(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Negate the non-key columns of `rows`, producing deltas that retract them from a summary table."""
    return rows.withColumns(
        {column: -col(column) for column in rows.columns if column not in key}
    )
