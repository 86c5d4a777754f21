"""Compact the small files left by batches, so that a table's file count scales with its size rather than its age.

Every batch adds a file to each partition it touches, and every later read lists and opens them all. Compaction rewrites
the small files of fragmented partitions into fewer, larger ones. Large files and other partitions aren't read.
Write order is preserved, so data skipping on Parquet statistics still works for monotonically increasing columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.functions import col, lit, split_part

from tillflow.schema import TABLES_BY_NAME
from tillflow.sources.key_filters import refresh_filters_after_rewrite, is_filter_table
from tillflow.sources.warehouse import (
    MIXED_VERSIONS_NOTICE,
    Transaction,
    Warehouse,
    version_path_prefix,
    within_table,
)


@dataclass(frozen=True)
class Compaction:
    """File selection thresholds and target file size for compaction. These never affect a table's rows."""

    small_bytes: int = 4 << 20
    target_bytes: int = 32 << 20
    # Minimum number of small files for a partition to be compacted.
    min_files: int = 4
    # Skip files from this many recent commits. Their rows may still be updated, which is cheapest in a small file.
    spared_commits: int = 8


def compact_tables(
    warehouse: Warehouse,
    table_names: Sequence[str] | None = None,
    policy: Compaction = Compaction(),
) -> dict[str, int]:
    """Compact the given tables in a single commit and return the number of files compacted per table.

    The original files stay on disk, so readers keep their snapshot. As a result, the table can no longer be read as a
    plain Parquet folder, so `table_names` defaults to the result of `find_rewritten_tables`. Nothing is committed if
    there is nothing to compact. Key filters aren't compacted; they are refreshed along with their table.
    """
    with warehouse.transaction() as txn:
        table_names = (
            find_rewritten_tables(warehouse, list(txn.before))
            if table_names is None
            else table_names
        )
        if missing := [name for name in table_names if name not in txn.before]:
            raise ValueError(f"{warehouse.root.path} has no table {missing[0]}")
        return {
            name: _compact_table(txn, name, policy)
            for name in dict.fromkeys(table_names)
            if not is_filter_table(name)
        }


def find_rewritten_tables(
    warehouse: Warehouse, table_names: Sequence[str]
) -> list[str]:
    """Return the tables that have had rows replaced, and so must already be read through the commit log."""
    snapshot = warehouse.snapshot()
    return [
        name
        for name in table_names
        if name in snapshot and warehouse.root.exists(f"{name}/{MIXED_VERSIONS_NOTICE}")
    ]


def _compact_table(txn: Transaction, name: str, policy: Compaction) -> int:
    if file_sizes := _select_files_to_compact(txn, name, policy):
        position_cols = col("_metadata.file_path").alias("_file"), col(
            "_metadata.row_index"
        ).alias("_row")
        df = txn.take_out(name, file_sizes).select("*", *position_cols)
        # Range partitioning spreads a skewed partition over many tasks, unlike hashing on the partition column.
        sort_cols = [*txn.tables[name].partition_by, "_file", "_row"]
        n_tasks = math.ceil(sum(file_sizes.values()) / policy.target_bytes)
        txn.append(
            name,
            df.repartitionByRange(n_tasks, *sort_cols).sortWithinPartitions(*sort_cols),
        )
        if name in TABLES_BY_NAME:
            refresh_filters_after_rewrite(txn, TABLES_BY_NAME[name])
    return len(file_sizes)


def _select_files_to_compact(
    txn: Transaction, name: str, policy: Compaction
) -> dict[str, int]:
    """Return the size of each file to compact, keyed by path, using only the file listing."""
    table = txn.tables[name]
    cutoff_prefix = version_path_prefix(max(txn.version - policy.spared_commits, 0))
    if not (
        eligible_paths := [
            path for path in table.paths if within_table(path) < cutoff_prefix
        ]
    ):
        return {}
    files_df = (
        txn.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(eligible_paths)
    )
    partition = split_part("path", lit("/"), lit(-2)) if table.partition_by else lit("")
    small_files_df = files_df.filter(col("length") < policy.small_bytes)
    small_files_df = small_files_df.select(
        partition.alias("partition"), "_metadata.file_path", "length"
    )
    fragmented_df = (
        small_files_df.groupBy("partition")
        .count()
        .filter(col("count") >= max(policy.min_files, 2))
    )
    return dict(
        small_files_df.join(fragmented_df, "partition")
        .select("file_path", "length")
        .collect()
    )
