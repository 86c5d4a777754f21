"""Time-partitioned tables, where the cost of an update scales with the change rather than the table's history.

New rows are appended to their partitions. To look up or replace a row, the caller supplies its partition value along
with its key; streaming jobs keep that value in their state. Only those partitions are read, and only files containing
a matching row are rewritten. In a partition with many files, such as a snapshot's, numeric keys prune the scan further.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from tillflow.functions.times import as_date
from tillflow.operators.key_ranges import covering_ranges
from tillflow.operators.keyed import semi_join, anti_join
from tillflow.sources.warehouse import ROWS_PER_FILE, Snapshot, Transaction

DAY_COLUMN = "day"
FILE_COLUMN = "_file"

# Target file count for a sorted write, subject to a minimum number of rows per file.
_FILES_PER_WRITE, _LEAST_ROWS_PER_FILE = 64, 4096
# Scanning the keys of this many files costs no more than finding out which of them to skip.
_FEW_FILES_THRESHOLD = 8


def to_day_partition(timestamp: Column | str) -> Column:
    """Return a timestamp's partition date, clamped to the years 1970 to 9999. Null maps to 1970-01-01."""
    return least(
        greatest(as_date(timestamp), lit(date(1970, 1, 1))), lit(date.max)
    ).alias(DAY_COLUMN)


def prune_partitions(snapshot: Snapshot, name: str, lookup_df: DataFrame) -> DataFrame:
    """Read the partitions referenced by `lookup_df`, or the whole table if they share no partition column."""
    if not (
        partition_by := set(snapshot.tables[name].partition_by).intersection(
            lookup_df.columns
        )
    ):
        return snapshot[name]
    partition_values = {
        value
        for (value,) in lookup_df.select(col(*partition_by).cast("string"))
        .distinct()
        .collect()
    }
    return snapshot.partitions(name, partition_values.__contains__)


def read_candidate_rows(
    snapshot: Snapshot, name: str, lookup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Read a pruned superset of the table's rows that match `lookup_df` on partition and `key_cols`."""
    candidates_df = prune_partitions(snapshot, name, lookup_df)
    if (
        len(key_cols) == 1
        and dict(candidates_df.dtypes)[key_cols[0]] in ("int", "bigint")
        and len(candidates_df.inputFiles()) > _FEW_FILES_THRESHOLD
    ):
        return candidates_df.filter(covering_ranges(lookup_df, key_cols[0]))
    return candidates_df


def read_matching_rows(
    snapshot: Snapshot, name: str, lookup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Read the table's rows that match `lookup_df` on partition and `key_cols`.

    If the table doesn't exist yet, return an empty DataFrame with the schema of `lookup_df`.
    """
    return (
        semi_join(
            read_candidate_rows(snapshot, name, lookup_df, key_cols),
            lookup_df,
            key_cols,
        )
        if name in snapshot
        else lookup_df.limit(0)
    )


def append_rows(
    txn: Transaction, name: str, df: DataFrame, period: str | None = DAY_COLUMN
) -> None:
    """Append `df`, rebalancing on the partition column `period` to write few files per partition."""
    txn.append(
        name, df.hint("rebalance", period) if period else df, [period] if period else []
    )


def append_sorted(
    txn: Transaction, name: str, df: DataFrame, sort_cols: Sequence[str], n_rows: int
) -> None:
    """Append about `n_rows` rows, partitioned by day and sorted so each file covers a narrow range of `sort_cols`.

    With a chronological sort order, rows that are still being updated cluster in a few files, even in a large backfill.
    """
    rows_per_file = min(
        max(n_rows // _FILES_PER_WRITE, _LEAST_ROWS_PER_FILE), ROWS_PER_FILE
    )
    txn.append(
        name,
        df.repartitionByRange(DAY_COLUMN, *sort_cols).sortWithinPartitions(
            DAY_COLUMN, *sort_cols
        ),
        [DAY_COLUMN],
        rows_per_file,
    )


def with_file_path(df: DataFrame) -> DataFrame:
    """Add `FILE_COLUMN` with the source file path of each row of a stored table."""
    return df.withColumn(FILE_COLUMN, col("_metadata.file_path"))


def remove_rows(
    txn: Transaction,
    name: str,
    deletes_df: DataFrame,
    key_cols: Sequence[str],
    among: DataFrame | None = None,
) -> None:
    """Delete the stored rows that match `deletes_df` on partition and `key_cols`. `deletes_df` is read repeatedly.

    If all matching rows have already been read using `with_file_path`, pass them as `among` to skip the key scan.
    """
    if (
        name in txn.before
        and (
            candidates_df := read_candidate_rows(txn.before, name, deletes_df, key_cols)
        ).inputFiles()
    ):
        key_files_df = (
            with_file_path(candidates_df) if among is None else among
        ).select(*key_cols, FILE_COLUMN)
        if files := [
            file
            for (file,) in semi_join(key_files_df, deletes_df, key_cols)
            .select(FILE_COLUMN)
            .distinct()
            .collect()
        ]:
            txn.append(name, anti_join(txn.take_out(name, files), deletes_df, key_cols))


def replace_rows(
    txn: Transaction,
    name: str,
    deletes_df: DataFrame,
    key_cols: Sequence[str],
    inserts_df: DataFrame,
    period: str | None = DAY_COLUMN,
    among: DataFrame | None = None,
) -> None:
    """Delete the rows matching `deletes_df` (see `remove_rows`) and append `inserts_df`.

    The new rows are written to separate files, so frequently updated rows stay in small files.
    """
    remove_rows(txn, name, deletes_df, key_cols, among)
    append_rows(txn, name, inserts_df, period)
