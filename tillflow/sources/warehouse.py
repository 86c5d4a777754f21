"""Parquet tables with atomic multi-table commits.

    <root>/<table>/part=v<version>-<id>/[<column>=<value>/]*.parquet
    <root>/_commits/<version>.json

Since Parquet has no transactions, a write adds its files and then publishes a small JSON manifest that lists the paths
of every table. Committed files never move, which gives snapshot isolation: a reader keeps the version it started with
for as long as it runs, and sees all of a commit or none of it.

The folder of an append-only table contains exactly its rows, so any Parquet reader can read it. Once rows have been
replaced it also contains their earlier versions, plus a notice file that makes such readers fail rather than mix them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.schema import Table
from tillflow.scratch import Stage, run_in_parallel, new_scratch_path, staging
from tillflow.sources.files import REPLACED_MARKER, Folder, new_staging_name

# Updating a single row rewrites its whole file, so this bounds write amplification.
ROWS_PER_FILE = 1 << 20
MIXED_VERSIONS_NOTICE = "HOLDS_EARLIER_VERSIONS.txt"


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and location. `paths` are folders or single files, each within one partition."""

    ddl: str
    paths: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    declaration: Mapping[str, Any] | None = None

    @classmethod
    def declared(cls, table: Table, paths: Sequence[str] = ()) -> StoredTable:
        return cls(table.ddl, paths, declaration=asdict(table))

    def scan(
        self, spark: SparkSession, paths: Sequence[str] | None = None
    ) -> DataFrame:
        paths = self.paths if paths is None else paths
        schema = StructType.fromDDL(self.ddl)
        reader = spark.read.schema(schema)
        if not paths:
            return reader.parquet().limit(0)
        if self.partition_by:
            return (
                reader.option("basePath", table_folder(paths[0]))
                .parquet(*paths)
                .select(*schema.names)
            )
        return reader.parquet(*paths)

    def files(self, spark: SparkSession, paths: Sequence[str]) -> list[str]:
        """List the data files at `paths`, which must all be in the same table folder."""
        file_uris = self.scan(spark, paths).inputFiles()
        return sorted(
            f"{table_folder(paths[0])}/{within_table(unquote(uri))}"
            for uri in file_uris
        )


def table_folder(path: str) -> str:
    """Return the folder of the table that `path` belongs to. A path outside a warehouse is treated as a whole table."""
    return path.rpartition("/part=v")[0] or path


def within_table(path: str) -> str:
    """Return `path` relative to its table folder. Relative paths sort by the version that wrote them."""
    return "part=v" + path.rpartition("/part=v")[2]


def version_path_prefix(version: int) -> str:
    """Return the prefix of all paths written by `version`, relative to the table folder."""
    return f"part=v{version:012d}-"


@dataclass(frozen=True)
class Snapshot(Mapping[str, DataFrame]):
    """A consistent view of a set of tables. `marks` are small metadata values that jobs commit with their rows."""

    spark: SparkSession
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)
    version: int = 0

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name].scan(self.spark)

    def or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Return the table, or an empty DataFrame with the schema of `like` if it doesn't exist yet."""
        return self[name] if name in self else like.limit(0)

    def partitions(self, name: str, predicate: Callable[[str], bool]) -> DataFrame:
        """Read the partitions whose string value satisfies `predicate`. Unlike a filter, this never lists the rest."""
        table = self.tables[name]
        partition_values = (
            within_table(path).split("/")[1].partition("=")[2] for path in table.paths
        )
        return table.scan(
            self.spark,
            [
                path
                for path, value in zip(table.paths, partition_values)
                if predicate(value)
            ],
        )


class Transaction:
    """A set of writes that are committed atomically.

    `before` is the base snapshot, which doesn't reflect these writes. `stage` materializes a DataFrame shared by
    several writes; the result can be read until the transaction ends.
    """

    def __init__(self, staging_dir: Folder, before: Snapshot, stage: Stage):
        self.before = before
        self.stage = stage
        self.spark = before.spark
        self.version = before.version + 1
        self.tables = dict(before.tables)
        self.marks = dict(before.marks)
        self.draft = staging_dir
        self._added: dict[str, list[tuple[DataFrame, int]]] = {}

    def stage_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize several DataFrames in parallel using `stage`."""
        return run_in_parallel(self.spark, self.stage, dfs)

    def create(self, table: Table) -> bool:
        """Create an empty table from its declaration if it doesn't exist, and return whether it was created."""
        if table.name in self.tables:
            return False
        self.tables[table.name] = StoredTable.declared(table)
        self.append(table.name, self.tables[table.name].scan(self.spark))
        return True

    def copy(self, source: Snapshot, *names: str) -> None:
        """Initialize missing tables as copies of those in `source`, keeping the schema of their files.

        They are immediately visible in `before`. The copy is skipped if this transaction overwrites the table.
        """
        for name in names:
            if name not in self.tables:
                source_table = source.tables[name]
                ddl = (
                    source_table.ddl
                    if source_table.partition_by
                    else _schema_ddl(self.spark.read.parquet(*source_table.paths))
                )
                self.tables[name] = replace(
                    source_table, ddl=ddl, paths=(), partition_by=()
                )
                self.before = replace(
                    self.before, tables={**self.before.tables, name: source_table}
                )
                self.append(name, replace(source_table, ddl=ddl).scan(self.spark))

    def start_over(self, *names: str) -> None:
        """Drop the named tables and marks, including from `before`. Readers are unaffected until the commit."""

        def drop_entries(entries: Mapping) -> dict:
            return {name: value for name, value in entries.items() if name not in names}

        self.tables, self.marks = drop_entries(self.tables), drop_entries(self.marks)
        self.before = replace(
            self.before,
            tables=drop_entries(self.before.tables),
            marks=drop_entries(self.before.marks),
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        """Append `df` to a table.

        A new table takes the schema of `df` and at most one `partition_by` column; an existing table keeps its own.
        """
        self.tables.setdefault(
            name, StoredTable(_schema_ddl(df), partition_by=list(partition_by))
        )
        self._added.setdefault(name, []).append((df, rows_per_file))

    def overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's contents with `df`."""
        self._added.pop(name, None)
        self.append(name, df, partition_by)
        self.tables[name] = replace(self.tables[name], paths=())

    def take_out(self, name: str, file_uris: Collection[str]) -> DataFrame:
        """Remove files, given as the URIs Spark reports, from the table's next version and return their rows."""
        table = self.tables[name]
        removed_paths = {
            f"{table_folder(table.paths[0])}/{within_table(unquote(uri))}"
            for uri in file_uris
        }
        affected_dirs = {
            path.rpartition("/")[0] for path in removed_paths
        }.intersection(table.paths)
        remaining_paths = (
            {*table.paths, *table.files(self.spark, sorted(affected_dirs))}
            - affected_dirs
            - removed_paths
        )
        self.tables[name] = replace(table, paths=sorted(remaining_paths))
        return table.scan(self.spark, sorted(removed_paths))

    def write_files(self) -> None:
        """Flush pending writes in parallel. `tables` then lists the new paths, though readers can't see them yet."""
        writes, self._added = [
            (name, *write) for name, pending in self._added.items() for write in pending
        ], {}
        for (name, *_), paths in zip(
            writes,
            run_in_parallel(self.spark, lambda write: self._write(*write), writes),
        ):
            self.tables[name] = replace(
                self.tables[name], paths=[*self.tables[name].paths, *paths]
            )

    def _write(self, name: str, df: DataFrame, rows_per_file: int) -> list[str]:
        table = self.tables[name]
        part_dir = Folder(
            self.spark,
            self.draft
            / f"{name}/{version_path_prefix(self.version)}{uuid.uuid4().hex[:12]}",
        )
        writer = _cast_to_table_schema(df, table).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(part_dir.path, partitionBy=table.partition_by)
        return (
            [part_dir / entry for entry in part_dir.names() if "=" in entry]
            if table.partition_by
            else [part_dir.path]
        )


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)


def _cast_to_table_schema(df: DataFrame, table: StoredTable) -> DataFrame:
    fields = StructType.fromDDL(table.ddl).fields
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields)
    )


class Warehouse:
    """The tables under `root`, with optimistic concurrency control.

    If two writers start from the same version, the second to commit fails.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._commits = Folder(spark, self.root / "_commits")

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, by default the latest. It is isolated from later commits."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark)
        manifest = json.loads(self._commits.read_text(_commit_file_name(version)))
        tables = {
            name: StoredTable(
                **{
                    **table,
                    "paths": [self.root / f"{name}/{path}" for path in table["paths"]],
                }
            )
            for name, table in manifest["tables"].items()
        }
        return Snapshot(self.spark, tables, manifest["marks"], version)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Collect writes and commit them when the block ends without an error."""
        before = self.snapshot()
        staging_dir = Folder(self.spark, self.root / new_staging_name())
        try:
            with staging(self.spark) as stage:
                txn = Transaction(staging_dir, before, stage)
                yield txn
                txn.write_files()
            if txn.tables != before.tables or txn.marks != before.marks:
                self._commit(before, txn)
        finally:
            staging_dir.discard()

    def start_from(self, source: Snapshot, *names: str) -> Warehouse:
        """Copy the named tables from `source`, skipping those that already exist in the warehouse."""
        with self.transaction() as txn:
            txn.copy(source, *names)
        return self

    def overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Commit `df` as the new version of a table, and return it."""
        with self.transaction() as txn:
            txn.overwrite(name, df, partition_by)
        return self[name]

    def obsolete_files(self, n_versions_kept: int = 1) -> list[str]:
        """List files unreferenced by the last `n_versions_kept` versions, for external cleanup. Nothing is deleted."""
        oldest_retained = self.snapshot(
            max(self._latest_version() - max(n_versions_kept, 1) + 1, 0)
        )
        obsolete = []
        for name, table in oldest_retained.tables.items():
            parts = [
                self.root / f"{name}/{part}"
                for part in Folder(self.spark, self.root / name).names("part=v*")
            ]
            older_parts = [
                part
                for part in parts
                if within_table(part) < version_path_prefix(oldest_retained.version)
            ]
            obsolete += sorted(
                {*table.files(self.spark, older_parts)}
                - {*table.files(self.spark, table.paths)}
            )
        return obsolete

    def _commit(self, before: Snapshot, txn: Transaction) -> None:
        commit_name = _commit_file_name(txn.version)
        if self._commits.exists(commit_name):
            raise FileExistsError(f"Another writer committed to {self.root.path} first")
        changed_tables = {
            name: table
            for name, table in txn.tables.items()
            if table != before.tables.get(name)
        }
        new_parts = {
            name: Folder(self.spark, txn.draft / name).names()
            for name in changed_tables
        }
        for name, table in changed_tables.items():
            self.root.make(name)
            notice_path = f"{name}/{MIXED_VERSIONS_NOTICE}"
            if (
                name in before
                and {*before.tables[name].paths} - {*table.paths}
                and not self.root.exists(notice_path)
            ):
                self.root.publish_text(
                    notice_path,
                    "Read only the paths that the newest file in ../_commits lists.\n",
                )
            for part in new_parts[name]:
                self.root.publish(txn.draft / f"{name}/{part}", f"{name}/{part}")
        tables = {
            name: {**asdict(table), "paths": list(map(within_table, table.paths))}
            for name, table in txn.tables.items()
        }
        self._commits.publish_text(
            commit_name, json.dumps({"tables": tables, "marks": txn.marks})
        )

        # Any other part with this version was orphaned by an attempt that never committed.
        for name, parts in new_parts.items():
            for part in {
                *Folder(self.spark, self.root / name).names(
                    f"{version_path_prefix(txn.version)}*"
                )
            } - {*parts}:
                self.root.make(f"{REPLACED_MARKER}/{name}")
                self.root.publish(f"{name}/{part}", f"{REPLACED_MARKER}/{name}/{part}")

    def _latest_version(self) -> int:
        # Versions are contiguous, so an exponential search finds the latest without listing them all.
        version, step = 0, 1
        while self._commits.exists(_commit_file_name(version + step)):
            version, step = version + step, step * 2
        while step > 1:
            step //= 2
            if self._commits.exists(_commit_file_name(version + step)):
                version += step
        return version


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def open_output_warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    """Open the warehouse at `out_dir`, or a new one in the shared scratch folder if none is given."""
    return Warehouse(spark, out_dir or new_scratch_path(spark, "warehouse"))
