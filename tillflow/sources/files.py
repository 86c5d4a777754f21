"""Utilities for small files and folders on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Backup folder for the previous contents of a replaced folder. Spark ignores names that start with an underscore.
REPLACED_MARKER = "_replaced"
# By default a file stream skips files over a week older than the newest, which can miss files that were moved in.
UNLIMITED_FILE_AGE = "36500d"


def new_staging_name() -> str:
    """Return a unique name for a staging file or folder, hidden from readers until it is published."""
    return f"_draft-{uuid.uuid4().hex}"


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader that discovers files recursively, regardless of their modification time."""
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to it unless they are absolute paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(root)
        self.path: str = self._root.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._child(name))

    def make(self, name: str) -> None:
        """Create a subfolder unless it exists."""
        self._fs.mkdirs(self._child(name))

    def names(self, pattern: str | None = None) -> list[str]:
        """List the folder's entry names, optionally filtered by a glob. A missing folder gives an empty list."""
        if not self.exists():
            return []
        path_filters = [self._hadoop.GlobFilter(pattern)] if pattern else []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._root, *path_filters)
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        staging_name = new_staging_name()
        stream = self._fs.create(self._child(staging_name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name, which must not exist yet."""
        if self.exists(name) or not self._fs.rename(
            self._child(staging_name), self._child(name)
        ):
            raise FileExistsError(
                f"Could not publish {self / name}: another writer got there first"
            )

    def set_aside(self, name: str) -> None:
        """Move `name`, if it exists, to the `REPLACED_MARKER` backup folder instead of deleting it."""
        if self.exists(name):
            self.make(REPLACED_MARKER)
            self.publish(
                name, f"{REPLACED_MARKER}/{name.rpartition('/')[2]}-{uuid.uuid4().hex}"
            )

    def replace(self, staging_name: str, name: str) -> None:
        """Like `publish`, but first move any existing `name` to the backup folder."""
        self.set_aside(name)
        self.publish(staging_name, name)

    def discard(self) -> None:
        """Delete the folder recursively. Only use this on scratch folders that the caller created."""
        self._fs.delete(self._root, True)


def overwrite_export(
    spark: SparkSession,
    path: str,
    extension: str,
    write_fn: Callable[[str], None],
    delivery: str | None = None,
) -> None:
    """Call `write_fn` on a staging folder, then swap that in at `path`. `write_fn` may read the existing export.

    To guard against a mistyped `path`, fail if it contains anything but `extension` files and Spark's metadata files.
    Neither the staging folder nor the previous export is placed inside the delivered folder, which is `path` or the
    enclosing `delivery`. The previous export moves to a `REPLACED_MARKER` folder next to it.
    """
    target = Folder(spark, path)
    unexpected_entries = [
        name
        for name in target.names()
        if not re.fullmatch(rf".*\.{extension}|_SUCCESS|\..*\.crc", name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} is not a {extension.upper()} export: it holds {unexpected_entries[0]}"
        )
    parent_dir = Folder(
        spark, Folder(spark, delivery or path).path.rpartition("/")[0] + "/"
    )
    write_fn(parent_dir / (staging_name := new_staging_name()))
    parent_dir.make(target.path.rpartition("/")[0] + "/")
    parent_dir.replace(staging_name, target.path)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write `df` to `path` as Parquet partitioned by `partition_col`, replacing only the partitions present in `df`.

    This is Spark's dynamic partition overwrite, except that the previous partitions are backed up rather than deleted.
    """
    table_dir = Folder(df.sparkSession, path)
    staging_name = new_staging_name()
    df.write.parquet(table_dir / staging_name, partitionBy=[partition_col])
    staging_dir = Folder(df.sparkSession, table_dir / staging_name)
    for name in staging_dir.names():
        if name.startswith(f"{partition_col}="):
            table_dir.replace(f"{staging_name}/{name}", name)
    staging_dir.discard()
