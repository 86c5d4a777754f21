"""Read and write archive files, uncompressed or with one gzip member per record, using built-in Spark data sources."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.sources.files import Folder, new_staging_name

# Takes a file path and one decompressed stream per uncorrupted segment of the file, and yields its records.
Parser = Callable[[str, Iterable[BinaryIO]], Iterator[dict]]

_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b\x08"
_COMPRESSED_CHUNK_BYTES = 1 << 13
_MAX_MEMBER_BYTES = (1 << 24) - 1
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, the format used by web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers, including the terminating blank line, and its payload."""
    separator = _BLANK_LINE.search(message)
    end = separator.end() if separator else len(message)
    return message[:end], message[end:]


def iter_lines(streams: Iterable[BinaryIO]) -> Iterator[tuple[BinaryIO, bytes]]:
    """Yield `(stream, line)` pairs, so the caller can read the bytes that follow each line."""
    return ((stream, line) for stream in streams for line in iter(stream.readline, b""))


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot cause a large allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def scan_archives(
    spark: SparkSession, path: str, parser: Parser, columns_ddl: str
) -> DataFrame:
    """Parse the files at `path` into records with the columns in `columns_ddl`, plus `file` and `problem`.

    Each task holds one raw file in memory and decompresses it record by record. A run of corrupt gzip members produces
    a row with only `file` and `problem` set, and reading resumes at the next valid member.
    """
    schema = StructType.fromDDL(f"file string, {columns_ddl}, problem string")
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from _to_record_batches(
                    _parse_records(file_path, content.as_py(), parser), arrow_schema
                )

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select("path", "content").mapInArrow(parse_partition, schema)


def _parse_records(file_path: str, content: bytes, parser: Parser) -> Iterator[dict]:
    errors = []

    def iter_valid_segments() -> Iterator[BinaryIO]:
        for is_corrupt, chunks in groupby(
            _decompress_members(content), lambda chunk: chunk is None
        ):
            if is_corrupt:
                errors.append({"problem": "broken compression"})
            else:
                yield io.BufferedReader(_ChunkStream(chunks))

    is_gzipped = (
        content.startswith(_GZIP_MAGIC)
        or file_path.endswith(".gz")
        and _GZIP_MAGIC in content
    )
    for records in (
        parser(
            file_path, iter_valid_segments() if is_gzipped else [io.BytesIO(content)]
        ),
        errors,
    ):
        yield from ({**record, "file": file_path} for record in records)


def _decompress_members(content: bytes) -> Iterator[bytes | None]:
    """Yield each decompressed gzip member, or None if corrupt. Only oversized members yield data before validation."""
    compressed, start = memoryview(content), 0
    while 0 <= start < len(content):
        decompressor = zlib.decompressobj(wbits=31)
        buffer = bytearray()
        end = start
        with suppress(zlib.error):
            while not decompressor.eof and end < len(content):
                if len(buffer) > _MAX_MEMBER_BYTES:
                    yield bytes(buffer[:-_BATCH_BYTES])
                    del buffer[:-_BATCH_BYTES]
                buffer += decompressor.decompress(
                    compressed[end : end + _COMPRESSED_CHUNK_BYTES]
                )
                end = min(end + _COMPRESSED_CHUNK_BYTES, len(content))
        yield bytes(buffer) if decompressor.eof else None
        start = (
            end - len(decompressor.unused_data)
            if decompressor.eof
            else content.find(_GZIP_MAGIC, start + 1)
        )


class _ChunkStream(io.RawIOBase):
    """Read-only stream over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for record in records:
        rows.append(record)
        n_bytes += record.get("payload_bytes", 0) + 1024
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def write_archives(
    df: DataFrame,
    serialize: Callable[[Iterator[dict]], Iterator[bytes]],
    path: str,
    suffix: str,
    level: int = 1,
) -> None:
    """Write one file per partition of `df`, with one gzip member per record produced by `serialize`.

    The directory `path` must not exist and is published atomically. Spark's text sink writes and commits the files. It
    appends a separator to each row, here a zero byte, which restores the trailing zero of every member under 16 MiB.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = serialize(
            row
            for batch in batches
            for sub_batch in _split_batch(batch)
            for row in sub_batch.to_pylist()
        )
        members = (
            zlib.compress(record[start : start + _MAX_MEMBER_BYTES], level, wbits=31)
            for record in records
            for start in range(0, len(record), _MAX_MEMBER_BYTES)
        )
        trimmed_members = (
            {"member": member[:-1], "payload_bytes": len(member)} for member in members
        )
        return _to_record_batches(trimmed_members, pa.schema({"member": pa.binary()}))

    parent, _, name = path.rstrip("/").rpartition("/")
    parent_dir = Folder(df.sparkSession, parent or ".")
    staging_name = new_staging_name()
    if parent_dir.exists(name):
        raise FileExistsError(f"{path} exists already")
    members_df = df.mapInArrow(compress_partition, "member binary").select(
        col("member").cast("string")
    )
    members_df.write.text(parent_dir / staging_name, lineSep="\0")
    staging_dir = Folder(df.sparkSession, parent_dir / staging_name)
    for part_file in staging_dir.names():
        if part_file.endswith(".txt"):
            staging_dir.publish(part_file, part_file.removesuffix(".txt") + suffix)
    parent_dir.publish(staging_name, name)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    step = max(batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1), 1)
    return (batch.slice(start, step) for start in range(0, batch.num_rows, step))
