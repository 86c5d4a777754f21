"""Convert legacy ARC web archives (version 1 or 2) to WARC, deduplicating payloads.

An ARC record consists of a header line, content of the declared length, and a line break. Each file starts with a
`filedesc` record, whose content begins with the version number that determines the header fields.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct, when

from tillflow.llm.archive_files import (
    iter_lines,
    read_up_to,
    scan_archives,
    sha1_base32,
    split_http,
)
from tillflow.llm.frames import broadcast_if_small, workspace
from tillflow.llm.warc import HTTP_RESPONSE_CONTENT_TYPE, write_warc
from tillflow.operators.joins import join_many_to_one
from tillflow.scratch import Stage, materialize

# Header line patterns by ARC version. Version 2 adds a result code, checksum, location, offset and file name.
_HEADER_PREFIX = (
    rb"(?P<url>.+) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<type>\S+(?:; \S+)*)"
)
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + rb" (?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _HEADER_PREFIX + rb" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{1,18})\r?\n"
    ),
}
_ARC_SCHEMA = (
    "offset bigint, arc_version int, record_type string, record_id string, date string, target_uri string, "
    "ip_address string, content_type string, payload_digest string, payload_bytes bigint, http_headers binary"
)
# Broadcast row limit for the revisit table. Each row holds two ids, a URI and a date.
_MAX_BROADCAST_REVISITS = 100_000


def read_arc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read the compressed or uncompressed ARC files at `path`, mapping record headers to their WARC equivalents.

    A `filedesc` record becomes `warcinfo`, an HTTP or DNS response becomes `response`, and anything else `resource`.
    `record_id` is a UUID derived from `file` and `offset`, so it is unique for duplicate records and stable across
    runs. `payload_digest` is the base32 SHA-1 of the content after any HTTP headers.

    Corrupt input produces a row with `problem` set: `bad header` for a run of invalid header lines, after which parsing
    resumes, `cut off` for a truncated record, and `broken compression` for corrupt gzip data. Header lines and records
    are read in full, with no length limit. Empty files and directories produce no rows.
    """
    return scan_archives(
        spark, path, _parse_arc, _ARC_SCHEMA + ", payload binary" * with_payload
    )


def convert_to_warc(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Write the valid records from `read_arc` to the new directory `warc_path` and return corrupt record locations.

    HTTP responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the one with the lowest
    `precedence` remains a response, and the rest become revisit records that refer to it. `precedence` is an expression
    over the `read_arc` columns and defaults to the date. Ties are broken by file and offset.

    The archives are read twice, the first time without payloads to collect digests. Payloads are shuffled only if the
    revisit table is too large to broadcast, and the join key is the unique record id, which avoids skew.
    """
    precedence = col("date") if precedence is None else precedence
    with workspace(spark) as stage:
        metadata_df = read_arc(spark, arc_path, with_payload=False).withColumn(
            "precedence", precedence
        )
        index_df = stage(metadata_df.drop("http_headers"))
        revisits_df = broadcast_if_small(
            stage(_find_revisits(index_df, min_revisit_bytes, stage)),
            _MAX_BROADCAST_REVISITS,
        )
        records_df = (
            read_arc(spark, arc_path)
            .filter(col("problem").isNull())
            .join(revisits_df, "record_id", "left")
        )
        record_type = when(col("refers_to").isNull(), col("record_type")).otherwise(
            "revisit"
        )
        write_warc(records_df.withColumn("record_type", record_type), warc_path)
        return materialize(
            index_df.filter(col("problem").isNotNull()).select(
                "file", "offset", "problem"
            )
        )


def _find_revisits(index_df: DataFrame, min_bytes: int, stage: Stage) -> DataFrame:
    """Return the `record_id` of each response with a duplicate payload, plus the original's id, URI and date."""
    responses_df = index_df.filter(
        (col("content_type") == HTTP_RESPONSE_CONTENT_TYPE)
        & (col("payload_bytes") >= min_bytes)
    )
    original = struct(
        col("record_id").alias("refers_to"),
        col("target_uri").alias("refers_to_uri"),
        col("date").alias("refers_to_date"),
    )
    originals_df = (
        responses_df.groupBy("payload_digest")
        .agg(
            min_by(original, struct("precedence", "file", "offset")).alias("original"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
        .select("payload_digest", "original.*")
    )
    duplicates_df = join_many_to_one(
        responses_df.select("record_id", "payload_digest"),
        stage(originals_df),
        "payload_digest",
    )
    return duplicates_df.filter(col("record_id") != col("refers_to")).drop(
        "payload_digest"
    )


def _parse_arc(name: str, stretches: Iterable[BinaryIO]) -> Iterator[dict]:
    version, end, is_resyncing = None, 0, False
    for stream, line in iter_lines(stretches):
        offset, end = end, end + len(line)
        if not line.strip():
            continue
        is_filedesc = line.startswith(b"filedesc:")
        header = _parse_header(
            line, [2, 1] if is_filedesc or version is None else [version]
        )
        if not header:
            if not is_resyncing:
                yield {"offset": offset, "problem": "bad header"}
            is_resyncing = True
            continue
        content = read_up_to(stream, header["length"])
        is_resyncing = False
        end += len(content)
        if len(content) < header["length"]:
            yield {"offset": offset, "problem": "cut off"}
            continue
        # If the filedesc record is missing, infer the version from the first valid header line.
        version = (
            (2 if content.startswith(b"2 ") else 1)
            if is_filedesc
            else header["version"]
        )
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}').urn}>"
        yield {
            "offset": offset,
            "arc_version": version,
            "record_id": record_id,
            **_to_warc_fields(header, content),
        }


def _parse_header(line: bytes, versions: Iterable[int]) -> dict | None:
    """Parse a header line of any of the given `versions`, converting the date to WARC format. None if invalid."""
    for version in versions:
        if match := _HEADER_PATTERNS[version].fullmatch(line):
            break
    else:
        return None
    fields = {
        field: value.decode(errors="replace")
        for field, value in match.groupdict().items()
    }
    digits = fields["date"].ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}")
    except ValueError:
        return None
    return {
        **fields,
        "date": f"{date.isoformat()}Z",
        "length": int(fields["length"]),
        "version": version,
    }


def _to_warc_fields(header: dict, content: bytes) -> dict:
    scheme = header["url"].partition(":")[0].lower()
    is_http = scheme not in ("filedesc", "dns") and content.startswith(b"HTTP/")
    http_headers, payload = split_http(content) if is_http else (b"", content)
    is_warcinfo = scheme == "filedesc"
    return {
        "record_type": (
            "warcinfo"
            if is_warcinfo
            else "response" if is_http or scheme == "dns" else "resource"
        ),
        "date": header["date"],
        "target_uri": None if is_warcinfo else header["url"].replace(" ", "%20"),
        "ip_address": None if header["ip"] in ("0.0.0.0", "-") else header["ip"],
        "content_type": (
            HTTP_RESPONSE_CONTENT_TYPE
            if is_http
            else None if header["type"] == "no-type" else header["type"]
        ),
        "payload_digest": sha1_base32(payload),
        "payload_bytes": len(payload),
        "http_headers": http_headers,
        "payload": payload,
    }
