"""Write and read records of the WARC 1.1 web archive format."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.archive_files import (
    iter_lines,
    read_up_to,
    scan_archives,
    sha1_base32,
    split_http,
    write_archives,
)

HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_PREFIX = "sha1:"

# Maps column names to the WARC headers whose values are copied verbatim.
_HEADERS_BY_COLUMN = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
_HEADER_SCHEMA = ", ".join(f"{column} string" for column in _HEADERS_BY_COLUMN)


def write_warc(records: DataFrame, path: str) -> None:
    """Write `records` to the new directory `path`, as one `.warc.gz` file per partition.

    `records` must have the header columns that `read_warc` returns (null for absent headers), plus `payload_digest`,
    `http_headers` and `payload`. Revisit records are written with their HTTP headers and digest, but no payload.
    """
    columns = [*_HEADERS_BY_COLUMN, "payload_digest", "http_headers", "payload"]
    write_archives(
        records.select(*columns),
        lambda rows: map(_serialize_record, rows),
        path,
        ".warc.gz",
    )


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read the compressed or uncompressed WARC files at `path`, returning each record's common headers and content.

    `payload_bytes` is the stored payload size, which is zero for a revisit record. `payload_digest` is computed from
    the payload, except for revisits, which use the declared digest. `problem` is null, or reports a truncated record,
    a digest mismatch or a run of lines that isn't valid WARC. Empty files and directories produce no rows.
    """
    schema = f"{_HEADER_SCHEMA}, payload_digest string, payload_bytes bigint, http_headers binary"
    return scan_archives(
        spark, path, _parse_warc, schema + ", payload binary" * with_payload
    )


def _serialize_record(record: dict) -> bytes:
    is_revisit = record["record_type"] == "revisit"
    block = (record["http_headers"] or b"") + (
        b"" if is_revisit else record["payload"] or b""
    )
    headers = {header: record[column] for column, header in _HEADERS_BY_COLUMN.items()}
    if record["payload_digest"] and record["record_type"] != "warcinfo":
        headers["WARC-Payload-Digest"] = _DIGEST_PREFIX + record["payload_digest"]
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
    headers |= {
        "WARC-Block-Digest": _DIGEST_PREFIX + sha1_base32(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {_escape_newlines(value)}"
        for name, value in headers.items()
        if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _escape_newlines(value: str) -> str:
    return value.replace("\r", "%0D").replace("\n", "%0A")


def _parse_warc(name: str, stretches: Iterable[BinaryIO]) -> Iterator[dict]:
    is_resyncing = False
    for stream, line in iter_lines(stretches):
        if not line.strip():
            continue
        headers = _read_headers(stream) if line.startswith(b"WARC/") else {}
        content_length = headers.get("content-length", "")
        if not (content_length.isascii() and content_length.isdigit()):
            if not is_resyncing:
                yield {"problem": "not a WARC record"}
            is_resyncing = True
            continue
        block = read_up_to(stream, int(content_length))
        is_resyncing = False
        record = {
            column: headers.get(header.lower())
            for column, header in _HEADERS_BY_COLUMN.items()
        }
        is_http = (record["content_type"] or "").startswith("application/http")
        http_headers, payload = split_http(block) if is_http else (b"", block)
        declared_digest = headers.get("warc-payload-digest", "")
        digest = (
            declared_digest.removeprefix(_DIGEST_PREFIX)
            if record["record_type"] == "revisit"
            else sha1_base32(payload)
        )
        has_digest_mismatch = (
            declared_digest.startswith(_DIGEST_PREFIX)
            and declared_digest != _DIGEST_PREFIX + digest
        )
        problem = (
            "cut off"
            if len(block) < int(content_length)
            else "wrong digest" if has_digest_mismatch else None
        )
        content = {
            "http_headers": http_headers,
            "payload": payload,
            "payload_bytes": len(payload),
        }
        yield {**record, **content, "payload_digest": digest, "problem": problem}


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()] = value.strip()
    return headers
