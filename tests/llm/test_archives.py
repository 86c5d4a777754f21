"""Tests for lossless ARC to WARC conversion. All archives, including the corrupt ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.sql.functions import length

from tests.support import collect_sorted_rows
from tillflow.llm.arc import convert_to_warc, read_arc
from tillflow.llm.page_archives import convert_crawl
from tillflow.llm.warc import read_warc

HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that resembles another record's header, and a binary payload.
FAKE_HEADER_PAYLOAD = b"<p>\n\nhttp://decoy.example/ 1.1.1.1 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"
BINARY_PAYLOAD = bytes(range(256))


def make_arc_record(
    url: str,
    content: bytes,
    date: str = "19961104142103",
    version: int = 1,
    kind: str = "text/html",
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_filedesc_record(version: int) -> bytes:
    return make_arc_record(
        "filedesc://old.arc",
        f"{version} 0 Test\nURL ...\n".encode(),
        version=version,
        kind="text/plain",
    )


def convert_and_read(spark, folder, files: dict[str, bytes], **options):
    (folder / "arc").mkdir()
    for name, content in files.items():
        (folder / "arc" / name).write_bytes(content)
    errors_df = convert_to_warc(
        spark, str(folder / "arc"), str(folder / "warc"), **options
    )
    return (
        collect_sorted_rows(errors_df.select("problem")),
        read_warc(spark, str(folder / "warc")).toArrow().to_pylist(),
    )


def test_converts_v1_and_v2_and_writes_later_duplicates_as_revisits(spark, tmp_path):
    v1_records = [
        make_filedesc_record(1),
        make_arc_record("http://a.example/x y", HTTP + FAKE_HEADER_PAYLOAD),
        make_arc_record("dns:a.example", b"A 1", kind="text/dns"),
    ]
    v2_records = [
        make_filedesc_record(2),
        make_arc_record(
            "http://b.example/", HTTP + FAKE_HEADER_PAYLOAD, "199501020304", version=2
        ),
        make_arc_record("ftp://c.example/f", BINARY_PAYLOAD, version=2, kind="no-type"),
        make_arc_record("http://d.example/", HTTP, version=2),
        make_arc_record("http://d.example/", HTTP, version=2),
    ]
    files = {
        "one.arc": b"".join(v1_records),
        "two.arc.gz": b"".join(map(gzip.compress, v2_records)),
        "empty.arc": b"",
    }
    errors, records = convert_and_read(spark, tmp_path, files, min_revisit_bytes=1)
    assert errors == [] and {row["problem"] for row in records} == {None}
    assert len({row["record_id"] for row in records}) == len(records) == 8
    assert sorted(
        (row["target_uri"], row["record_type"], row["payload"])
        for row in records
        if row["target_uri"]
    ) == [
        ("dns:a.example", "response", b"A 1"),
        ("ftp://c.example/f", "resource", BINARY_PAYLOAD),
        ("http://a.example/x%20y", "revisit", b""),
        ("http://b.example/", "response", FAKE_HEADER_PAYLOAD),
        *[("http://d.example/", "response", b"")] * 2,
    ]
    by_uri = {row["target_uri"]: row for row in records}
    revisit = by_uri["http://a.example/x%20y"]
    original = by_uri["http://b.example/"]
    assert (revisit["refers_to"], revisit["refers_to_date"]) == (
        original["record_id"],
        "1995-01-02T03:04:00Z",
    )
    digest = base64.b32encode(hashlib.sha1(FAKE_HEADER_PAYLOAD).digest()).decode()
    assert revisit["payload_digest"] == original["payload_digest"] == digest
    assert revisit["http_headers"] == HTTP


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    convert_and_read(
        spark,
        tmp_path,
        {
            "one.arc": make_filedesc_record(1)
            + make_arc_record("http://a.example/", HTTP + BINARY_PAYLOAD)
        },
    )
    [warc_path] = (tmp_path / "warc").glob("*.warc.gz")
    remaining, members = warc_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [member[:10] for member in members] == [b"WARC/1.1\r\n"] * 2
    assert members[1].endswith(
        f"Content-Length: {len(HTTP + BINARY_PAYLOAD)}\r\n\r\n".encode()
        + HTTP
        + BINARY_PAYLOAD
        + b"\r\n\r\n"
    )
    with pytest.raises(FileExistsError):
        convert_to_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))


def test_reports_corruption_and_keeps_valid_records(spark, tmp_path):
    valid = [
        make_arc_record(f"http://{n}.example/", HTTP + bytes([n])) for n in range(4)
    ]
    files = {
        "lost.arc": valid[0]
        + b"junk\nmore junk\n"
        + make_arc_record("http://x/", b"", "19991399000000")
        + valid[1],
        "short.arc": valid[2]
        + b"http://x/ 1.1.1.1 19990101000000 text/html 999999999999\nabc",
        "cut.arc.gz": gzip.compress(valid[3]) + gzip.compress(valid[0])[:30],
    }
    errors, records = convert_and_read(spark, tmp_path, files)
    assert errors == [("bad header",), ("broken compression",), ("cut off",)]
    assert sorted(row["payload"] for row in records) == [bytes([n]) for n in range(4)]


@pytest.mark.parametrize("place", [0, 20, -6], ids=["magic", "data", "checksum"])
def test_corrupt_gzip_member_loses_only_one_record(spark, tmp_path, place):
    records = [
        make_filedesc_record(2),
        *(
            make_arc_record(f"http://{n}.example/", HTTP + bytes([n]), version=2)
            for n in range(100)
        ),
    ]
    members = [bytearray(gzip.compress(record)) for record in records]
    for corrupt_index in (0, 4):
        members[corrupt_index][place] ^= 0xFF
    errors, converted = convert_and_read(
        spark, tmp_path, {"one.arc.gz": b"".join(members)}
    )
    assert errors == [("broken compression",)] * 2
    assert [row["target_uri"] for row in converted] == [
        f"http://{n}.example/" for n in range(100) if n != 3
    ]


def test_long_header_line_is_not_truncated(spark, tmp_path):
    url = f"http://a.example/{'x' * 3_000_000}/tail"
    errors, [converted] = convert_and_read(
        spark, tmp_path, {"long.arc": make_arc_record(url, HTTP)}
    )
    assert errors == [] and converted["target_uri"] == url


@pytest.mark.parametrize("n_pages", [0, 300])
def test_crawl_revisits_refer_to_max_page_id_with_same_payload(
    spark, tmp_path, n_pages
):
    rng = random.Random(0)
    payloads = [
        b"",
        FAKE_HEADER_PAYLOAD,
        BINARY_PAYLOAD,
        b"X-Page-Id: 77" * 20_000,
        *(bytes([n]) for n in range(80)),
    ]
    pages = [
        (rng.choice([None, 2**62, *range(-20, 20)]), rng.choice(payloads))
        for _ in range(n_pages)
    ]
    (tmp_path / "arc").mkdir()
    with (tmp_path / "arc" / "crawl.arc").open("wb") as file:
        for page_id, payload in pages:
            headers = f"HTTP/1.1 200 OK\r\nX-Page-Id: {page_id}\r\n\r\n"
            file.write(make_arc_record("http://a.example/", headers.encode() + payload))
    expected = []
    for payload in {payload for _, payload in pages}:
        max_id, *other_ids = sorted(
            (n for n, body in pages if body == payload),
            key=lambda n: (n is None, -(n or 0)),
        )
        metadata = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        expected += [
            (max_id, *metadata, "response", None),
            *((n, *metadata, "revisit", max_id) for n in other_ids),
        ]
    assert collect_sorted_rows(
        convert_crawl(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    ) == sorted(expected, key=repr)


def test_round_trips_record_larger_than_one_gzip_member(spark, tmp_path):
    payload = random.Random(0).randbytes(1000) * 18_000
    _, [converted] = convert_and_read(
        spark,
        tmp_path,
        {"big.arc": make_arc_record("http://a.example/", HTTP + payload)},
    )
    assert converted["payload"] == payload and converted["problem"] is None
    assert collect_sorted_rows(
        read_arc(spark, str(tmp_path / "arc")).select(length("payload"))
    ) == [(len(payload),)]


def test_empty_directory_produces_no_records(spark, tmp_path):
    assert convert_and_read(spark, tmp_path, {}) == ([], [])
