"""Tests that convert hand-written ARC files to WARC and read them back. All captures, valid or corrupt, are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.errors import PySparkException

from holdfast.llm.arc import ArcReader
from holdfast.llm.arc_to_warc import convert_arc
from holdfast.llm.warc import read_warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload containing lines that look like ARC and WARC record headers.
HEADER_LIKE_PAYLOAD = b"\xff\x00\nhttp://x.example/ 192.0.2.9 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"


def make_arc_record(
    version: int,
    url: str,
    content: bytes,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" * (version - 1)
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_header(version: int) -> bytes:
    return make_arc_record(
        version,
        "filedesc://old.arc",
        b"%d 0 Test\nURL ...\n" % version,
        kind="text/plain",
    )


def test_parses_fields_for_each_arc_version():
    stream = (
        make_arc_header(1)
        + make_arc_record(1, "http://a/", HEADER_LIKE_PAYLOAD)
        + make_arc_header(2)
        + make_arc_record(2, "http://b/ c", b"", kind="a/b; c=d")
    )
    _, v1_record, _, v2_record = ArcReader(io.BytesIO(stream))
    assert (v1_record.content, list(v1_record.fields)) == (
        HEADER_LIKE_PAYLOAD,
        ["url", "ip", "date", "content_type", "length"],
    )
    assert [v2_record.fields[name] for name in ("url", "content_type", "status")] == [
        "http://b/ c",
        "a/b; c=d",
        "200",
    ]


def test_conversion_sets_record_types_dates_digests_and_revisits(spark, tmp_path):
    (tmp_path / "in" / "sub dir").mkdir(parents=True)
    v1_records = [
        make_arc_header(1),
        make_arc_record(
            1,
            "http://late.example/a b",
            HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
            date="20010203",
        ),
        make_arc_record(1, "dns:a.example", b"192.0.2.1", kind="text/dns"),
        make_arc_record(
            1,
            "ftp://a.example/file",
            HEADER_LIKE_PAYLOAD,
            date="20011399000000",
            kind="no-type",
        ),
        make_arc_record(1, "http://small.example/1", HTTP_HEADERS + b"x"),
        make_arc_record(1, "http://small.example/2", HTTP_HEADERS + b"x"),
    ]
    v2_records = [
        make_arc_header(2),
        make_arc_record(2, "http://early.example/", HTTP_HEADERS + HEADER_LIKE_PAYLOAD),
        make_arc_record(2, "http://big/", HTTP_HEADERS + b"y" * 3_000_000),
    ]
    (tmp_path / "in" / "old.arc").write_bytes(b"".join(v1_records))
    (tmp_path / "in" / "sub dir" / "new.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )

    def convert(target: str) -> list:
        return sorted(
            convert_arc(
                spark, str(tmp_path / "in"), str(tmp_path / target), min_revisit_bytes=2
            ).collect()
        )

    assert [row[2:] for row in convert("out")] == [
        (6, 1, 0, 0, False),
        (3, 0, 0, 0, False),
    ]
    rows = read_warc(spark, str(tmp_path / "out")).collect()
    rows_by_uri = {row.target_uri: row for row in rows}
    assert all(row.intact for row in rows) and len({row.record_id for row in rows}) == 9
    assert {
        uri: (row.record_type, row.date[:10], len(row.payload))
        for uri, row in rows_by_uri.items()
        if uri
    } == {
        "http://late.example/a%20b": ("revisit", "2001-02-03", 0),
        "dns:a.example": ("response", "1996-11-04", 9),
        "ftp://a.example/file": ("resource", "1970-01-01", len(HEADER_LIKE_PAYLOAD)),
        "http://small.example/1": ("response", "1996-11-04", 1),
        "http://small.example/2": ("response", "1996-11-04", 1),
        "http://early.example/": ("response", "1996-11-04", len(HEADER_LIKE_PAYLOAD)),
        "http://big/": ("response", "1996-11-04", 3_000_000),
    }
    original = rows_by_uri["http://early.example/"]
    revisit = rows_by_uri["http://late.example/a%20b"]
    assert (original.payload, original.date, revisit.refers_to) == (
        HEADER_LIKE_PAYLOAD,
        "1996-11-04T14:21:03Z",
        original.record_id,
    )
    digest = base64.b32encode(hashlib.sha1(HEADER_LIKE_PAYLOAD).digest()).decode()
    assert (
        revisit.warc_headers["warc-payload-digest"]
        == f"sha1:{digest}"
        == f"sha1:{original.payload_digest}"
    )

    convert("again")
    warc_bytes = (tmp_path / "out" / "sub dir" / "new.warc.gz").read_bytes()
    assert (tmp_path / "again" / "sub dir" / "new.warc.gz").read_bytes() == warc_bytes
    first_member = zlib.decompressobj(wbits=31).decompress(warc_bytes)
    assert first_member.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    ) and first_member.endswith(b"...\n\r\n\r\n")


def test_reports_corruption_and_converts_remaining_records(spark, tmp_path):
    valid_record = make_arc_record(
        1, "http://a.example/", HTTP_HEADERS + HEADER_LIKE_PAYLOAD
    )
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "cut.arc").write_bytes(
        make_arc_header(1) + b"not a header\n" + valid_record + valid_record[:-9]
    )
    (input_dir / "torn.arc.gz").write_bytes(
        gzip.compress(make_arc_header(1))
        + gzip.compress(valid_record)
        + gzip.compress(valid_record)[:12]
    )
    report = sorted(convert_arc(spark, str(input_dir), str(tmp_path / "out")).collect())
    assert [row[2:] for row in report] == [(3, 0, 1, 13, False), (2, 1, 0, 0, True)]
    assert (
        read_warc(spark, str(tmp_path / "out"))
        .filter("warc_headers['warc-truncated'] IS NOT NULL")
        .count()
        == 1
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert (
        convert_arc(spark, str(tmp_path), str(tmp_path)).collect()
        == read_warc(spark, str(tmp_path)).collect()
        == []
    )


def test_read_warc_rejects_non_warc_file(spark, tmp_path):
    (tmp_path / "wrong.warc").write_bytes(make_arc_header(1))
    with pytest.raises(PySparkException, match="where a WARC record should begin"):
        read_warc(spark, str(tmp_path)).collect()
