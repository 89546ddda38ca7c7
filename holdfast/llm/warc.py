"""Serialise WARC 1.1 records and read folders of WARC archives into a DataFrame."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.arrays import arrow_schema, rows_to_batches, batches_to_rows
from holdfast.llm.files import BUFFER_BYTES, list_files, resolve_filesystem

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_RECORD_SCHEMA = """path string, record_id string, record_type string, target_uri string, date string, refers_to string,
    warc_headers map<string, string>, http_headers map<string, string>, payload_bytes bigint, payload_digest string,
    intact boolean, payload binary"""


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `folder` as one row per record. Files are streamed on the executors.

    The columns are `path`, `record_id`, `record_type`, `target_uri`, `date`, `refers_to`, `warc_headers` and
    `http_headers` (maps with lowercase keys), `payload_bytes`, `payload_digest`, `intact` and `payload`. Size and
    digest are computed from the record's own payload, which is empty for revisit records. `intact` indicates whether
    the block matches its declared length and SHA-1. A file that is not in WARC format raises an error.
    """
    schema = arrow_schema(_RECORD_SCHEMA)

    def read_archives(paths: Iterable[tuple[str]]) -> Iterator[tuple]:
        for (path,) in paths:
            with open_archive(path) as stream:
                for headers, block in _iter_records(stream, path):
                    is_http = headers.get("content-type", "").startswith(
                        "application/http"
                    )
                    raw_headers, payload = (
                        split_http(block) if is_http else (b"", block)
                    )
                    declared_digest = headers.get("warc-block-digest", "")
                    is_complete = len(block) == int(headers["content-length"])
                    is_intact = is_complete and (
                        not declared_digest.startswith("sha1:")
                        or declared_digest == f"sha1:{digest(block)}"
                    )
                    header_names = (
                        "record-id",
                        "type",
                        "target-uri",
                        "date",
                        "refers-to",
                    )
                    metadata = (
                        path,
                        *(headers.get(f"warc-{name}") for name in header_names),
                        headers,
                        parse_headers(raw_headers),
                    )
                    yield *metadata, len(payload), digest(payload), is_intact, (
                        payload if with_payload else None
                    )

    files = list_files(spark, folder, "*.{warc,warc.gz}")
    return files.mapInArrow(
        lambda batches: rows_to_batches(
            read_archives(batches_to_rows(batches)), schema
        ),
        _RECORD_SCHEMA,
    )


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, adding the block's digest and length and omitting headers with no value."""
    all_headers = headers | {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in all_headers.items() if value
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header section, including the trailing blank line, and its raw payload."""
    header_end = (
        separator.end() if (separator := _BLANK_LINE.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the headers after the start line into a dict with lowercase keys. Repeated headers keep the last value."""
    lines = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it consists of gzip members."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_stream(path, compression=None) as raw:
        stream = io.BufferedReader(raw, BUFFER_BYTES)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def _iter_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{path} has {line[:40]!r} where a WARC record should begin"
            )
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        headers = parse_headers(b"".join(lines))
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(f"{path} has a WARC record without a length")
        yield headers, stream.read(int(headers["content-length"]))
