"""Convert directories of legacy ARC files to WARC, deduplicating payloads.

The files are streamed twice and payloads are never shuffled. The first pass computes each response's digest, which
Spark uses to find duplicates across all files. The second writes one `.warc.gz` per ARC file, with one gzip member per
record. Record ids and output bytes are deterministic, so task retries are idempotent.
"""

import hashlib
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arc import VERSION_BLOCK_PREFIX, ArcReader, ArcRecord
from holdfast.llm.arrays import arrow_schema, rows_to_batches, batches_to_rows
from holdfast.llm.files import create_file, qualify_uri, list_files
from holdfast.llm.skew import salted_join
from holdfast.llm.warc import (
    digest,
    format_record,
    open_archive,
    parse_headers,
    split_http,
)
from holdfast.session import shuffle_partitions
from holdfast.sources.storage import checkpoint

# Values defined by the WARC 1.1 standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"

_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_RESPONSE_SCHEMA = """path string, ordinal bigint, record_id string, target_uri string, date string,
    http_headers map<string, string>, payload_sha256 binary"""
_REPORT_SCHEMA = """arc_path string, warc_path string, n_records bigint, n_revisits bigint, n_truncated bigint,
    skipped_bytes bigint, broken boolean"""


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    order_by: Column | str = "date",
    compression_level: int = 3,
) -> DataFrame:
    """Convert the `.arc` and `.arc.gz` files under `source` to WARC, mirroring the directory layout under `target`.

    Version blocks become `warcinfo` records, HTTP and DNS responses become `response`, and anything else `resource`.
    Among HTTP responses with identical payloads of at least `min_revisit_bytes`, the first by `order_by` keeps its
    payload and the rest become `revisit` records that refer to it. `order_by` is an expression over `date`,
    `target_uri`, `http_headers` and `path`; ties are broken by file path, then record position. Empty payloads count
    as identical, and truncated payloads are never deduplicated.

    Invalid dates default to the Unix epoch. Returns one report row per file, with `arc_path`, `warc_path`, `n_records`,
    `n_revisits`, `n_truncated`, `skipped_bytes` (bytes outside any record) and `broken` (decompression failed).
    """
    source, target = qualify_uri(spark, source), qualify_uri(spark, target)
    response_schema = arrow_schema(_RESPONSE_SCHEMA)
    report_schema = arrow_schema(_REPORT_SCHEMA)

    def index_responses(batches):
        paths = (path for (path,) in batches_to_rows(batches))
        rows = (
            row
            for path in paths
            for row in _read_revisit_candidates(
                path, _relative_path(path, source), min_revisit_bytes
            )
        )
        return rows_to_batches(rows, response_schema)

    def write_warc_files(batches):
        file_revisits = batches_to_rows(batches)
        rows = (
            _convert_file(
                path,
                _relative_path(path, source),
                target,
                revisits or (),
                compression_level,
            )
            for path, revisits in file_revisits
        )
        return rows_to_batches(rows, report_schema)

    files_df = list_files(spark, source, "*.{arc,arc.gz}")
    sort_key = F.col(order_by) if isinstance(order_by, str) else order_by
    capture = F.struct(
        sort_key.alias("rank"), "path", "ordinal", "record_id", "target_uri", "date"
    )
    responses_df = checkpoint(
        files_df.mapInArrow(index_responses, _RESPONSE_SCHEMA).select(
            "payload_sha256", capture.alias("capture")
        )
    )
    # Each row is small but represents a whole file to convert, so Spark must not coalesce these partitions.
    file_revisits_df = files_df.join(
        _revisits_by_file(responses_df), "path", "left"
    ).repartition(shuffle_partitions(spark))
    return checkpoint(file_revisits_df.mapInArrow(write_warc_files, _REPORT_SCHEMA))


def _revisits_by_file(responses_df: DataFrame) -> DataFrame:
    originals_df = responses_df.groupBy("payload_sha256").agg(
        F.min("capture").alias("original"), F.count("*").alias("n")
    )
    duplicates_df = salted_join(
        responses_df,
        originals_df.filter("n > 1"),
        ["payload_sha256"],
        by="capture.record_id",
    )
    revisit = F.struct(
        "capture.ordinal", "original.record_id", "original.target_uri", "original.date"
    )
    revisits_df = duplicates_df.filter("capture.record_id != original.record_id")
    return revisits_df.groupBy(F.col("capture.path").alias("path")).agg(
        F.collect_list(revisit).alias("revisits")
    )


def _read_revisit_candidates(
    path: str, relative_path: str, min_bytes: int
) -> Iterator[tuple]:
    """Yield the records eligible for deduplication. Uses SHA-256 because web content includes SHA-1 collisions."""
    with open_archive(path) as stream:
        for ordinal, record in enumerate(ArcReader(stream)):
            if _is_http(record) and not record.truncated:
                http_head, payload = split_http(record.content)
                if len(payload) >= min_bytes:
                    identity = _build_record_identity(record, relative_path, ordinal)
                    yield path, ordinal, *identity, parse_headers(
                        http_head
                    ), hashlib.sha256(payload).digest()


def _convert_file(
    path: str,
    relative_path: str,
    target: str,
    revisits: Iterable[dict],
    compression_level: int,
) -> tuple:
    originals = {revisit["ordinal"]: revisit for revisit in revisits}
    counts = Counter()
    warcinfo_id = None
    # Strip only the `.arc.gz` suffix, so that `a.arc` and `a.arc.gz` get different output paths.
    warc_path = f"{target}/{relative_path.removesuffix('.arc.gz')}.warc.gz"
    with open_archive(path) as stream, create_file(warc_path) as output:
        reader = ArcReader(stream)
        for ordinal, record in enumerate(reader):
            record_id, uri, date = _build_record_identity(
                record, relative_path, ordinal
            )
            block, headers = record.content, {
                "WARC-Type": None,
                "WARC-Record-ID": record_id,
                "WARC-Date": date,
            }
            if uri.startswith(VERSION_BLOCK_PREFIX):
                warcinfo_id, file_name = record_id, warc_path.rpartition("/")[2]
                headers |= {
                    "WARC-Type": "warcinfo",
                    "WARC-Filename": file_name,
                    "Content-Type": "text/plain",
                }
            else:
                content_headers, block = _build_warc_content(
                    record, originals.get(ordinal)
                )
                headers |= {
                    "WARC-Target-URI": uri,
                    "WARC-Warcinfo-ID": warcinfo_id,
                } | content_headers
            headers["WARC-Truncated"] = "unspecified" if record.truncated else None
            output.write(
                zlib.compress(
                    format_record(headers, block), compression_level, wbits=31
                )
            )
            counts.update(
                records=1,
                revisits=int(ordinal in originals),
                truncated=int(record.truncated),
            )
    stats = (
        counts["records"],
        counts["revisits"],
        counts["truncated"],
        reader.skipped_bytes,
        reader.broken,
    )
    return path, warc_path, *stats


def _build_warc_content(
    record: ArcRecord, original: dict | None
) -> tuple[dict[str, str | None], bytes]:
    """Return the content-specific WARC headers and the content block to write."""
    is_http = _is_http(record)
    ip = record.fields["ip"]
    content_type = " ".join(record.fields["content_type"].split())
    http_head, payload = (
        split_http(record.content) if is_http else (b"", record.content)
    )
    mime_type = content_type if "/" in content_type else "application/octet-stream"
    headers = {
        "WARC-Type": (
            "response"
            if is_http or record.fields["url"].startswith("dns:")
            else "resource"
        ),
        "WARC-IP-Address": None if ip in ("-", "0", "0.0.0.0") else ip,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": _HTTP_RESPONSE if is_http else mime_type,
    }
    if original is None:
        return headers, record.content
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["target_uri"],
            "WARC-Refers-To-Date": original["date"],
        },
        http_head,
    )


def _is_http(record: ArcRecord) -> bool:
    return record.fields["url"].lower().startswith(
        ("http:", "https:")
    ) and record.content.startswith(b"HTTP/")


def _build_record_identity(
    record: ArcRecord, relative_path: str, ordinal: int
) -> tuple[str, str, str]:
    """Return the WARC record id, target URI and timestamp."""
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL,
        " ".join([relative_path, str(ordinal), *record.fields.values()]),
    )
    uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), record.fields["url"]
    )
    digits = record.fields["date"].ljust(14, "0")
    try:
        date = f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:14]}').isoformat()}Z"
    except ValueError:
        date = _UNKNOWN_DATE
    return f"<{record_uuid.urn}>", uri, date


def _relative_path(path: str, source: str) -> str:
    """Return `path` relative to `source`, or the file name if `source` is the file itself."""
    return (
        path.removeprefix(f"{source}/")
        if path.startswith(f"{source}/")
        else path.rpartition("/")[2]
    )
