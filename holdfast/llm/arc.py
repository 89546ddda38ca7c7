"""Reader for versions 1 and 2 of the ARC format, the predecessor of WARC.

A file starts with a version block, whose first number determines the fields in subsequent header lines. Each record is
a header line followed by the number of bytes given in its last field. Concatenated files may change version mid-stream.
"""

import re
import zlib
from collections.abc import Iterator
from gzip import BadGzipFile
from typing import BinaryIO, NamedTuple

# Both versions start with the URL, IP address, date and content type, and end with the length. Old crawlers left spaces
# in URLs and content types, so fields are matched by pattern rather than by position.
_HEADER_PREFIX = rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>[\da-fA-F.:]+|-) (?P<date>\d{8,17}) (?P<content_type>.*?)"
_VERSION_2_FIELDS = rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<filename>\S+)"
_HEADER_SUFFIX = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + _HEADER_SUFFIX),
    2: re.compile(_HEADER_PREFIX + _VERSION_2_FIELDS + _HEADER_SUFFIX),
}

VERSION_BLOCK_PREFIX = "filedesc:"

_MAX_LINE_BYTES = 1 << 16
_READ_BYTES = 1 << 20
_DECOMPRESSION_ERRORS = (EOFError, BadGzipFile, zlib.error)


class ArcRecord(NamedTuple):
    """A record's header fields and content. `truncated` is set if the file ends before the declared length."""

    fields: dict[str, str]
    content: bytes
    truncated: bool


class ArcReader:
    """Iterate over the records of a decompressed ARC stream.

    Malformed data is skipped up to the next valid header line and counted in `skipped_bytes`. On a decompression
    error, reading stops and `broken` is set; records already read remain valid.
    """

    def __init__(self, stream: BinaryIO):
        self.skipped_bytes, self.broken = 0, False
        self._stream = stream

    def __iter__(self) -> Iterator[ArcRecord]:
        version = None
        while line := self._guarded(self._stream.readline, _MAX_LINE_BYTES):
            is_version_block = line.startswith(VERSION_BLOCK_PREFIX.encode())
            candidate_versions = (
                (2, 1)
                if is_version_block or version not in _HEADER_PATTERNS
                else (version,)
            )
            header = next(
                filter(
                    None,
                    (
                        _HEADER_PATTERNS[candidate].fullmatch(line)
                        for candidate in candidate_versions
                    ),
                ),
                None,
            )
            if header is None:
                self.skipped_bytes += len(line) if line.strip() else 0
                continue
            length = int(header["length"])
            content = self._read(length)
            if is_version_block:
                version = int(content[:1]) if content[:1].isdigit() else None
            fields = {
                name: value.decode(errors="replace")
                for name, value in header.groupdict().items()
            }
            yield ArcRecord(fields, content, len(content) < length)

    def _read(self, length: int) -> bytes:
        """Read up to `length` bytes in chunks, so that a corrupt length cannot allocate more than the file contains."""
        chunks = []
        while length and (
            chunk := self._guarded(self._stream.read1, min(length, _READ_BYTES))
        ):
            chunks.append(chunk)
            length -= len(chunk)
        return b"".join(chunks)

    def _guarded(self, read_fn, n_bytes: int) -> bytes:
        try:
            return b"" if self.broken else read_fn(n_bytes)
        except _DECOMPRESSION_ERRORS:
            self.broken = True
            return b""
