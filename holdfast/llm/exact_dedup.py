"""Exact deduplication using Grace hashing. Texts are compared byte for byte, never by digest alone.

Each input task first deduplicates map-side, so even a text with a billion copies is shuffled only once per task. The
shuffle is the first level of partitioning. If a partition does not fit in memory, the task recursively splits it into
spill files, with a new hash seed at each level, until every bucket fits in an open-addressing hash table.
"""

import hashlib
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from holdfast.llm.arrays import arrow_schema, rows_to_batches, batches_to_rows
from holdfast.llm.corpus import get_document_texts, deduplicate_by_id, exclude_documents
from holdfast.llm.files import BUFFER_BYTES, qualify_uri, resolve_filesystem
from holdfast.sources.storage import get_shared_dir

MEMORY_BYTES = 256 << 20

_FAN_OUT = 16
_ENTRY_BYTES = 256
_LENGTHS = "<QQ"
_LOCAL_GROUPS = "doc_id bigint, leader bigint, n bigint, text binary"
_VERDICTS = "doc_id bigint, leader bigint, keep_id bigint, group_size bigint, text_sha256 string"


def exact_duplicates(docs: DataFrame, memory_bytes: int = MEMORY_BYTES) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Among documents with identical text, the one with the largest ID is kept. Null text is treated as empty. Input rows
    are deduplicated by ID, and rows with a null ID are excluded. Each task holds about `memory_bytes` of text in
    memory, or a single larger text, and spills the rest to the shared checkpoint directory.
    """
    spill_dir = qualify_uri(docs.sparkSession, get_shared_dir(docs.sparkSession))
    local_schema = arrow_schema(_LOCAL_GROUPS)
    result_schema = arrow_schema(_VERDICTS)

    def group_locally(rows: Iterable[tuple]) -> Iterator[tuple]:
        """Group a partition's rows by text. The largest ID is the group leader, and only its row includes the text."""
        with closing(GraceHash(spill_dir, memory_bytes)) as aggregator:
            for doc_id, text in rows:
                aggregator.add(text, array("q", [doc_id]))
            for text, ids in aggregator.groups():
                leader_id = max(ids)
                for doc_id in ids:
                    yield doc_id, leader_id, len(ids), (
                        text if doc_id == leader_id else None
                    )

    def merge_groups(rows: Iterable[tuple]) -> Iterator[tuple]:
        """Merge local groups by text and emit the result for each leader. Other rows pass through with null results."""
        with closing(GraceHash(spill_dir, memory_bytes)) as aggregator:
            for doc_id, leader_id, count, text in rows:
                if text is None:
                    yield doc_id, leader_id, None, None, None
                else:
                    aggregator.add(text, array("q", [leader_id, count]))
            for text, values in aggregator.groups():
                result = (
                    max(values[::2]),
                    sum(values[1::2]),
                    hashlib.sha256(text).hexdigest(),
                )
                for leader_id in values[::2]:
                    yield leader_id, leader_id, *result

    merged = (
        get_document_texts(docs)
        .selectExpr("doc_id", "binary(text) AS text")
        .mapInArrow(
            lambda batches: rows_to_batches(
                group_locally(batches_to_rows(batches)), local_schema
            ),
            _LOCAL_GROUPS,
        )
        .repartition(F.expr("if(text IS NULL, xxhash64(doc_id), xxhash64(text))"))
        .mapInArrow(
            lambda batches: rows_to_batches(
                merge_groups(batches_to_rows(batches)), result_schema
            ),
            _VERDICTS,
        )
    )
    # Rows with the same leader all come from one input task, which bounds the size of each window partition.
    window = Window.partitionBy("leader")
    filled = merged.withColumns(
        {
            name: F.max(name).over(window)
            for name in ("keep_id", "group_size", "text_sha256")
        }
    )
    return filled.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, memory_bytes: int = MEMORY_BYTES
) -> DataFrame:
    """Keep one row per distinct text, preserving all columns. All rows with a null ID are kept."""
    return exclude_documents(
        deduplicate_by_id(docs), exact_duplicates(docs, memory_bytes).filter("NOT kept")
    )


class GraceHash:
    """Groups integer values by text in a hash table, switching to spill files once it exceeds `memory_bytes`."""

    def __init__(self, spill_dir: str, memory_bytes: int, level: int = 0):
        self.folder = spill_dir
        self.memory_bytes = memory_bytes
        self.level = level
        self._table = _HashTable(seed=level)
        self._store, self._own_folder = resolve_filesystem(
            f"{spill_dir}/spill-{uuid.uuid4().hex}"
        )
        self._spills: list[pa.NativeFile] = []

    def add(self, text: bytes, values: array) -> None:
        if self._spills:
            packed = values.tobytes()
            bucket = xxh3_64_intdigest(text, self.level) % _FAN_OUT
            self._spills[bucket].write(
                struct.pack(_LENGTHS, len(text), len(packed)) + text + packed
            )
            return
        self._table.add(text, values)
        if self._table.n_bytes > self.memory_bytes and self._table.n_entries > 1:
            self._store.create_dir(self._own_folder)
            self._spills = [
                self._store.open_output_stream(path, buffer_size=BUFFER_BYTES)
                for path in self._paths()
            ]
            for record in self._table.drain():
                self.add(*record)

    def groups(self) -> Iterator[tuple[bytes, array]]:
        """Yield each distinct text with all of its values. `add` must not be called afterwards."""
        if not self._spills:
            yield from self._table.drain()
            return
        for spill in self._spills:
            spill.close()
        for path in self._paths():
            with closing(
                GraceHash(self.folder, self.memory_bytes, self.level + 1)
            ) as bucket:
                with self._store.open_input_stream(
                    path, buffer_size=BUFFER_BYTES
                ) as spill:
                    while header := spill.read(struct.calcsize(_LENGTHS)):
                        text_size, values_size = struct.unpack(_LENGTHS, header)
                        bucket.add(
                            spill.read(text_size), array("q", spill.read(values_size))
                        )
                yield from bucket.groups()

    def close(self) -> None:
        """Close and delete this instance's spill files."""
        for spill in self._spills:
            spill.close()
        if self._spills:
            self._store.delete_dir(self._own_folder)

    def _paths(self) -> list[str]:
        return [f"{self._own_folder}/{bucket}" for bucket in range(_FAN_OUT)]


class _HashTable:
    """An open-addressing hash table (linear probing, maximum load factor 0.5) that merges records by text."""

    def __init__(self, seed: int):
        self.seed = seed
        self.n_entries = self.n_bytes = 0
        self._cells: list[tuple[int, bytes, array] | None] = [None] * 16

    def add(self, text: bytes, values: array) -> None:
        code = xxh3_64_intdigest(text, self.seed)
        index = self._probe(code, text)
        self.n_bytes += values.itemsize * len(values)
        if entry := self._cells[index]:
            entry[2].extend(values)
            return
        self._cells[index] = code, text, values
        self.n_entries += 1
        self.n_bytes += len(text) + _ENTRY_BYTES
        if 2 * self.n_entries > len(self._cells):
            old_cells, self._cells = self._cells, [None] * (2 * len(self._cells))
            for entry in filter(None, old_cells):
                self._cells[self._probe(entry[0], entry[1])] = entry

    def drain(self) -> Iterator[tuple[bytes, array]]:
        """Remove and yield each record, freeing memory incrementally. The table cannot be used afterwards."""
        while self._cells:
            if entry := self._cells.pop():
                yield entry[1:]

    def _probe(self, code: int, text: bytes) -> int:
        """Return the index of the slot holding `text`, or of the empty slot where it should be inserted."""
        index = code % len(self._cells)
        while (entry := self._cells[index]) and (entry[0] != code or entry[1] != text):
            index = (index + 1) % len(self._cells)
        return index
