"""Buffering for functions that run on Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

# A Python worker communicates with its executor over one socket, which can stall for minutes if both ends fill it at
# the same time. Tasks with large outputs therefore buffer up to this many bytes while they are still reading input.
MAX_BUFFERED_BYTES = 256 << 20


def gather(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about `target_bytes`, without copying them."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield pa.Table.from_batches(buffer)
