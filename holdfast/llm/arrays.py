"""Arrow and NumPy helpers for functions that run inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 4 << 20
_VALUES_PER_CHUNK = 1 << 16

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of a list of SQL column definitions. It needs the session, so call it before a task starts."""
    return to_arrow_schema(StructType.fromDDL(columns))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds about `n_bytes` of the column, or one longer value."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 16
        )
        starts = np.flatnonzero(run_starts((np.cumsum(sizes) - sizes) // n_bytes))
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of the batches as tuples, converted a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), 512):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 512).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack tuples into batches of a few megabytes."""
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += sum(
            [
                len(value) + 32 if isinstance(value, (str, bytes)) else 32
                for value in row
            ]
        )
        if size >= _BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*pending))), schema=schema)
            pending, size = [], 0
    if pending:
        yield pa.record_batch(list(map(list, zip(*pending))), schema=schema)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`arange(start, start + count)` for each pair, concatenated."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on every other."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each `values[start:end]`, for ascending starts. Overlaps cost nothing extra."""
    hashes = (ends - starts).astype(np.uint64)
    for first, last in pairwise(
        [*np.flatnonzero(run_starts(starts // _VALUES_PER_CHUNK)), len(starts)]
    ):
        stretch = values[starts[first] : ends[first:last].max()]
        begins = starts[first:last] - starts[first]
        stops = ends[first:last] - starts[first]
        powers = np.full(len(stretch) + 1, _GOLDEN_GAMMA, np.uint64).cumprod()
        sums = np.zeros(len(stretch) + 1, np.uint64)
        np.cumsum(stretch * powers[:-1], out=sums[1:])
        # Every span is first shifted to the stretch's end and from there to the origin, which takes a single inverse.
        to_origin = np.uint64(pow(_GOLDEN_GAMMA, -len(stretch), 1 << 64))
        hashes[first:last] += (
            (sums[stops] - sums[begins]) * powers[len(stretch) - begins] * to_origin
        )
    return mix(hashes)
