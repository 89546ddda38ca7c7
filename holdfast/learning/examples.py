"""Training examples, packed into matrices and cached on the executors for repeated passes."""

import math
import pickle
from collections.abc import (
    Callable,
    Collection,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from dataclasses import is_dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame

from holdfast.batches import MAX_BUFFERED_BYTES, gather
from holdfast.functions.sql import array, literal, one_of, quote
from holdfast.learning.moments import Moments
from holdfast.session import default_settings

# Default part for all rows when no `part` column is given.
ALL = "all"

# Maximum number of partial results merged at once; more require additional tree aggregation stages.
FAN_IN = 64

_VALUES_PER_BLOCK = 1 << 17
_VALUES_PER_TASK = 1 << 22
_PACKING_BYTES = 16 << 20
# Partial results whose combined size exceeds this are merged on the executors, and only their sum is collected.
_DRIVER_BYTES = 4 << 20
_PARTIALS = "slot int, share int, sums binary"
_MERGE_SMALL_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Called with a block's part, its features (one row per feature, one column per example) and its 0/1 labels.
Kernel = Callable[[Any, np.ndarray, np.ndarray], Iterable[tuple[Hashable, Any]]]


class Examples:
    """A cached training set of finite features and a 0/1 `label`. Use as a context manager to unpersist it on exit.

    `features` lists columns, or maps terms to expressions. `part` names a non-null column, such as a fold or a
    year, so that different models can train on different subsets in the same pass.

    The cache spills to disk and keeps its lineage, so blocks are recomputed if an executor is lost.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str] | Mapping[str, str],
        part: str | None = None,
    ):
        expressions = (
            features.values() if isinstance(features, Mapping) else map(quote, features)
        )
        self.terms = tuple(features)
        values = array(
            f"coalesce(double({expression}), double('nan'))"
            for expression in [*expressions, "label"]
        )
        # A single array column transfers to Python twice as fast as the same values in separate columns.
        rows = rows.selectExpr(
            f"{quote(part) if part else literal(ALL)} AS part", f"{values} AS values"
        )
        part_type = rows.schema["part"].dataType.simpleString()
        blocks = rows.mapInArrow(
            _pack_batches, f"part {part_type}, n_rows bigint, matrix binary"
        )
        with default_settings(rows.sparkSession, _MERGE_SMALL_PARTITIONS):
            self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._n_tasks = self._n_partitions = self._blocks.rdd.getNumPartitions()

    def __enter__(self) -> "Examples":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def total(
        self,
        kernel: Kernel,
        parts: Collection | None = None,
        kind: type | None = None,
        size: int = 0,
    ) -> dict:
        """Run the kernel on every block in one pass and sum the yielded values by key.

        Values are numbers, arrays or instances of `kind`, a dataclass that defines `+`. For large values, pass their
        total `size` in bytes across all keys, so that keys are hash-partitioned and reduced on the executors.
        """
        blocks = (
            self._blocks
            if parts is None
            else self._blocks.filter(one_of("part", parts))
        )
        n_partials = self._n_tasks
        if n_partials < self._n_partitions:
            blocks = blocks.coalesce(n_partials)
        n_shards, max_collected = (
            (FAN_IN, 1) if n_partials * size > _DRIVER_BYTES else (1, FAN_IN)
        )
        partials = blocks.mapInArrow(
            _make_block_aggregator(kernel, len(self.terms), n_shards), _PARTIALS
        )
        while n_partials > max_collected:
            grouped = partials.selectExpr(
                "*", f"int(slot DIV {FAN_IN}) AS parent"
            ).groupBy("parent", "share")
            partials = grouped.applyInArrow(
                lambda group: _merge_partials(group, kind), _PARTIALS
            )
            n_partials = math.ceil(n_partials / FAN_IN)
        return _sum_partials((row.sums for row in sorted(partials.collect())), kind)

    def moments(self, parts: Collection | None = None) -> Moments:
        """Return the combined moments of the given parts, or of all rows. Only the first call scans the data."""
        by_part = self.moments_by_part
        selected_parts = (
            by_part if parts is None else [part for part in parts if part in by_part]
        )
        return sum(
            (by_part[part] for part in selected_parts), Moments.empty(len(self.terms))
        )

    @cached_property
    def moments_by_part(self) -> dict[Any, Moments]:
        moments = self.total(
            lambda part, features, labels: [(part, Moments.of(features, labels))],
            kind=Moments,
        )
        if not all(
            np.isfinite([stats.low, stats.high]).all() for stats in moments.values()
        ):
            raise ValueError("Features and labels must be finite")
        # Now that the data size is known, later passes can coalesce partitions to avoid nearly empty tasks.
        n_values = sum(stats.n_rows * len(stats.mean) for stats in moments.values())
        n_cores = self._blocks.sparkSession.sparkContext.defaultParallelism
        target_tasks = max(n_cores, n_values // _VALUES_PER_TASK)
        if self._n_partitions > 2 * target_tasks:
            self._n_tasks = target_tasks
        return moments


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = map(_build_blocks, gather(batches, _PACKING_BYTES))
    for buffered in gather(blocks, MAX_BUFFERED_BYTES):
        yield from buffered.to_batches()


def _build_blocks(table: pa.Table) -> pa.RecordBatch:
    """Split rows into compressed matrices, each holding examples from a single part."""
    parts = table.column("part").combine_chunks().dictionary_encode()
    part_codes = parts.indices.to_numpy()
    values = (
        table["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )
    indices_by_part = np.split(
        np.argsort(part_codes, kind="stable"), np.bincount(part_codes).cumsum()[:-1]
    )
    rows_per_block = math.ceil(_VALUES_PER_BLOCK / values.shape[1])
    codes, sizes, matrices = [], [], []
    for code, row_indices in enumerate(indices_by_part):
        for chunk in np.array_split(
            row_indices, math.ceil(len(row_indices) / rows_per_block)
        ):
            codes.append(code)
            sizes.append(len(chunk))
            matrices.append(
                pa.compress(np.ascontiguousarray(values[chunk].T), "lz4", asbytes=True)
            )
    return pa.record_batch(
        {"part": parts.dictionary.take(codes), "n_rows": sizes, "matrix": matrices}
    )


def _make_block_aggregator(kernel: Kernel, n_features: int, n_shards: int) -> Callable:
    def apply_kernel(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Hashable, Any]]:
        for batch in batches:
            for part, n_rows, blob in zip(
                batch["part"].to_pylist(), batch["n_rows"].to_pylist(), batch["matrix"]
            ):
                decompressed = pa.decompress(
                    blob.as_buffer(), 8 * (n_features + 1) * n_rows, "lz4"
                )
                matrix = np.frombuffer(decompressed).reshape(n_features + 1, n_rows)
                yield from kernel(part, matrix[:-1], matrix[-1])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shards = {}
        for key, value in _sum_by_key(apply_kernel(batches)).items():
            shards.setdefault(hash(key) % n_shards, {})[key] = value
        for shard_id, sums in shards.items():
            yield _serialize_partial(TaskContext.get().partitionId(), shard_id, sums)

    return aggregate_partition


def _merge_partials(group: pa.Table, kind: type | None) -> pa.Table:
    sums = _sum_partials(group.sort_by("slot")["sums"].to_pylist(), kind)
    return pa.Table.from_batches(
        [
            _serialize_partial(
                group["parent"][0].as_py(), group["share"][0].as_py(), sums
            )
        ]
    )


def _serialize_partial(slot: int, share: int, sums: dict) -> pa.RecordBatch:
    """Pickle one shard of a task's sums into a single row.

    Only the fields of a dataclass are stored, since its pickled class definition would be larger than the data.
    """
    payload = {
        key: vars(value) if is_dataclass(value) else value
        for key, value in sums.items()
    }
    key_columns = {
        "slot": pa.array([slot], pa.int32()),
        "share": pa.array([share], pa.int32()),
    }
    return pa.record_batch({**key_columns, "sums": [pickle.dumps(payload)]})


def _sum_partials(partials: Iterable[bytes], kind: type | None) -> dict:
    items = (item for partial in partials for item in pickle.loads(partial).items())
    return _sum_by_key((key, kind(**value) if kind else value) for key, value in items)


def _sum_by_key(items: Iterable[tuple[Hashable, Any]]) -> dict:
    sums = {}
    for key, value in items:
        sums[key] = sums[key] + value if key in sums else value
    return sums
