"""Shared streaming utilities: running available-now queries, deduplicating redelivered rows, and merge sinks."""

from collections.abc import Callable, Container, Iterator, Sequence
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdfast.batches import MAX_BUFFERED_BYTES, gather
from holdfast.operators.reshape import union_all
from holdfast.operators.upsert import get_latest_per_key
from holdfast.session import default_settings
from holdfast.sources.versioned import VersionedTable

# State never expires because an update can be redelivered arbitrarily late, so store it in RocksDB, not on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], object]


def drain(spark: SparkSession, writer: DataStreamWriter, output: str) -> None:
    """Run the streaming query until all available input is processed, in one or more micro-batches, then stop."""
    with default_settings(spark, _STATE_STORE_SETTINGS):
        query = (
            writer.option("checkpointLocation", f"{output}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def skip_committed_batches(
    committed_ids: Container[int], handler: BatchHandler
) -> BatchHandler:
    """Wrap `handler` to skip replays of committed batches. They are still evaluated so that streaming state advances."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in committed_ids:
            batch_df.count()
        else:
            handler(batch_df, batch_id)

    return handle_batch


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream on `id_col`, no matter how late the duplicates arrive.

    Streaming deduplication has no map-side step, so each task deduplicates locally before the shuffle. This keeps a
    repeatedly redelivered row from skewing the shuffle partition for its id.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in gather(batches, MAX_BUFFERED_BYTES):
            _, first_indices = np.unique(chunk[id_col].to_numpy(), return_index=True)
            yield from chunk.take(first_indices).to_batches()

    return stream_df.mapInArrow(deduplicate_locally, stream_df.schema).dropDuplicates(
        [id_col]
    )


class MergingTable:
    """A merge-on-read table that micro-batches append to and `merge_fn` reduces to one row per key.

    Each batch writes only the keys it changes, so its cost is independent of the table size. Every `compact_every`
    batches the changes are compacted into a snapshot, which bounds the merge work at read time. Replaying a batch
    is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_every: int = 32,
    ):
        self.merge = merge_fn
        self.compact_every = compact_every
        self._changes = VersionedTable(spark, f"{path}/changes")
        self._snapshots = VersionedTable(spark, f"{path}/snapshots")

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Batch ids must be consecutive and start at 0, as in Structured Streaming."""
        self._changes.write(self.merge(batch_df), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self._snapshots.write(self.read(), batch_id)

    def exists(self) -> bool:
        return 0 in self._changes or bool(self._snapshots.versions())

    def read(self) -> DataFrame:
        snapshot_ids = self._snapshots.versions()[-1:]
        change_ids = list(
            takewhile(
                self._changes.__contains__,
                count(snapshot_ids[0] + 1 if snapshot_ids else 0),
            )
        )
        if not snapshot_ids and len(change_ids) <= 1:
            return self._changes.read(change_ids)
        if not change_ids:
            return self._snapshots.read(snapshot_ids)
        return self.merge(
            union_all(
                [
                    self._changes.read(change_ids),
                    *([self._snapshots.read(snapshot_ids)] if snapshot_ids else []),
                ]
            )
        )


class UpsertTable(MergingTable):
    """A `MergingTable` that keeps the latest row per key, ordered by the `version` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: Sequence[str],
        compact_every: int = 32,
    ):
        super().__init__(
            spark, path, lambda df: get_latest_per_key(df, keys, version), compact_every
        )
