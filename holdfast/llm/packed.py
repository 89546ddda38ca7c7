"""Helpers for shuffling large numbers of small records as NumPy arrays packed into a binary column.

Each row holds all the records that one unit of work sends to one logical partition, identified by `part`. This avoids
the overhead of one Spark row per record.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    arrow_schema,
    rows_to_batches,
    batches_to_rows,
    run_starts,
)
from holdfast.session import forced_setting, shuffle_partitions
from holdfast.sources.storage import checkpoint

PACKED_SCHEMA = "part int, records binary"


def partition_records(
    records: np.ndarray, partition_ids: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Group records by partition id and yield one (partition id, packed records) row per group."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(int(partition_ids.max(initial=0)))),
        kind="stable",
    )
    records = records.take(order)
    partition_ids = partition_ids[order]
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(partition_ids)), len(partition_ids)]
    ):
        yield int(partition_ids[start]), records[start:end].tobytes()


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema_ddl: str = PACKED_SCHEMA
) -> DataFrame:
    """Call `func` with each row's values as arguments and return all the rows it yields."""
    schema = arrow_schema(schema_ddl)
    return df.mapInArrow(
        lambda batches: rows_to_batches(
            (out_row for row in batches_to_rows(batches) for out_row in func(*row)),
            schema,
        ),
        schema_ddl,
    )


def shuffle_and_map_partitions(
    df: DataFrame,
    n_partitions: int,
    dtype: np.dtype,
    func: Callable[[int, np.ndarray], Iterable[tuple]],
    schema_ddl: str = PACKED_SCHEMA,
) -> DataFrame:
    """Shuffle by `part` and call `func` with each partition's id and records. It must not depend on record order."""
    schema = arrow_schema(schema_ddl)

    def map_groups(rows: Iterable[tuple]) -> Iterator[tuple]:
        for partition_id, group in groupby(rows, itemgetter(0)):
            yield from func(
                partition_id, np.frombuffer(b"".join(map(itemgetter(1), group)), dtype)
            )

    shuffled = _repartition_by_part(df, n_partitions).sortWithinPartitions("part")
    return shuffled.mapInArrow(
        lambda batches: rows_to_batches(map_groups(batches_to_rows(batches)), schema),
        schema_ddl,
    )


def reduce_partitions(
    df: DataFrame,
    n_partitions: int,
    dtype: np.dtype,
    func: Callable[[np.ndarray], dict],
    schema_ddl: str = "records binary",
) -> DataFrame:
    """Like `shuffle_and_map_partitions`, but reduce each partition to one row: `part` plus the columns from `func`.

    This is a grouped aggregation, so Spark knows the output partitioning and can join two results without a shuffle.
    """

    @F.arrow_udf(schema_ddl)
    def reduce_group(buffers: pa.Array) -> dict:
        return func(np.frombuffer(b"".join(buffers.to_pylist()), dtype))

    return (
        _repartition_by_part(df, n_partitions)
        .groupBy("part")
        .agg(reduce_group("records").alias("row"))
        .select("part", "row.*")
    )


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint with AQE disabled, because checkpointing an adaptive plan loses its output partitioning."""
    with forced_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(df)


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the others."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _repartition_by_part(df: DataFrame, n_partitions: int) -> DataFrame:
    return df.repartitionById(
        min(n_partitions, shuffle_partitions(df.sparkSession)), "part"
    )
