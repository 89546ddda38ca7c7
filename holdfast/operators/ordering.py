"""Exact running totals and row numbers without moving a whole group to a single partition.

A window over a whole group sorts that group in one task. This module splits each group into consecutive value ranges
(slices) and processes them independently, using one row of totals per slice to compute offsets. The number of slices
and tasks scales with the table, which keeps the data per task bounded.
"""

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sketches import quantile_sketch, read_quantiles
from holdfast.functions.sql import literal, one_of, quote
from holdfast.operators.joins import ROWS_PER_TASK, lookup_join
from holdfast.operators.reshape import aggregate
from holdfast.session import buffers_shuffle, coalesces_partitions, shuffle_partitions
from holdfast.sources.storage import checkpoint
from holdfast.sources.tables import create_local_df

TASK = "_task"
SLICE = "_slice"
# True for single-value slices, which are the only ones that can be large.
IS_TIE = f"{SLICE} % 2 = 1"

_SAMPLE_SHARE = 0.05
_SLICES_PER_PARTITION = 4
# Target slice count across all groups. Many small sorts are faster than a few large ones.
_SLICES_IN_ALL = 8192
# Limit on the `width_bucket` bounds. A wider range could overflow and put slices out of order.
_WIDEST = 1e150


def window(
    by: Sequence[str], order: str | None = None, descending: bool = False
) -> str:
    """Build an OVER clause for the whole group or, with `order`, the rows up to and including the current one."""
    clause = f"PARTITION BY {', '.join(map(quote, by))}" if by else ""
    if order:
        clause += f" ORDER BY {quote(order)} {'DESC' if descending else 'ASC'} ROWS UNBOUNDED PRECEDING"
    return f"OVER ({clause})"


def slice_window(
    by: Sequence[str],
    order: str,
    frame: str = "ROWS UNBOUNDED PRECEDING",
    lane: str = "",
) -> str:
    """Build an OVER clause partitioned by group and slice, cumulative by default. `order` is an SQL sort order.

    `lane` is an optional salt expression whose hash subdivides slices whose rows need not be co-located.
    """
    keys = ", ".join(map(quote, [*by, SLICE]))
    # Spark's sorter compares the leading key before comparing full rows, so that key should distinguish slices.
    sort_prefix = f"xxhash64({keys}, {lane})" if lane else f"xxhash64({keys})"
    return f"OVER (PARTITION BY {sort_prefix}, {keys} ORDER BY {order} {frame})"


def spread(rows: DataFrame, keys: Sequence[str], n_rows: float) -> DataFrame:
    """Repartition an estimated `n_rows` rows by `keys`, targeting at most `ROWS_PER_TASK` per partition.

    Keys are hashed, except for the single key `TASK`, which is already a partition id (see `partition_key_column`).
    """
    n_partitions = _partition_count(rows.sparkSession, n_rows)
    if list(keys) == [TASK]:
        return rows.repartitionById(n_partitions, TASK)
    if n_rows <= ROWS_PER_TASK:
        return rows.repartition(*map(quote, keys))
    return rows.repartition(n_partitions, *map(quote, keys))


def partition_key_column(
    spark: SparkSession, keys: Sequence[str], n_rows: float
) -> str:
    """Build the partition id column `TASK` from the expressions `keys`, so `spread` need not shuffle the keys.

    The id is constant within each target partition, so it adds very little to a compressed shuffle.
    """
    return f"pmod(hash({', '.join(keys)}), {_partition_count(spark, n_rows)}) AS {TASK}"


def _partition_count(spark: SparkSession, n_rows: float) -> int:
    if n_rows <= ROWS_PER_TASK and not coalesces_partitions(spark):
        return shuffle_partitions(spark)
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def repartition_for_explode(rows: DataFrame, copies: int) -> DataFrame:
    """Repartition so that exploding each row `copies` times yields at most about `ROWS_PER_TASK` rows per task.

    A large `spread` buffers each task's shuffle output in memory, which for a scan is a file split times `copies`.
    This triggers a count, and repartitions only if that buffering would occur.
    """
    n_partitions = math.ceil(rows.count() * copies / ROWS_PER_TASK)
    if (
        buffers_shuffle(rows.sparkSession, n_partitions)
        and n_partitions > rows.rdd.getNumPartitions()
    ):
        return rows.repartition(n_partitions)
    return rows


@dataclass(frozen=True)
class RangeSlicer:
    """Callable that adds the slice column. `n_rows` and `n_slices` are estimated totals across all groups."""

    with_slice: Callable[[DataFrame], DataFrame]
    n_rows: float
    n_slices: float

    def __call__(self, table: DataFrame) -> DataFrame:
        return self.with_slice(table)

    def gather(self, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition the per-slice totals by `keys` before grouping, if there are too many for one task."""
        return (
            spread(totals, keys, self.n_slices)
            if keys and self.n_slices > ROWS_PER_TASK
            else totals
        )


def build_slicer(
    rows: DataFrame,
    column: str,
    by: Sequence[str] = (),
    spare_small_groups: bool = False,
) -> RangeSlicer:
    """Build a slicer whose slice ids are non-decreasing in `column`. NaN comes last, as in a sort.

    Slice boundaries combine sample quantiles, which keep slices balanced under skew, with many equal-width
    boundaries, which are cheap to compute. A value equal to one of the quantiles gets its own slice. Sampling affects
    only balance, never results.

    With very many groups, slicing produces nearly as many slices as rows. In that case, `spare_small_groups` skips
    splitting groups that fit in a single slice.
    """
    spark = rows.sparkSession
    group_hash = f"xxhash64({', '.join(['0', *map(quote, by)])})"
    n_groups = f"approx_count_distinct({group_hash}, 0.3)"
    sample = rows.selectExpr(*map(quote, [*by, column])).sample(_SAMPLE_SHARE, seed=0)
    summary = sample.selectExpr(
        quantile_sketch(f"double({quote(column)})"),
        f"count(1) / {_SAMPLE_SHARE}D",
        n_groups,
    )
    ((sketch, n_rows, n_groups),) = summary.collect()
    n_quantiles = _SLICES_PER_PARTITION * max(
        shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK)
    )
    quantiles_expr = read_quantiles(
        "sketch", (i / n_quantiles for i in range(1, n_quantiles))
    )
    ((quantile_values,),) = (
        create_local_df(spark, [(sketch,)], "sketch binary")
        .selectExpr(quantiles_expr)
        .collect()
    )
    bounds = sorted(
        {
            bound + 0.0
            for bound in quantile_values or ()
            if abs(bound) < sys.float_info.max
        }
    ) or [0.0]
    splits = [-math.inf]
    for bound in bounds:
        if splits[-1] < bound:
            splits += [bound, math.nextafter(bound, math.inf)]
    bucketizer = Bucketizer(
        splits=[*splits, math.inf], inputCol="_value", outputCol="_quantile"
    )
    n_width_buckets = _SLICES_IN_ALL // max(n_groups, 1)
    low, high = (
        literal(min(max(endpoint, -_WIDEST), _WIDEST))
        for endpoint in (bounds[0], bounds[-1])
    )
    width_bucket_expr = (
        f"coalesce(width_bucket(_value, {low}, {high}, {n_width_buckets}), 0)"
    )
    slice_expr, slices_per_group = (
        f"int(_quantile) + 2 * {width_bucket_expr}",
        len(splits) + n_width_buckets,
    )
    n_slices = n_groups * slices_per_group
    if spare_small_groups and n_slices > ROWS_PER_TASK:
        # An empty list would make the slice a constant, which Spark drops from grouping keys, causing an extra shuffle.
        large_groups = _find_large_groups(sample, group_hash) or [0]
        slice_expr = f"IF({one_of('_group', large_groups)}, {slice_expr}, 0)"
        n_slices = len(large_groups) * slices_per_group + n_groups / _SAMPLE_SHARE

    def with_slice(table: DataFrame) -> DataFrame:
        # Adding zero normalises -0.0 to 0.0, which the bucketizer would otherwise treat as distinct.
        normalised = table.selectExpr(
            "*", f"nanvl(double({quote(column)}), double('inf')) + 0D AS _value"
        )
        bucketed = bucketizer.transform(normalised).selectExpr(
            "*", f"{group_hash} AS _group"
        )
        return bucketed.selectExpr(
            *map(quote, table.columns), f"{slice_expr} AS {SLICE}"
        )

    return RangeSlicer(with_slice, n_rows, min(n_slices, n_rows))


def _find_large_groups(sample: DataFrame, group: str) -> list[int]:
    """Return the `group` hashes estimated to have too many rows for one slice. There are at most a few per task."""
    sizes = aggregate(
        sample.selectExpr(f"{group} AS _group"),
        ["_group"],
        _rows=f"count(1) / {_SAMPLE_SHARE}D",
    )
    return [
        group_hash
        for group_hash, _ in sizes.filter(
            f"_rows > {ROWS_PER_TASK // _SLICES_PER_PARTITION}"
        ).collect()
    ]


def running_counts(
    rows: DataFrame,
    by: Sequence[str],
    order: str,
    counts: Mapping[str, str],
    descending: bool = False,
) -> DataFrame:
    """Return cumulative counts and a 1-based `rank` per group and distinct value of `order`, which must not be null.

    For each condition in `counts`, `<name>` counts matching rows with that value, `<name>_so_far` is the running total,
    and `<name>_total` is the group total. Rows are shuffled once, by cell: a cell is a slice or, for a skewed value,
    the part of its slice from one input partition. Each cell is then joined to the totals of the preceding cells.
    """
    keys = list(map(quote, by))
    cell_expr = f"struct({', '.join([*keys, SLICE])}, IF({IS_TIE}, spark_partition_id(), 0) AS _lane) AS _cell"
    flags = (f"({condition}) AS {name}" for name, condition in counts.items())
    slicer = build_slicer(rows, order, by)
    shuffled = spread(
        slicer(rows).selectExpr(cell_expr, quote(order), *flags),
        ["_cell"],
        slicer.n_rows,
    )
    value_counts = aggregate(
        shuffled, ["_cell", order], **{name: f"count_if({name})" for name in counts}
    )

    cell_totals = aggregate(
        value_counts,
        ["_cell"],
        _values="count(1)",
        **{name: f"sum({name})" for name in counts},
    )
    sum_aggs = {name: f"sum({name})" for name in counts}
    # The cell with the highest salt (`_lane`) represents its slice, and the other cells' counts are added to it.
    other_aggs = {
        f"_{name}_others": f"sum({name}) - max_by({name}, _lane)" for name in counts
    }
    max_aggs = {"_cell": "max_by(_cell, _lane)", "_values": "max(_values)"}
    slice_totals = aggregate(
        cell_totals.select("*", "_cell.*"),
        [*by, SLICE],
        **max_aggs,
        **sum_aggs,
        **other_aggs,
    )
    offsets = slice_totals.selectExpr(
        "_cell",
        *other_aggs,
        *(
            f"sum({name}) {window(by, SLICE, descending)} - {name} AS {name}_before"
            for name in ("_values", *counts)
        ),
        *(f"sum({name}) {window(by)} AS {name}_total" for name in counts),
    )

    sort_order = f"{quote(order)} {'DESC' if descending else 'ASC'}"
    running_window = f"OVER (PARTITION BY xxhash64(_cell), _cell ORDER BY {sort_order} ROWS UNBOUNDED PRECEDING)"
    return value_counts.join(offsets.hint("shuffle_hash"), "_cell").selectExpr(
        *(f"_cell.{key}" for key in keys),
        quote(order),
        f"_values_before + row_number() {running_window} AS rank",
        *(f"{name} + _{name}_others AS {name}" for name in counts),
        *(
            f"{name}_before + _{name}_others + sum({name}) {running_window} AS {name}_so_far"
            for name in counts
        ),
        *(f"{name}_total" for name in counts),
    )


def add_row_numbers_by_run(
    rows: DataFrame, by: Sequence[str], run: str, alias: str
) -> DataFrame:
    """Add 1-based row numbers within each group, ordered by `run` and then by the current row order.

    The rows of each run must be contiguous within one partition, like those of a file block. Rows are checkpointed
    with their generated ids, so losing an executor cannot renumber them.
    """
    indexed = checkpoint(rows.withColumn("_place", F.monotonically_increasing_id()))
    runs = aggregate(indexed, [*by, run], _rows="count(1)", _start="min(_place)")
    offset_expr = f"sum(_rows) {window(by, run)} - _rows - _start + 1 AS _shift"
    with_offsets = lookup_join(
        indexed, runs.selectExpr(*map(quote, by), quote(run), offset_expr), [*by, run]
    )
    return with_offsets.selectExpr(
        *map(quote, rows.columns), f"_place + _shift AS {quote(alias)}"
    )


def add_row_numbers(sorted_df: DataFrame, alias: str) -> DataFrame:
    """Add 1-based row numbers to a sorted DataFrame."""
    with_run_ids = sorted_df.withColumn("_run", F.spark_partition_id())
    return add_row_numbers_by_run(with_run_ids, by=[], run="_run", alias=alias).drop(
        "_run"
    )
