"""Isotonic regression: the non-decreasing mapping from score to positive rate that minimises squared error."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.sql import quote
from holdfast.operators.reshape import aggregate


def fit_isotonic_levels(
    scored_df: DataFrame, score_col: str, group_col: str
) -> DataFrame:
    """Fit each group and return one row per level: `level_no`, `low`, `high`, `n_rows`, `n_positive`, `probability`.

    Tied scores share a level, and scores are not binned. Adjacent violators pooled within any contiguous score range
    must also be pooled in the global solution. Each task therefore pools its own range partition first, and the final
    task for a group merges only the few levels left from each partition.
    """
    valid_df = scored_df.filter(f"{quote(score_col)} IS NOT NULL AND label IS NOT NULL")
    renamed_df = valid_df.selectExpr(
        f"{quote(group_col)} AS group", f"double({quote(score_col)}) AS low", "label"
    )
    counts_df = aggregate(
        renamed_df,
        ["group", "low"],
        high="max(low)",
        n_rows="count(1)",
        n_positive="count_if(label = 1)",
    )
    sorted_df = counts_df.repartitionByRange("group", "low").sortWithinPartitions(
        "group", "low"
    )
    partial_levels_df = sorted_df.mapInArrow(_pool_partition, counts_df.schema)
    levels_df = partial_levels_df.groupBy("group").applyInArrow(
        lambda table: _pool_adjacent_violators(table.sort_by("low")), counts_df.schema
    )
    return levels_df.selectExpr(
        f"group AS {quote(group_col)}",
        "row_number() OVER (PARTITION BY group ORDER BY low) AS level_no",
        *counts_df.columns[1:],
        "n_positive / n_rows AS probability",
    )


def _pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool within each batch, then across batches. For n rows, at most about n^(2/3) levels remain per group."""
    if pooled_tables := [
        _pool_adjacent_violators(pa.Table.from_batches([batch])) for batch in batches
    ]:
        yield from _pool_adjacent_violators(
            pa.concat_tables(pooled_tables)
        ).to_batches()


def _pool_adjacent_violators(levels: pa.Table) -> pa.Table:
    """Merge adjacent sorted levels until the positive rate is strictly increasing within each group."""
    group_ids = (
        levels["group"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    cum_rows, cum_positives = (
        np.concatenate([[0], levels[name].to_numpy().cumsum()])
        for name in ("n_rows", "n_positive")
    )
    edges = np.arange(len(levels) + 1)
    while True:
        keep_mask = (
            np.diff(np.diff(cum_positives[edges]) / np.diff(cum_rows[edges])) > 0
        ) | (np.diff(group_ids[edges[:-1]]) != 0)
        if keep_mask.all():
            break
        edges = edges[np.concatenate([[True], keep_mask, [True]])]
    first_rows = levels.take(edges[:-1])
    last_rows = levels.take(edges[1:] - 1)
    columns = [
        first_rows["group"],
        first_rows["low"],
        last_rows["high"],
        np.diff(cum_rows[edges]),
        np.diff(cum_positives[edges]),
    ]
    return pa.table(columns, schema=levels.schema)
