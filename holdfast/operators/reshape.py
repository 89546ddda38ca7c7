"""Reshaping helpers shared by the reports."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import array, literal, quote


def aggregate(rows: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the `by` columns and compute one SQL aggregate per keyword."""
    columns = (
        F.expr(f"{expression} AS {quote(name)}")
        for name, expression in aggregates.items()
    )
    return rows.groupBy(*map(quote, by)).agg(*columns)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def use_all_cores(scan: DataFrame) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if scan.rdd.getNumPartitions() < parallelism
        else scan
    )


def with_blank_row(rows: DataFrame) -> DataFrame:
    """Append an all-null placeholder row.

    Aggregates skip nulls, so the row does not affect results. When exploded by column or model, it guarantees each one
    a row in the report, even for empty input, without an outer join.
    """
    return rows.unionByName(
        rows.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def melt(
    rows: DataFrame,
    columns: Sequence[str],
    to_expr: Callable[[str], str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `columns` into rows with the `keep` columns, the column's `position` and `to_expr(column)` as `value`.

    One small aggregate grouped by position fits in whole-stage codegen, whereas separate aggregates per column do not.
    """
    return rows.selectExpr(
        *map(quote, keep),
        f"posexplode({array(map(to_expr, columns))}) AS (position, value)",
    )


def positions_to_names(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the `position` column produced by `melt` with `column_name`."""
    name_expr = f"{array(map(literal, columns))}[position] AS column_name"
    return rows.selectExpr(
        *(
            name_expr if column == "position" else quote(column)
            for column in rows.columns
        )
    )
