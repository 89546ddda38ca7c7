"""Projection, filtering and labelling. None of these shuffles the table, and filters are pushed down to the scan."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import literal, one_of, quote
from holdfast.operators.inputs import FeatureColumns


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.selectExpr(*map(quote, columns))


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    return df.drop(*columns)


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows where `column` exactly matches one of `values`. Nulls are dropped."""
    return df.filter(one_of(quote(column), values))


def complete_cases(df: DataFrame, features: FeatureColumns) -> DataFrame:
    """Keep rows in which every feature is valid."""
    return df.filter(features.all_valid())


def binary_label(df: DataFrame, column: str, positive_class: str | int) -> DataFrame:
    """Add `label`: 1.0 where the column equals `positive_class`, else 0.0. Filter out undecided outcomes first."""
    return df.withColumn(
        "label", F.expr(f"IF({quote(column)} = {literal(positive_class)}, 1D, 0D)")
    )


def exclude_first_value(
    df: DataFrame, column: str, order_by: Sequence[str]
) -> DataFrame:
    """Drop every row whose `column` matches the first row's value, using null-safe equality.

    Rows are ordered ascending with nulls last. Each task returns only its own first row, avoiding a full sort.
    """
    first_value = (
        df.orderBy(*(F.asc_nulls_last(quote(name)) for name in order_by))
        .limit(1)
        .select(quote(column))
    )
    return df.filter(~F.col(quote(column)).eqNullSafe(first_value.scalar()))
