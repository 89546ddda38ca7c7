"""Missing value imputation: one aggregation computes the fill values and one projection applies them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import literal, quote
from holdfast.functions.validity import finite_or_null, is_finite


def needs_imputation(column: str) -> str:
    """Return a SQL predicate matching the values that mean imputation replaces: null, NaN and infinity."""
    return f"({is_finite(column)} IS NOT TRUE)"


def compute_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the mean of each column's finite values in a single scan, using 0 for a column that has none."""
    return dict(zip(columns, df.selectExpr(*map(fill_mean, columns)).first()))


def fill_mean(column: str, where: str = "TRUE") -> str:
    """Return the aggregate expression used by `compute_means`, restricted to rows matching `where`."""
    # Clamp the mean to the column's range, or rounding error could impute a different value in a constant column.
    value_expr = f"IF({where}, {finite_or_null(column)}, NULL)"
    return f"coalesce(least(greatest(avg({value_expr}), min({value_expr})), max({value_expr})), 0D)"


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, float], keep_type: bool = True
) -> DataFrame:
    """Replace null, NaN and infinite values. Also supports streaming DataFrames.

    With `keep_type`, an integer column's fill value is truncated toward zero; otherwise the column becomes a double.
    """
    dtypes = dict(df.dtypes)

    def build_fill_expr(column: str) -> str:
        name = quote(column)
        if column not in fill_values:
            return name
        fill_expr = f"CAST({literal(float(fill_values[column]))} AS {dtypes[column] if keep_type else 'double'})"
        return f"IF({is_finite(column)}, {name}, {fill_expr}) AS {name}"

    if missing_cols := fill_values.keys() - dtypes.keys():
        raise ValueError(
            f"The table lacks these columns: {', '.join(sorted(missing_cols))}"
        )
    return df.selectExpr(*map(build_fill_expr, dtypes))


def impute_mean(
    df: DataFrame,
    columns: Sequence[str],
    fit_on: DataFrame | None = None,
    keep_type: bool = True,
) -> DataFrame:
    """Impute missing values with column means. Pass the training set as `fit_on` to avoid leaking test data."""
    return fill_missing(
        df, compute_means(df if fit_on is None else fit_on, columns), keep_type
    )


def fill_constant(
    df: DataFrame, fill_values: Mapping[str, float | str], count_as: str | None = None
) -> DataFrame:
    """Replace null and NaN with a constant per column, optionally adding a per-row replacement count as `count_as`."""
    if count_as:
        float_cols = {
            name for name, data_type in df.dtypes if data_type in ("float", "double")
        }
        value_exprs = (
            f"nanvl({quote(name)}, NULL)" if name in float_cols else quote(name)
            for name in fill_values
        )
        df = df.withColumn(
            count_as, F.expr(" + ".join(f"int({expr} IS NULL)" for expr in value_exprs))
        )
    return df.fillna({quote(name): value for name, value in fill_values.items()})
