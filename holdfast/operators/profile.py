"""Column statistics. Every report uses map-side partial aggregation, so only summaries are shuffled."""

import math
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from holdfast.functions.sketches import approx_distinct_hashes, quantiles
from holdfast.functions.sql import array, literal, quote, struct
from holdfast.functions.validity import finite_or_null
from holdfast.operators.reshape import (
    aggregate,
    melt,
    positions_to_names,
    with_blank_row,
)
from holdfast.session import forced_setting
from holdfast.sources.tables import create_local_df

_PAIRS_PER_TASK = 40_000_000


def schema_report(rows: DataFrame) -> DataFrame:
    """Return the position, name, type and nullability of each column."""
    fields = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(rows.schema, start=1)
    ]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return create_local_df(rows.sparkSession, fields, schema)


def count_rows(rows: DataFrame, condition: str = "TRUE") -> DataFrame:
    """Return one row with `n_rows`, `n_matching` for the condition, and the matching fraction as `share`."""
    counts = aggregate(rows, [], n_rows="count(1)", n_matching=f"count_if({condition})")
    return counts.selectExpr("*", "try_divide(n_matching, n_rows) AS share")


def non_null_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the total `n_rows` and `n_non_null` for each column. NaN and empty strings count as non-null."""
    structs = (
        struct(
            column_name=literal(column),
            n_rows="count(1)",
            n_non_null=f"count({quote(column)})",
        )
        for column in columns
    )
    return _aggregate_to_rows(rows, structs)


def class_balance(rows: DataFrame, label: str = "label") -> DataFrame:
    """Return `n_rows` and `share` for each observed class of a 0/1 label."""
    structs = (
        struct(
            label=str(value),
            n_rows=f"count_if({quote(label)} = {value})",
            n_all=f"count({quote(label)})",
        )
        for value in (0, 1)
    )
    return (
        _aggregate_to_rows(rows, structs)
        .filter("n_rows > 0")
        .selectExpr("label", "n_rows", "n_rows / n_all AS share")
    )


def numeric_summary(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Summarise each column's finite values: count, missing count, mean, sample stddev, range. Supports streaming."""
    flagged = rows.selectExpr(
        *map(quote, dict.fromkeys([*by, *columns])), "TRUE AS _real"
    )
    if not by and not rows.isStreaming:
        flagged = with_blank_row(flagged)
    melted = melt(flagged, columns, finite_or_null, keep=[*by, "_real"])
    return positions_to_names(
        aggregate(melted, [*by, "position"], **_summary_exprs("value")), columns
    )


def describe_columns(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return a typed `describe`: summary statistics for numeric columns, and the string min and max for the rest."""
    return _aggregate_to_rows(rows, describe_exprs(rows, columns))


def describe_exprs(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> Iterator[str]:
    """Yield the aggregate expressions of `describe_columns`, so they can share a scan with other aggregates."""
    for column in rows.columns if columns is None else columns:
        numeric_stats = dict.fromkeys(
            ("mean_value", "stddev_value", "min_value", "max_value"), "double(NULL)"
        )
        if isinstance(rows.schema[column].dataType, NumericType):
            statistics = _summary_exprs(finite_or_null(column))
            n_values, numeric_stats = statistics["n_values"], {
                name: statistics[name] for name in numeric_stats
            }
            string_stats = dict.fromkeys(("min_text", "max_text"), "string(NULL)")
        else:
            n_values = f"count({quote(column)})"
            string_stats = {
                f"{agg}_text": f"{agg}(string({quote(column)}))"
                for agg in ("min", "max")
            }
        yield struct(
            column_name=literal(column),
            n_values=n_values,
            **numeric_stats,
            **string_stats,
        )


def cohort_drift(rows: DataFrame, columns: Sequence[str], cohort: str) -> DataFrame:
    """Return column statistics per cohort, with `shift`: (cohort mean - overall mean) / overall standard deviation.

    Overall statistics are pooled from the per-cohort ones, so the table is scanned once. Intended for low-cardinality
    cohorts, such as years or weeks.
    """
    column_window = "OVER (PARTITION BY column_name)"
    centred = numeric_summary(rows, columns, by=[cohort]).selectExpr(
        "*",
        f"mean_value - try_divide(sum(n_values * mean_value) {column_window}, sum(n_values) {column_window}) AS _offset",
        f"min(min_value) {column_window} < max(max_value) {column_window} AS _varies",
    )
    sum_of_squares = "(n_values - 1) * pow(coalesce(stddev_value, 0D), 2) + n_values * pow(_offset, 2)"
    overall_stddev = f"sqrt(try_divide(sum({sum_of_squares}) {column_window}, sum(n_values) {column_window} - 1))"
    output_columns = (
        quote(cohort),
        "column_name",
        "n_values",
        "n_missing",
        "mean_value",
        "stddev_value",
    )
    return centred.selectExpr(
        *output_columns,
        f"IF(_varies, try_divide(_offset, {overall_stddev}), NULL) AS shift",
    )


def pairwise_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` and the Pearson `correlation` for each column pair, over rows where both values are finite.

    The correlation is null if either column is constant over those rows. This triggers a count, then scans the values
    once. Exploding a row into pairs costs far more than reading it, so if the scan has too few partitions, files are
    read in smaller splits and the report is computed eagerly. Rows are shuffled only if the source cannot be split
    that finely.
    """
    spark = rows.sparkSession
    values = rows.selectExpr(*map(quote, columns))
    n_partitions = math.ceil(
        rows.count() * math.comb(len(columns), 2) / _PAIRS_PER_TASK
    )
    if n_partitions <= 1 or n_partitions <= _count_input_partitions(values):
        return _compute_correlations(values, columns)
    # Files are split at execution time, so run the query while this config is set. Spark treats the value as a hint.
    with forced_setting(spark, "spark.sql.files.minPartitionNum", str(n_partitions)):
        if n_partitions <= 2 * _count_input_partitions(values):
            report = _compute_correlations(values, columns)
            return create_local_df(spark, report.collect(), report.schema)
    return _compute_correlations(values.repartition(n_partitions), columns)


def _count_input_partitions(rows: DataFrame) -> int:
    """Count input partitions under the current config, using a new DataFrame to bypass the cached query plan."""
    return rows.select("*").rdd.getNumPartitions()


def _compute_correlations(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    vectors = with_blank_row(values).selectExpr(
        f"{array(map(finite_or_null, columns))} AS v"
    )
    exploded = vectors.selectExpr("v", "posexplode(v) AS (i, x)")
    pairs = exploded.selectExpr("i", "x", "posexplode(v) AS (j, y)").filter("i < j")
    masked = pairs.selectExpr(
        f"i * {len(columns)} + j AS pair", "x + 0 * y AS a", "y + 0 * x AS b"
    )
    corr = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    both_vary = "min(a) < max(a) AND min(b) < max(b)"
    report = aggregate(
        masked,
        ["pair"],
        n_rows="count(a)",
        correlation=f"IF({both_vary}, nanvl({corr}, NULL), NULL)",
    )
    names = array(map(literal, columns))
    name_exprs = (
        f"{names}[int(pair DIV {len(columns)})] AS column_a",
        f"{names}[pair % {len(columns)}] AS column_b",
    )
    return report.selectExpr(*name_exprs, "n_rows", "correlation")


def approx_percentiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of each column's finite values, one row per `column_name` and `pct`."""
    probs = [percentile / 100 for percentile in percentiles]
    structs = (
        struct(
            column_name=literal(column),
            n_values=f"count({quote(column)})",
            found=quantiles(quote(column), probs),
        )
        for column in columns
    )
    summary = _aggregate_to_rows(
        _project_via_generator(
            rows, {column: finite_or_null(column) for column in columns}
        ),
        structs,
    )
    exploded = summary.selectExpr(
        "*", f"posexplode({array(map(literal, percentiles))}) AS (position, pct)"
    )
    return exploded.selectExpr(
        "column_name", "pct", "n_values", "found[position] AS quantile_value"
    )


def approx_distinct(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact `n_non_null` and estimated `n_distinct`."""
    hashes = {
        column: f"IF({quote(column)} IS NULL, NULL, xxhash64({quote(column)}))"
        for column in columns
    }
    structs = (
        struct(
            column_name=literal(column),
            n_non_null=f"count({quote(column)})",
            n_distinct=approx_distinct_hashes(quote(column)),
        )
        for column in columns
    )
    return _aggregate_to_rows(_project_via_generator(rows, hashes), structs)


def _summary_exprs(value: str) -> dict[str, str]:
    """Build summary aggregates for a finite-or-null expression. `_real` is null only in the placeholder row."""
    return {
        "n_values": f"count({value})",
        "n_missing": f"count(_real) - count({value})",
        "mean_value": f"avg({value})",
        # Merging partial variances introduces floating-point error, so detect constant columns with min = max.
        "stddev_value": f"IF(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev_samp({value}))",
        "min_value": f"min({value})",
        "max_value": f"max({value})",
    }


def _aggregate_to_rows(rows: DataFrame, structs: Iterable[str]) -> DataFrame:
    """Compute structs of aggregates in one pass over the whole table, and return each struct as a row."""
    return rows.selectExpr(f"{array(structs)} AS entries").selectExpr("inline(entries)")


def _project_via_generator(rows: DataFrame, values: dict[str, str]) -> DataFrame:
    """Project through a generator. A plain projection would collapse into the sketch aggregates and lose codegen."""
    return rows.selectExpr(f"inline(array({struct(**values)}))")
