"""Parsing and auditing raw CSV lines.

Every operator expects `file_name`, `line_no` and `line_text` columns, with each file's header on line 1. Lines are
processed independently of their partitioning, so the largest file is not a bottleneck.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from holdfast.functions.csv_text import parse_line, split_fields, cast_field
from holdfast.functions.sql import array, literal, quote
from holdfast.operators.reshape import aggregate, positions_to_names

IS_RECORD = "line_no <> 1 AND line_text <> ''"

_HAS_INVALID_FIELD = "array_max(_line.unfit) IS NOT NULL"

# Candidate types for schema inference, narrowest first. Each accepts every value that the previous ones do.
_INFERRED_TYPES = (IntegerType(), LongType(), DoubleType(), StringType())


def parse_leniently(
    lines_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each record into a typed row, keeping the fields that parse and setting `malformed` on any error."""
    parsed_df = _with_parsed_line(lines_df.filter(IS_RECORD), schema)
    return parsed_df.selectExpr(
        *map(quote, keep),
        "_line.values.*",
        f"_line.misshapen OR {_HAS_INVALID_FIELD} AS malformed",
    )


def parse_strictly(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add `status` and the schema's columns, which are null unless the status is 'ok'.

    Headers and empty lines are 'skipped'. Malformed quoting or a wrong field count is 'bad_shape', and a field
    that cannot be cast to its type is 'bad_value'.
    """
    status = f"""CASE WHEN NOT ({IS_RECORD}) THEN 'skipped'
                      WHEN _line.misshapen THEN 'bad_shape'
                      WHEN {_HAS_INVALID_FIELD} THEN 'bad_value'
                      ELSE 'ok' END AS status"""
    return (
        _with_parsed_line(lines_df, schema)
        .selectExpr("*", status)
        .selectExpr("*", "inline(array(IF(status = 'ok', _line.values, NULL)))")
        .drop("_line")
    )


def infer_types(
    lines_df: DataFrame, n_fields: int, header_order: str = "file_name"
) -> DataFrame:
    """Infer each field's type as the narrowest of int, bigint, double and string that accepts all its values.

    Only well-formed lines with `n_fields` fields are used. Column names come from the first header by `header_order`.
    """
    when_clauses = " ".join(
        f"WHEN {cast_field('value', data_type)} IS NOT NULL THEN {type_index}"
        for type_index, data_type in enumerate(_INFERRED_TYPES)
    )
    types_df = _explode_fields(lines_df, n_fields).selectExpr(
        "position", f"CASE {when_clauses} END AS width"
    )
    stats_df = aggregate(
        types_df,
        ["position"],
        width="max(width)",
        n_values="count(width)",
        n_fields="count(1)",
    )
    header_df = lines_df.filter("line_no = 1").selectExpr(
        f"min_by(line_text, {quote(header_order)}) AS line_text"
    )
    names_df = header_df.selectExpr(
        f"{split_fields('line_text')} AS names",
        f"explode(sequence(0, {n_fields - 1})) position",
    )
    type_names = array(
        literal(data_type.simpleString()) for data_type in _INFERRED_TYPES
    )
    return names_df.join(stats_df, "position", "left").selectExpr(
        "position + 1 AS field_no",
        f"{cast_field('get(names, position)', StringType())} AS column_name",
        f"coalesce(get({type_names}, width), 'string') AS data_type",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n_fields - n_values, 0) AS n_null",
    )


def detect_type_drift(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Report the number of cast failures and the first failing value for each file and numeric column that has any."""
    parsed_flags = array(
        f"_line.values.{quote(name)} IS NOT NULL" for name in schema.names
    )
    fields_df = (
        _with_parsed_line(lines_df.filter(IS_RECORD), schema)
        .selectExpr(
            "*",
            f"posexplode(IF(_line.misshapen, NULL, {parsed_flags})) AS (position, readable)",
        )
        .selectExpr(
            "file_name",
            "line_no",
            "position",
            "readable",
            "get(_line.unfit, position) AS unfit",
        )
        .filter("readable OR unfit IS NOT NULL")
    )
    # Group by the invalid text first so that the pass over all fields stays a hash aggregate with numeric buffers.
    counts_df = aggregate(
        fields_df,
        ["file_name", "position", "unfit"],
        n="count(1)",
        line_no="min(line_no)",
    )
    report_df = aggregate(
        counts_df,
        ["file_name", "position"],
        n_values="sum(n)",
        n_unfit="sum(n) FILTER (WHERE unfit IS NOT NULL)",
        first_line_no="min(line_no) FILTER (WHERE unfit IS NOT NULL)",
        first_text=f"min_by({cast_field('unfit', StringType())}, line_no) FILTER (WHERE unfit IS NOT NULL)",
    )
    return positions_to_names(report_df.filter("n_unfit > 0"), schema.names)


def _with_parsed_line(lines_df: DataFrame, schema: StructType) -> DataFrame:
    return lines_df.selectExpr("*", f"{parse_line('line_text', schema)} AS _line")


def _explode_fields(lines_df: DataFrame, n_fields: int) -> DataFrame:
    """Explode records with exactly `n_fields` fields into one (`position`, `value`) row per field."""
    split_df = lines_df.filter(IS_RECORD).selectExpr(
        f"{split_fields('line_text')} AS fields"
    )
    # A filter on the size would be pushed below the projection and split every line twice.
    return split_df.selectExpr(
        f"posexplode(IF(array_size(fields) = {n_fields:d}, fields, NULL)) AS (position, value)"
    )
