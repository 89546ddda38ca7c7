"""Strict RFC 4180 parsing and type casting of single CSV lines.

Spark's CSV parser silently repairs malformed quotes and trims numbers. A loader that quarantines corrupt records
needs to detect those errors, so these expressions validate the raw text against the grammar.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from holdfast.functions.sql import array, literal, quote, struct

# Field and number grammar. Possessive quantifiers let the regex engine match any length without recursion.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
_DOUBLE = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+|NaN"
_NUMBER_PATTERNS = {
    IntegerType(): "-?[0-9]++",
    LongType(): "-?[0-9]++",
    DoubleType(): _DOUBLE,
}

# Input that Spark's parser handles correctly: integers too short to overflow, and text without control characters,
# byte order marks or U+FFFF, which it treats as a record terminator, corrupting the next record.
_SAFE_NUMBER_PATTERNS = {
    IntegerType(): "-?[0-9]{1,9}+",
    LongType(): "-?[0-9]{1,18}+",
    DoubleType(): _DOUBLE,
}
_UNSAFE_CHARS = r"\x00-\x1f\x{feff}\x{ffff}"
_SAFE_TEXT = rf'"(?:[^"{_UNSAFE_CHARS}]++|"")*+"|[^",{_UNSAFE_CHARS}]*+'


def split_fields(line: str) -> str:
    """Split a line into fields without enclosing quotes; null if the quoting is malformed. See `cast_field`."""
    has_valid_quoting = _full_match(line, f"(?:{_FIELD})(?:,(?:{_FIELD}))*+")
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
                    WHEN {has_valid_quoting} THEN regexp_extract_all({line} || ',', {literal(_FIELD_CONTENT)}, 1) END"""


def cast_field(field: str, data_type: DataType) -> str:
    """Cast a field from `split_fields` to `data_type`; null if it is empty or invalid for that type."""
    if data_type == StringType():
        return f"""IF({field} <> '', replace({field}, '""', '"'), NULL)"""
    if data_type not in _NUMBER_PATTERNS:
        raise TypeError(
            f"CSV fields can be read as string, int, bigint or double, not {data_type.simpleString()}"
        )
    return f"IF({_full_match(field, _NUMBER_PATTERNS[data_type])}, try_cast({field} AS {data_type.simpleString()}), NULL)"


def parse_line(line: str, schema: StructType) -> str:
    """Parse a line into a struct of typed `values`, a `misshapen` flag (bad quoting or field count) and `unfit`.

    `unfit` holds, by position, the non-empty fields that failed to cast; all other entries are null. Most lines pass a
    single regex check and go to Spark's parser, which is several times faster. The rest are parsed field by field.
    """
    fields = {
        f"get(fields, {position})": column for position, column in enumerate(schema)
    }
    values = {
        column.name: cast_field(field, column.dataType)
        for field, column in fields.items()
    }
    invalid = (
        f"IF({field} <> '' AND {values[column.name]} IS NULL, {field}, NULL)"
        for field, column in fields.items()
    )
    is_malformed = f"NOT array_size(fields) <=> {len(schema)}"
    slow_path = struct(
        values=struct(**values), misshapen=is_malformed, unfit=array(invalid)
    )
    schema_ddl = ", ".join(
        f"{quote(column.name)} {column.dataType.simpleString()}" for column in schema
    )
    parsed = f"""from_csv({line}, {literal(schema_ddl)}, map('escape', '"'))"""
    is_safe = _full_match(
        line, ",".join(_safe_field_pattern(column.dataType) for column in schema)
    )
    fast_path = struct(values=parsed, misshapen="FALSE", unfit="array()")
    return f"IF({is_safe}, {fast_path}, transform(array({split_fields(line)}), fields -> {slow_path})[0])"


def _safe_field_pattern(data_type: DataType) -> str:
    number_pattern = _SAFE_NUMBER_PATTERNS.get(data_type)
    return (
        f'(?:{number_pattern}|"(?:{number_pattern})?+")?+'
        if number_pattern
        else f"(?:{_SAFE_TEXT})"
    )


def _full_match(text: str, pattern: str) -> str:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"
