"""DuckDB SQL equivalents of the `ingest` jobs."""

from pyspark.sql.types import StructType

from holdfast.plans.students_sql import (
    COLUMNS,
    HAS_RECORD_KEY,
    IS_LATEST,
    RECORD_KEY,
    render_per_column,
)
from holdfast.sources.schemas import PASSENGERS, STUDENTS

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*),'
_NUMBER_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?|NaN",
}


def _split_fields(table: str) -> str:
    """Build a subquery that splits lines into `fields`. Empty fields are null; invalid quoting gives an empty list."""
    unquote_expr = """nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')"""
    return f"""(
        SELECT *, CASE WHEN regexp_full_match(line_text || ',', '({_FIELD_PATTERN})+')
                       THEN [{unquote_expr} FOR raw IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)]
                       ELSE [] END AS fields
        FROM {table})"""


def _cast_field(field: str, type_name: str) -> str:
    if type_name == "string":
        return field
    return f"CASE WHEN regexp_full_match({field}, '{_NUMBER_PATTERNS[type_name]}') THEN TRY_CAST({field} AS {type_name}) END"


def _parse_lines(table: str, schema: StructType) -> str:
    indexed_fields = list(enumerate(schema, start=1))
    cast_exprs = ", ".join(
        f"{_cast_field(f'fields[{n}]', f.dataType.simpleString())} AS {f.name}"
        for n, f in indexed_fields
    )
    cast_failed = " OR ".join(
        f"(fields[{n}] IS NOT NULL AND {field.name} IS NULL)"
        for n, field in indexed_fields
    )
    return f"""(
        SELECT *, len(fields) <> {len(schema)} AS misshapen, {cast_failed} AS misfit
        FROM (SELECT *, {cast_exprs} FROM {_split_fields(table)}))"""


STUDENT_LINES = f"""(
    SELECT *, CASE WHEN line_no = 1 OR line_text = '' THEN 'skipped' WHEN misshapen THEN 'bad_shape'
                   WHEN misfit THEN 'bad_value' ELSE 'ok' END AS status
    FROM {_parse_lines("student_csv", STUDENTS)})"""

STUDENT_CSV_LOAD = f"""
SELECT line_id, status, {render_per_column("CASE WHEN status = 'ok' THEN @ END AS @", COLUMNS)}
FROM {STUDENT_LINES} WHERE status <> 'skipped'"""

PASSENGER_CSV_SCAN = f"""
SELECT line_id, {render_per_column("@", PASSENGERS.names)}, misshapen OR misfit AS malformed
FROM {_parse_lines("passenger_csv", PASSENGERS)} WHERE line_no <> 1 AND line_text <> ''"""

CSV_SCHEMA_REPORT = f"""
WITH lines AS {_split_fields("passenger_csv")},
cells AS (
    SELECT unnest(range(1, 13)) AS place, unnest(fields) AS cell FROM lines WHERE line_no <> 1 AND len(fields) = 12)
SELECT n::INT AS field_no,
       (SELECT fields FROM lines WHERE line_no = 1 ORDER BY line_id LIMIT 1)[n] AS column_name,
       CASE count(cell) WHEN 0 THEN 'string'
            {" ".join(f"WHEN count({_cast_field('cell', name)}) THEN '{name}'" for name in _NUMBER_PATTERNS)}
            ELSE 'string' END AS data_type,
       count(cell) AS n_values, count(place) - count(cell) AS n_null
FROM range(1, 13) numbers(n) LEFT JOIN cells ON place = n GROUP BY n"""

CSV_TYPE_DRIFT = f"""
WITH lines AS MATERIALIZED (SELECT * FROM {STUDENT_LINES} WHERE status IN ('ok', 'bad_value')),
cells AS ({" UNION ALL ".join(
    f"SELECT file_name, line_no, '{name}' AS column_name, fields[{n}] AS cell, {name} IS NULL AS unfit FROM lines"
    for n, name in enumerate(COLUMNS, start=1))})
SELECT file_name, column_name, count(*) AS n_values, count(*) FILTER (unfit) AS n_unfit,
       min(line_no) FILTER (unfit) AS first_line_no, arg_min(cell, line_no) FILTER (unfit) AS first_text
FROM cells WHERE cell IS NOT NULL GROUP BY file_name, column_name HAVING bool_or(unfit)"""

MERGE_STUDENT_UPDATES = f"""
WITH winners AS (SELECT * FROM student_updates WHERE {HAS_RECORD_KEY} QUALIFY {IS_LATEST})
SELECT {render_per_column("@", COLUMNS)}, update_id FROM winners
UNION ALL
SELECT {render_per_column("@", COLUMNS)}, NULL FROM students ANTI JOIN winners USING ({RECORD_KEY})"""
