"""Tests for reading CSV files and parsing CSV lines. All malformed input is synthetic."""

import re
from random import Random

import pytest
from pyspark.sql.types import StructType

from holdfast.operators.csv_lines import (
    infer_types,
    parse_leniently,
    parse_strictly,
    detect_type_drift,
)
from holdfast.operators.profile import schema_report
from holdfast.sources.csv_files import scan_csv, read_lines
from holdfast.sources.schemas import PASSENGERS
from holdfast.sources.tables import (
    conform_to_schema,
    create_local_df,
    unreadable_values,
)
from tests.awkward_tables import EDGE_CASE_FIELDS
from tests.helpers import assert_same_rows, collect_sorted, session_settings

COLUMN_TYPES = {
    "note": "string",
    "small": "int",
    "amount": "double",
    "big": "bigint",
    "last": "string",
}
CHARACTERS = '"",, ab1\\#\té😀\r\n\0\ufeff\uffff\x85\u2028'


@pytest.fixture
def schema(spark):
    return StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items())
    )


def make_lines_df(spark, lines, header="header"):
    rows = [
        ("file.csv", line_no, text)
        for line_no, text in enumerate([header, *lines], start=1)
    ]
    return create_local_df(
        spark, rows, "file_name string, line_no bigint, line_text string"
    ).repartition(3)


def reference_split(line: str) -> list[str] | None:
    fields, state = [[]], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, []], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1].append(character)
            state = "quoted" if state in ("quoted", "closed") else "bare"
    return None if state == "quoted" else list(map("".join, fields))


def convert_by_hand(field: str, data_type: str):
    if data_type == "string":
        return field or None
    if data_type == "double":
        return (
            float(field)
            if re.fullmatch(r"-?\d+(\.\d+)?([eE][-+]?\d+)?|NaN", field, re.ASCII)
            else None
        )
    limit = 2**31 if data_type == "int" else 2**63
    return (
        int(field)
        if re.fullmatch(r"-?\d+", field, re.ASCII) and -limit <= int(field) < limit
        else None
    )


def random_line(rng: Random) -> str:
    def make_field(data_type: str) -> str:
        if data_type != "string":
            return rng.choice(EDGE_CASE_FIELDS[:-1] + ["12", "-3", "", '"4"'] * 20)
        text = "".join(rng.choices(CHARACTERS, k=rng.randint(0, 3)))
        return text if rng.random() < 0.3 else '"' + text.replace('"', '""') + '"'

    line = ",".join(map(make_field, COLUMN_TYPES.values()))
    return rng.choice([line] * 10 + [line + ",", line[: rng.randint(1, len(line))]])


def test_lenient_and_strict_parsers_match_reference(spark, schema):
    rng = Random(4)
    lines = [random_line(rng) for _ in range(8000)] + [
        '"' + 'a""b,' * 200_000 + '",1,2,3,x'
    ]
    expected_lenient = []
    expected_strict = [(1, "skipped", *[None] * 5)]
    for line_no, text in enumerate(lines, start=2):
        fields = reference_split(text) or []
        values = list(map(convert_by_hand, fields + [""] * 5, COLUMN_TYPES.values()))
        has_cast_error = any(
            field and value is None for field, value in zip(fields, values)
        )
        status = (
            "bad_shape" if len(fields) != 5 else "bad_value" if has_cast_error else "ok"
        )
        expected_lenient.append((line_no, *values, status != "ok"))
        expected_strict.append(
            (line_no, status, *(values if status == "ok" else [None] * 5))
        )
    lines_df = make_lines_df(spark, lines)
    assert_same_rows(
        parse_leniently(lines_df, schema, keep=["line_no"]).collect(), expected_lenient
    )
    assert_same_rows(
        parse_strictly(lines_df, schema).drop("file_name", "line_text").collect(),
        expected_strict,
    )


def test_infers_narrowest_type_that_fits_all_values(spark):
    lines = [
        "1,1,1,1,,1",
        '"-2",2147483648,NaN,NA,"",9223372036854775808',
        "x,x",
        'x,"x,x,x,x,x',
    ]
    assert collect_sorted(
        infer_types(make_lines_df(spark, lines, header='a,"b ""c""",,d,e'), 6)
    ) == [
        (1, "a", "int", 2, 0),
        (2, 'b "c"', "bigint", 2, 0),
        (3, None, "double", 2, 0),
        (4, "d", "string", 2, 0),
        (5, "e", "string", 0, 2),
        (6, None, "double", 2, 0),
    ]


def test_type_drift_reports_first_invalid_value(spark, schema):
    lines_df = make_lines_df(
        spark, ["x,1,1,1,x", 'x,"say ""one""",,1,x', "x,NA,2,1,x", "x,cut short"]
    )
    assert collect_sorted(detect_type_drift(lines_df, schema)) == [
        ("file.csv", "small", 3, 2, 3, 'say "one"')
    ]


def test_csv_scan_infers_types_and_unescapes_doubled_quotes(spark, tmp_path):
    (tmp_path / "people.csv").write_text(
        'id,name,age,fare\n1,"Ærø, ""Al""",NA,7.5\n2,,3,\n', encoding="utf-8"
    )
    df = scan_csv(spark, str(tmp_path), encoding="UTF8")
    assert collect_sorted(df) == [(1, 'Ærø, "Al"', "NA", 7.5), (2, None, "3", None)]
    assert [row.data_type for row in schema_report(df).collect()] == [
        "int",
        "string",
        "string",
        "double",
    ]


def test_csv_scan_accepts_schema_separator_and_encoding(spark, tmp_path):
    (tmp_path / "people.csv").write_text("id;name\n1;Ærø\n", encoding="iso-8859-1")
    df = scan_csv(
        spark,
        str(tmp_path),
        sep=";",
        encoding="ISO-8859-1",
        schema="id bigint, name string",
    )
    assert (df.dtypes[0], collect_sorted(df)) == (("id", "bigint"), [(1, "Ærø")])


def test_conform_ignores_column_case_and_casts_invalid_numbers_to_null(spark):
    raw_df = create_local_df(spark, [("NA", 1), ("30", 2)], "Age string, Pclass bigint")
    assert collect_sorted(conform_to_schema(raw_df, PASSENGERS, ["pclass", "age"])) == [
        (1, None),
        (2, 30.0),
    ]
    with pytest.raises(ValueError, match="fare"):
        conform_to_schema(raw_df, PASSENGERS, ["age", "fare"])


@pytest.mark.parametrize("data_type", ["string", "double"])
def test_conform_accepts_integers_in_decimal_and_scientific_notation(spark, data_type):
    strings_df = create_local_df(
        spark,
        [(text,) for text in ("3.0", "2", "1e1", "3.5", "NaN", "1e30", None)],
        "pclass string",
    )
    raw_df = strings_df.selectExpr(f"CAST(pclass AS {data_type}) AS pclass")
    assert [
        row.pclass
        for row in conform_to_schema(raw_df, PASSENGERS, ["pclass"]).collect()
    ] == [3, 2, 10, None, None, None, None]
    assert unreadable_values(raw_df, PASSENGERS, ["pclass"]) == {"pclass": 3}


def test_preserves_line_numbers_when_file_spans_partitions(spark, tmp_path):
    line_counts = {"large.csv": 3000, "small.csv": 2}
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{n}\r\n" if n % 7 else "\n" for n in range(1, n_lines + 1))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(spark, str(tmp_path)).collect()
    expected = [
        (name, n, str(n) if n % 7 else "")
        for name, n_lines in line_counts.items()
        for n in range(1, n_lines + 1)
    ]
    assert (
        sorted(
            (path.rpartition("/")[2], line_no, text) for path, line_no, text in lines
        )
        == expected
    )
