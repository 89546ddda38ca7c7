"""Small input tables covering as many edge cases as possible. All people, ids and malformed lines are synthetic."""

import csv
import io
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.sources.schemas import PASSENGERS, STUDENTS, TABLES

NAN, INF = float("nan"), float("inf")
EDGE_CASE_STRINGS = [
    "",
    " ",
    "y",
    "Y ",
    "Sí",
    "10",
    "2",
    "it's",
    'say "no", twice',
    "back\\slash",
    "${HOME}",
    "～",
    "😀",
]
EDGE_CASE_OUTCOMES = ["Retained", "RETAINED ", "IN YEAR WITHDRAW", "PENDING", "", None]
EDGE_CASE_FIELDS = [
    *(
        "NA",
        "?",
        " 1",
        "1 ",
        "+1",
        "1.",
        ".5",
        "1.5",
        "1e3",
        "1E-2",
        "-0",
        "007",
        "1d",
        "0x10",
        "١٢",
        "-",
    ),
    *("NaN", "nan", "Infinity", "2147483648", "-2147483648", "9223372036854775808"),
    *('""', '"7"', '"a""b"', '"""', 'a"b', '"a"b', ' "a"'),
    '"' + 'long, ""quoted"" note ' * 2000 + '"',
]


def build_tables(seed: int = 0) -> dict[str, pa.Table]:
    rng = Random(seed)
    students = [_make_student(rng) for _ in range(1000)]
    students += [_make_student(rng, dirt=0)] * 400 + students[:40]
    rng.shuffle(students)
    passengers = [_make_passenger(rng, index) for index in range(600)]
    rows = {
        "students": students,
        "student_updates": _make_updates(rng),
        "passengers": passengers,
        "student_csv": _make_csv_lines(rng, STUDENTS.names, students[:400]),
        "passenger_csv": _make_csv_lines(
            rng, PASSENGERS.names, passengers[:300], damaged_fields=(0, 3, 5, 7, 11)
        ),
        "scorecards": [
            dict(zip(TABLES["scorecards"].names, scorecard))
            for scorecard in _SCORECARD_ROWS
        ],
    }
    return {
        name: pa.Table.from_pylist(rows[name], to_arrow_schema(schema))
        for name, schema in TABLES.items()
    }


def write(tables: dict[str, pa.Table], output_dir: Path, n_files: int = 3) -> str:
    """Write each table as a directory of Parquet files."""
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        rows_per_file = -(-table.num_rows // n_files)
        for index in range(n_files):
            pq.write_table(
                table.slice(index * rows_per_file, rows_per_file),
                output_dir / f"{name}.parquet" / f"part-{index}.parquet",
            )
    return str(output_dir)


_SCORECARD_ROWS = [
    (7, "logistic", -3.0, 0.5, 3e-6, 0.004, 0.04, 0.005, -0.02),
    (9, "logistic", -900.0, 0.6, 0.03, 0.0, 0.0, 0.0, 0.0),
    (8, "logistic", 0.0, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0),
    (5_000_000_000, "svm_l2", 0.0, 0.5, -1e-6, 0.005, 0.015, -0.002, -0.07),
    (11, "svm_l1", -15.0, 0.0, 0.0, 0.25, 0.0, 0.0, 0.0),
]


def _make_student(rng: Random, dirt: float = 0.012) -> dict:
    ability = rng.gauss(0, 1)
    generators = {
        "int": lambda: rng.randint(0, 6),
        "double": lambda: round(rng.random(), 2),
        "string": lambda: "x",
    }
    row = {
        field.name: generators.get(field.dataType.simpleString(), int)()
        for field in STUDENTS
    }
    is_retained = ability + rng.gauss(0, 1.2) > -0.3
    row |= {
        "studentid": rng.randint(-20, 500),
        "schoolid": rng.choice([1, 1, 1, 2, 3, 4, rng.randint(5, 60)]),
        "label_school_start_cal_year": rng.randint(2020, 2024),
        "feature_school_start_cal_year": rng.choice(
            [2019, 2020, 2021, rng.randint(1900, 2100)]
        ),
        "retained_completed_sy": (
            "RETAINED"
            if is_retained
            else rng.choice(["IN YEAR WITHDRAW", "BETWEEN SY WITHDRAW"])
        ),
        "special_education": rng.choice(
            ["N"] * 40 + ["Y"] * 10 + EDGE_CASE_STRINGS[1:]
        ),
        "family_size": rng.choice([2, 3, 4, 5] * 30 + [9, 70]),
        "income": rng.choice(
            [
                0.0,
                -0.0,
                30000.0,
                999999.0,
                *(round(rng.lognormvariate(10, 1)) for _ in range(20)),
            ]
        ),
        "min_math_unit_score": float(round(60 + 8 * ability + rng.gauss(0, 4))),
        "avg_math_unit_score": round(72 + 8 * ability + rng.gauss(0, 2), 2),
        "max_math_unit_score": float(round(84 + 6 * ability + rng.gauss(0, 3))),
        "math_unit_n_1_mastery": rng.randint(-6, 1),
        "std_lesson_ontrack_status1": 0.1,
        "days_reg_recvd_school_start": rng.choice([-(2**31), 2**31 - 1, *range(200)]),
    }
    row["n_material_call"] = row["n_hardware_call"]
    if rng.random() < 8 * dirt:
        row["retained_completed_sy"] = rng.choice(EDGE_CASE_OUTCOMES)
    return _inject_dirty_values(rng, row, STUDENTS, dirt)


def _make_passenger(rng: Random, index: int) -> dict:
    sex = rng.choice(["male", "female"] * 25 + EDGE_CASE_STRINGS)
    pclass = rng.choice([1, 2, 3] * 60 + [8])
    survived = (sex == "female") - 0.4 * pclass + rng.gauss(0.3, 0.7) > 0
    row = {
        "survived": rng.choice([int(survived)] * 30 + [9]),
        "pclass": pclass,
        "full_name": f'Family{index}, Mr. "Given"',
        "sex": sex,
        "age": round(rng.uniform(0, 80), 1),
        "sibsp": rng.randint(0, 3),
        "parch": 0,
        "ticket": str(index // 3),
        "fare": round(rng.expovariate(0.03), 2),
        "cabin": None,
        "embarked": "K",
    }
    return _inject_dirty_values(rng, row, PASSENGERS, 0.03) | {
        "passengerid": index - 10
    }


def _inject_dirty_values(rng: Random, row: dict, schema, dirt: float) -> dict:
    dirty_values = {
        "int": [None, -1],
        "bigint": [None],
        "double": [None, NAN, INF, -INF],
        "string": [None, ""],
    }
    return row | {
        f.name: rng.choice(dirty_values[f.dataType.simpleString()])
        for f in schema
        if rng.random() < dirt
    }


def _make_updates(rng: Random) -> list[dict]:
    monday = datetime(2024, 8, 5, tzinfo=UTC)
    edge_timestamps = [
        None,
        monday,
        monday - timedelta(seconds=1),
        datetime(1969, 12, 28, 23, 59, 59, tzinfo=UTC),
    ]
    updates = []
    for update_id in rng.sample(range(10_000), 500):
        changed_at = rng.choice(
            [
                *edge_timestamps,
                *(monday + timedelta(hours=rng.randint(0, 900)) for _ in range(8)),
            ]
        )
        update = {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": monday,
            **_make_student(rng),
        }
        if rng.random() < 0.3:
            update |= {"studentid": 77, "label_school_start_cal_year": 2024}
        if rng.random() < 0.05:
            update |= {
                "special_education": "new",
                "family_size": rng.choice([0, 20, 71]),
                "gradelevel": 7,
            }
        updates.append(update)
    updates += updates[:30] + [updates[40]] * 250
    rng.shuffle(updates)
    return updates


def _make_csv_lines(
    rng: Random, columns: list[str], rows: list[dict], damaged_fields: tuple = ()
) -> list[dict]:
    files = {
        name: [",".join(columns)]
        for name in ("header only.csv", "large.csv", "quoted.csv", "é.csv")
    }
    for row in rows:
        name = rng.choice(["large.csv", "large.csv", "quoted.csv", "é.csv"])
        fields = [
            _format_csv_field(row[column], always_quote=name == "quoted.csv")
            for column in columns
        ]
        if rng.random() < 0.5:
            fields[rng.choice(damaged_fields or range(len(fields)))] = rng.choice(
                EDGE_CASE_FIELDS
            )
        line = ",".join(fields)
        malformed_lines = [
            "",
            " ",
            ",",
            line + ",",
            line + ",extra",
            line[: len(line) // 2],
        ]
        files[name].append(rng.choice([line] * 12 + malformed_lines))
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    rng.shuffle(lines)
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def _format_csv_field(value, always_quote: bool) -> str:
    if value is None:
        return ""
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=csv.QUOTE_ALL if always_quote else csv.QUOTE_MINIMAL,
        lineterminator="",
    ).writerow([value])
    return buffer.getvalue()
