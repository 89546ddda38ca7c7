"""Tests for the reports against hand-computed results for six synthetic student records."""

import math
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.plans import evaluation, profiling, scoring, students
from holdfast.sources.schemas import TABLES
from tests import awkward_tables
from tests.helpers import assert_same_rows


def make_student(
    studentid: int | None, outcome: str, income: float, year: int = 2021, **overrides
) -> dict:
    defaults = dict.fromkeys(students.INPUTS.columns, 1) | {
        "schoolid": 10,
        "special_education": "N",
    }
    year_fields = {students.YEAR: year, profiling.FEATURE_YEAR: year - 1}
    return (
        defaults
        | year_fields
        | {"studentid": studentid, students.OUTCOME: outcome, "income": income}
        | overrides
    )


def update(update_id: int, **overrides) -> dict:
    return make_student(
        1,
        "RETAINED",
        0,
        update_id=update_id,
        received_at=datetime(2024, 9, 1, tzinfo=UTC),
        **overrides
    )


def make_scorecard(
    model_id: int, kind: str, intercept: float, threshold: float
) -> dict:
    return dict(
        zip(
            TABLES["scorecards"].names,
            (model_id, kind, intercept, threshold, 1 / 8, 0, 0, 0, 0),
        )
    )


# Only the first four rows can be evaluated. Their margins are 0.5, -1.5, -0.5 and 1.5 for model 1,
# and 1 higher for model 2.
ROWS = {
    "students": [
        make_student(1, "RETAINED", 24, year=2020),
        make_student(1, "IN YEAR WITHDRAW", 8),
        make_student(2, "RETAINED", 16, gradelevel=3),
        make_student(2, "BETWEEN SY WITHDRAW", 32, gradelevel=-1),
        make_student(None, "RETAINED", math.nan, special_education=None),
        make_student(3, "PENDING", 80),
    ],
    "student_updates": [
        *[update(7, gradelevel=2)] * 2,
        update(8, gradelevel=4, special_education="Y"),
        update(9, gradelevel=-1, special_education="Y"),
    ],
    "scorecards": [
        make_scorecard(1, "logistic", -2.5, 0.5),
        make_scorecard(2, "svm_l2", -1.5, 0),
    ],
}
INCOME_STDDEV = math.sqrt((8**2 + 24**2 + 16**2 + 48**2) / 4)

CASES = [
    (
        profiling.filter_funnel,
        "step_no < 4 OR step_no = 23",
        [
            (0, "all", 6, 0),
            (1, "labelled", 5, 1),
            (2, "gradelevel", 4, 1),
            (3, "income", 3, 1),
            (23, "family_size", 3, 0),
        ],
    ),
    (
        profiling.model_input_audit,
        "column_name IN ('gradelevel', 'income', 'special_education', 'family_size')",
        [
            ("gradelevel", 0, 1, 1, 3 / 4, 0.0),
            ("income", 0, 1, 0, 2 / 4, 1.0),
            ("special_education", 1, 0, 0, 2 / 4, 1.0),
            ("family_size", 0, 0, 0, 3 / 5, None),
        ],
    ),
    (profiling.join_fanout_audit, "TRUE", [(0, 0, 1, 0.0), (2, 2, 4, 2 * 2.0**12)]),
    (
        profiling.school_year_retention,
        "TRUE",
        [(10, 2020, 1, 1, 0, 0, 0, 1.0), (10, 2021, 3, 2, 1, 1, 1, 0.5)],
    ),
    (
        profiling.category_outcome_rates,
        "column_name = 'gradelevel'",
        [
            ("gradelevel", "-1", 1, 0, 0.0),
            ("gradelevel", "1", 3, 2, 2 / 3),
            ("gradelevel", "3", 1, 1, 1.0),
        ],
    ),
    (
        profiling.yearly_measure_profile,
        "column_name = 'income'",
        [
            (2019, "income", 1, 0, 24.0, None, (24 - 32) / INCOME_STDDEV),
            (
                2020,
                "income",
                4,
                1,
                34.0,
                math.sqrt((26**2 + 18**2 + 2**2 + 46**2) / 3),
                (34 - 32) / INCOME_STDDEV,
            ),
        ],
    ),
    # Student 1 hashes to bucket 9533 (test); student 2 hashes to 2595 (train) and then 2870 (fit).
    (
        profiling.split_balance_report,
        "TRUE",
        [("fit", 1, 1, 1, 1.0, 1 / 3), ("test", 2, 1, 1, 0.5, 2 / 3)],
    ),
    (
        profiling.unseen_category_report,
        "TRUE",
        [
            ("gradelevel", "2", "empty_slot", 1, 7),
            ("gradelevel", "4", "above_maximum", 1, 8),
            ("gradelevel", "-1", "negative", 1, 9),
            ("special_education", "Y", "unseen_text", 2, 8),
        ],
    ),
    (
        evaluation.threshold_sweep,
        "(model_id, step_no) IN ((1L, 13), (2L, 11), (2L, 12))",
        [
            (1, 13, 0.65, 0, 1, 1, 2, 0.25),
            (2, 11, 0.25, 2, 1, 1, 0, 0.75),
            (2, 12, 0.5, 1, 1, 1, 1, 0.5),
        ],
    ),
    (
        evaluation.calibration_table,
        "TRUE",
        [
            (1, bin_no, 1, 1 / (1 + math.exp(-margin)), rate)
            for bin_no, margin, rate in (
                (1, -1.5, 0.0),
                (3, -0.5, 1.0),
                (6, 0.5, 1.0),
                (8, 1.5, 0.0),
            )
        ],
    ),
    (evaluation.model_agreement, "TRUE", [(1, 2, 2, 0, 1, 1, 0.75)]),
    (
        scoring.at_risk_students,
        "TRUE",
        [(10, 1, 1, -1.5), (10, 2, 2, -0.5), (10, 3, 3, 7.5)],
    ),
    (
        evaluation.margin_to_probability,
        "model_id = 2",
        [(2, 1, -0.5, -0.5, 1, 0, 0.0), (2, 2, 0.5, 2.5, 3, 2, 2 / 3)],
    ),
    # The mean income of the labelled rows is 20. Imputing it puts the row with missing income
    # exactly on model 1's threshold.
    (
        scoring.risk_reasons,
        "model_id = 1",
        [
            (1, 2021, 1, -1.5, ["income"], [-1.5]),
            (2, 2021, 1, -0.5, ["income"], [-0.5]),
            (None, 2021, 1, 0.0, [], []),
        ],
    ),
]


@pytest.fixture(scope="module")
def six_students(tmp_path_factory) -> str:
    tables = {
        name: pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))
        for name, rows in ROWS.items()
    }
    return awkward_tables.write(tables, tmp_path_factory.mktemp("by-hand"))


@pytest.mark.parametrize(
    ("job", "where", "expected"), CASES, ids=[job.__name__ for job, _, _ in CASES]
)
def test_report_matches_expected_rows(spark, six_students, job, where, expected):
    assert_same_rows(job(spark, six_students).where(where).collect(), expected)
