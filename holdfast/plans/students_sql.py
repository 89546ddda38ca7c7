"""DuckDB fragments that the SQL statements of the jobs share.

The statements are written for clarity, not for scale, and reuse none of the jobs' logic. The tests compare the two.
"""

from collections.abc import Iterable

from holdfast.sources.schemas import STUDENTS

COLUMNS = STUDENTS.names
FEATURE_COLUMNS = COLUMNS[21:]
MEASURES = COLUMNS[25:]
CORE_MEASURES = COLUMNS[25:30]
IMPUTED_COLUMNS = COLUMNS[23:34]
COMPARISON_COLUMNS = [*COLUMNS[:2], *COLUMNS[19:34]]
CATEGORICAL_COLUMNS = ["gradelevel", "family_size", "free_reduced_lunch_group"]

RECORD_KEY = "studentid, label_school_start_cal_year"
HAS_RECORD_KEY = "studentid IS NOT NULL AND label_school_start_cal_year IS NOT NULL"
IS_LATEST = f"row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1"
HAS_FINAL_OUTCOME = (
    "retained_completed_sy IN ('RETAINED', 'IN YEAR WITHDRAW', 'BETWEEN SY WITHDRAW')"
)
LABEL = "(retained_completed_sy = 'RETAINED')::DOUBLE"


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """The template once per column, with the column's name in place of every @."""
    return separator.join(template.replace("@", column) for column in columns)


def union_per_column(template: str, columns: Iterable[str]) -> str:
    return render_per_column(f"({template})", columns, " UNION ALL ")


def valid(column: str) -> str:
    if column in CATEGORICAL_COLUMNS:
        return f"coalesce({column} >= 0, false)"
    return (
        f"coalesce(isfinite({column}), false)"
        if column in MEASURES
        else f"coalesce({column} <> '', false)"
    )


def hash_bucket(seed: int, key: str = "studentid") -> str:
    return f"(('0x' || substr(md5('{seed}:' || coalesce({key}::VARCHAR, '')), 1, 8))::BIGINT % 10000)"


LABELLED = f"(SELECT *, {LABEL} AS label FROM students WHERE {HAS_FINAL_OUTCOME})"
COMPLETE_STUDENTS = (
    f"(SELECT * FROM {LABELLED} WHERE {' AND '.join(map(valid, FEATURE_COLUMNS))})"
)
CORE_FINITE = render_per_column("isfinite(@)", CORE_MEASURES, " AND ")
LABELLED_MEAN = f"(SELECT coalesce(avg(@), 0) FROM {LABELLED} WHERE isfinite(@))"
CORE_IMPUTED = render_per_column(
    f"CASE WHEN isfinite(@) THEN @ ELSE {LABELLED_MEAN} END AS @", CORE_MEASURES
)

MAIN_SCORECARD = "(SELECT * FROM scorecards ORDER BY model_id LIMIT 1)"
MARGIN = f"(intercept + {render_per_column('@ * w_@', CORE_MEASURES, ' + ')})"
PROBABILITY = f"(CASE WHEN kind = 'logistic' THEN 1 / (1 + exp(-{MARGIN})) END)"
SCORE = f"coalesce({PROBABILITY}, {MARGIN})"
PREDICTION = f"({SCORE} > threshold)::INT"


def join_scorecards(rows: str, rules: str = "scorecards") -> str:
    """Each row once per scoring rule, with the rule's columns."""
    return f"(SELECT *, unnest((SELECT list(rule) FROM {rules} rule), recursive := true) FROM {rows})"
