"""Shared definitions for the student extract: label, feature columns and data splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.learning.logistic import Penalty
from holdfast.learning.tuning import build_penalty_grid
from holdfast.operators.inputs import FeatureColumns
from holdfast.operators.prepare import binary_label, complete_cases, filter_in
from holdfast.operators.scorecards import Scorecards
from holdfast.operators.split import HashSplit
from holdfast.sources.schemas import STUDENTS, column_range
from holdfast.sources.tables import read_table

KEY = "studentid"
SCHOOL = "schoolid"
YEAR = "label_school_start_cal_year"
RECORD_KEY = (KEY, YEAR)
# Ordering columns for updates to the same record; higher values are more recent.
UPDATE_ORDER = ("changed_at", "update_id")

# The outcome column and its retention and withdrawal values. Any other value is not a final outcome.
OUTCOME = "retained_completed_sy"
RETAINED = "RETAINED"
IN_YEAR_WITHDRAWAL = "IN YEAR WITHDRAW"
BETWEEN_YEARS_WITHDRAWAL = "BETWEEN SY WITHDRAW"
FINAL_OUTCOMES = (RETAINED, IN_YEAR_WITHDRAWAL, BETWEEN_YEARS_WITHDRAWAL)
PENDING = "PENDING"

INPUTS = FeatureColumns(
    column_range(STUDENTS, "gradelevel", "days_enroll_apv_school_start"),
    codes=("gradelevel", "family_size", "free_reduced_lunch_group"),
    texts=("special_education",),
)
MEASURES = INPUTS.measures
CORE_MEASURES = column_range(STUDENTS, "income", "std_math_unit_score")
MEASURE_GROUPS = {
    "income": ("income",),
    "math": column_range(STUDENTS, "min_math_unit_score", "math_unit_n_1_nomastery"),
    "calls": column_range(STUDENTS, "n_software_call", "n_material_call"),
    "lessons": column_range(
        STUDENTS, "avg_lesson_ontrack_status1", "std_lesson_ontrack_status2"
    ),
    "contacts": ("num_active_con",),
    "timing": column_range(
        STUDENTS, "days_reg_recvd_school_start", "days_enroll_apv_school_start"
    ),
}

# IDs, years, outcome columns that leak the label, and other fields the retention model does not use.
NON_FEATURE_COLUMNS = column_range(STUDENTS, KEY, "income_frequency")
# The columns used in the classifier comparison, and the subset it imputes.
COMPARISON_COLUMNS = (
    KEY,
    SCHOOL,
    *column_range(STUDENTS, "income_frequency", "n_software_call"),
)
IMPUTED_COLUMNS = column_range(STUDENTS, "free_reduced_lunch_group", "n_software_call")

SPLIT = HashSplit(KEY, share=0.7, seed=1)
VALIDATION = HashSplit(KEY, share=0.7, seed=2, names=("fit", "validation"))
GRID = build_penalty_grid(range(1, 11), range(10, 91, 10))
# Default regularisation for jobs that fit without hyperparameter tuning.
PENALTY = Penalty(reg=0.01, mix=0.1)


def read(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "students")


def read_updates(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "student_updates")


def read_scorecards(
    spark: SparkSession, tables: str, condition: str = "TRUE"
) -> Scorecards:
    return Scorecards.load(
        read_table(spark, tables, "scorecards").filter(condition), CORE_MEASURES
    )


def read_main_scorecard(spark: SparkSession, tables: str) -> Scorecards:
    """Load the production scorecard, which is the one with the lowest `model_id`."""
    return Scorecards.load(
        read_table(spark, tables, "scorecards").orderBy("model_id").limit(1),
        CORE_MEASURES,
    )


def labelled(df: DataFrame) -> DataFrame:
    """Filter to rows with a final outcome and add `label`: 1.0 for retained, 0.0 for withdrawn."""
    return binary_label(filter_in(df, OUTCOME, FINAL_OUTCOMES), OUTCOME, RETAINED)


def filter_labelled_finite(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the labelled rows in which all the given measures are finite."""
    return complete_cases(labelled(df), FeatureColumns(tuple(measures)))


def complete(df: DataFrame) -> DataFrame:
    """Return the labelled rows in which all 22 features are valid."""
    return complete_cases(labelled(df), INPUTS)
