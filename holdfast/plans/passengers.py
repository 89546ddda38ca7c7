"""Passenger dataset definitions: outcome column, feature columns and splits."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.learning.logistic import Penalty
from holdfast.learning.tuning import build_penalty_grid
from holdfast.operators.inputs import FeatureColumns
from holdfast.operators.prepare import binary_label, complete_cases, filter_in
from holdfast.operators.split import HashSplit
from holdfast.sources.tables import read_table

KEY = "passengerid"
OUTCOME = "survived"
FEATURE_COLUMNS = FeatureColumns(
    ("pclass", "sex", "age", "sibsp", "parch", "fare"),
    codes=("pclass",),
    texts=("sex",),
)
MODEL_COLUMNS = (OUTCOME, *FEATURE_COLUMNS.columns)

SPLIT = HashSplit(KEY, share=0.8, seed=1)
VALIDATION_SPLIT = HashSplit(KEY, share=0.7, seed=2, names=("fit", "validation"))
PENALTY_GRID = build_penalty_grid(range(1, 11), range(10, 96, 5))
# Default penalty for jobs that fit without tuning.
PENALTY = Penalty(reg=0.01, mix=0.1)


def read(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "passengers")


def complete(df: DataFrame) -> DataFrame:
    """Return the passengers with a known outcome and all features valid, with `label` 1.0 for survivors."""
    return complete_cases(
        binary_label(filter_in(df, OUTCOME, (0, 1)), OUTCOME, 1), FEATURE_COLUMNS
    )
