"""Jobs that prepare the raw tables for modelling: selection, labelling, imputation, joins, splits and encoding."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import encoding, impute, joins, prepare
from holdfast.operators.inputs import FeatureColumns
from holdfast.plans import passengers, students
from holdfast.sources.schemas import STUDENTS, column_range

__all__ = [
    "select_columns",
    "drop_columns",
    "filter_in",
    "complete_cases",
    "binary_label",
    "labelled_students",
    "retention_model_table",
    "exclude_first_value",
    "impute_mean",
    "impute_from_training",
    "fill_constant",
    "join_on_key",
    "train_test_split",
    "split_without_id",
    "string_index",
    "one_hot",
    "assemble_features",
    "sparse_features",
    "labeled_examples",
]

# Columns where a missing value means zero.
ZERO_WHEN_ABSENT = column_range(STUDENTS, "std_math_unit_score", "n_material_call")


def select_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Select the outcome and the survival model's six features from the passenger table."""
    return prepare.select_columns(
        passengers.read(spark, tables), passengers.MODEL_COLUMNS
    )


def drop_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Drop the 20 student columns that must not be used as features, such as ids, years and other outcomes."""
    return prepare.drop_columns(
        students.read(spark, tables), students.NON_FEATURE_COLUMNS
    )


def filter_in(spark: SparkSession, tables: str) -> DataFrame:
    """Return the key and outcome of each student-year that has a final outcome."""
    outcomes_df = prepare.select_columns(
        students.read(spark, tables), [*students.RECORD_KEY, students.OUTCOME]
    )
    return prepare.filter_in(outcomes_df, students.OUTCOME, students.FINAL_OUTCOMES)


def complete_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Return the passengers the survival model can score: those with all six features valid, regardless of outcome."""
    features_df = prepare.select_columns(
        passengers.read(spark, tables),
        [passengers.KEY, *passengers.FEATURE_COLUMNS.columns],
    )
    return prepare.complete_cases(features_df, passengers.FEATURE_COLUMNS)


def binary_label(spark: SparkSession, tables: str) -> DataFrame:
    """Add `label` to the student-years with a final outcome: 1.0 if retained, 0.0 for either kind of withdrawal."""
    return prepare.binary_label(
        filter_in(spark, tables), students.OUTCOME, students.RETAINED
    )


def labelled_students(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 17 classifier comparison columns and the binary label for rows with a final outcome."""
    return students.labelled(
        prepare.select_columns(
            students.read(spark, tables), students.COMPARISON_COLUMNS
        )
    )


def retention_model_table(spark: SparkSession, tables: str) -> DataFrame:
    """Build the retention model's input table: complete labelled rows, without columns that leak the label."""
    return students.complete(drop_columns(spark, tables)).drop(students.OUTCOME)


def exclude_first_value(spark: SparkSession, tables: str) -> DataFrame:
    """Return student incomes, excluding rows with the first row's income when ordered by student, year and income."""
    columns = [*students.RECORD_KEY, "income"]
    return prepare.exclude_first_value(
        prepare.select_columns(students.read(spark, tables), columns), "income", columns
    )


def impute_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing values in 11 columns of the labelled rows with the column mean, truncated for integer columns."""
    labelled_df = students.labelled(students.read(spark, tables))
    selected_df = prepare.select_columns(
        labelled_df, [*students.RECORD_KEY, *students.IMPUTED_COLUMNS, "label"]
    )
    return impute.impute_mean(selected_df, students.IMPUTED_COLUMNS)


def impute_from_training(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing passenger ages and fares with means from the training rows only, to avoid test set leakage."""
    columns = ("age", "fare")
    flag_exprs = (
        f"{impute.needs_imputation(column)} AS {column}_filled" for column in columns
    )
    passengers_df = passengers.read(spark, tables)
    split_df = passengers.SPLIT.assign(passengers_df).selectExpr(
        passengers.KEY, "split_name", *columns, *flag_exprs
    )
    return impute.impute_mean(
        split_df, columns, fit_on=passengers.SPLIT.train(passengers_df)
    )


def fill_constant(spark: SparkSession, tables: str) -> DataFrame:
    """Replace null and NaN with 0 in the seven student columns where a missing value means zero."""
    df = prepare.select_columns(
        students.read(spark, tables), [*students.RECORD_KEY, *ZERO_WHEN_ABSENT]
    )
    return impute.fill_constant(
        df, dict.fromkeys(ZERO_WHEN_ABSENT, 0), count_as="n_filled"
    )


def join_on_key(spark: SparkSession, tables: str) -> DataFrame:
    """Build examples by joining late-arriving outcomes to household and score data on student and year."""
    extract_df = students.read(spark, tables)
    updates_df = students.read_updates(spark, tables)
    household_df = prepare.select_columns(
        extract_df, [*students.RECORD_KEY, "family_size", "income"]
    )
    scores_df = prepare.select_columns(
        extract_df, [*students.RECORD_KEY, "avg_math_unit_score"]
    )
    outcomes_df = prepare.select_columns(
        students.labelled(updates_df), [*students.RECORD_KEY, "update_id", "label"]
    )
    joined_df = joins.join_on_key(
        [outcomes_df, household_df, scores_df], students.RECORD_KEY
    )
    return joined_df.selectExpr(
        *household_df.columns, "avg_math_unit_score", "update_id", "label"
    )


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign every student row to 'train' or 'test', about 70/30, deterministically across runs and clusters."""
    return students.SPLIT.assign(
        prepare.select_columns(students.read(spark, tables), students.RECORD_KEY)
    )


def split_without_id(spark: SparkSession, tables: str, seed: int = 1) -> DataFrame:
    """Split the passengers with a non-null age about 80/20 by hashing their seven model columns instead of an id."""
    split = replace(passengers.SPLIT, key=passengers.MODEL_COLUMNS, seed=seed)
    return split.assign(select_columns(spark, tables).filter("age IS NOT NULL"))


def string_index(spark: SparkSession, tables: str) -> DataFrame:
    """Index the values of the passengers' sex column by descending frequency."""
    return encoding.string_index(
        passengers.read(spark, tables).selectExpr(passengers.KEY, "sex"), ["sex"]
    )


def one_hot(spark: SparkSession, tables: str) -> DataFrame:
    """One-hot encode grade, family size and lunch group for the student rows where all three are valid."""
    categorical_columns = students.INPUTS.codes
    df = prepare.select_columns(
        students.read(spark, tables), [*students.RECORD_KEY, *categorical_columns]
    )
    return encoding.one_hot(
        prepare.complete_cases(
            df, FeatureColumns(categorical_columns, codes=categorical_columns)
        ),
        categorical_columns,
    )


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble the retention model's feature vectors for both splits, with encodings fitted on the training rows."""
    split_df = students.SPLIT.assign(students.complete(students.read(spark, tables)))
    assembled_df = encoding.assemble_features(
        split_df, students.INPUTS, fit_on=students.SPLIT.train(split_df)
    )
    return assembled_df.selectExpr(
        *students.RECORD_KEY, "split_name", "label", "features"
    )


def sparse_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build sparse vectors of the survival features, followed by one-hot cabin and ticket (last category dropped)."""
    base_features = passengers.FEATURE_COLUMNS
    one_hot_columns = ("cabin", "ticket")
    complete_df = prepare.complete_cases(passengers.read(spark, tables), base_features)
    vectors_df = encoding.sparse_features(
        complete_df,
        FeatureColumns(
            (*base_features.columns, *one_hot_columns),
            base_features.codes,
            (*base_features.texts, *one_hot_columns),
        ),
        one_hot_columns,
    )
    return vectors_df.selectExpr(passengers.KEY, "n_features", "positions", "entries")


def labeled_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Return the label and a vector of the five mean-imputed core measures for labelled rows with a student id."""
    imputed_df = impute.impute_mean(
        labelled_students(spark, tables), students.CORE_MEASURES
    )
    return encoding.labeled_examples(
        imputed_df.filter(f"{students.KEY} IS NOT NULL"), students.CORE_MEASURES
    )
