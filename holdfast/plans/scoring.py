"""Batch scoring jobs that apply the stored scorecards to the student extract."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import metrics
from holdfast.operators.impute import (
    fill_missing,
    impute_mean,
    needs_imputation,
    compute_means,
)
from holdfast.operators.inputs import FeatureColumns
from holdfast.operators.joins import keys_not_null
from holdfast.operators.prepare import complete_cases
from holdfast.operators.reshape import aggregate
from holdfast.plans import students
from holdfast.sources.storage import resolve_output_dir
from holdfast.sources.versioned import VersionedTable

__all__ = ["score_students", "at_risk_students", "risk_reasons", "apply_threshold"]

AT_RISK_PER_SCHOOL = 25
# A student is considered low risk, and needs no outreach, only above this retention probability.
PROBABILITY_THRESHOLD = 0.7


def score_students(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score every student row with every scorecard and overwrite `<output>/scores` with the result.

    Missing core measures are imputed with the labelled rows' means; `n_filled` counts the imputed values per row.
    """
    students_df = students.read(spark, tables)
    n_filled_expr = " + ".join(
        f"int({needs_imputation(measure)})" for measure in students.CORE_MEASURES
    )
    features_df = students_df.selectExpr(
        *students.RECORD_KEY, *students.CORE_MEASURES, f"{n_filled_expr} AS n_filled"
    )
    imputed_df = impute_mean(
        features_df, students.CORE_MEASURES, fit_on=students.labelled(students_df)
    )
    scored_df = students.read_scorecards(spark, tables).apply(imputed_df)
    output_df = scored_df.selectExpr(
        *students.RECORD_KEY,
        "model_id",
        "n_filled",
        "margin",
        "probability",
        "prediction",
    )
    return VersionedTable(
        spark, f"{resolve_output_dir(spark, output, 'student-scores')}/scores"
    ).replace(output_df)


def at_risk_students(
    spark: SparkSession, tables: str, per_school: int = AT_RISK_PER_SCHOOL
) -> DataFrame:
    """Return each school's top `per_school` students by withdrawal risk in the latest year, using the main scorecard."""
    students_df = students.read(spark, tables)
    latest_year = students_df.selectExpr(f"max({students.YEAR})").scalar()
    latest_df = students_df.filter(students_df[students.YEAR] == latest_year).filter(
        keys_not_null([students.SCHOOL, students.KEY])
    )
    scored_df = students.read_main_scorecard(spark, tables).apply(
        complete_cases(latest_df, FeatureColumns(students.CORE_MEASURES))
    )
    min_margin_df = aggregate(
        scored_df, [students.SCHOOL, students.KEY], margin="min(margin)"
    )
    # Spark also applies the rank limit before the shuffle, so each task shuffles only its top rows for a skewed school.
    rank_expr = f"row_number() OVER (PARTITION BY {students.SCHOOL} ORDER BY margin, {students.KEY}) AS risk_rank"
    return min_margin_df.selectExpr(
        students.SCHOOL, rank_expr, students.KEY, "margin"
    ).filter(f"risk_rank <= {per_school:d}")


def risk_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """For each predicted withdrawal, list the measures that contribute negatively relative to the mean baseline."""
    students_df = students.read(spark, tables)
    baseline = compute_means(students.labelled(students_df), students.CORE_MEASURES)
    imputed_df = fill_missing(
        students_df.selectExpr(*students.RECORD_KEY, *students.CORE_MEASURES), baseline
    )
    explanations_df = (
        students.read_scorecards(spark, tables)
        .explain(imputed_df, baseline)
        .filter("prediction = 0")
    )
    return explanations_df.selectExpr(
        *students.RECORD_KEY, "model_id", "margin", "reasons", "contributions"
    )


def apply_threshold(
    spark: SparkSession, tables: str, threshold: float = PROBABILITY_THRESHOLD
) -> DataFrame:
    """Predict retention for complete cases, overriding the logistic scorecards' thresholds with a stricter one."""
    complete_df = complete_cases(
        students.read(spark, tables), FeatureColumns(students.CORE_MEASURES)
    )
    scored_df = students.read_scorecards(spark, tables, "kind = 'logistic'").apply(
        complete_df
    )
    predictions_df = metrics.apply_threshold(scored_df, "probability", threshold)
    return predictions_df.selectExpr(
        *students.RECORD_KEY, "model_id", "probability", "prediction"
    )
