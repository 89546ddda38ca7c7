"""Data profiling jobs: summary statistics, missing values, class balance and drift."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import literal, one_of
from holdfast.operators import audit, profile
from holdfast.operators.reshape import aggregate
from holdfast.plans import passengers, students

__all__ = [
    "describe_columns",
    "non_null_counts",
    "class_balance",
    "column_means",
    "count_rows",
    "filter_funnel",
    "model_input_audit",
    "join_fanout_audit",
    "school_year_retention",
    "category_outcome_rates",
    "yearly_measure_profile",
    "split_balance_report",
    "unseen_category_report",
    "measure_correlations",
    "approx_measure_quantiles",
    "approx_distinct_profile",
]

# Reporting order of the retention job's cleaning filters.
FUNNEL_ORDER = (
    "gradelevel",
    "income",
    "special_education",
    "free_reduced_lunch_group",
    *(measure for measure in students.MEASURES if measure != "income"),
    "family_size",
)
FEATURE_YEAR = "feature_school_start_cal_year"
PERCENTS = (1, 25, 50, 75, 99)


def describe_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute count, mean, stddev, min and max for the 17 student columns used in the classifier comparison."""
    return profile.describe_columns(
        students.read(spark, tables), students.COMPARISON_COLUMNS
    )


def non_null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count non-null values in each survival model column after dropping passengers with a null age."""
    return profile.non_null_counts(
        passengers.read(spark, tables).filter("age IS NOT NULL"),
        passengers.MODEL_COLUMNS,
    )


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row count and proportion of each class: retained (label 1) and withdrawn (label 0)."""
    return profile.class_balance(students.labelled(students.read(spark, tables)))


def column_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean and missing value count of each of the 11 imputed columns over the labelled rows."""
    summary_df = profile.numeric_summary(
        students.labelled(students.read(spark, tables)), students.IMPUTED_COLUMNS
    )
    return summary_df.selectExpr("column_name", "n_values", "n_missing", "mean_value")


def count_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Count all student rows and those with a final outcome that can be used as a label."""
    return profile.count_rows(
        students.read(spark, tables), one_of(students.OUTCOME, students.FINAL_OUTCOMES)
    )


def filter_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows remaining after each cleaning filter of the retention job: label first, then each feature."""
    filters = {"labelled": one_of(students.OUTCOME, students.FINAL_OUTCOMES)}
    filters |= {column: students.INPUTS.is_valid(column) for column in FUNNEL_ORDER}
    return audit.filter_funnel(students.read(spark, tables), filters)


def model_input_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count null and invalid labelled rows for each of the 22 features, and compare their retention with valid rows."""
    report_df = audit.audit_inputs(
        students.labelled(students.read(spark, tables)), students.INPUTS
    )
    return report_df.withColumnsRenamed(
        {"rate_valid": "retention_valid", "rate_faulty": "retention_faulty"}
    )


def join_fanout_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check `studentid` as a join key by computing the fan-out of joining the label and 11 imputed columns on it."""
    labelled_df = students.labelled(students.read(spark, tables))
    report_df = audit.key_fanout(
        labelled_df, students.KEY, n_tables=1 + len(students.IMPUTED_COLUMNS)
    )
    return report_df.withColumnRenamed("n_keys", "n_students")


def school_year_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the distinct student count, outcome counts and retention rate per school and year."""
    students_df = students.read(spark, tables).filter(
        f"{students.SCHOOL} IS NOT NULL AND {students.YEAR} IS NOT NULL"
    )
    counts_df = aggregate(
        students_df,
        [students.SCHOOL, students.YEAR],
        n_students=f"count(DISTINCT {students.KEY})",
        n_retained=f"count_if({students.OUTCOME} = {literal(students.RETAINED)})",
        n_in_year=f"count_if({students.OUTCOME} = {literal(students.IN_YEAR_WITHDRAWAL)})",
        n_between=f"count_if({students.OUTCOME} = {literal(students.BETWEEN_YEARS_WITHDRAWAL)})",
        n_other=f"count_if(({one_of(students.OUTCOME, students.FINAL_OUTCOMES)}) IS NOT TRUE)",
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(n_retained, n_retained + n_in_year + n_between) AS retention_rate",
    )


def category_outcome_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the retention rate per level of the four categorical features, exposing rare levels before encoding."""
    rates_df = audit.category_rates(
        students.labelled(students.read(spark, tables)), students.INPUTS.categories
    )
    return rates_df.withColumnsRenamed(
        {"n_positive": "n_retained", "rate": "retention_rate"}
    )


def yearly_measure_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each measure by feature year, including the `shift` of its mean, to detect cohort drift."""
    students_df = students.read(spark, tables).filter(f"{FEATURE_YEAR} IS NOT NULL")
    return profile.cohort_drift(students_df, students.MEASURES, FEATURE_YEAR)


def split_balance_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the size and class balance of the retention job's 'fit', 'validation' and 'test' splits."""
    # Splits are keyed by student, so pre-aggregating by student gives the distinct count without a second shuffle.
    student_counts_df = aggregate(
        students.complete(students.read(spark, tables)),
        [students.KEY],
        n="count(1)",
        retained="count_if(label = 1)",
    )
    split_counts_df = aggregate(
        student_counts_df.selectExpr(
            "*",
            f"IF({students.SPLIT.is_first}, {students.VALIDATION.side}, 'test') AS split_name",
        ),
        ["split_name"],
        n_rows="sum(n)",
        n_students=f"count({students.KEY})",
        n_retained="sum(retained)",
    )
    totals_df = split_counts_df.selectExpr(
        "collect_list(struct(*)) AS splits", "sum(n_rows) AS n_all"
    )
    report_df = totals_df.selectExpr("inline(splits)", "n_all")
    return report_df.selectExpr(
        *split_counts_df.columns,
        "n_retained / n_rows AS retention_rate",
        "n_rows / n_all AS share",
    )


def unseen_category_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report categories in the update feed that are unseen or invalid for encoders fitted on the extract."""
    students_df = students.read(spark, tables)
    updates_df = students.read_updates(spark, tables)
    report_df = audit.find_unseen_categories(
        students_df, updates_df, students.INPUTS, "update_id"
    )
    return report_df.withColumnsRenamed(
        {"n_ids": "n_updates", "first_id": "first_update_id"}
    )


def measure_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations of the measures to detect collinearity, which makes model weights unstable."""
    return profile.pairwise_correlations(
        students.read(spark, tables), students.MEASURES
    )


def approx_measure_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate percentiles of each measure (rank error within 0.1%) to reveal skew and outliers."""
    return profile.approx_percentiles(
        students.read(spark, tables), students.MEASURES, PERCENTS
    )


def approx_distinct_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the cardinality of each student column, to distinguish keys from categoricals and size encodings."""
    students_df = students.read(spark, tables)
    return profile.approx_distinct(students_df, students_df.columns)
