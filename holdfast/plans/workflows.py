"""End-to-end jobs that train, evaluate and persist models from a raw table or CSV file.

Each job returns its main result table. Auxiliary reports (schema, profile, class balance, candidates, settings) are
logged and written as one JSON document per run to `<output>/reports`, and the model is saved to `<output>/model`.

In `strict` mode, which all CSV jobs use, a workflow raises an error if a non-empty input has no valid rows, rather than
saving an empty model.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.sql import array, literal, one_of
from holdfast.learning.examples import Examples
from holdfast.learning.group_effects import fit_group_effects
from holdfast.learning.logistic import Candidate, Penalty, fit_logistic
from holdfast.learning.model import (
    ConfusionMatrix,
    LinearModel,
    evaluate,
    build_scorecard_table,
)
from holdfast.learning.svm import SvmConfig, fit_by_descent
from holdfast.learning.svm_tuning import evaluate_models, tune_svms
from holdfast.learning.tuning import grid_search
from holdfast.operators import metrics, profile, ranking
from holdfast.operators.impute import fill_missing, fill_mean, compute_means
from holdfast.operators.inputs import FeatureColumns
from holdfast.operators.joins import keys_not_null
from holdfast.operators.ordering import repartition_for_explode
from holdfast.operators.prepare import filter_in
from holdfast.operators.reshape import aggregate, with_blank_row
from holdfast.operators.scorecards import Scorecards
from holdfast.operators.split import HashSplit
from holdfast.plans import passengers, students
from holdfast.plans.training import SVM_L1, SVM_L2
from holdfast.sources.csv_files import scan_csv
from holdfast.sources.schemas import PASSENGERS, STUDENTS
from holdfast.sources.storage import Journal, resolve_output_dir
from holdfast.sources.tables import (
    conform_to_schema,
    create_local_df,
    unreadable_values,
)
from holdfast.sources.versioned import VersionedTable

__all__ = [
    "survival_model_job",
    "survival_model_from_csv",
    "retention_model_job",
    "retention_model_from_csv",
    "classifier_comparison_job",
    "classifier_comparison_from_csv",
    "model_summary",
    "stored_rivals_job",
    "svm_tuning_job",
    "school_effects_job",
    "retention_forecast_job",
]

COMPARISON_SPLIT = HashSplit(students.KEY, share=0.7, seed=11)
# Listed in tie-breaking order.
SVM_GRID = [
    SvmConfig(kind, percent / 100)
    for percent in range(1, 11)
    for kind in ("svm_l1", "svm_l2")
]
# Read as null in CSV files, like an empty field.
MISSING_MARKER = "NA"

_CORE_WEIGHTS = [f"w_{measure}" for measure in students.CORE_MEASURES]

log = logging.getLogger(__name__)


def survival_model_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Tune a logistic survival model on the passenger table; report its hyperparameters, weights and accuracy."""
    return survival_workflow(passengers.read(spark, tables), output)


def survival_model_from_csv(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Run the survival job on UTF-8 CSV files with a header, inferring the schema."""
    return survival_workflow(
        scan_csv(spark, path, nullValue=MISSING_MARKER), output, strict=True
    )


def retention_model_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Tune a logistic retention model on complete student rows; report its hyperparameters, weights and accuracy."""
    return retention_workflow(students.read(spark, tables), output)


def retention_model_from_csv(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Run the retention job on UTF-8 CSV files with a header, inferring the schema."""
    return retention_workflow(
        scan_csv(spark, path, nullValue=MISSING_MARKER), output, strict=True
    )


def classifier_comparison_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compare logistic regression with L2 and L1 SVMs on the same train/test split of the student extract."""
    return compare_classifiers(students.read(spark, tables), output)


def classifier_comparison_from_csv(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Run the classifier comparison on UTF-8 CSV files with a header, inferring the schema."""
    return compare_classifiers(
        scan_csv(spark, path, nullValue=MISSING_MARKER), output, strict=True
    )


def model_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the kind, intercept, feature count, class count and threshold of the three candidate classifiers."""
    labelled_df = students.labelled(students.read(spark, tables))
    models, _ = _fit_candidate_models(
        _prepare_comparison_data(
            labelled_df, compute_means(labelled_df, students.CORE_MEASURES)
        )
    )
    schema = (
        "kind string, intercept double, n_features int, n_classes int, threshold double"
    )
    return create_local_df(
        spark, [tuple(model.summary().values()) for model in models], schema
    )


def stored_rivals_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train the three candidate classifiers, save them as scorecards, then reload and evaluate them on the test set.

    `<output>/scorecards` uses the schema that the scoring and evaluation jobs expect. `<output>/fill_means` stores
    the means for imputing missing core measures, under the same version number.
    """
    output = resolve_output_dir(spark, output, "stored-rivals")
    scorecard_table = VersionedTable(spark, f"{output}/scorecards")
    means_journal = Journal(spark, f"{output}/fill_means")
    labelled_df = students.labelled(students.read(spark, tables))
    means = compute_means(labelled_df, students.CORE_MEASURES)
    models, _ = _fit_candidate_models(_prepare_comparison_data(labelled_df, means))
    version = scorecard_table.write(
        build_scorecard_table(spark, models).coalesce(1), means_journal.write(means)
    )

    scorecards = Scorecards.load(
        scorecard_table.read([version]), students.CORE_MEASURES
    )
    test_df = _prepare_comparison_data(labelled_df, means_journal.read(version)).filter(
        "split_name = 'test'"
    )
    examples_df = repartition_for_explode(
        test_df.selectExpr("label", *students.CORE_MEASURES), copies=len(models)
    )
    scored_df = scorecards.apply(with_blank_row(examples_df))
    correct_conditions = {
        "tp": "prediction = 1 AND label = 1",
        "tn": "prediction = 0 AND label = 0",
    }
    auc_rows = sorted(
        ranking.roc_auc(
            scored_df, "margin", ["model_id"], counts=correct_conditions
        ).collect()
    )
    result_rows = []
    for model, rule, auc_row in zip(models, scorecards.rules, auc_rows):
        confusion = ConfusionMatrix(
            auc_row.tp,
            auc_row.n_neg - auc_row.tn,
            auc_row.tn,
            auc_row.n_pos - auc_row.tp,
        )
        test_metrics = confusion.accuracy, auc_row.auc, confusion.balanced_accuracy
        result_rows.append(
            (rule.kind, model.n_rows, confusion.n_rows, *rule[2:], *test_metrics)
        )
    test_metrics = _double_columns_ddl(
        "intercept", "threshold", *_CORE_WEIGHTS, "accuracy", "auc_score", "auc_label"
    )
    return create_local_df(
        spark,
        result_rows,
        f"kind string, n_train bigint, n_test bigint, {test_metrics}",
    )


def svm_tuning_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Select an SVM penalty by validation ROC AUC, then refit the best candidate and evaluate it on the test set.

    Returns one row per candidate. The best model's weights and full settings are written to the report.
    """
    labelled_df = students.filter_labelled_finite(
        students.read(spark, tables), students.MEASURES
    )
    tuned = tune_svms(
        students.SPLIT.train(labelled_df),
        students.MEASURES,
        SVM_GRID,
        students.VALIDATION,
    )
    (test_auc,) = evaluate_models(students.SPLIT.test(labelled_df), [tuned.model])
    settings = {"learner": tuned.model.kind, **tuned.model.settings}
    reports = {"settings": settings, "model": asdict(tuned.model), "test_auc": test_auc}
    _write_reports(spark, reports, resolve_output_dir(spark, output, "svm-tuning"))
    result_rows = [
        (
            cfg.kind,
            round(100 * cfg.reg),
            model.n_iterations,
            auc,
            cfg == tuned.best,
            test_auc if cfg == tuned.best else None,
        )
        for cfg, (model, auc) in tuned.trials.items()
    ]
    schema = "model string, reg_pct int, n_steps int, validation_auc double, is_best boolean, test_auc double"
    return create_local_df(spark, result_rows, schema)


def school_effects_job(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a retention model with an indicator per school to estimate school effects, controlling for student measures.

    Returns each term's weight and row count, and the objective value.
    """
    labelled_df = students.filter_labelled_finite(
        students.read(spark, tables), students.MEASURES
    )
    fitted = fit_group_effects(
        labelled_df, students.SCHOOL, students.MEASURES, students.PENALTY
    )
    shared_terms = (
        [
            (*term, fitted.model.n_rows, fitted.model.objective)
            for term in fitted.model.terms()
        ]
        if fitted
        else []
    )
    shared_terms_df = create_local_df(
        spark,
        shared_terms,
        "term string, weight double, n_rows bigint, objective double",
    )
    if not fitted:
        return shared_terms_df
    term = f"concat({literal(students.SCHOOL + '=')}, group)"
    return shared_terms_df.union(
        fitted.effects.selectExpr(
            term, "weight", "n_rows", literal(fitted.model.objective)
        )
    )


def retention_forecast_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train on final outcomes and forecast how many pending students will be retained per school and year.

    Each pending student's retention probability is written to `<output>/chances`, then aggregated into the forecast.
    """
    students_df = students.read(spark, tables)
    cohort_keys = [students.SCHOOL, students.YEAR]
    imputed_df = fill_missing(
        students_df,
        compute_means(students.labelled(students_df), students.MEASURES),
        keep_type=False,
    )
    with Examples(students.labelled(imputed_df), students.MEASURES) as examples:
        (model,) = fit_logistic(examples, [Candidate(students.PENALTY)])
        outcomes = [students.PENDING] if examples.moments().has_both_labels else []
    pending_df = filter_in(imputed_df, students.OUTCOME, outcomes).filter(
        keys_not_null([*cohort_keys, students.KEY])
    )
    probabilities_df = aggregate(
        model.score(pending_df),
        [*cohort_keys, students.KEY],
        probability="avg(probability)",
    )
    stored_df = VersionedTable(
        spark, f"{resolve_output_dir(spark, output, 'retention-forecast')}/chances"
    ).replace(probabilities_df)
    forecast_df = aggregate(
        stored_df,
        cohort_keys,
        n_students="count(1)",
        expected_retained="sum(probability)",
    )
    return forecast_df.selectExpr(
        "*", "expected_retained / n_students AS forecast_rate"
    )


def survival_workflow(
    raw_df: DataFrame, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Profile a passenger table, hold out 20% for testing, and grid search 180 penalties on the rest.

    If there is no passenger ID column, the model columns are used as the split key. Returns one row per term: its
    weight, the best `reg` and `mix`, and the row count and accuracy of both splits.
    """
    id_columns = (
        [passengers.KEY] if passengers.KEY in map(str.lower, raw_df.columns) else []
    )
    split_key = passengers.KEY if id_columns else passengers.MODEL_COLUMNS
    typed_df, reports = _cast_with_reports(
        raw_df, PASSENGERS, [*id_columns, *passengers.MODEL_COLUMNS]
    )
    valid_df = passengers.complete(typed_df)
    if strict:
        _require_usable_rows(raw_df, valid_df, reports)
    counts_df = profile.non_null_counts(
        typed_df.filter("age IS NOT NULL"), passengers.MODEL_COLUMNS
    )
    return _tune_and_report(
        replace(passengers.SPLIT, key=split_key).assign(valid_df),
        passengers.FEATURE_COLUMNS,
        passengers.PENALTY_GRID,
        replace(passengers.VALIDATION_SPLIT, key=split_key),
        reports | {"non_null_counts": _collect_records(counts_df)},
        resolve_output_dir(raw_df.sparkSession, output, "survival-model"),
    )


def retention_workflow(
    raw_df: DataFrame, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Label a student extract, drop incomplete rows, hold out 30%, and grid search 90 penalties on the rest.

    The model uses only the 22 features; the ID is the split key. Returns the same columns as `survival_workflow`.
    """
    typed_df, reports = _cast_with_reports(
        raw_df, STUDENTS, [students.KEY, students.OUTCOME, *students.INPUTS.columns]
    )
    valid_df = students.complete(typed_df)
    if strict:
        _require_usable_rows(raw_df, valid_df, reports)
    return _tune_and_report(
        students.SPLIT.assign(valid_df),
        students.INPUTS,
        students.GRID,
        students.VALIDATION,
        reports,
        resolve_output_dir(raw_df.sparkSession, output, "retention-model"),
    )


def compare_classifiers(
    raw_df: DataFrame, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Profile, label and impute a student extract, then train three classifiers on its unscaled core measures.

    One scan computes the profile, class balance and means, and a second builds the examples. Returns one row per model
    with its weights, its test `accuracy` and the `auc` of its predicted classes.
    """
    spark = raw_df.sparkSession
    has_final_outcome = one_of(students.OUTCOME, students.FINAL_OUTCOMES)
    typed_df, reports = _cast_with_reports(
        raw_df, STUDENTS, students.COMPARISON_COLUMNS
    )
    column_stats, means, n_labelled, n_retained = typed_df.selectExpr(
        array(profile.describe_exprs(typed_df)),
        array(
            fill_mean(column, has_final_outcome) for column in students.IMPUTED_COLUMNS
        ),
        f"count_if({has_final_outcome})",
        f"count_if({one_of(students.OUTCOME, [students.RETAINED])})",
    ).first()
    valid_df = _prepare_comparison_data(
        students.labelled(typed_df), dict(zip(students.IMPUTED_COLUMNS, means))
    )
    if strict:
        _require_usable_rows(raw_df, valid_df, reports)
    models, confusion_matrices = _fit_candidate_models(valid_df)
    class_counts = enumerate([n_labelled - n_retained, n_retained])
    reports |= {
        "profile": [row.asDict() for row in column_stats],
        "class_balance": [
            {"label": label, "n_rows": count, "share": count / n_labelled}
            for label, count in class_counts
            if count
        ],
        "summaries": [model.summary() for model in models],
        "models": [asdict(model) for model in models],
    }
    _write_reports(
        spark, reports, resolve_output_dir(spark, output, "classifier-comparison")
    )
    result_rows = [
        (
            m.kind,
            m.n_rows,
            cm.n_rows,
            m.threshold,
            m.intercept,
            *m.weights.values(),
            cm.accuracy,
            cm.balanced_accuracy,
        )
        for m, cm in zip(models, confusion_matrices)
    ]
    doubles_ddl = _double_columns_ddl(
        "threshold", "intercept", *_CORE_WEIGHTS, "accuracy", "auc"
    )
    return create_local_df(
        spark,
        result_rows,
        f"model string, n_train bigint, n_test bigint, {doubles_ddl}",
    )


def _cast_with_reports(
    raw_df: DataFrame, schema: StructType, columns: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Return the columns cast to their declared types, with reports on the input schema and cast failures."""
    if cast_failures := unreadable_values(raw_df, schema, columns):
        log.warning(
            "Values that do not fit their column's type count as missing: %s",
            cast_failures,
        )
    return conform_to_schema(raw_df, schema, columns), {
        "schema": _collect_records(profile.schema_report(raw_df)),
        "unreadable_values": cast_failures,
    }


def _require_usable_rows(raw_df: DataFrame, valid_df: DataFrame, reports: dict) -> None:
    if valid_df.isEmpty() and not raw_df.isEmpty():
        raise ValueError(
            f"The input has no usable row. Unreadable values by column: {reports['unreadable_values']}"
        )


def _tune_and_report(
    df: DataFrame,
    features: FeatureColumns,
    grid: Sequence[Penalty],
    validation_split: HashSplit,
    reports: dict,
    output: str,
) -> DataFrame:
    spark = df.sparkSession
    tuned = grid_search(
        df.filter("split_name = 'train'"), features, grid, validation_split
    )
    tuned.pipeline.save(spark, f"{output}/model")
    train_metrics = tuned.training_result
    test_metrics = metrics.accuracy(
        tuned.pipeline.score(df.filter("split_name = 'test'"))
    ).first()
    results = {"train": train_metrics, "test": test_metrics}
    accuracy_by_split = [
        {"split_name": name, "n_rows": result.n_rows, "accuracy": result.accuracy}
        for name, result in results.items()
    ]
    candidates = [
        {**asdict(t.penalty), "objective": t.objective, "accuracy": t.result.accuracy}
        for t in tuned.trials
    ]
    settings = dict(tuned.pipeline.model.settings)
    _write_reports(
        spark,
        {
            **reports,
            "candidates": candidates,
            "settings": settings,
            "accuracy": accuracy_by_split,
        },
        output,
    )
    return tuned.pipeline.coefficients(spark).selectExpr(
        "*",
        f"{literal(tuned.best.reg)} AS reg",
        f"{literal(tuned.best.mix)} AS mix",
        f"bigint({train_metrics.n_rows}) AS n_train",
        f"bigint({test_metrics.n_rows}) AS n_test",
        f"double({literal(train_metrics.accuracy)}) AS train_accuracy",
        f"double({literal(test_metrics.accuracy)}) AS test_accuracy",
    )


def _prepare_comparison_data(
    labelled_df: DataFrame, means: dict[str, float]
) -> DataFrame:
    return COMPARISON_SPLIT.assign(
        fill_missing(labelled_df, means).filter(keys_not_null([students.KEY]))
    )


def _fit_candidate_models(
    df: DataFrame,
) -> tuple[list[LinearModel], list[ConfusionMatrix]]:
    """Fit the three candidate models on the training split and return them with their test confusion matrices."""
    with Examples(df, students.CORE_MEASURES, part="split_name") as examples:
        # Without regularisation, correlated features need a tight loss tolerance for the weights to converge.
        models = fit_logistic(examples, [Candidate(parts=("train",))], tol=1e-12)
        models += fit_by_descent(
            examples, [SVM_L2, SVM_L1], standardise=False, parts=["train"]
        )
        return models, evaluate(examples, models, ["test"])["test"]


def _double_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)


def _collect_records(report_df: DataFrame) -> list[dict]:
    """Collect a small report (one row per column, class or split) to the driver as a list of dicts."""
    return [row.asDict() for row in report_df.collect()]


def _write_reports(spark: SparkSession, reports: dict, output: str) -> None:
    for name, report in reports.items():
        log.info("%s: %s", name, json.dumps(report))
    Journal(spark, f"{output}/reports").write(reports)
