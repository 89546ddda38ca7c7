"""Jobs that train and inspect individual models."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.learning import pipeline, svm
from holdfast.learning.examples import Examples
from holdfast.learning.logistic import Penalty
from holdfast.learning.model import LinearModel
from holdfast.learning.sampled_svm import fit_by_sampled_descent
from holdfast.learning.significance import weight_significance
from holdfast.operators import metrics
from holdfast.operators.inputs import FeatureColumns
from holdfast.operators.prepare import select_columns
from holdfast.operators.upsert import upsert
from holdfast.plans import passengers, students
from holdfast.sources.storage import Journal, resolve_output_dir
from holdfast.sources.tables import create_local_df

__all__ = [
    "logistic_elastic_net",
    "logistic_unpenalized",
    "coefficient_significance",
    "svm_l2",
    "svm_l1",
    "svm_l2_optimum",
    "svm_sampled_descent",
    "svm_descent_trace",
    "fit_pipeline",
    "coefficients",
    "train_test_report",
    "fit_save_and_score",
    "misclassified_passengers",
    "refit_after_merge",
]

SVM_L2 = svm.SvmConfig("svm_l2", reg=0.01, threshold=0.5)
SVM_L1 = svm.SvmConfig("svm_l1", reg=0.05, threshold=0.0)

_WEIGHTS = "term string, weight double, n_rows bigint, objective double"


def logistic_elastic_net(spark: SparkSession, tables: str) -> DataFrame:
    """Fit an elastic net logistic regression of retention on the 18 measures (reg 0.01, mix 0.1)."""
    fitted_pipeline = _fit_on_measures(
        students.read(spark, tables), students.MEASURES, students.PENALTY
    )
    return create_local_df(spark, _weight_rows(fitted_pipeline.model), _WEIGHTS)


def logistic_unpenalized(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a maximum-likelihood logistic regression of retention on the five core measures."""
    fitted_pipeline = _fit_on_measures(
        students.read(spark, tables), students.CORE_MEASURES, Penalty()
    )
    return create_local_df(spark, _weight_rows(fitted_pipeline.model), _WEIGHTS)


def coefficient_significance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute standard errors of the unpenalised weights, clustered by student since students recur across years."""
    return weight_significance(
        _read_core_rows(spark, tables), students.CORE_MEASURES, students.KEY
    )


def svm_l2(spark: SparkSession, tables: str) -> DataFrame:
    """Fit an L2-regularised SVM on the standardised core measures with up to 100 gradient descent steps."""
    return _fit_svm_weights(spark, tables, SVM_L2)


def svm_l1(spark: SparkSession, tables: str) -> DataFrame:
    """Fit an L1-regularised SVM on the standardised core measures. The penalty shrinks small weights to zero."""
    return _fit_svm_weights(spark, tables, SVM_L1)


def svm_l2_optimum(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the L2-regularised SVM to convergence, which 100 gradient descent steps may not reach."""
    with Examples(_read_core_rows(spark, tables), students.CORE_MEASURES) as examples:
        model = svm.fit_to_optimum(examples, SVM_L2.reg)
    return create_local_df(spark, _weight_rows(model), _WEIGHTS)


def svm_sampled_descent(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the L2-regularised SVM with mini-batch SGD, drawing a new 10% sample at each step to reduce cost."""
    model = fit_by_sampled_descent(
        _read_core_rows(spark, tables), students.CORE_MEASURES, SVM_L2.reg
    )
    return create_local_df(spark, _weight_rows(model), _WEIGHTS)


def svm_descent_trace(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the hinge loss and weight norm of both SVMs after each of 100 gradient descent steps.

    Progress is checkpointed to `<output>/progress`; a run with the same `output` resumes from that checkpoint.
    """
    journal = Journal(
        spark, f"{resolve_output_dir(spark, output, 'svm-trace')}/progress"
    )
    with Examples(_read_core_rows(spark, tables), students.CORE_MEASURES) as examples:
        trace = svm.trace_descent(examples, [SVM_L2, SVM_L1], journal)
    trace_df = create_local_df(
        spark,
        trace,
        "model string, step_no int, hinge_loss double, weights array<double>",
    )
    return trace_df.selectExpr(
        "model",
        "step_no",
        "hinge_loss",
        "sqrt(aggregate(weights, 0D, (total, w) -> total + w * w)) AS weight_norm",
        "array_size(filter(weights, w -> w <> 0)) AS n_nonzero",
    )


def fit_pipeline(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the survival model's encoders and classifier on the training split, and score every passenger.

    Unlabelled passengers are also scored; rows with an invalid feature get null scores.
    """
    passengers_df = passengers.read(spark, tables)
    return (
        _fit_survival(passengers_df)
        .score(passengers_df)
        .selectExpr(passengers.KEY, "margin", "probability", "prediction")
    )


def coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return the coefficients of the survival model fitted on the training split."""
    return _fit_survival(passengers.read(spark, tables)).coefficients(spark)


def train_test_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the retention model's train and test accuracy alongside the majority-class baseline."""
    split_df = students.SPLIT.assign(students.complete(students.read(spark, tables)))
    fitted_pipeline = pipeline.fit_pipeline(
        students.SPLIT.train(split_df), students.INPUTS, students.PENALTY
    )
    report_df = metrics.confusion_matrix(
        fitted_pipeline.score(split_df), by=["split_name"]
    )
    return report_df.selectExpr("split_name", "n_rows", "majority_accuracy", "accuracy")


def fit_save_and_score(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit the retention model on the extract, save it to `<output>/model`, then reload it to score the update feed."""
    model_dir = f"{resolve_output_dir(spark, output, 'retention-model')}/model"
    fitted_pipeline = pipeline.fit_pipeline(
        students.labelled(students.read(spark, tables)),
        students.INPUTS,
        students.PENALTY,
    )
    return score_updates(
        students.read_updates(spark, tables),
        model_dir,
        fitted_pipeline.save(spark, model_dir),
    )


def score_updates(
    updates_df: DataFrame, model_dir: str, version: int | None = None
) -> DataFrame:
    """Score updates with a saved model and deduplicate the results. `is_scored` is false if any feature is invalid."""
    scored_df = pipeline.FittedPipeline.load(
        updates_df.sparkSession, model_dir, version
    ).score(updates_df)
    is_scored_expr = "margin IS NOT NULL AS is_scored"
    return scored_df.selectExpr(
        "update_id", students.KEY, is_scored_expr, "probability", "prediction"
    ).distinct()


def misclassified_passengers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the misclassified passengers in the test split, with their predicted survival probability."""
    passengers_df = passengers.read(spark, tables)
    test_df = passengers.SPLIT.test(passengers.complete(passengers_df))
    columns = (
        passengers.KEY,
        "age",
        "sex",
        "pclass",
        passengers.OUTCOME,
        "prediction",
        "probability",
    )
    return metrics.select_misclassified(
        _fit_survival(passengers_df).score(test_df), columns
    )


def refit_after_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the 18 measures' weights 'before' and 'after' upserting the feed, saving both models to `<output>/model`."""
    model_dir = f"{resolve_output_dir(spark, output, 'retention-refit')}/model"
    students_df = select_columns(
        students.read(spark, tables),
        [*students.RECORD_KEY, students.OUTCOME, *students.MEASURES],
    )
    merged_df = upsert(
        students_df,
        students.read_updates(spark, tables),
        students.RECORD_KEY,
        students.UPDATE_ORDER,
    )
    rows = []
    for version, df in (("before", students_df), ("after", merged_df)):
        fitted_pipeline = _fit_on_measures(df, students.MEASURES, students.PENALTY)
        fitted_pipeline.save(spark, model_dir)
        rows += [(version, *row) for row in _weight_rows(fitted_pipeline.model)]
    return create_local_df(spark, rows, f"model_version string, {_WEIGHTS}")


def _read_core_rows(spark: SparkSession, tables: str) -> DataFrame:
    return students.filter_labelled_finite(
        students.read(spark, tables), students.CORE_MEASURES
    )


def _fit_on_measures(
    rows: DataFrame, measures: tuple[str, ...], penalty: Penalty
) -> pipeline.FittedPipeline:
    return pipeline.fit_pipeline(
        students.labelled(rows), FeatureColumns(measures), penalty
    )


def _fit_survival(passengers_df: DataFrame) -> pipeline.FittedPipeline:
    train_df = passengers.SPLIT.train(passengers.complete(passengers_df))
    return pipeline.fit_pipeline(
        train_df, passengers.FEATURE_COLUMNS, passengers.PENALTY
    )


def _fit_svm_weights(
    spark: SparkSession, tables: str, machine: svm.SvmConfig
) -> DataFrame:
    with Examples(_read_core_rows(spark, tables), students.CORE_MEASURES) as examples:
        (model,) = svm.fit_by_descent(examples, [machine])
    rows = [
        (term, weight, model.n_iterations, model.n_rows)
        for term, weight in model.weights.items()
    ]
    return create_local_df(
        spark, rows, "term string, weight double, n_steps int, n_rows bigint"
    )


def _weight_rows(model: LinearModel) -> list[tuple]:
    terms = model.terms() if model.kind == "logistic" else model.weights.items()
    return [(term, weight, model.n_rows, model.objective) for term, weight in terms]
