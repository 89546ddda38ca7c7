"""Jobs that fit many models to compare hyperparameters, years, schools or features. A job's models share data scans."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.learning import tuning
from holdfast.learning.examples import Examples
from holdfast.learning.grouped import fit_per_group
from holdfast.learning.logistic import Candidate, Penalty, fit_logistic
from holdfast.learning.model import evaluate
from holdfast.operators.impute import impute_mean
from holdfast.operators.inputs import FeatureColumns
from holdfast.plans import passengers, students
from holdfast.sources.storage import resolve_output_dir
from holdfast.sources.tables import create_local_df

__all__ = [
    "grid_search",
    "cross_validate",
    "best_params",
    "regularization_path",
    "per_school_models",
    "next_year_backtest",
    "missing_value_comparison",
    "input_group_ablation",
]

FOLD_SEED = 3
FOLD_GRID = tuning.build_penalty_grid((1, 5, 10), (10, 50, 90))
PATH_GRID = tuning.build_penalty_grid(range(1, 11), (90,))

_FIGURES = "objective double, accuracy double"


def grid_search(spark: SparkSession, tables: str) -> DataFrame:
    """Report validation accuracy for the retention model's 90-point penalty grid, and flag the best candidate."""
    train_df = students.SPLIT.train(students.labelled(students.read(spark, tables)))
    search = tuning.grid_search(
        train_df, students.INPUTS, students.GRID, students.VALIDATION, refit=False
    )
    rows = [
        (
            *_penalty_percents(t.penalty),
            t.n_fit,
            t.result.n_rows,
            t.objective,
            t.result.accuracy,
            t.penalty == search.best,
        )
        for t in search.trials
    ]
    schema = f"reg_pct int, mix_pct int, n_fit bigint, n_validation bigint, {_FIGURES}, is_best boolean"
    return create_local_df(spark, rows, schema)


def cross_validate(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Tune the survival model's penalty by three-fold cross-validation, returning one row per penalty and fold.

    The model is refitted on all folds with the best penalty and saved to `<output>/model`.
    """
    complete_df = passengers.complete(passengers.read(spark, tables))
    search = tuning.cross_validate(
        complete_df, passengers.FEATURE_COLUMNS, FOLD_GRID, passengers.KEY, FOLD_SEED
    )
    search.pipeline.save(
        spark, f"{resolve_output_dir(spark, output, 'survival-folds')}/model"
    )
    rows = [
        (
            *_penalty_percents(t.penalty),
            t.held_out,
            t.result.n_rows,
            t.objective,
            t.result.accuracy,
            t.penalty == search.best,
        )
        for t in search.trials
    ]
    return create_local_df(
        spark,
        rows,
        f"reg_pct int, mix_pct int, fold int, n_test bigint, {_FIGURES}, is_best boolean",
    )


def best_params(spark: SparkSession, tables: str) -> DataFrame:
    """Return the best survival hyperparameters of the 180-point grid as `param` and `value`; booleans are 1 or 0."""
    train_df = passengers.SPLIT.train(
        passengers.complete(passengers.read(spark, tables))
    )
    model = tuning.grid_search(
        train_df,
        passengers.FEATURE_COLUMNS,
        passengers.PENALTY_GRID,
        passengers.VALIDATION_SPLIT,
    ).pipeline.model
    params = {**model.settings, "threshold": model.threshold}
    return create_local_df(
        spark,
        ((name, float(value)) for name, value in params.items()),
        "param string, value double",
    )


def regularization_path(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each measure's weight as a mostly-L1 elastic net penalty increases from 1% to 10%.

    `scaled_weight` is the weight per standard deviation of the measure, which makes measures comparable.
    """
    with Examples(_read_finite_rows(spark, tables), students.MEASURES) as examples:
        models = fit_logistic(examples, [Candidate(penalty) for penalty in PATH_GRID])
        stddevs = dict(
            zip(examples.terms, examples.moments().scaling.deviation.tolist())
        )
    rows = [
        (
            _penalty_percents(penalty)[0],
            term,
            weight,
            weight * stddevs[term] if term in stddevs else None,
            model.n_rows,
            model.objective,
        )
        for penalty, model in zip(PATH_GRID, models)
        for term, weight in model.terms()
    ]
    schema = "reg_pct int, term string, weight double, scaled_weight double, n_rows bigint, objective double"
    return create_local_df(spark, rows, schema)


def per_school_models(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a separate retention model on the five core measures for each school that has both label classes."""
    labelled_df = students.filter_labelled_finite(
        students.read(spark, tables), students.CORE_MEASURES
    )
    models_df = fit_per_group(
        labelled_df, students.SCHOOL, students.CORE_MEASURES, students.PENALTY
    )
    return models_df.withColumnRenamed("n_positive", "n_retained")


def next_year_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest the retention model with an expanding window: test on each year after training on all earlier years."""
    dated_df = _read_finite_rows(spark, tables).filter(f"{students.YEAR} IS NOT NULL")
    with Examples(dated_df, students.MEASURES, part=students.YEAR) as examples:
        years = sorted(examples.moments_by_part)
        train_years = {year: tuple(years[:index]) for index, year in enumerate(years)}
        train_years = {
            year: window
            for year, window in train_years.items()
            if examples.moments(window).has_both_labels
        }
        models = fit_logistic(
            examples,
            [Candidate(students.PENALTY, window) for window in train_years.values()],
        )
        results = evaluate(examples, models, list(train_years))
    rows = []
    for index, (year, model) in enumerate(zip(train_years, models)):
        result = results[year][index]
        rows.append(
            (
                year,
                model.n_rows,
                result.n_rows,
                model.objective,
                result.accuracy,
                result.majority_accuracy,
            )
        )
    schema = f"test_year int, n_train bigint, n_test bigint, {_FIGURES}, majority_accuracy double"
    return create_local_df(spark, rows, schema)


def missing_value_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare dropping incomplete training rows with imputing training means, on the same imputed test set."""
    split_df = students.SPLIT.assign(students.labelled(students.read(spark, tables)))
    is_complete = FeatureColumns(students.MEASURES).all_valid()
    role_expr = f"CASE WHEN split_name = 'test' THEN 'test' WHEN {is_complete} THEN 'complete' ELSE 'filled' END AS role"
    tagged_df = split_df.selectExpr("label", role_expr, *students.MEASURES)
    imputed_df = impute_mean(
        tagged_df,
        students.MEASURES,
        fit_on=students.SPLIT.train(split_df),
        keep_type=False,
    )
    strategies = {"drop": ("complete",), "impute": ("complete", "filled")}
    with Examples(imputed_df, students.MEASURES, part="role") as examples:
        models = fit_logistic(
            examples,
            [Candidate(students.PENALTY, parts) for parts in strategies.values()],
        )
        results = evaluate(examples, models, ["test"])["test"]
    rows = [
        (strategy, model.n_rows, result.n_rows, model.objective, result.accuracy)
        for strategy, model, result in zip(strategies, models, results)
    ]
    return create_local_df(
        spark, rows, f"strategy string, n_train bigint, n_test bigint, {_FIGURES}"
    )


def input_group_ablation(spark: SparkSession, tables: str) -> DataFrame:
    """Refit the retention model without each feature group to measure its contribution; 'none' is the full baseline."""
    groups = {"none": (), **students.MEASURE_GROUPS}
    candidates = [
        Candidate(
            students.PENALTY,
            ("train",),
            tuple(m for m in students.MEASURES if m not in excluded),
        )
        for excluded in groups.values()
    ]
    with Examples(
        students.SPLIT.assign(_read_finite_rows(spark, tables)),
        students.MEASURES,
        part="split_name",
    ) as examples:
        models = fit_logistic(examples, candidates)
        results = evaluate(examples, models, ["test"])["test"]
    rows = [
        (
            group,
            len(model.weights),
            model.n_rows,
            result.n_rows,
            model.objective,
            result.accuracy,
        )
        for group, model, result in zip(groups, models, results)
    ]
    return create_local_df(
        spark,
        rows,
        f"left_out string, n_features int, n_train bigint, n_test bigint, {_FIGURES}",
    )


def _read_finite_rows(spark: SparkSession, tables: str) -> DataFrame:
    return students.filter_labelled_finite(
        students.read(spark, tables), students.MEASURES
    )


def _penalty_percents(penalty: Penalty) -> tuple[int, int]:
    return round(100 * penalty.reg), round(100 * penalty.mix)
