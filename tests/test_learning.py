"""Tests for the trainers on synthetic data, including hard-to-fit cases, against Spark and brute-force references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.mllib.classification import SVMWithSGD
from pyspark.mllib.regression import LabeledPoint
from pytest import approx

from holdfast.learning import examples as examples_module
from holdfast.learning import newton, svm
from holdfast.learning.examples import Examples
from holdfast.learning.group_effects import fit_group_effects
from holdfast.learning.grouped import fit_per_group
from holdfast.learning.hinge import HingeLoss
from holdfast.learning.log_loss import LossSums
from holdfast.learning.logistic import Candidate, Penalty, fit_logistic
from holdfast.learning.model import ConfusionMatrix, evaluate
from holdfast.learning.online import OnlineLogistic
from holdfast.learning.pipeline import FittedPipeline, fit_pipeline
from holdfast.learning.sampled_svm import fit_by_sampled_descent
from holdfast.learning.tuning import (
    Trial,
    select_best_penalty,
    grid_search,
    build_penalty_grid,
)
from holdfast.operators.encoding import MAX_INLINE_LEVELS
from holdfast.operators.inputs import FeatureColumns
from holdfast.operators.split import HashSplit
from holdfast.sources.storage import Journal
from tests import brute_force
from tests.brute_force import Logistic
from tests.helpers import assert_same_rows

TERMS = ("a", "b", "c", "d")
SVM_CONFIGS = [svm.SvmConfig("svm_l2", 0.01), svm.SvmConfig("svm_l1", 0.05)]


def make_dataset(
    n_rows: int, strength: float = 1.0, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled data with two correlated features, a skewed large-scale feature and a rare indicator."""
    rng = np.random.default_rng(seed)
    a = rng.normal(size=n_rows)
    b = 50 + a + 0.3 * rng.normal(size=n_rows)
    c = rng.lognormal(9, 1.5, n_rows)
    d = rng.random(n_rows) < 0.02
    return np.column_stack([a, b, c, d]), (
        strength * (a + d) + rng.logistic(size=n_rows) > 0
    ).astype(float)


def table(spark, x, y, **extra_columns):
    return spark.createDataFrame(
        pa.table({**dict(zip(TERMS, x.T)), "label": y, **extra_columns})
    ).coalesce(3)


def to_reference_model(model) -> Logistic:
    return Logistic(model.intercept, np.array(list(model.weights.values())))


def test_logistic_weights_match_spark_ml(spark):
    penalties = [Penalty(), Penalty(0.01, 0.1), Penalty(0.1, 0.9), Penalty(0.3, 0.8)]
    df = table(spark, *make_dataset(2000))
    assembled_df = (
        VectorAssembler(inputCols=list(TERMS), outputCol="features")
        .transform(df)
        .coalesce(1)
    )
    with Examples(df, TERMS) as examples:
        for penalty, model in zip(
            penalties,
            fit_logistic(examples, [Candidate(penalty) for penalty in penalties]),
        ):
            estimator = LogisticRegression(
                regParam=penalty.reg, elasticNetParam=penalty.mix, tol=1e-12
            )
            expected = estimator.fit(assembled_df)
            weights = [weight for _, weight in model.terms()]
            assert weights == approx(
                [*expected.coefficients, expected.intercept], rel=1e-3
            )
            assert model.objective == approx(
                expected.summary.objectiveHistory[-1], rel=1e-8
            )
            assert model.n_iterations <= 6


def make_categorical_df(spark, n_rows: int, n_codes: int, n_other_codes: int = 3):
    """Return a DataFrame and its feature columns: one numeric and two categorical, of which `code` is long-tailed."""
    rng = np.random.default_rng(1)
    code = np.where(
        np.arange(n_rows) % 2,
        rng.integers(5, size=n_rows),
        np.arange(n_rows) // 2 % n_codes,
    )
    a = rng.normal(size=n_rows)
    other = rng.integers(n_other_codes, size=n_rows)
    label = (
        a + 2 * np.sin(code) + np.cos(other) + rng.logistic(size=n_rows) > 0
    ).astype(float)
    data = pa.table(
        {"id": np.arange(n_rows), "a": a, "code": code, "other": other, "label": label}
    )
    return spark.createDataFrame(data).coalesce(3), FeatureColumns(
        ("code", "a", "other"), codes=("code", "other")
    )


@pytest.mark.parametrize(
    ("n_other_codes", "error", "most_passes"), [(3, 1e-7, 20), (60, 1e-4, 100)]
)
def test_high_cardinality_grid_search_shares_data_passes(
    spark, monkeypatch, n_other_codes, error, most_passes
):
    df, features = make_categorical_df(spark, 3000, 300, n_other_codes)
    passes = []
    original_total = Examples.total
    split = HashSplit("id", 0.7, seed=2)
    monkeypatch.setattr(
        Examples,
        "total",
        lambda *args, **kwargs: passes.append(1) or original_total(*args, **kwargs),
    )
    result = grid_search(
        df, features, build_penalty_grid(range(1, 11), range(10, 91, 10)), split
    )
    assert len(passes) <= most_passes

    full_pdf, train_pdf, val_pdf = (
        subset_df.toPandas() for subset_df in (df, split.train(df), split.test(df))
    )
    x, val_x = (
        brute_force.encode(train_pdf, pdf, features.columns, features.codes)
        for pdf in (train_pdf, val_pdf)
    )
    for trial in result.trials[::22]:
        hyperparams = trial.penalty.reg, trial.penalty.mix
        reference_model = Logistic.fit(x, train_pdf.label, *hyperparams)
        assert trial.objective == approx(
            reference_model.objective(x, train_pdf.label, *hyperparams), rel=error
        )
        assert trial.result.accuracy == approx(
            reference_model.accuracy(val_x, val_pdf.label), abs=0.005
        )
    x = brute_force.encode(full_pdf, full_pdf, features.columns, features.codes)
    weights = dict(result.pipeline.coefficients(spark).collect())
    rebuilt_model = Logistic(
        weights["intercept"], np.array([weights[term] for term in x.columns])
    )
    assert [
        row.margin for row in result.pipeline.score(df).orderBy("id").collect()
    ] == approx(rebuilt_model.margins(x))
    assert result.training_result.accuracy == rebuilt_model.accuracy(x, full_pdf.label)


def test_model_with_14000_categories_satisfies_optimality_conditions(spark, tmp_path):
    df, features = make_categorical_df(spark, 56_000, 14_000)
    fit_pipeline(df, features, Penalty(0.01, 0.1)).save(spark, str(tmp_path))
    pipeline = FittedPipeline.load(spark, str(tmp_path))
    pdf = pipeline.score(df).toPandas()
    counts = np.bincount(pdf.code)[:-1]
    stddevs = np.sqrt(counts * (1 - counts / 56_000) / 55_999)
    weights = (
        np.array([pipeline.model.weights[f"code={code}"] for code in range(13_999)])
        * stddevs
    )
    gradient = (
        np.bincount(pdf.code, pdf.probability - pdf.label)[:-1] / 56_000 / stddevs
        + 0.009 * weights
    )
    assert weights.any() and newton.soft_threshold(weights - gradient, 0.001) == approx(
        weights, abs=1e-6
    )


def test_reports_non_convergence_at_max_iterations(spark, caplog):
    with Examples(table(spark, *make_dataset(500, strength=5)), TERMS) as examples:
        (capped_fit,), (full_fit,) = (
            fit_logistic(examples, [Candidate()], max_iter) for max_iter in (1, 100)
        )
    assert (capped_fit.converged, full_fit.converged) == (
        False,
        True,
    ) and "did not converge" in caplog.text


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.integers(3, 60),
    st.integers(0, 10**6),
    st.sampled_from([0.01, 0.1]),
    st.sampled_from([0.0, 0.1, 0.95, 1.0]),
)
def test_newton_solver_reaches_optimum_on_small_datasets(n_rows, seed, reg, mix):
    x, y = make_dataset(n_rows, strength=3, seed=seed)
    x, y[:2] = np.column_stack([x, x[:, 0]]), (0, 1)
    design = np.vstack([np.ones(n_rows), brute_force.standardise(x).T])
    l1, l2 = (penalty_weights[None] for penalty_weights in Penalty(reg, mix).charges(5))
    result = newton.minimise(
        lambda p, _: LossSums.of(p, design, y).packed() / n_rows,
        0 * l1,
        l1,
        l2,
        100,
        1e-7,
    )
    assert result.objectives[0] == approx(
        Logistic.fit(x, y, reg, mix).objective(x, y, reg, mix), rel=1e-6
    )


def test_rescaling_a_feature_only_rescales_its_weight(spark):
    x, y = make_dataset(500)
    baseline, scaled = (
        fit_pipeline(
            table(spark, features, y), FeatureColumns(TERMS), Penalty(0.01, 0.1)
        ).model
        for features in (x, x * [1e9, 1, 1, 1] + [0, 1e9, 0, 0])
    )
    assert (scaled.objective, scaled.weights["a"] * 1e9) == approx(
        (baseline.objective, baseline.weights["a"]), rel=1e-6
    )


@pytest.mark.parametrize("labels", ["separable", "all ones", "all zeros"])
def test_separable_or_single_class_data_gives_finite_model_with_perfect_accuracy(
    spark, labels
):
    x, _ = make_dataset(200)
    y = {
        "separable": x[:, 0] > 0,
        "all ones": np.ones(200),
        "all zeros": np.zeros(200),
    }[labels].astype(float)
    model = fit_pipeline(table(spark, x, y), FeatureColumns(TERMS), Penalty()).model
    assert to_reference_model(model).accuracy(x, y) == 1
    assert 0 <= model.objective < 1e-6


def test_rejects_null_features(spark):
    df = table(spark, *make_dataset(10)).selectExpr("label", "IF(a > 0, a, NULL) AS a")
    with Examples(df, ["a"]) as examples, pytest.raises(ValueError, match="finite"):
        fit_logistic(examples, [Candidate()])


def test_tree_aggregation_merges_many_partial_results(spark, monkeypatch):
    monkeypatch.setattr(examples_module, "FAN_IN", 3)
    x, y = make_dataset(1000)
    with Examples(table(spark, x, y).repartition(20), TERMS) as examples:
        moments = examples.moments()
    assert (moments.n_rows, moments.scaling.deviation) == (
        1000,
        approx(x.std(axis=0, ddof=1)),
    )


def test_hinge_probe_driver_result_size_does_not_grow_with_task_count(
    spark, monkeypatch
):
    x, y = make_dataset(6000)
    df = table(spark, x, y)
    points = np.random.default_rng(0).normal(size=(192, len(TERMS)))
    signed_x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1) * (2 * y - 1)[:, None]
    result_sizes = []
    original_collect = type(df).collect

    def collect_spy(partials_df):
        rows = original_collect(partials_df)
        result_sizes.append(sum(len(row.sums) for row in rows))
        return rows

    for n_tasks in (4, 16):
        with Examples(
            df.repartition(n_tasks), TERMS
        ) as examples, monkeypatch.context() as patch:
            hinge = HingeLoss(examples, examples.moments().scaling)
            patch.setattr(type(df), "collect", collect_spy)
            hinge.probe(points)
        for point in points:
            evaluation = hinge.at(point)
            assert evaluation.is_exact and evaluation.pull == approx(
                (signed_x @ point < 1) @ signed_x / len(y)
            )
    assert len(result_sizes) == 2 and result_sizes[1] < 1.05 * result_sizes[0]


def test_fit_is_unchanged_after_cache_is_cleared(spark):
    with Examples(table(spark, *make_dataset(1000)), TERMS) as examples:
        expected = fit_logistic(examples, [Candidate()])
        spark.catalog.clearCache()
        assert fit_logistic(examples, [Candidate()]) == expected


@pytest.mark.parametrize("bundle_rows", [100, 10_000], ids=["in place", "in bundles"])
def test_per_group_fit_reaches_optimum_for_any_group_size(spark, bundle_rows):
    x, y = make_dataset(1500)
    names = np.array(
        ["hot"] * 600
        + ["warm"] * 200
        + ["pure"] * 150
        + [f"tiny{n % 90}" for n in range(550)]
    )
    y[names == "pure"] = 1
    df = table(spark, x, y, name=names)
    result = fit_per_group(df, "name", TERMS, Penalty(0.01, 0.1), bundle_rows).collect()
    assert sorted(row.name for row in result) == sorted(
        name for name in set(names) if np.ptp(y[names == name])
    )
    for name, n_rows, n_positive, intercept, *weights, objective in result:
        group_data = x[names == name], y[names == name]
        assert (n_rows, n_positive) == (len(group_data[1]), group_data[1].sum())
        assert objective == approx(
            Logistic(intercept, np.array(weights)).objective(*group_data)
        )
        assert objective == approx(Logistic.fit(*group_data).objective(*group_data))


def test_in_place_and_bundled_fits_match_with_extreme_feature_value(spark):
    x, y = make_dataset(400)
    x[0, 2] = 1e200
    df = table(spark, x, y, name=np.arange(400) % 2)
    result_dfs = (
        fit_per_group(df, "name", TERMS, Penalty(0.01, 0.1), bundle_rows)
        for bundle_rows in (10, 1000)
    )
    in_place, bundled = (sorted(result_df.collect()) for result_df in result_dfs)
    assert np.array(in_place) == approx(np.array(bundled), rel=1e-4, abs=0)
    scaled_data = x[::2] * [1, 1, 1e-200, 1], y[::2]
    assert bundled[0].w_c != 0 and bundled[0].objective == approx(
        Logistic.fit(*scaled_data).objective(*scaled_data)
    )


@pytest.mark.parametrize("n_groups", [1, 2, 150])
def test_group_effects_match_one_hot_encoded_fit(spark, n_groups):
    x, _ = make_dataset(1500)
    rng = np.random.default_rng(1)
    groups = np.where(rng.random(1500) < 0.33, 0, rng.integers(n_groups, size=1500))
    x[:, 0] += np.cos(groups)
    y = (x[:, 0] + 3 * np.sin(groups) + rng.logistic(size=1500) > 0).astype(float)
    fitted = fit_group_effects(
        table(spark, x, y, key=groups), "key", TERMS, Penalty(0.01, 0.1)
    )
    effects = sorted(fitted.effects.collect())
    encoded_x = np.column_stack([x, groups[:, None] == np.unique(groups)])
    weights = [*fitted.model.weights.values(), *(row.weight for row in effects)]
    rebuilt_model = Logistic(fitted.model.intercept, np.array(weights))
    assert [row.n_rows for row in effects] == encoded_x[:, 4:].sum(
        axis=0
    ).tolist() and fitted.model.converged
    assert fitted.model.objective == approx(
        rebuilt_model.objective(encoded_x, y), rel=1e-12
    )
    assert fitted.model.objective == approx(
        Logistic.fit(encoded_x, y).objective(encoded_x, y), rel=1e-6
    )


def test_best_penalty_breaks_ties_by_lowest_reg_then_mix():
    penalties = [
        Penalty(0.02, 0.1),
        Penalty(0.01, 0.9),
        Penalty(0.01, 0.5),
        Penalty(0.005, 0.1),
    ]
    correct_counts = [(1, 2), (2, 1), (3, 0), (1, 1)]
    trials = [
        Trial(penalty, fold, 0, None, ConfusionMatrix(tp=n, fn=10 - n))
        for penalty, fold_counts in zip(penalties, correct_counts)
        for fold, n in enumerate(fold_counts)
    ]
    assert select_best_penalty(trials) == Penalty(0.01, 0.5)


@pytest.mark.parametrize("n_texts", [5, 2 * MAX_INLINE_LEVELS])
def test_reloaded_pipeline_scores_match_original(spark, tmp_path, n_texts):
    ids = np.arange(1500)
    df = table(
        spark,
        *make_dataset(1500),
        id=ids,
        text=(ids % n_texts).astype(str),
        code=ids % 5 - 1,
    )
    pipeline = fit_pipeline(
        df,
        FeatureColumns(("text", "code", "a"), ("code",), ("text",)),
        Penalty(0.001, 0.1),
    )
    assert [pipeline.save(spark, str(tmp_path)) for _ in range(2)] == [0, 1]
    scored_df = FittedPipeline.load(spark, str(tmp_path), version=0).score(df)
    assert scored_df.columns == [*df.columns, "margin", "probability", "prediction"]
    assert scored_df.where("(margin IS NULL) <> (code < 0)").isEmpty()
    assert_same_rows(scored_df.collect(), pipeline.score(df).collect())


def test_svm_gradient_descent_matches_spark_mllib(spark):
    x, y = make_dataset(3000)
    x = brute_force.standardise(x)
    points_rdd = spark.sparkContext.parallelize(
        [LabeledPoint(label, row) for row, label in zip(x, y)], 1
    )
    with Examples(table(spark, x, y), TERMS) as examples:
        for config, model in zip(
            SVM_CONFIGS, svm.fit_by_descent(examples, SVM_CONFIGS, standardise=False)
        ):
            expected = SVMWithSGD.train(
                points_rdd,
                regParam=config.reg,
                regType=config.kind.removeprefix("svm_"),
            )
            assert list(model.weights.values()) == approx(
                list(expected.weights), rel=1e-9
            )


@pytest.mark.parametrize("standardise", [True, False])
@pytest.mark.parametrize("shape", ["smooth", "a third are copies", "few distinct rows"])
def test_svm_lookahead_matches_sequential_gradient_descent(spark, shape, standardise):
    x, y = make_dataset(60_000)
    if shape == "a third are copies":
        x[::3], y[::3] = x[1], y[1]
    if shape == "few distinct rows":
        x = (x > np.median(x, axis=0)).astype(float)
    with Examples(table(spark, x, y), TERMS) as examples:
        models = svm.fit_by_descent(examples, SVM_CONFIGS, standardise, tol=0)
    x = brute_force.standardise(x) if standardise else x
    for config, model in zip(SVM_CONFIGS, models):
        weight_history = brute_force.svm_path(x, y, config.kind, config.reg, tol=0)
        assert list(model.weights.values()) == approx(weight_history[-1], rel=1e-8)


def test_svm_trained_on_standardised_features_scores_raw_rows(spark):
    x, y = make_dataset(300)
    df = table(spark, x, y)
    with Examples(df, TERMS) as examples:
        (model,) = svm.fit_by_descent(examples, SVM_CONFIGS[:1])
        (result,) = evaluate(examples, [model])[examples_module.ALL]
    margins = brute_force.standardise(x) @ list(model.weights.values())
    assert [row.margin for row in model.score(df).collect()] == approx(margins)
    assert result.accuracy == np.mean((margins > 0) == y)


def test_trace_resumed_from_checkpoint_matches_uninterrupted_run(spark, tmp_path):
    x, y = make_dataset(5000)
    journal = Journal(spark, str(tmp_path / "stopped"))
    with Examples(table(spark, x, y), TERMS) as examples:
        expected = svm.trace_descent(
            examples, SVM_CONFIGS, Journal(spark, str(tmp_path / "whole"))
        )
        svm.trace_descent(examples, SVM_CONFIGS, journal, n_steps=37)
        assert journal.numbers() == [10, 20, 30, 37]
        assert_same_rows(svm.trace_descent(examples, SVM_CONFIGS, journal), expected)
        assert_same_rows(svm.trace_descent(examples, SVM_CONFIGS, journal), expected)
    with Examples(table(spark, x, 1 - y), TERMS) as other_examples, pytest.raises(
        ValueError, match="other rows"
    ):
        svm.trace_descent(other_examples, SVM_CONFIGS, journal)


@pytest.mark.parametrize("strength", [0, 1, 50])
def test_svm_solvers_approach_optimum_on_weak_and_strong_signals(spark, strength):
    x, y = make_dataset(20_000, strength)
    min_objective = brute_force.svm_minimum(brute_force.standardise(x), y)
    df = table(spark, x, y)
    with Examples(df, TERMS) as examples:
        assert svm.fit_to_optimum(examples, reg=0.01).objective == approx(
            min_objective, rel=1e-4
        )
    assert fit_by_sampled_descent(df, TERMS, reg=0.01).objective == approx(
        min_objective, rel=0.02
    )


@pytest.mark.parametrize("order", ["as drawn", "by label", "by feature"])
def test_online_learning_approaches_optimum_for_any_row_order(spark, order):
    x, y = make_dataset(4000)
    indices = np.argsort(
        {"as drawn": np.arange(4000), "by label": y, "by feature": x[:, 2]}[order],
        kind="stable",
    )
    learner = OnlineLogistic.untrained(TERMS)
    for batch in np.split(indices, [0, 1, 3, 50, 1000, 1900, 3000]):
        with Examples(table(spark, x[batch], y[batch]), TERMS) as examples:
            learner = OnlineLogistic.from_json(learner.learn(examples).to_json())
    assert learner.model.n_rows == 4000
    min_objective = Logistic.fit(x, y, reg=0).objective(x, y, reg=0)
    assert (
        to_reference_model(learner.model).objective(x, y, reg=0) < min_objective + 0.01
    )


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("n_rows", [150, 1500, 20_000])
def test_sampled_descent_meets_error_bound_on_separable_data_of_any_size(
    spark, n_rows, seed
):
    x, _ = make_dataset(n_rows, seed=seed)
    y = (x[:, 1] > x[:, 1].mean()).astype(float)
    model = fit_by_sampled_descent(table(spark, x, y), TERMS, reg=0.01, seed=seed)
    x = brute_force.standardise(x)
    weights = np.array([*model.weights.values()])
    assert model.converged and model.objective == approx(
        brute_force.svm_objective(x, y, weights)
    )
    assert model.objective <= 1.02 * brute_force.svm_minimum(x, y)


@pytest.mark.parametrize("order", ["by label", "by feature"])
def test_online_learning_handles_sorted_separable_data_larger_than_its_buffer(
    spark, order
):
    x, y = make_dataset(60_000, strength=100)
    learner = OnlineLogistic.untrained(TERMS)
    for batch in np.split(
        np.argsort(y if order == "by label" else x[:, 0], kind="stable"), 6
    ):
        with Examples(table(spark, x[batch], y[batch]), TERMS) as examples:
            learner = learner.learn(examples)
    assert learner.memory.table.shape[1] < len(y) / 5
    true_model_objective = Logistic(0.0, np.array([100, 0, 0, 100])).objective(
        x, y, reg=0
    )
    assert (
        to_reference_model(learner.model).objective(x, y, reg=0)
        < true_model_objective + 0.005
    )
