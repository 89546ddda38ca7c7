"""Tests for the model training jobs against brute-force reference fits on the same data."""

import shutil

import numpy as np
import pytest
from pytest import approx

from holdfast.plans import evaluation, experiments, training, workflows
from holdfast.plans.ingest_sql import MERGE_STUDENT_UPDATES
from holdfast.plans.students_sql import (
    CATEGORICAL_COLUMNS,
    COMPLETE_STUDENTS,
    CORE_MEASURES,
    CORE_IMPUTED,
    CORE_FINITE,
    HAS_FINAL_OUTCOME,
    FEATURE_COLUMNS,
    LABEL,
    LABELLED,
    MEASURES,
    hash_bucket,
    valid,
)
from holdfast.sources.storage import Journal
from holdfast.sources.versioned import VersionedTable
from holdfast.streaming.learning import stream_online_logistic
from tests import brute_force
from tests.brute_force import Logistic
from tests.helpers import query_to_pandas

ALL_FINITE = " AND ".join(map(valid, MEASURES))
SPLIT_FLAGS = f"{hash_bucket(1)} < 7000 AS trains, {hash_bucket(2)} < 7000 AS fits"
CORE_ROWS = f"SELECT * FROM {LABELLED} WHERE {CORE_FINITE}"
MEASURED_ROWS = f"SELECT *, {SPLIT_FLAGS} FROM {LABELLED} WHERE {ALL_FINITE}"
COMPLETE_ROWS = f"SELECT *, {SPLIT_FLAGS} FROM {COMPLETE_STUDENTS}"
PASSENGER_ROWS = f"""
SELECT *, survived AS label, {hash_bucket(1, "passengerid")} < 8000 AS trains, {hash_bucket(2, "passengerid")} < 7000 AS fits,
       ('0x' || md5('3:' || passengerid)[:8])::BIGINT % 3 AS fold
FROM passengers WHERE survived IN (0, 1) AND pclass >= 0 AND sex <> '' AND isfinite(age + sibsp + parch + fare)"""


def encode_students(fitted, rows):
    return brute_force.encode(
        fitted, rows, FEATURE_COLUMNS, CATEGORICAL_COLUMNS, ["special_education"]
    )


def encode_passengers(fitted, rows):
    return brute_force.encode(
        fitted,
        rows,
        ["pclass", "sex", "age", "sibsp", "parch", "fare"],
        ["pclass"],
        ["sex"],
    )


def model_from_rows(rows, terms) -> Logistic:
    weights = {row.term: row.weight for row in rows}
    assert sorted(row.term for row in rows) == sorted([*terms, "intercept"])
    return Logistic(weights["intercept"], np.array([weights[term] for term in terms]))


def assert_minimises_objective(rows, x, y, reg=0.01, mix=0.1):
    objective = model_from_rows(rows, x.columns).objective(x, y, reg, mix)
    assert objective == approx(
        Logistic.fit(x, y, reg, mix).objective(x, y, reg, mix), rel=1e-7
    )
    assert [(row.n_rows, row.objective) for row in rows] == [
        (len(y), approx(objective, rel=1e-8))
    ] * len(rows)


def assert_trial_matches_reference(
    row, train_x, train_y, test_x, test_y, reg=0.01, mix=0.1
):
    reference = Logistic.fit(train_x, train_y, reg, mix)
    assert row.objective == approx(
        reference.objective(train_x, train_y, reg, mix), rel=1e-7
    )
    assert row.accuracy == approx(
        reference.accuracy(test_x, test_y), abs=1.01 / len(test_y)
    )


@pytest.mark.parametrize(
    ("job", "rows_sql", "encode", "mixes"),
    [
        (
            workflows.survival_model_job,
            PASSENGER_ROWS,
            encode_passengers,
            range(10, 96, 5),
        ),
        (
            workflows.retention_model_job,
            COMPLETE_ROWS,
            encode_students,
            range(10, 91, 10),
        ),
    ],
    ids=["survival", "retention"],
)
def test_tuning_job_selects_and_refits_best_candidate(
    spark, tables, job, rows_sql, encode, mixes
):
    rows = query_to_pandas(tables, rows_sql)
    train = rows[rows.trains]
    test = rows[~rows.trains]
    fit = train[train.fits]
    validation = train[~train.fits]
    fit_x = encode(fit, fit)
    validation_x = encode(fit, validation)
    grid = [(reg / 100, mix / 100) for reg in range(1, 11) for mix in mixes]
    best_params = max(
        grid,
        key=lambda p: Logistic.fit(fit_x, fit.label, *p).accuracy(
            validation_x, validation.label
        ),
    )

    result = job(spark, tables).collect()
    x = encode(train, train)
    model = model_from_rows(result, x.columns)
    min_objective = Logistic.fit(x, train.label, *best_params).objective(
        x, train.label, *best_params
    )
    assert model.objective(x, train.label, *best_params) == approx(
        min_objective, rel=1e-7
    )
    assert not model.weights[x.nunique() == 1].any()
    accuracies = model.accuracy(x, train.label), model.accuracy(
        encode(train, test), test.label
    )
    assert {tuple(row)[2:] for row in result} == {
        (*best_params, len(train), len(test), *accuracies)
    }


def test_classifier_comparison(spark, tables):
    columns = f"label, {hash_bucket(11)} < 7000 AS trains, {CORE_IMPUTED}"
    rows = query_to_pandas(
        tables, f"SELECT {columns} FROM {LABELLED} WHERE studentid NOTNULL"
    )
    train = rows[rows.trains]
    test = rows[~rows.trains]
    logistic = Logistic.fit(train[CORE_MEASURES], train.label, reg=0)
    expected = {
        "logistic": (0.5, 0.0, logistic),
        "svm_l2": (
            0.5,
            0.5,
            Logistic(
                0.0,
                brute_force.svm_path(train[CORE_MEASURES], train.label, "svm_l2", 0.01)[
                    -1
                ],
            ),
        ),
        "svm_l1": (
            0.0,
            0.0,
            Logistic(
                0.0,
                brute_force.svm_path(train[CORE_MEASURES], train.label, "svm_l1", 0.05)[
                    -1
                ],
            ),
        ),
    }
    result = workflows.classifier_comparison_job(spark, tables).collect()
    assert [row.model for row in result] == list(expected)
    for row, (threshold, cutoff, model) in zip(result, expected.values()):
        is_correct = (model.margins(test[CORE_MEASURES]) > cutoff) == test.label
        assert (row.n_train, row.n_test, row.threshold) == (
            len(train),
            len(test),
            threshold,
        )
        assert row[4:10] == approx(
            [model.intercept, *model.weights],
            rel=1e-4 if row.model == "logistic" else 1e-9,
        )
        assert (row.accuracy, row.auc) == approx(
            (is_correct.mean(), is_correct.groupby(test.label).mean().mean())
        )


def test_model_summary_matches_classifier_comparison(spark, awkward):
    comparison = workflows.classifier_comparison_job(spark, awkward).collect()
    expected = [
        (row.model, approx(row.intercept), 5, 2, row.threshold) for row in comparison
    ]
    assert workflows.model_summary(spark, awkward).collect() == expected


def test_saved_models_match_classifier_comparison_and_can_be_evaluated(
    spark, awkward, tmp_path
):
    holdout_filter = f"studentid NOTNULL AND {hash_bucket(11)} >= 7000"
    rows = query_to_pandas(
        awkward, f"SELECT label, {CORE_IMPUTED} FROM {LABELLED} WHERE {holdout_filter}"
    )
    result = workflows.stored_rivals_job(
        spark, awkward, str(tmp_path / "output")
    ).collect()
    for row, expected in zip(
        result,
        workflows.classifier_comparison_job(spark, awkward).collect(),
        strict=True,
    ):
        assert (
            *row[:3],
            row.threshold,
            row.intercept,
            *row[5:11],
            row.auc_label,
        ) == approx(tuple(expected))
        margins = sum(
            (
                rows[measure] * weight
                for measure, weight in zip(CORE_MEASURES, row[5:10])
            ),
            row.intercept,
        )
        assert row.auc_score == approx(brute_force.auc(margins, rows.label))

    shutil.copytree(f"{awkward}/students.parquet", tmp_path / "students.parquet")
    scorecards_path = VersionedTable(spark, f"{tmp_path}/output/scorecards").location()
    shutil.copytree(scorecards_path, tmp_path / "scorecards.parquet")
    assert (
        evaluation.roc_auc(spark, str(tmp_path)).where("auc_score IS NOT NULL").count()
        == 3
    )
    assert list(Journal(spark, f"{tmp_path}/output/fill_means").last()) == CORE_MEASURES


def test_svm_tuning(spark, tables, tmp_path):
    rows = query_to_pandas(tables, MEASURED_ROWS)

    def run_trial(train, test, kind: str, reg_pct: int) -> tuple[int, float]:
        x, test_x = (split[MEASURES].to_numpy(float) for split in (train, test))
        path = brute_force.svm_path(
            brute_force.standardise(x), train.label, kind, reg_pct / 100
        )
        weights = path[-1] / np.where(
            brute_force.sample_stddevs(x) > 0, brute_force.sample_stddevs(x), np.inf
        )
        return len(path), brute_force.auc((test_x * weights).sum(axis=1), test.label)

    result = workflows.svm_tuning_job(spark, tables, str(tmp_path)).collect()
    assert [row[:2] for row in result] == [
        (kind, pct) for pct in range(1, 11) for kind in ("svm_l1", "svm_l2")
    ]
    for row in result:
        assert row[2:4] == approx(
            run_trial(
                rows[rows.trains & rows.fits], rows[rows.trains & ~rows.fits], *row[:2]
            )
        )
    best = max(result, key=lambda row: row.validation_auc)
    assert [row for row in result if row.is_best or row.test_auc is not None] == [best]
    assert best.test_auc == approx(
        run_trial(rows[rows.trains], rows[~rows.trains], *best[:2])[1]
    )
    settings = Journal(spark, f"{tmp_path}/reports").last()["settings"]
    assert settings.keys() == {
        "learner",
        "reg",
        "max_iter",
        "tol",
        "fit_intercept",
        "standardise",
        "tuning_metric",
    }


def test_school_effects(spark, tables):
    rows = query_to_pandas(tables, f"{MEASURED_ROWS} AND schoolid NOTNULL")
    indicators = {
        f"schoolid={school}": rows.schoolid == school for school in set(rows.schoolid)
    }
    x = np.column_stack([rows[MEASURES], *indicators.values()])
    result = workflows.school_effects_job(spark, tables).collect()
    objective = model_from_rows(result, [*MEASURES, *indicators]).objective(
        x, rows.label
    )
    assert objective == approx(
        Logistic.fit(x, rows.label).objective(x, rows.label), rel=1e-6
    )
    row_counts = {term: indicator.sum() for term, indicator in indicators.items()}
    assert [row[2:] for row in result] == [
        (row_counts.get(row.term, len(rows)), approx(objective)) for row in result
    ]


def test_retention_forecast(spark, tables, tmp_path):
    rows = query_to_pandas(
        tables,
        f"SELECT *, coalesce({HAS_FINAL_OUTCOME}, false) AS decided, {LABEL} AS label FROM students",
    )
    x = rows[MEASURES].astype(float).replace([np.inf, -np.inf], np.nan)
    x = x.fillna(x[rows.decided].mean())
    rows["chance"] = Logistic.fit(
        x[rows.decided], rows.label[rows.decided]
    ).probabilities(x)
    cohort_keys = ["schoolid", "label_school_start_cal_year"]
    probabilities = (
        rows[rows.retained_completed_sy == "PENDING"]
        .groupby([*cohort_keys, "studentid"])
        .chance.mean()
    )
    expected = (
        probabilities.groupby(cohort_keys)
        .agg(["count", "sum", "mean"])
        .reset_index()
        .to_numpy(float)
    )
    result = workflows.retention_forecast_job(spark, tables, str(tmp_path))
    assert len(expected) and np.array(sorted(result.collect())) == approx(
        expected, rel=1e-3
    )
    assert VersionedTable(spark, f"{tmp_path}/chances").read().count() == len(
        probabilities
    )


def test_coefficient_significance(spark, tables):
    rows = query_to_pandas(tables, CORE_ROWS)
    model = Logistic.fit(rows[CORE_MEASURES], rows.label, reg=0)
    x = np.column_stack([np.ones(len(rows)), rows[CORE_MEASURES]])
    p = model.probabilities(rows[CORE_MEASURES])
    cov = np.linalg.inv((x.T * p * (1 - p)) @ x)
    cluster_ids = np.where(
        rows.studentid.isna(), -1e9 - np.arange(len(rows)), rows.studentid.astype(float)
    )
    cluster_indices = np.unique(cluster_ids, return_inverse=True)[1]
    gradients = np.array(
        [np.bincount(cluster_indices, column * (rows.label - p)) for column in x.T]
    )
    std_errors, robust_errors = (
        np.sqrt(matrix.diagonal())
        for matrix in (cov, cov @ gradients @ gradients.T @ cov)
    )
    weights = np.array([model.intercept, *model.weights])
    result = training.coefficient_significance(spark, tables).collect()
    assert [(row.term, row.n_rows) for row in result] == [
        (term, len(rows)) for term in ["intercept", *CORE_MEASURES]
    ]
    expected = np.column_stack(
        [weights, std_errors, robust_errors, weights / robust_errors]
    )
    assert np.array([row[1:5] for row in result]) == approx(expected, rel=1e-4)


def test_logistic_elastic_net(spark, tables):
    rows = query_to_pandas(tables, MEASURED_ROWS)
    assert_minimises_objective(
        training.logistic_elastic_net(spark, tables).collect(),
        rows[MEASURES],
        rows.label,
    )


def test_logistic_unpenalized(spark, tables):
    rows = query_to_pandas(tables, CORE_ROWS)
    assert_minimises_objective(
        training.logistic_unpenalized(spark, tables).collect(),
        rows[CORE_MEASURES],
        rows.label,
        reg=0,
    )


@pytest.mark.parametrize(
    ("job", "excess"),
    [(training.svm_l2_optimum, 1e-4), (training.svm_sampled_descent, 0.02)],
)
def test_svm_objective_is_within_tolerance_of_minimum(spark, tables, job, excess):
    rows = query_to_pandas(tables, CORE_ROWS)
    x = brute_force.standardise(rows[CORE_MEASURES])
    result = job(spark, tables).collect()
    objective = brute_force.svm_objective(
        x, rows.label, np.array([row.weight for row in result])
    )
    assert [(row.term, row.n_rows, row.objective) for row in result] == [
        (m, len(rows), approx(objective)) for m in CORE_MEASURES
    ]
    assert objective <= (1 + excess) * brute_force.svm_minimum(x, rows.label)


def test_train_test_report(spark, tables):
    rows = query_to_pandas(tables, COMPLETE_ROWS)
    train = rows[rows.trains]
    model = Logistic.fit(encode_students(train, train), train.label)
    result = {
        row.split_name: row[1:]
        for row in training.train_test_report(spark, tables).collect()
    }
    for name, split in (("train", train), ("test", rows[~rows.trains])):
        n_majority = split.label.value_counts().max()
        accuracy = model.accuracy(encode_students(train, split), split.label)
        assert result[name] == (
            len(split),
            n_majority / len(split),
            approx(accuracy, abs=1.01 / len(split)),
        )


def test_fit_save_and_score(spark, tables):
    train = query_to_pandas(tables, COMPLETE_ROWS)
    all_valid = " AND ".join(map(valid, FEATURE_COLUMNS))
    updates = query_to_pandas(
        tables, f"SELECT DISTINCT *, {all_valid} AS ok FROM student_updates ORDER BY 1"
    )
    model = Logistic.fit(encode_students(train, train), train.label)
    result = sorted(training.fit_save_and_score(spark, tables).collect())
    assert [(row.update_id, row.is_scored) for row in result] == list(
        zip(updates.update_id, updates.ok)
    )
    expected = model.probabilities(encode_students(train, updates[updates.ok]))
    assert [row.probability for row in result if row.is_scored] == approx(
        expected, abs=1e-4
    )
    assert all(
        row.prediction == (row.probability > 0.5) for row in result if row.is_scored
    )
    assert all(row[3:] == (None, None) for row in result if not row.is_scored)


def test_survival_model_with_fixed_hyperparameters(spark, tables):
    rows = query_to_pandas(tables, PASSENGER_ROWS).set_index("passengerid")
    train = rows[rows.trains]
    x = encode_passengers(train, rows)
    model = Logistic.fit(x[rows.trains], train.label)
    rows["probability"] = model.probabilities(x)

    actual_model = model_from_rows(
        training.coefficients(spark, tables).collect(), x.columns
    )
    assert actual_model.weights == approx(model.weights, abs=1e-4)
    probabilities = {
        row.passengerid: row.probability
        for row in training.fit_pipeline(spark, tables).collect()
    }
    assert len(probabilities) == len(query_to_pandas(tables, "FROM passengers"))
    assert [probabilities[key] for key in rows.index] == approx(
        rows.probability.tolist(), abs=1e-4
    )
    misclassified = rows[~rows.trains & ((rows.probability > 0.5) != rows.label)]
    actual = {
        row.passengerid: row.probability
        for row in training.misclassified_passengers(spark, tables).collect()
    }
    assert actual == approx(misclassified.probability.to_dict(), abs=1e-4)


def test_refit_after_merge(spark, tables):
    result = training.refit_after_merge(spark, tables).collect()
    merged_sql = f"SELECT *, {LABEL} AS label FROM ({MERGE_STUDENT_UPDATES}) WHERE {HAS_FINAL_OUTCOME} AND {ALL_FINITE}"
    for version, sql in (("before", MEASURED_ROWS), ("after", merged_sql)):
        rows = query_to_pandas(tables, sql)
        assert_minimises_objective(
            [row for row in result if row.model_version == version],
            rows[MEASURES],
            rows.label,
        )


def test_grid_search(spark, tables):
    rows = query_to_pandas(tables, COMPLETE_ROWS)
    fit = rows[rows.trains & rows.fits]
    validation = rows[rows.trains & ~rows.fits]
    data = (
        encode_students(fit, fit),
        fit.label,
        encode_students(fit, validation),
        validation.label,
    )
    result = experiments.grid_search(spark, tables).collect()
    assert [row[:2] for row in result] == [
        (reg, mix) for reg in range(1, 11) for mix in range(10, 91, 10)
    ]
    assert [row for row in result if row.is_best] == [
        max(result, key=lambda row: row.accuracy)
    ]
    for row in result:
        assert (row.n_fit, row.n_validation) == (len(fit), len(validation))
        assert_trial_matches_reference(row, *data, row.reg_pct / 100, row.mix_pct / 100)


def test_cross_validate(spark, tables):
    rows = query_to_pandas(tables, PASSENGER_ROWS)
    result = experiments.cross_validate(spark, tables).toPandas()
    assert len(result) == 27
    best_params = result.groupby(["reg_pct", "mix_pct"]).accuracy.mean().idxmax()
    assert (
        result[result.is_best][["reg_pct", "mix_pct"]].values.tolist()
        == [list(best_params)] * 3
    )
    for row in result.itertuples():
        fit = rows[rows.fold != row.fold]
        test = rows[rows.fold == row.fold]
        assert row.n_test == len(test)
        data = (
            encode_passengers(fit, fit),
            fit.label,
            encode_passengers(fit, test),
            test.label,
        )
        assert_trial_matches_reference(row, *data, row.reg_pct / 100, row.mix_pct / 100)


def test_best_params_match_survival_job(spark, awkward):
    best = workflows.survival_model_job(spark, awkward).first()
    expected = {
        "reg": best.reg,
        "mix": best.mix,
        "max_iter": 100,
        "tol": 1e-7,
        "threshold": 0.5,
    }
    expected |= {"fit_intercept": 1, "standardise": 1}
    assert dict(experiments.best_params(spark, awkward).collect()) == expected


def test_regularization_path(spark, tables):
    rows = query_to_pandas(tables, MEASURED_ROWS)
    result = experiments.regularization_path(spark, tables).collect()
    for reg_pct in range(1, 11):
        coefs = [row for row in result if row.reg_pct == reg_pct]
        assert_minimises_objective(
            coefs, rows[MEASURES], rows.label, reg_pct / 100, 0.9
        )
        zero_mask = (
            Logistic.fit(rows[MEASURES], rows.label, reg_pct / 100, 0.9).weights == 0
        )
        assert [row.weight == 0 for row in coefs[:-1]] == zero_mask.tolist()
        assert [row.scaled_weight for row in coefs] == [
            *(approx(r.weight * rows[r.term].std()) for r in coefs[:-1]),
            None,
        ]


def test_per_school_models(spark, tables):
    schools = {
        key: rows
        for key, rows in query_to_pandas(tables, CORE_ROWS).groupby("schoolid")
        if rows.label.nunique() == 2
    }
    result = experiments.per_school_models(spark, tables).collect()
    assert sorted(row.schoolid for row in result) == sorted(schools)
    for row in result:
        x = schools[row.schoolid][CORE_MEASURES]
        y = schools[row.schoolid].label
        assert (row.n_rows, row.n_retained) == (len(y), y.sum())
        assert row.objective == approx(
            Logistic(row.intercept, np.array(row[4:9])).objective(x, y), rel=1e-8
        )
        assert row.objective == approx(Logistic.fit(x, y).objective(x, y), rel=1e-7)


def test_next_year_backtest(spark, tables):
    rows = query_to_pandas(
        tables, f"{MEASURED_ROWS} AND label_school_start_cal_year NOTNULL"
    )
    year = rows.label_school_start_cal_year
    result = experiments.next_year_backtest(spark, tables).collect()
    assert [row.test_year for row in result] == [
        y for y in sorted(set(year)) if rows[year < y].label.nunique() == 2
    ]
    for row in result:
        train = rows[year < row.test_year]
        test = rows[year == row.test_year]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.majority_accuracy == test.label.value_counts().max() / len(test)
        assert_trial_matches_reference(
            row, train[MEASURES], train.label, test[MEASURES], test.label
        )


def test_missing_value_comparison(spark, tables):
    rows = query_to_pandas(tables, f"SELECT *, {SPLIT_FLAGS} FROM {LABELLED}")
    x = rows[MEASURES].astype(float).replace([np.inf, -np.inf], np.nan)
    imputed = x.fillna(x[rows.trains].mean())
    test_mask = ~rows.trains
    train_masks = {"drop": rows.trains & x.notna().all(axis=1), "impute": rows.trains}
    result = experiments.missing_value_comparison(spark, tables).collect()
    assert [row[:3] for row in result] == [
        (name, mask.sum(), test_mask.sum()) for name, mask in train_masks.items()
    ]
    for row, mask in zip(result, train_masks.values()):
        assert_trial_matches_reference(
            row,
            imputed[mask],
            rows.label[mask],
            imputed[test_mask],
            rows.label[test_mask],
        )


def test_input_group_ablation(spark, tables):
    rows = query_to_pandas(tables, MEASURED_ROWS)
    train = rows[rows.trains]
    test = rows[~rows.trains]
    groups = np.repeat(
        ["income", "math", "calls", "lessons", "contacts", "timing"], [1, 7, 3, 4, 1, 2]
    )
    result = experiments.input_group_ablation(spark, tables).collect()
    assert sorted(row.left_out for row in result) == sorted({"none", *groups})
    for row in result:
        features = [
            measure for measure, group in zip(MEASURES, groups) if group != row.left_out
        ]
        assert row[1:4] == (len(features), len(train), len(test))
        assert_trial_matches_reference(
            row, train[features], train.label, test[features], test.label
        )


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_online_logistic_converges_near_optimum(spark, tables, files_per_batch):
    rows = query_to_pandas(
        tables,
        f"SELECT DISTINCT *, {LABEL} AS label FROM student_updates WHERE {HAS_FINAL_OUTCOME} AND {CORE_FINITE}",
    )
    result = stream_online_logistic(
        spark, tables, files_per_batch=files_per_batch
    ).collect()
    objective = model_from_rows(result, CORE_MEASURES).objective(
        rows[CORE_MEASURES], rows.label, reg=0
    )
    assert [row[2:] for row in result] == [(len(rows), approx(objective))] * 6
    assert (
        objective
        < Logistic.fit(rows[CORE_MEASURES], rows.label, reg=0).objective(
            rows[CORE_MEASURES], rows.label, reg=0
        )
        + 0.01
    )


@pytest.mark.parametrize(
    "job",
    [
        *(
            getattr(module, name)
            for module in (training, experiments)
            for name in module.__all__
        ),
        workflows.survival_model_job,
        workflows.retention_model_job,
        workflows.classifier_comparison_job,
        workflows.stored_rivals_job,
        workflows.svm_tuning_job,
        workflows.school_effects_job,
        workflows.retention_forecast_job,
        stream_online_logistic,
    ],
)
def test_empty_input_yields_no_weights_or_metrics(spark, empty, job):
    for row in job(spark, empty).collect():
        record = row.asDict()
        assert not any(
            record.get(name)
            for name in (
                "weight",
                "n_rows",
                "n_train",
                "n_test",
                "objective",
                "accuracy",
            )
        )
