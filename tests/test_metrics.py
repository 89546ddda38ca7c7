"""Tests for the scoring and evaluation operators against brute-force and hand-computed results."""

from itertools import combinations, groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pytest import approx

from holdfast.operators import isotonic, metrics, ranking
from holdfast.operators.isotonic import fit_isotonic_levels
from holdfast.operators.ordering import SLICE, add_row_numbers, build_slicer
from holdfast.operators.scorecards import Scorecards
from holdfast.sources.tables import create_local_df
from tests import brute_force
from tests.awkward_tables import INF, NAN
from tests.helpers import assert_same_rows, collect_sorted, session_settings

SCORED_SCHEMA = "name string, score double, label double"
SCORECARD_SCHEMA = (
    "model_id bigint, kind string, intercept double, threshold double, w_x double"
)


@pytest.fixture(scope="module")
def groups() -> dict:
    """Return (score, label) pairs by group: continuous, tied, extreme, tightly clustered and single-class."""
    rng = Random(3)
    samplers = {
        "smooth": lambda label: rng.gauss(label, 1),
        "tied": lambda label: rng.choice([0.0, -0.0, 0.0, 1.0, float(label)]),
        "extreme": lambda label: rng.choice(
            [INF, -INF, 1e308, -1e308, 1e-300 * label, rng.gauss(-label, 1)]
        ),
        None: lambda label: 1e9 + rng.gauss(label, 1) * 1e-5,
    }
    labels = [float(rng.random() < 0.4) for _ in range(700)]
    two_class_groups = {
        name: [(sampler(label), label) for label in labels]
        for name, sampler in samplers.items()
    }
    return two_class_groups | {"pure": [(0.5, 1.0)] * 3}


@pytest.fixture(scope="module")
def scored(spark, groups):
    rows = [
        (name, *row)
        for name, group_rows in groups.items()
        for row in [*group_rows, (None, 1.0), (0.25, None)]
    ]
    return create_local_df(spark, rows, SCORED_SCHEMA).repartition(5)


@pytest.mark.parametrize(
    ("operator", "error"), [(ranking.roc_auc, 1e-12), (ranking.approx_roc_auc, 0.002)]
)
def test_auc_equals_fraction_of_concordant_pairs(groups, scored, operator, error):
    result = {
        name: stats for name, *stats in operator(scored, "score", ["name"]).collect()
    }
    assert result.keys() == groups.keys()
    for name, rows in groups.items():
        scores, labels = zip(*rows)
        assert result[name] == [
            labels.count(1),
            labels.count(0),
            approx(brute_force.auc(scores, labels), abs=error),
        ]


def test_auc_matches_spark_ml_on_large_dataset(spark):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "double(id % 3 = 0) AS label", "randn(1) AS noise"
    )
    scored_df = df.selectExpr(
        "label", "IF(noise > 0.4, 2D, round(noise + label, 4)) AS score"
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored_df)
    assert ranking.roc_auc(scored_df, "score").first().auc == approx(
        expected, abs=1e-12
    )
    assert ranking.approx_roc_auc(scored_df, "score").first().auc == approx(
        expected, abs=0.002
    )


def test_roc_curve_counts_rows_at_or_above_each_score(groups, scored):
    expected = []
    for name, rows in groups.items():
        totals = [sum(label == target for _, label in rows) for target in (1, 0)]
        for point_no, cutoff in enumerate(
            sorted({score for score, _ in rows}, reverse=True), start=1
        ):
            counts = [
                sum(score >= cutoff and label == target for score, label in rows)
                for target in (1, 0)
            ]
            expected.append(
                (
                    name,
                    point_no,
                    cutoff,
                    *counts,
                    *(c / n if n else None for c, n in zip(counts, totals)),
                )
            )
    assert_same_rows(ranking.roc_curve(scored, "score", ["name"]).collect(), expected)


def test_best_threshold_maximises_accuracy(groups, scored):
    expected = []
    for name, rows in groups.items():
        n_correct = {
            cutoff: sum((score > cutoff) == label for score, label in rows)
            for cutoff, _ in sorted(rows)
        }
        best_cutoff = max(n_correct, key=n_correct.get)
        expected.append(
            (
                name,
                best_cutoff,
                n_correct[best_cutoff],
                len(rows),
                n_correct[best_cutoff] / len(rows),
            )
        )
    assert set(ranking.best_threshold(scored, "score", ["name"]).collect()) == set(
        expected
    )


def test_isotonic_levels_match_sequential_pool_adjacent_violators(
    spark, groups, scored
):
    expected = []
    for name, rows in groups.items():
        levels = []
        for score, tied_rows in groupby(sorted(rows), key=lambda row: row[0]):
            labels = [label for _, label in tied_rows]
            levels.append((score, score, len(labels), int(sum(labels))))
            while (
                len(levels) > 1
                and levels[-2][3] * levels[-1][2] >= levels[-1][3] * levels[-2][2]
            ):
                upper, lower = levels.pop(), levels.pop()
                levels.append(
                    (lower[0], upper[1], lower[2] + upper[2], lower[3] + upper[3])
                )
        expected += [
            (name, level_no, *level, level[3] / level[2])
            for level_no, level in enumerate(levels, start=1)
        ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert_same_rows(
            fit_isotonic_levels(scored, "score", "name").collect(), expected
        )
    assert fit_isotonic_levels(scored.limit(0), "score", "name").collect() == []


def test_pool_partition_merges_isotonic_levels_across_batches():
    rng = Random(1)
    scores = [float(score) for score in range(50_000)]
    counts = {
        "n_rows": [1] * len(scores),
        "n_positive": [rng.getrandbits(1) for _ in scores],
    }
    levels = pa.table(
        {"group": [0] * len(scores), "low": scores, "high": scores, **counts}
    )
    pooled_levels = pa.Table.from_batches(
        isotonic._pool_partition(iter(levels.to_batches(100)))
    )
    assert len(pooled_levels) < 30 and sum(pooled_levels["n_rows"].to_pylist()) == len(
        scores
    )


def test_compare_aucs_uses_delong_placement_values(spark):
    scores = {1: [4, 2, 3, 1], 2: [4, 3, 2, 1], 3: [9, 8, 7, 6]}
    rows = [
        (model, i, float(score), int(i < 2))
        for model, values in scores.items()
        for i, score in enumerate(values)
    ]
    df = create_local_df(spark, rows, "model int, row int, score double, label int")
    # For model 1, the positives outrank 1 and 1/2 of the negatives; the negatives rank below 1/2 and 1 of the positives.
    std_error = (0.125 / 2 + 0.125 / 2) ** 0.5
    model_1_comparison = (2, 2, 0.75, 1.0, std_error, -0.25 / std_error)
    expected = [
        (1, 2, *model_1_comparison),
        (1, 3, *model_1_comparison),
        (2, 3, 2, 2, 1.0, 1.0, 0.0, None),
    ]
    assert_same_rows(
        ranking.compare_aucs(df, "score", "model", "row").collect(), expected
    )


def test_compare_aucs_handles_nulls_infinities_and_duplicate_ids(spark):
    def run_comparison(rows):
        df = create_local_df(
            spark, rows, "model string, row string, score double, label int"
        )
        return ranking.compare_aucs(df, "score", "model", "row").collect()

    ids = ["p", None, "m", "n"]
    labels = [1, 1, 0, 0]
    infinity = float("inf")
    scores = {"a": [infinity, 0.0, -0.0, -infinity], "b": [float("nan"), 3.0, 2.0, 1.0]}
    rows = [
        (model, *row)
        for model, values in scores.items()
        for row in zip(ids, values, labels)
    ]
    ignored_rows = [(None, "p", 1.0, 1), ("a", "x", None, 1), ("b", "y", 1.0, None)]
    # 0.0 and -0.0 tie, so one row in each class has a placement value 0.25 lower under model a.
    assert_same_rows(
        run_comparison(rows + ignored_rows),
        [("a", "b", 2, 2, 0.875, 1.0, 32**-0.5, -(2**-0.5))],
    )
    # Rows with duplicate IDs are paired many-to-many.
    assert [row[:6] for row in run_comparison(rows * 2)] == [
        ("a", "b", 8, 8, 0.4375, 0.5)
    ]
    assert run_comparison(ignored_rows) == run_comparison([]) == []


def test_compare_aucs_matches_pairwise_brute_force(spark, groups):
    rows_by_model = [pairs for name, pairs in groups.items() if name != "pure"]
    rows = [
        (model, i, *pair)
        for model, pairs in enumerate(rows_by_model)
        for i, pair in enumerate(pairs)
    ]
    concordance_matrices = []
    for scores, labels in map(np.transpose, rows_by_model):
        positives = scores[labels == 1, None]
        negatives = scores[labels == 0]
        concordance_matrices.append(
            (positives > negatives) + (positives == negatives) / 2
        )
    expected = []
    for (model_a, a), (model_b, b) in combinations(enumerate(concordance_matrices), 2):
        std_error = (
            sum(
                diff.var(ddof=1) / len(diff)
                for diff in ((a - b).mean(axis=0), (a - b).mean(axis=1))
            )
            ** 0.5
        )
        expected.append(
            (
                model_a,
                model_b,
                *a.shape,
                a.mean(),
                b.mean(),
                std_error,
                (a.mean() - b.mean()) / std_error,
            )
        )
    df = create_local_df(
        spark, rows, "model int, row int, score double, label double"
    ).repartition(5)
    assert_same_rows(
        ranking.compare_aucs(df, "score", "model", "row").collect(), expected
    )


@pytest.mark.parametrize("value", ["exp(20 * randn(2))", "rand(2) * 1.7E308D"])
def test_slices_preserve_order_and_stay_small_on_skewed_values(spark, value):
    df = spark.range(0, 100_000, 1, 4).selectExpr(f"{value} AS x")
    with_edge_cases_df = df.unionByName(
        create_local_df(spark, [(NAN,), (INF,), (-INF,), (-0.0,)], "x double")
    )
    slice_ids = build_slicer(df, "x")(with_edge_cases_df).orderBy("x").toPandas()[SLICE]
    assert slice_ids.is_monotonic_increasing
    assert slice_ids.value_counts().max() < 5000


def test_row_numbers_follow_global_sort_order(spark):
    sorted_df = (
        spark.range(5000)
        .selectExpr("id * 7919 % 5000 AS x")
        .repartitionByRange(6, "x")
        .sortWithinPartitions("x")
    )
    assert collect_sorted(add_row_numbers(sorted_df, "place")) == [
        (x, x + 1) for x in range(5000)
    ]


@pytest.mark.parametrize(
    ("threshold", "predictions", "accuracy"),
    [(0.5, [0, 0, 0, 1], 0.75), (0, [0, 1, 1, 1], 0.25)],
)
def test_only_scores_strictly_above_threshold_predict_positive(
    spark, threshold, predictions, accuracy
):
    df = create_local_df(
        spark,
        [("", 0.0, 1.0), ("", 0.25, 0.0), ("", 0.5, 0.0), ("", 0.75, 1.0)],
        SCORED_SCHEMA,
    )
    predictions_df = metrics.apply_threshold(df, "score", threshold)
    assert [row.prediction for row in predictions_df.collect()] == predictions
    assert collect_sorted(metrics.accuracy(predictions_df)) == [(4, accuracy)]
    assert metrics.select_misclassified(predictions_df, ["score"]).count() == 4 * (
        1 - accuracy
    )


@pytest.mark.parametrize("n_rules", [0, 2, 7])
def test_scorecards_are_applied_page_by_page(spark, n_rules):
    rules_df = create_local_df(
        spark,
        [(n, "svm_l2", 1.0, 4.0, float(n)) for n in range(n_rules)],
        SCORECARD_SCHEMA,
    )
    scored_df = Scorecards.load(rules_df, ["x"], rules_per_page=3).apply(
        create_local_df(spark, [(1.0,), (None,)], "x double")
    )
    expected = [
        row
        for n in range(n_rules)
        for row in ((n, None, None), (n, 1.0 + n, int(n > 3)))
    ]
    assert (
        collect_sorted(scored_df.select("model_id", "margin", "prediction")) == expected
    )


def test_extreme_margins_give_probabilities_of_zero_and_one(spark):
    scorecard = Scorecards.load(
        create_local_df(spark, [(1, "logistic", 0.0, 0.5, 10.0)], SCORECARD_SCHEMA),
        ["x"],
    )
    scored_df = scorecard.apply(
        create_local_df(spark, [(-1e308,), (0.0,), (1e308,)], "x double")
    )
    assert collect_sorted(scored_df.select("probability", "prediction")) == [
        (0.0, 0),
        (0.5, 0),
        (1.0, 1),
    ]
