"""Tests for the physical plan properties that the jobs rely on to scale to large tables."""

import re

import pytest

from holdfast.learning.examples import Examples
from holdfast.operators import ordering, ranking
from holdfast.plans import (
    evaluation,
    evaluation_sql,
    experiments,
    preparation,
    profiling,
    scoring,
    students,
    training,
    workflows,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    session_settings,
    shuffle_row_counts,
    max_shuffle_rows_per_task,
)

REPORTS = [
    getattr(module, name)
    for module in (profiling, preparation, evaluation)
    for name in module.__all__
]
SQL_JOBS = [job for job in REPORTS if job is not evaluation.margin_to_probability]
JOINING_JOBS = ("join_on_key", "exclude_first_value", "sparse_features")
MAP_ONLY_JOBS = [
    getattr(preparation, name)
    for name in preparation.__all__
    if name not in JOINING_JOBS
]


@pytest.mark.parametrize("job", SQL_JOBS)
def test_reports_avoid_python_udfs_and_cross_joins(spark, sample, job):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_physical_plan(job(spark, sample)),
    )


@pytest.mark.parametrize(
    "job", [*MAP_ONLY_JOBS, scoring.apply_threshold, training.fit_pipeline]
)
def test_map_only_jobs_do_not_shuffle_or_join(spark, sample, job):
    assert not re.search("Exchange|Join", get_physical_plan(job(spark, sample)))


@pytest.mark.parametrize(
    "job",
    [
        profiling.describe_columns,
        profiling.measure_correlations,
        profiling.column_means,
        profiling.filter_funnel,
        profiling.yearly_measure_profile,
        profiling.model_input_audit,
        evaluation.threshold_sweep,
        evaluation.model_agreement,
        evaluation.approx_roc_auc,
    ],
)
def test_report_uses_single_file_scan(spark, sample, job):
    assert get_physical_plan(job(spark, sample)).count("FileScan") == 1


def test_classifier_comparison_scans_input_twice(spark, awkward):
    students_df = students.read(spark, awkward)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    workflows.compare_classifiers(
        students_df.mapInArrow(count_rows, students_df.schema)
    )
    assert rows_read.value == 2 * students_df.count()


@pytest.mark.parametrize("operator", [ranking.roc_auc, ranking.roc_curve])
def test_exact_auc_and_roc_curve_shuffle_scores_once(spark, operator):
    df = spark.range(0, 400_000, 1, 4).selectExpr(
        "double(id % 2) AS label", "IF(id % 3 = 0, 1D, randn(1)) AS score"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        largest, second, *_ = shuffle_row_counts(operator(df, "score"))
    assert largest == 400_000 and second < 10_000


@pytest.fixture
def assert_tasks_stay_small(spark, monkeypatch):
    """Return a check that ranking 40,000 scores gives the same result when limited to about 2,000 rows per task.

    The limit must hold even with only two shuffle partitions configured.
    """
    score_expr = "CASE id % 7 WHEN 0 THEN 1D WHEN 1 THEN round(sin(id), 2) ELSE sin(id) END AS score"
    columns = (
        "id % 2 AS model",
        "id DIV 2 AS row",
        "int(id DIV 2 % 3 = 0) AS label",
        score_expr,
    )
    scored_df = spark.range(0, 40_000, 1, 4).selectExpr(*columns)

    def check(rank_fn):
        with session_settings(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "2",
            },
        ):
            expected = rank_fn(scored_df).collect()
            monkeypatch.setattr(ordering, "ROWS_PER_TASK", 2000)
            result = rank_fn(scored_df)
            assert max_shuffle_rows_per_task(result) < 2400
            assert_same_rows(result.collect(), expected)

    return check


def test_compare_aucs_scales_tasks_with_row_count(assert_tasks_stay_small):
    assert_tasks_stay_small(
        lambda df: ranking.compare_aucs(df, "score", "model", "row")
    )


def test_roc_curve_scales_tasks_with_row_count(assert_tasks_stay_small):
    assert_tasks_stay_small(lambda df: ranking.roc_curve(df, "score", ["model"]))


def test_roc_auc_scales_tasks_with_row_count(assert_tasks_stay_small):
    assert_tasks_stay_small(lambda df: ranking.roc_auc(df, "score", ["model"]))


@pytest.mark.parametrize("school", ["IF(row % 2 = 0, NULL, row DIV 8)", "row DIV 4"])
def test_roc_auc_with_many_small_groups_scales_tasks_with_row_count(
    assert_tasks_stay_small, school
):
    def compute_auc_by_school(df):
        return ranking.roc_auc(
            df.selectExpr("*", f"{school} AS school"), "score", ["model", "school"]
        )

    assert_tasks_stay_small(compute_auc_by_school)


@pytest.fixture
def spreads(monkeypatch):
    """Record the input and output DataFrames of each `spread` call made by a ranking operator."""
    calls, spread = [], ordering.spread

    def spread_spy(rows, keys, n_rows):
        calls.append((rows, spread(rows, keys, n_rows)))
        return calls[-1][1]

    for module in (ordering, ranking):
        monkeypatch.setattr(module, "spread", spread_spy)
    return calls


def max_partition_rows(df) -> int:
    return max(
        n_rows
        for _, n_rows in df.selectExpr("spark_partition_id() AS id")
        .groupBy("id")
        .count()
        .collect()
    )


def test_compare_aucs_redistributes_tied_scores_from_single_partition(
    spark, monkeypatch, spreads
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 2000)
    df = spark.range(0, 40_000, 1, 1).selectExpr(
        "id % 2 AS model", "id DIV 2 AS row", "int(id % 8 < 2) AS label"
    )
    result = ranking.compare_aucs(
        df.selectExpr("*", "double(model * label) AS score"), "score", "model", "row"
    )
    assert_same_rows(result.collect(), [(0, 1, 5000, 15_000, 0.5, 1.0, 0.0, None)])
    assert max(max_partition_rows(shuffled_df) for _, shuffled_df in spreads) < 3000


def test_compare_aucs_shuffles_scores_twice_without_per_row_bucket_columns(
    spark, spreads
):
    columns = (
        "id % 2 AS model",
        "id DIV 2 AS row",
        "int(id % 8 < 2) AS label",
        "sin(id) AS score",
    )
    scored_df = spark.range(0, 400_000, 1, 4).selectExpr(*columns)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        first, second, third, *_ = shuffle_row_counts(
            ranking.compare_aucs(scored_df, "score", "model", "row")
        )
    assert first == second == 400_000 and third < 10_000
    (_, shuffled_df), _ = spreads
    # Any column shuffled in addition to the input columns must be constant within each partition.
    extra_columns_df = shuffled_df.drop(*scored_df.columns).selectExpr(
        "*", "spark_partition_id()"
    )
    assert extra_columns_df.distinct().count() <= shuffled_df.rdd.getNumPartitions()


@pytest.mark.parametrize(
    "name", ["auc_difference_test", "roc_auc", "roc_curve", "school_metrics"]
)
def test_large_ranking_limits_rows_per_map_task(
    spark, sample, monkeypatch, spreads, name
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 280)
    result = getattr(evaluation, name)(spark, sample)
    (shuffle_input_df, _), *_ = spreads
    assert max_partition_rows(shuffle_input_df) < 350
    assert_matches_sql(result, getattr(evaluation_sql, name.upper()), sample)


@pytest.mark.parametrize(
    ("n_splits", "copies", "n_tasks"), [(2, 200, 2), (2, 201, 201), (210, 201, 210)]
)
def test_repartitions_only_if_explode_would_create_oversized_partitions(
    spark, monkeypatch, n_splits, copies, n_tasks
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1000)
    assert (
        ordering.repartition_for_explode(
            spark.range(0, 1000, 1, n_splits), copies
        ).rdd.getNumPartitions()
        == n_tasks
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_physical_plan(profiling.class_balance(spark, sample))
    assert "PushedFilters: [In(retained_completed_sy" in plan
    assert "ReadSchema: struct<retained_completed_sy:string>" in plan


def test_top_n_per_school_applies_partial_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .* 25, Partial",
        get_physical_plan(scoring.at_risk_students(spark, sample)),
    )


@pytest.mark.parametrize(
    ("job", "most_passes"),
    [
        (experiments.grid_search, 8),
        (experiments.next_year_backtest, 7),
        (training.svm_descent_trace, 10),
    ],
)
def test_iterative_jobs_limit_data_passes_and_release_cache(
    spark, sample, monkeypatch, job, most_passes
):
    passes, original_total = [], Examples.total
    monkeypatch.setattr(
        Examples,
        "total",
        lambda *args, **kwargs: passes.append(1) or original_total(*args, **kwargs),
    )
    job(spark, sample)
    assert len(passes) <= most_passes
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
