"""Tests for the preparation, imputation, split, encoding and profiling operators, mostly on small inputs."""

import hashlib
import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

from holdfast.functions.sql import literal
from holdfast.operators import encoding, impute, prepare, profile
from holdfast.operators.inputs import FeatureColumns
from holdfast.operators.split import HashSplit, assign_folds
from holdfast.plans import preparation, profiling
from holdfast.sources.tables import create_local_df
from tests.awkward_tables import INF, NAN, EDGE_CASE_STRINGS
from tests.helpers import (
    assert_same_rows,
    query_to_pandas,
    get_physical_plan,
    session_settings,
)


def column(spark, values, data_type="double"):
    return create_local_df(spark, enumerate(values), f"id int, x {data_type}")


def collect_column(df, name="x"):
    return [row[name] for row in df.orderBy("id").collect()]


def test_literals_round_trip(spark):
    numbers = [0.1, -1e-320, 1.7976931348623157e308, NAN, -INF, -(2**63)]
    values = [*EDGE_CASE_STRINGS, "\\u0041\n\0%", "${env:PATH}", *numbers, None]
    assert_same_rows(
        spark.range(1).selectExpr(*map(literal, values)).collect(), [values]
    )


def test_operators_accept_special_characters_in_column_names(spark):
    name = "a.b `c` d"
    df = column(spark, [1.0, None, 3.0]).withColumnRenamed("x", name)
    assert collect_column(impute.impute_mean(df, [name]), name) == [1.0, 2.0, 3.0]
    assert collect_column(impute.fill_constant(df, {name: 0}), name) == [1.0, 0.0, 3.0]
    assert prepare.complete_cases(df, FeatureColumns((name,))).count() == 2
    assert profile.describe_columns(df, [name]).first()[:3] == (name, 2, 2.0)


@pytest.mark.parametrize(
    ("values", "left"),
    [
        ([5.0, 7.0, 5.0, None], [7.0, None]),
        ([None, NAN, None], [NAN]),
        ([NAN, None, NAN], [None]),
        ([0.0, -0.0], []),
    ],
)
def test_exclude_first_value(spark, values, left):
    result = prepare.exclude_first_value(
        column(spark, values).repartition(3), "x", ["id"]
    )
    assert_same_rows([collect_column(result)], [left])


@pytest.mark.parametrize(
    ("values", "data_type", "keep_type", "filled"),
    [
        ([1, None, 4, 3], "int", True, [1, 2, 4, 3]),
        ([-1, None, -4, -3], "int", True, [-1, -2, -4, -3]),
        ([1, None, 2], "int", False, [1.0, 1.5, 2.0]),
        ([1.0, NAN, None, INF], "double", True, [1.0] * 4),
        ([None, NAN], "double", True, [0.0, 0.0]),
        ([0.1] * 30 + [None], "double", True, [0.1] * 31),
    ],
)
def test_impute_mean(spark, values, data_type, keep_type, filled):
    assert (
        collect_column(
            impute.impute_mean(
                column(spark, values, data_type), ["x"], keep_type=keep_type
            )
        )
        == filled
    )


def test_impute_mean_can_fit_on_another_dataframe(spark):
    imputed = impute.impute_mean(
        column(spark, [100.0, None]), ["x"], fit_on=column(spark, [1.0, 3.0])
    )
    assert collect_column(imputed) == [100.0, 2.0]


def test_fill_constant_keeps_infinities_and_is_idempotent(spark):
    filled = impute.fill_constant(
        column(spark, [NAN, None, -INF, 2.0]), {"x": 0}, count_as="n"
    )
    assert (collect_column(filled), collect_column(filled, "n")) == (
        [0.0, 0.0, -INF, 2.0],
        [1, 1, 0, 0],
    )
    assert (
        collect_column(impute.fill_constant(filled, {"x": 0}, count_as="n"), "n")
        == [0] * 4
    )


@pytest.mark.parametrize("n_partitions", [1, 8])
def test_splits_depend_only_on_key_hash(spark, n_partitions):
    keys = [None, *range(-50, 500), 7, 7]
    hashes = [
        int(hashlib.md5(f"5:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        for key in keys
    ]
    df = column(spark, keys, "bigint").repartition(n_partitions)
    split = HashSplit("x", share=0.7, seed=5)
    assert collect_column(split.train(df)) == [
        key for key, key_hash in zip(keys, hashes) if key_hash % 10_000 < 7000
    ]
    assert collect_column(split.test(df)) == [
        key for key, key_hash in zip(keys, hashes) if key_hash % 10_000 >= 7000
    ]
    assert collect_column(assign_folds(df, "x", 3, seed=5), "fold") == [
        key_hash % 3 for key_hash in hashes
    ]


def test_one_hot_uses_category_code_as_index(spark):
    encoded = encoding.one_hot(
        column(spark, [1, 2, 3, 4, -1, None], "int"),
        ["x"],
        fit_on=column(spark, [1, 3], "int"),
    )
    assert collect_column(encoded, "x_vector") == [
        [0, 1, 0],
        [0, 0, 1],
        *[[0, 0, 0]] * 4,
    ]
    assert collect_column(
        encoding.one_hot(column(spark, [0], "int"), ["x"]), "x_vector"
    ) == [[]]


@pytest.mark.parametrize("n_rare", [20, 3 * encoding.MAX_INLINE_LEVELS])
def test_string_index_ranks_by_frequency_then_code_point(spark, n_rare):
    rng = Random(1)
    values = (
        ["hot"] * 2000
        + [str(rng.randrange(n_rare)) for _ in range(3 * n_rare)]
        + EDGE_CASE_STRINGS
        + [None]
    )
    counts = Counter(filter(None, values))
    ranks = {
        value: rank
        for rank, value in enumerate(
            sorted(counts, key=lambda value: (-counts[value], value))
        )
    }
    indexed = encoding.string_index(column(spark, values, "string"), ["x"])
    assert indexed.columns == ["id", "x", "x_index"]
    assert collect_column(indexed, "x_index") == [ranks.get(value) for value in values]


def test_assembled_features_match_spark_ml(spark):
    rng = Random(2)
    records = [
        (n, rng.choice([1, 2, 5]), rng.choice("aabc"), rng.random()) for n in range(60)
    ]
    df = create_local_df(
        spark, records, "id int, code int, text string, measure double"
    )
    stages = [
        OneHotEncoder(inputCol="code", outputCol="slots"),
        StringIndexer(inputCol="text", outputCol="rank"),
        VectorAssembler(inputCols=["slots", "rank", "measure"], outputCol="features"),
    ]
    expected = collect_column(Pipeline(stages=stages).fit(df).transform(df), "features")
    assembled = encoding.assemble_features(
        df, FeatureColumns(("code", "text", "measure"), ("code",), ("text",))
    )
    assert collect_column(assembled, "features") == [
        vector.toArray().tolist() for vector in expected
    ]


def test_unseen_string_gets_last_index(spark):
    df = column(spark, ["b", "new"], "string")
    train_df = column(spark, ["a", "b", "b"], "string")
    assert collect_column(
        encoding.assemble_features(df, FeatureColumns(("x",), texts=("x",)), train_df),
        "features",
    ) == [[0], [2]]


def test_outlier_category_code_adds_only_one_feature(spark):
    encoder = encoding.fit_encoder(
        column(spark, [1, 3, 2**31 - 1], "int"), FeatureColumns(("x",), codes=("x",))
    )
    assert list(encoder.features()) == ["x=1", "x=3"]


def test_vector_assembly_handles_high_cardinality(spark):
    df = spark.range(14_000).selectExpr("id AS x")
    feature_cols = FeatureColumns(("x",), codes=("x",))
    dense = (
        encoding.assemble_features(df.where("x = 13000"), feature_cols, fit_on=df)
        .first()
        .features
    )
    assert (len(dense), sum(dense), dense[13_000]) == (13_999, 1, 1)
    assert encoding.sparse_features(df, feature_cols).where("x = 13000").first()[
        1:
    ] == (13_999, [13_000], [1.0])


def test_split_without_id_is_balanced_and_deterministic_per_seed(spark, sample):
    first, same_seed, other_seed = (
        preparation.split_without_id(spark, sample, seed).toPandas()
        for seed in (1, 1, 2)
    )
    assert len(first) == len(
        query_to_pandas(sample, "FROM passengers WHERE age NOTNULL")
    )
    assert first.equals(same_seed) and not first.equals(other_seed)
    for name in ("survived", "pclass", "sex", "sibsp", "parch"):
        for _, group in first.groupby(name, dropna=False):
            error_scale = math.sqrt((group.value_counts(dropna=False) ** 2).sum())
            assert (
                abs((group.split_name == "train").sum() - 0.8 * len(group))
                <= 2 + 2 * error_scale
            )


def test_correlations_use_pairwise_complete_rows_and_are_shift_invariant(spark):
    values = [
        (1e9 + 1, 2.0, 5.0),
        (1e9 + 2, 1.0, 5.0),
        (1e9 + 3, 3.0, NAN),
        (None, INF, 6.0),
    ]
    result = profile.pairwise_correlations(
        create_local_df(spark, values, "a double, b double, c double"), ["a", "b", "c"]
    )
    assert_same_rows(
        result.collect(), [("a", "b", 3, 0.5), ("a", "c", 2, None), ("b", "c", 2, None)]
    )


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(2000, 4), (10_000, 20)])
def test_correlations_repartition_oversized_partition(
    spark, monkeypatch, n_rows, n_tasks
):
    monkeypatch.setattr(profile, "_PAIRS_PER_TASK", 1500)
    df = spark.range(0, n_rows, 1, 1).selectExpr(
        "double(id) AS a", "IF(id % 5 > 0, sqrt(id), NULL) AS b", "1D AS c"
    )
    result = profile.pairwise_correlations(df, ["a", "b", "c"])
    expected = df.toPandas().corr().a.b
    assert f"RoundRobinPartitioning({n_tasks})" in get_physical_plan(result)
    n_b = n_rows * 4 // 5
    assert_same_rows(
        result.collect(),
        [("a", "b", n_b, expected), ("a", "c", n_rows, None), ("b", "c", n_b, None)],
    )


def test_correlations_read_large_file_in_smaller_splits_without_shuffle(
    spark, monkeypatch, tmp_path
):
    b_expr = "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN double('inf') ELSE sqrt(id) END AS b"
    table = (
        spark.range(20_000)
        .selectExpr("id DIV 2 AS id")
        .selectExpr("double(id) AS a", b_expr, "1D AS c")
        .toArrow()
    )
    pq.write_table(table, tmp_path / "rows.parquet", row_group_size=500)
    df = spark.read.parquet(str(tmp_path))
    calls = []
    with_blank_row = profile.with_blank_row

    def with_blank_row_spy(values):
        sizes = (
            values.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        calls.append((get_physical_plan(values), [n_rows for _, n_rows in sizes]))
        return with_blank_row(values)

    monkeypatch.setattr(profile, "with_blank_row", with_blank_row_spy)
    monkeypatch.setattr(profile, "_PAIRS_PER_TASK", 6000)
    with session_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        result = profile.pairwise_correlations(df, ["a", "b", "c"])
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "1"
    ((plan, rows_per_task),) = calls
    assert "Exchange" not in plan and max(rows_per_task) <= 3000
    corr_ab = table.to_pandas().replace(INF, NAN).corr().a.b
    assert_same_rows(
        result.collect(),
        [
            ("a", "b", 14_000, corr_ab),
            ("a", "c", 20_000, None),
            ("b", "c", 14_000, None),
        ],
    )
    empty_result = profile.pairwise_correlations(df.where("a < 0"), ["a", "b"])
    assert (
        empty_result.collect() == [("a", "b", 0, None)]
        and empty_result.schema == result.schema
    )


def test_describe_columns(spark):
    df = create_local_df(
        spark,
        [(1, "10", 0.5), (2, "2", NAN), (None, "", None)],
        "n int, text string, x double",
    )
    expected = [
        ("n", 2, 1.5, math.sqrt(0.5), 1.0, 2.0, None, None),
        ("text", 3, None, None, None, None, "", "2"),
        ("x", 1, 0.5, None, 0.5, 0.5, None, None),
    ]
    assert_same_rows(profile.describe_columns(df).collect(), expected)


@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
def test_approximate_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, inputs
):
    tables = request.getfixturevalue(inputs)
    students = query_to_pandas(tables, "FROM students")
    result = profiling.approx_measure_quantiles(spark, tables).collect()
    assert len({row[:2] for row in result}) == len(result) == 18 * 5
    for name, pct, n_values, quantile in result:
        values = students[name].astype(float)
        assert_is_percentile(
            values[np.isfinite(values)].to_numpy(), pct, n_values, quantile
        )


def test_approximate_percentiles_stay_accurate_beyond_sketch_capacity(spark):
    df = spark.range(0, 1_000_000, 1, 16).selectExpr("exp(3 * randn(1)) AS x")
    values = df.toArrow()["x"].to_numpy()
    for _, pct, n_values, quantile in profile.approx_percentiles(
        df, ["x"], [1, 25, 50, 75, 99]
    ).collect():
        assert_is_percentile(values, pct, n_values, quantile)


def assert_is_percentile(values, pct, n_values, quantile):
    assert n_values == len(values)
    if not n_values:
        assert quantile is None
        return
    assert quantile in values
    assert (values < quantile).sum() <= (pct / 100 + 0.001) * n_values + 1
    assert (values <= quantile).sum() >= (pct / 100 - 0.001) * n_values - 1


@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
def test_distinct_estimates_are_within_five_percent(spark, request, inputs):
    tables = request.getfixturevalue(inputs)
    result = profiling.approx_distinct_profile(spark, tables).collect()
    assert len(result) == 43
    for name, n_non_null, estimate in result:
        count, n_distinct = query_to_pandas(
            tables, f"SELECT count({name}), count(DISTINCT {name}) FROM students"
        ).iloc[0]
        assert n_non_null == count
        assert abs(estimate - n_distinct) <= 0.05 * n_distinct
