"""Tests that joins and upserts return correct results and keep partitions balanced under key skew."""

import re
from datetime import UTC, datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from holdfast.operators.joins import join_on_key, lookup_join
from holdfast.operators.upsert import upsert
from holdfast.sources.tables import create_local_df
from tests.helpers import (
    get_physical_plan,
    collect_sorted,
    session_settings,
    shuffle_row_counts,
)


@pytest.fixture
def fixed_shuffles(spark):
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 40% of rows are duplicates of one row and another 40% have a null key."""
    key_expr = "CASE WHEN id % 5 < 2 THEN 4 WHEN id % 5 = 4 THEN id END AS key"
    return spark.range(0, 20_000, 1, 4).selectExpr(
        key_expr, "IF(id % 5 = 4, id, 0) AS left_value"
    )


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_duplicate_keys_fan_out_and_null_keys_never_match(spark):
    dfs = [
        create_local_df(
            spark, [(1, n), (2, n), (2, n), (None, n)], f"key int, v{n} int"
        )
        for n in range(12)
    ]
    assert collect_sorted(join_on_key(dfs, ["key"]).groupBy("key").count()) == [
        (1, 1),
        (2, 4096),
    ]


@pytest.mark.parametrize("hot_side", [0, 1, 2])
def test_join_balances_partitions_with_hot_key_in_any_input(
    spark, fixed_shuffles, skewed, hot_side
):
    dfs = [
        spark.range(20_000).selectExpr("id DIV 2 AS key", f"id AS value{n}")
        for n in range(2)
    ]
    dfs.insert(hot_side, skewed)
    baseline_df = dfs[0].join(dfs[1], "key").join(dfs[2], "key")
    balanced_df = join_on_key(dfs, ["key"], rows_per_task=200)
    assert (balanced_df.columns, collect_sorted(balanced_df)) == (
        baseline_df.columns,
        collect_sorted(baseline_df),
    )
    assert (
        largest_partition_fraction(balanced_df)
        < 0.3
        < 0.7
        < largest_partition_fraction(baseline_df)
    )


def test_hot_key_missing_from_last_table_does_not_fan_out(spark):
    df = spark.range(0, 300_000, 1, 4).selectExpr("IF(id < 10, id, -1) AS key")
    dfs = [
        df.selectExpr("key", "1 AS a"),
        df.selectExpr("key", "2 AS b"),
        spark.range(5).selectExpr("id AS key"),
    ]
    assert collect_sorted(join_on_key(dfs, ["key"])) == [
        (key, 1, 2) for key in range(5)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, fixed_shuffles, skewed, how
):
    lookup_df = spark.range(10_000).selectExpr("id AS key", "string(id) AS found")
    broadcast_df = lookup_join(skewed, lookup_df, ["key"], how)
    shuffle_df = lookup_join(
        skewed, lookup_df, ["key"], how, broadcast_bytes=1000, rows_per_task=200
    )
    assert "SortMergeJoin" in get_physical_plan(
        shuffle_df
    ) and "SortMergeJoin" not in get_physical_plan(broadcast_df)
    assert (
        collect_sorted(broadcast_df)
        == collect_sorted(shuffle_df)
        == collect_sorted(skewed.join(lookup_df, "key", how))
    )
    assert largest_partition_fraction(shuffle_df) < 0.3


def test_only_hot_key_rows_are_sorted_before_shuffle(spark, fixed_shuffles, skewed):
    plan = get_physical_plan(
        join_on_key(
            [skewed, spark.range(10).selectExpr("id AS key")],
            ["key"],
            rows_per_task=200,
        )
    )
    join_types_below_sorts = re.findall(
        r"Sort \[xxhash64.*?BroadcastHashJoin .*?, (\w+), BuildRight", plan, re.DOTALL
    )
    assert join_types_below_sorts == ["Inner", "Inner"]


def test_lookup_join_does_not_shuffle_hot_or_null_keys(spark, fixed_shuffles, skewed):
    lookup_df = spark.range(5, 100).selectExpr("id AS key")
    result_df = lookup_join(
        skewed, lookup_df, ["key"], "left_anti", broadcast_bytes=0, rows_per_task=200
    )
    assert "Sort [xxhash64" not in get_physical_plan(result_df)
    assert shuffle_row_counts(result_df) == [4000 - 1, 95]


def test_upsert_is_independent_of_order_batching_and_redelivery(spark):
    early = datetime(2024, 1, 1, tzinfo=UTC)
    late = datetime(2024, 2, 1, tzinfo=UTC)
    target_df = create_local_df(
        spark,
        [(1, "old"), (1, "old"), (2, "old"), (2, "old"), (None, "old")],
        "key int, value string",
    )
    batches = [
        [(1, "undated", None, 9), (3, "loses the tie", late, 4)],
        [(1, None, late, 2), (None, "no key", late, 7)],
        [
            (1, "earlier", early, 3),
            (3, "wins the tie", late, 5),
            (3, "loses the tie", late, 4),
        ],
    ]
    for ordered_batches in [*permutations(batches), [sum(batches, [])]]:
        merged_df = target_df
        for batch in ordered_batches:
            updates_df = create_local_df(
                spark, batch, "key int, value string, at timestamp, id bigint"
            )
            merged_df = upsert(merged_df, updates_df, ["key"], ["at", "id"])
            merged_df = spark.createDataFrame(merged_df.toArrow())
        expected = [
            (None, "old", None),
            (1, None, 2),
            (2, "old", None),
            (2, "old", None),
            (3, "wins the tie", 5),
        ]
        assert collect_sorted(merged_df.drop("at")) == expected
