"""Equi-joins that handle key skew.

Candidate skewed keys are found by sampling and then counted exactly. For each key, the table with the most rows for it
is salted across several tasks, and the other tables' matching rows are replicated to each of them. Sampling affects
only the partitioning: the result always equals that of a regular join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from holdfast.functions.sql import all_of, array, quote
from holdfast.operators.reshape import aggregate, union_all
from holdfast.session import shuffle_partitions

BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK = 1_000_000

_SAMPLE_FRACTION = 0.05
_SALTS_PER_PARTITION = 4
# Caps the list of skewed keys, which is broadcast. The remaining keys use a regular join, and none of them can
# account for more than 1/10,000 of the work.
_MAX_SKEWED_KEYS = 10_000


def join_on_key(
    dfs: Sequence[DataFrame], keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Inner-join any number of DataFrames on shared join keys, shuffling each one once.

    Null keys never match, and duplicate keys fan out to one output row per combination of matching rows.
    """
    keys = list(keys)
    dfs = [df.filter(keys_not_null(keys)) for df in dfs]
    skewed_keys_df = _find_skewed_keys(dfs, keys, rows_per_task)
    if skewed_keys_df is not None:
        dfs = [_salt(df, side, skewed_keys_df, keys) for side, df in enumerate(dfs)]
        keys = [*keys, "_salt"]
    return reduce(lambda left, right: left.join(right, keys), dfs).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join to a lookup table with one row per key; `how` is 'inner', 'left', 'left_semi' or 'left_anti'.

    The lookup's size is measured first. A small lookup is broadcast to avoid shuffling `df`; otherwise a sort-merge
    join is used. If there are skewed keys, rows with skewed or null keys bypass that shuffle and are broadcast-joined
    to the few lookup rows they need.
    """
    keys = list(keys)
    if size_in_bytes(lookup_df) <= broadcast_bytes:
        return df.join(F.broadcast(lookup_df), keys, how)
    skewed_keys_df = _find_skewed_keys([df], keys, rows_per_task)
    if skewed_keys_df is None:
        return df.join(lookup_df.hint("merge"), keys, how)
    flagged_df = df.join(
        F.broadcast(skewed_keys_df.select("_heavy")), _matches_skewed_key(keys), "left"
    )
    is_unskewed = f"_heavy IS NULL AND {keys_not_null(keys)}"
    merge_joined_df = (
        flagged_df.filter(is_unskewed)
        .drop("_heavy")
        .join(lookup_df.hint("merge"), keys, how)
    )
    skewed_lookup_df = F.broadcast(
        lookup_df.join(
            F.broadcast(skewed_keys_df), _matches_skewed_key(keys), "left_semi"
        )
    )
    return merge_joined_df.union(
        flagged_df.filter(f"NOT ({is_unskewed})")
        .drop("_heavy")
        .join(skewed_lookup_df, keys, how)
    )


def keys_not_null(keys: Sequence[str]) -> str:
    """Return a SQL predicate that is true when all key columns are non-null."""
    return all_of(f"{quote(key)} IS NOT NULL" for key in keys)


def size_in_bytes(df: DataFrame) -> int:
    """Measure the size of the DataFrame's values, for deciding whether it can be broadcast."""

    def build_size_expr(field: StructField) -> str:
        if isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, StringType | BinaryType
        ):
            return "8L"
        return f"8L + coalesce(octet_length(string({quote(field.name)})), 0)"

    return df.selectExpr(
        f"coalesce(sum({' + '.join(map(build_size_expr, df.schema))}), 0)"
    ).collect()[0][0]


def _find_skewed_keys(
    dfs: Sequence[DataFrame], keys: list[str], rows_per_task: int
) -> DataFrame | None:
    """Find keys whose join output may be too large for one task, with the `_side` to salt and the salt count `_pieces`.

    A key missing from any table gets zero salts, so it is dropped before it can fan out in intermediate joins.
    """
    all_keys_df = union_all(
        [
            df.selectExpr(*map(quote, keys), f"{side} AS _side")
            for side, df in enumerate(dfs)
        ]
    )
    count_exprs = [f"count_if(_side = {side})" for side in range(len(dfs))]
    key_struct = f"struct({', '.join(map(quote, keys))}) AS _heavy"

    estimate_expr = " * ".join(
        f"greatest({count_expr} / {_SAMPLE_FRACTION}D, 1D)"
        for count_expr in count_exprs
    )
    estimates_df = aggregate(
        all_keys_df.sample(_SAMPLE_FRACTION, seed=0), keys, _rows=estimate_expr
    ).filter(f"_rows > {rows_per_task}")
    candidate_keys = (
        estimates_df.orderBy(F.desc("_rows"))
        .limit(_MAX_SKEWED_KEYS)
        .selectExpr(key_struct)
        .toArrow()
    )
    if not candidate_keys.num_rows:
        return None

    spark = all_keys_df.sparkSession
    candidates_df = all_keys_df.join(
        F.broadcast(spark.createDataFrame(candidate_keys)),
        _matches_skewed_key(keys),
        "left_semi",
    )
    exact_counts_df = aggregate(
        candidates_df,
        keys,
        _sizes=array(count_exprs),
        _rows=" * ".join(["1D", *count_exprs]),
    )
    max_salts = _SALTS_PER_PARTITION * shuffle_partitions(spark)
    skewed_keys_df = exact_counts_df.selectExpr(
        key_struct,
        "array_position(_sizes, array_max(_sizes)) - 1 AS _side",
        f"ceil(least(_rows / {rows_per_task}, array_max(_sizes), {max_salts})) AS _pieces",
    )
    return spark.createDataFrame(skewed_keys_df.toArrow())


def _salt(
    df: DataFrame, side: int, skewed_keys_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Add `_salt`: 0 for unskewed keys, one salt per row on a skewed key's largest side, and every salt on the others."""
    columns = list(map(quote, df.columns))
    # Assign salts in row hash order rather than arrival order, so that they are deterministic across task retries.
    row_hash = (
        f"xxhash64({', '.join(f'{column} IS NULL, {column}' for column in columns)})"
    )
    sorted_df = df.join(
        F.broadcast(skewed_keys_df), _matches_skewed_key(keys)
    ).sortWithinPartitions(F.expr(row_hash))
    numbered_df = sorted_df.withColumn("_turn", F.monotonically_increasing_id())
    salts = f"""CASE WHEN _pieces = 0 THEN NULL
                     WHEN _side = {side} THEN array(pmod(xxhash64(_turn), _pieces))
                     ELSE sequence(0L, _pieces - 1) END"""
    unskewed_df = df.join(
        F.broadcast(skewed_keys_df), _matches_skewed_key(keys), "left_anti"
    ).selectExpr(*columns, "0L AS _salt")
    return unskewed_df.union(
        numbered_df.selectExpr(*columns, f"explode({salts}) AS _salt")
    )


def _matches_skewed_key(keys: list[str]) -> Column:
    return F.expr(all_of(f"{quote(key)} <=> _heavy.{quote(key)}" for key in keys))
