"""Deduplicate and upsert by key, keeping the latest version of each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import quote
from holdfast.operators.joins import keys_not_null, lookup_join
from holdfast.operators.prepare import select_columns
from holdfast.sources.storage import checkpoint


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `version_columns` with nulls treated as oldest.

    Spark applies the rank limit both before and after the shuffle, so each task shuffles at most one row per key.
    """
    sort_order = ", ".join(
        f"{quote(column)} DESC NULLS LAST" for column in version_columns
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quote, keys))} ORDER BY {sort_order}) AS _rank"
    return df.selectExpr("*", rank_expr).filter("_rank = 1").drop("_rank")


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Merge the latest update per key into `target`, replacing all matching rows or inserting it if there are none.

    Updates with a null key are ignored. The last version column must identify an update and be non-null. The result
    keeps the version columns (null on unchanged rows), so it can be the target of a later batch without a stale,
    late-arriving update overwriting a newer one.
    """
    columns = [
        *(column for column in target.columns if column not in version_columns),
        *version_columns,
    ]
    candidates = select_columns(updates, columns).filter(keys_not_null(keys))
    updated_keys = checkpoint(select_columns(candidates, keys).distinct())
    if version_columns[-1] in target.columns:
        candidates = candidates.unionByName(
            target.filter(f"{quote(version_columns[-1])} IS NOT NULL")
        )
        target = target.filter(f"{quote(version_columns[-1])} IS NULL")
    unchanged = lookup_join(target, updated_keys, keys, "left_anti")
    return get_latest_per_key(candidates, keys, version_columns).unionByName(
        unchanged, allowMissingColumns=True
    )
