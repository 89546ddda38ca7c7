"""One logistic model per group, for any number of groups of any size."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from holdfast.functions.sql import quote
from holdfast.learning import newton
from holdfast.learning.examples import Examples
from holdfast.learning.log_loss import pointwise_log_loss
from holdfast.learning.logistic import (
    MAX_ITER,
    TOLERANCE,
    Candidate,
    Penalty,
    fit_logistic,
    log_odds,
)
from holdfast.learning.moments import Scaling, power_of_two_scale
from holdfast.operators.joins import keys_not_null, lookup_join
from holdfast.operators.reshape import aggregate, union_all
from holdfast.sources.storage import checkpoint
from holdfast.sources.tables import create_local_df

ROWS_PER_BUCKET = 250_000

_BUCKETS_PER_TASK = 16


def fit_per_group(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    penalty: Penalty,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Fit a separate model for each non-null `key` that has both classes. Features must be finite.

    Returns the key, `n_rows`, `n_positive`, `intercept`, one `w_<feature>` per feature and `objective`.

    Groups of up to `rows_per_bucket` rows are hashed into buckets of about that size, and one task fits all models in
    a bucket together. Larger groups are never shuffled to a single task: they are fitted by distributed passes, which
    return at most one set of sums per `rows_per_bucket` rows. Both paths minimise the same objective over all of a
    group's rows.
    """
    spark = df.sparkSession
    cast_exprs = (
        f"double({name}) AS {name}" for name in map(quote, [*feature_cols, "label"])
    )
    df = df.filter(keys_not_null([key])).selectExpr(quote(key), *cast_exprs)
    weights_ddl = ", ".join(
        f"{quote('w_' + feature)} double" for feature in feature_cols
    )
    counts_ddl = f"{quote(key)} {df.dtypes[0][1]}, n_rows bigint, n_positive bigint"
    schema = f"{counts_ddl}, intercept double, {weights_ddl}, objective double"

    sizes_df = checkpoint(
        aggregate(
            df, [key], _rows="count(1)", _is_large=f"count(1) > {rows_per_bucket:d}"
        )
    )
    ((n_large, n_small_rows),) = sizes_df.selectExpr(
        "count_if(_is_large)", "sum(IF(_is_large, 0, _rows))"
    ).collect()
    small_df, model_dfs = df, []
    if n_large:
        large_keys_df = sizes_df.filter("_is_large").select(quote(key))
        small_df, large_df = (
            lookup_join(df, large_keys_df, [key], how)
            for how in ("left_anti", "left_semi")
        )
        model_dfs.append(
            create_local_df(
                spark,
                _fit_groups_distributed(large_df, key, feature_cols, penalty),
                schema,
            )
        )

    buckets = _group_by_bucket(
        small_df, key, (n_small_rows or 0) // rows_per_bucket + 1
    )
    model_dfs.append(
        buckets.applyInArrow(
            lambda bucket: _fit_bucket(bucket, key, feature_cols, penalty), schema
        )
    )
    return union_all(model_dfs)


def _group_by_bucket(df: DataFrame, key: str, min_buckets: int) -> GroupedData:
    """Hash rows into buckets by key and distribute the buckets evenly across tasks."""
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        min_buckets // _BUCKETS_PER_TASK,
    )
    n_buckets = n_tasks * math.ceil(min_buckets / n_tasks)
    bucketed_df = df.selectExpr(
        "*", f"int(pmod(xxhash64({quote(key)}), {n_buckets})) AS _bundle"
    )
    return bucketed_df.repartitionById(n_tasks, "_bundle").groupBy("_bundle")


def _fit_groups_distributed(
    df: DataFrame, key: str, feature_cols: Sequence[str], penalty: Penalty
) -> list[tuple]:
    with Examples(
        df.sortWithinPartitions(quote(key)), feature_cols, part=key
    ) as examples:
        groups = {
            group: stats
            for group, stats in examples.moments_by_part.items()
            if stats.has_both_labels
        }
        models = fit_logistic(
            examples, [Candidate(penalty, parts=(group,)) for group in groups]
        )
    return [
        (
            group,
            stats.n_rows,
            round(stats.n_rows * stats.positive_share),
            m.intercept,
            *m.weights.values(),
            m.objective,
        )
        for (group, stats), m in zip(groups.items(), models)
    ]


def _fit_bucket(
    bucket: pa.Table, key: str, feature_cols: Sequence[str], penalty: Penalty
) -> pa.Table:
    """Fit all groups in a bucket at once. Rows are sorted by group, so per-group sums are segmented reductions."""
    keys = bucket[key].combine_chunks().dictionary_encode()
    group_ids, labels = keys.indices.to_numpy(), bucket["label"].to_numpy()
    sizes, positives = np.bincount(group_ids), np.bincount(group_ids, labels).astype(
        np.int64
    )
    has_both_labels = (positives > 0) & (positives < sizes)
    order = np.argsort(group_ids, kind="stable")
    order, sizes = order[has_both_labels[group_ids[order]]], sizes[has_both_labels]
    features, labels = (
        np.array([bucket[feature].to_numpy()[order] for feature in feature_cols]),
        labels[order],
    )
    scaling, design = _standardise_segments(features, sizes)

    def compute_derivatives(points: np.ndarray, groups: np.ndarray) -> np.ndarray:
        mask = np.repeat(np.isin(np.arange(len(sizes)), groups), sizes)
        x = design.compress(mask, axis=1)
        lengths = sizes[groups]
        loss, grad, curvature = pointwise_log_loss(
            (np.repeat(points.T, lengths, axis=1) * x).sum(axis=0), labels[mask]
        )
        hessian = np.stack(
            [_segment_means(x * (row * curvature), lengths).T for row in x], axis=1
        )
        return newton.pack_derivatives(
            _segment_means(loss, lengths), _segment_means(x * grad, lengths).T, hessian
        )

    initial_points = np.zeros((len(sizes), len(design)))
    initial_points[:, 0] = log_odds(positives[has_both_labels] / sizes)
    l1, l2 = (
        np.broadcast_to(strength, initial_points.shape)
        for strength in penalty.charges(len(feature_cols))
    )
    solution = newton.minimise(
        compute_derivatives, initial_points, l1, l2, MAX_ITER, TOLERANCE
    )
    intercepts, weights = scaling.original_units(solution.points)
    return pa.table(
        {
            key: keys.dictionary.filter(has_both_labels),
            "n_rows": sizes,
            "n_positive": positives[has_both_labels],
            "intercept": intercepts,
            **{
                f"w_{feature}": column
                for feature, column in zip(feature_cols, weights.T)
            },
            "objective": solution.objectives,
        }
    )


def _standardise_segments(
    features: np.ndarray, sizes: np.ndarray
) -> tuple[Scaling, np.ndarray]:
    """Standardise features within each group and return the per-group scaling and the design matrix."""
    offsets = sizes.cumsum() - sizes
    low = np.minimum.reduceat(features, offsets, axis=1)
    high = np.maximum.reduceat(features, offsets, axis=1)
    scale = power_of_two_scale(low, high)
    values = features / np.repeat(scale, sizes, axis=1)
    mean = _segment_means(values, sizes)
    centred = values - np.repeat(mean, sizes, axis=1)
    std = (low < high) * np.sqrt(
        _segment_means(centred**2, sizes) * sizes / (sizes - 1)
    )
    design = np.vstack(
        [
            np.ones(sizes.sum()),
            centred * np.repeat(Scaling(mean, std).factor, sizes, axis=1),
        ]
    )
    return Scaling((mean * scale).T, (std * scale).T), design


def _segment_means(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, sizes.cumsum() - sizes, axis=-1) / sizes
