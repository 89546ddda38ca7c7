"""L2-regularised linear SVM trained on random mini-batches.

Rows are randomly assigned to mini-batches. Each step reads a few of them and computes cutting planes of their hinge
loss. A cutting plane is a global lower bound on the loss, so it stays valid in later steps. Together the planes form a
lower model of the objective, whose minimiser is the next iterate (an incremental bundle method). Training stops when
an iterate that has been evaluated on every mini-batch is within tolerance of the model's minimum. This criterion does
not depend on the number of rows.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from holdfast.functions.sql import quote
from holdfast.learning import newton
from holdfast.learning.examples import Examples
from holdfast.learning.model import LinearModel
from holdfast.learning.svm import MAX_STEPS, SvmConfig, build_model_with_bound

_N_MINI_BATCHES = 100
# Each step also adds cutting planes at random points at these distances from the iterate, relative to the weight norm.
_WARMUP_SMOOTHING = np.geomspace(0.5, 0.03, 16)
# Smoothing schedule for the piecewise-linear model, so that Newton's method can minimise it.
_SMOOTHING = (3e-2, 3e-3, 3e-4, 3e-5)


def fit_by_sampled_descent(
    df: DataFrame,
    feature_cols: Sequence[str],
    reg: float,
    sample_percent: int = 10,
    seed: int = 0,
    tol: float = 0.015,
) -> LinearModel:
    """Fit an L2 SVM to a relative optimality gap of `tol`, sampling `sample_percent` percent of the rows per step."""
    if reg <= 0:
        raise ValueError(
            f"The penalty must be positive for the optimum to be bounded from below, not {reg}"
        )
    batched_df = df.selectExpr(
        "label",
        *map(quote, feature_cols),
        f"int(rand({seed:d}) * {_N_MINI_BATCHES}) AS lot",
    )
    with Examples(batched_df, feature_cols, part="lot") as examples:
        return _run_sampled_descent(
            examples, reg, sample_percent, np.random.default_rng(seed), tol
        )


def _run_sampled_descent(
    examples: Examples,
    reg: float,
    batches_per_step: int,
    rng: np.random.Generator,
    tol: float,
) -> LinearModel:
    """Run the bundle method with each part of `examples` as a mini-batch. A step only unpacks the ones it samples."""
    moments = examples.moments()
    n_features = len(examples.terms)
    scaling = moments.scaling
    weights = np.zeros(n_features)
    if not moments.n_rows:
        return SvmConfig("svm_l2", reg).model(
            examples.terms, moments, weights, {"tol": tol}
        )
    batch_sizes = np.array(
        [examples.moments([batch_id]).n_rows for batch_id in range(_N_MINI_BATCHES)]
    )
    batch_planes = [np.zeros((1, n_features + 1)) for _ in range(_N_MINI_BATCHES)]
    # Pending iterates, with their total loss on each mini-batch evaluated so far.
    iterates = np.empty((0, n_features))
    losses = np.empty((0, _N_MINI_BATCHES))
    best_weights = weights
    objective = 1.0
    lower_bound = 0.0

    for step_no, batch_ids in zip(
        range(1, MAX_STEPS + 1), _sample_mini_batches(batches_per_step, rng)
    ):
        iterates = np.vstack([iterates, weights])
        losses = np.vstack([losses, np.where(batch_sizes, np.nan, 0)])
        directions = rng.normal(size=(len(_WARMUP_SMOOTHING), n_features)) / np.sqrt(
            n_features
        )
        points = np.vstack(
            [
                iterates,
                weights
                + max(np.linalg.norm(weights), 1)
                * _WARMUP_SMOOTHING[:, None]
                * directions,
            ]
        )
        slack_weights = np.column_stack([np.ones(len(points)), -points])

        def kernel(batch_id, features, labels):
            design = np.vstack(
                [np.ones(len(labels)), scaling.standardise(features) * (2 * labels - 1)]
            )
            yield batch_id, (slack_weights @ design > 0) @ design.T

        for batch_id, sums in examples.total(kernel, batch_ids).items():
            batch_planes[batch_id] = np.unique(
                np.vstack([batch_planes[batch_id], sums / batch_sizes[batch_id]]),
                axis=0,
            )
            losses[:, batch_id] = (sums * slack_weights).sum(axis=1)[: len(iterates)]

        objectives = losses.sum(axis=1) / moments.n_rows + reg / 2 * (
            iterates**2
        ).sum(axis=1)
        if (objectives < objective).any():
            best_weights = iterates[np.nanargmin(objectives)]
            objective = np.nanmin(objectives)
        iterates = iterates[np.isnan(objectives)]
        losses = losses[np.isnan(objectives)]
        sampled_sizes = batch_sizes * [len(planes) > 1 for planes in batch_planes]
        if sampled_sizes.any():
            weights, bound = _minimise_cutting_plane_model(
                batch_planes, sampled_sizes / sampled_sizes.sum(), reg, weights
            )
            lower_bound = max(lower_bound, bound * sampled_sizes.sum() / moments.n_rows)
        if objective - lower_bound <= tol * lower_bound:
            break
    return build_model_with_bound(
        examples, reg, best_weights, step_no, objective, lower_bound, tol
    )


def _sample_mini_batches(
    batches_per_step: int, rng: np.random.Generator
) -> Iterator[tuple[int, ...]]:
    """Yield random groups of mini-batch ids, sampling without replacement within each epoch."""
    while True:
        yield from batched(rng.permutation(_N_MINI_BATCHES).tolist(), batches_per_step)


def _minimise_cutting_plane_model(
    batch_planes: list[np.ndarray],
    batch_fractions: np.ndarray,
    reg: float,
    initial_weights: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return the minimiser of the regularised cutting-plane model and a lower bound on its minimum."""
    counts = np.array([len(planes) for planes in batch_planes])
    offsets, all_planes = counts.cumsum() - counts, np.vstack(batch_planes)
    intercepts, neg_grads, point, lower_bound = (
        all_planes[:, 0],
        all_planes[:, 1:],
        initial_weights[None],
        0.0,
    )

    def compute_derivatives(points: np.ndarray, _) -> np.ndarray:
        nonlocal lower_bound
        plane_values = intercepts - neg_grads @ points[0]
        max_values = np.maximum.reduceat(plane_values, offsets)
        exp_values = np.exp(
            np.maximum((plane_values - max_values.repeat(counts)) / smoothing, -50)
        )
        exp_sums = np.add.reduceat(exp_values, offsets)
        softmax = exp_values / exp_sums.repeat(counts)
        plane_weights, batch_neg_grads = softmax * batch_fractions.repeat(
            counts
        ), np.add.reduceat(softmax[:, None] * neg_grads, offsets)
        neg_grad = batch_fractions @ batch_neg_grads
        # A convex combination of cutting planes is also a lower bound, and its regularised minimum has this closed form.
        lower_bound = max(
            lower_bound, plane_weights @ intercepts - neg_grad @ neg_grad / (2 * reg)
        )
        hessian = (
            (neg_grads.T * plane_weights) @ neg_grads
            - (batch_neg_grads.T * batch_fractions) @ batch_neg_grads
        ) / smoothing
        return newton.pack_derivatives(
            np.array([batch_fractions @ (max_values + smoothing * np.log(exp_sums))]),
            -neg_grad[None],
            hessian,
        )

    for smoothing in _SMOOTHING:
        point = newton.minimise(
            compute_derivatives,
            point,
            0 * point,
            0 * point + reg,
            MAX_STEPS,
            smoothing / 10,
        ).points
    return point[0], lower_bound
