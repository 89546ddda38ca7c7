"""A single logistic model with one indicator per group, for any number of groups.

Group weights stay in a DataFrame. The indicators are mutually exclusive, so each Newton step solves for them per
group, leaving a small system for the shared weights (the Schur complement). Only that is collected to the driver.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from holdfast.functions.linear import log_loss, sigmoid, weighted_sum
from holdfast.functions.sql import array, literal, quote
from holdfast.learning import newton
from holdfast.learning.examples import Examples
from holdfast.learning.logistic import (
    MAX_ITER,
    TOLERANCE,
    Candidate,
    Penalty,
    fit_logistic,
)
from holdfast.learning.model import LinearModel
from holdfast.operators.joins import keys_not_null, lookup_join
from holdfast.operators.reshape import aggregate
from holdfast.sources.storage import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GroupEffects:
    """The shared intercept and feature weights, and a DataFrame of `weight` and `n_rows` per `group`."""

    model: LinearModel
    effects: DataFrame


class _PassResult(NamedTuple):
    """The objective, per-group aggregates and Newton system for the shared weights, evaluated at one point."""

    point: np.ndarray
    objective: float
    groups: DataFrame
    gradient: np.ndarray
    hessian: np.ndarray
    gain_of_groups: float


def fit_group_effects(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    penalty: Penalty,
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
) -> GroupEffects | None:
    """Minimise the `logistic` objective over finite numeric features and one indicator per non-null `key`.

    Returns None unless both classes are present.
    """
    df = df.filter(keys_not_null([key]))
    with Examples(df, feature_cols) as examples:
        if not (moments := examples.moments()).has_both_labels:
            return None
        (pooled,) = fit_logistic(examples, [Candidate(penalty)], tol=1e-3)
    scaling = moments.scaling
    coefs = np.array([*pooled.weights.values()])
    design = (
        f"{value} AS x{index}"
        for index, value in enumerate(["1D", *scaling.expressions(feature_cols)])
    )
    scaled_df = df.selectExpr(f"{quote(key)} AS group", "label", *design)
    l1, l2 = (strength[None] for strength in penalty.charges(len(feature_cols)))

    initial_point = np.array(
        [pooled.intercept + coefs @ scaling.mean, *(coefs * scaling.deviation)]
    )
    best = _read(
        scaled_df.selectExpr("*", "0D AS weight"),
        initial_point,
        penalty,
        moments.n_rows,
    )
    step_size = 1.0
    for n_iterations in range(1, max_iter + 1):
        (target,), (gain,) = newton.step(
            best.point[None], best.gradient[None], best.hessian[None], l1, l2
        )
        if converged := bool(gain + best.gain_of_groups <= tol * best.objective):
            break
        direction = target - best.point
        linear_term = weighted_sum(
            "pull",
            ((f"h{index}", literal(-delta)) for index, delta in enumerate(direction)),
        )
        weights_df = best.groups.selectExpr(
            "group",
            f"weight + {literal(step_size)} * ({_optimal_group_weight(linear_term)} - weight) AS weight",
        )
        weighted_df = lookup_join(scaled_df, weights_df, ["group"])
        trial = _read(
            weighted_df, best.point + step_size * direction, penalty, moments.n_rows
        )
        best, step_size = (
            (trial, 1.0) if trial.objective <= best.objective else (best, step_size / 2)
        )
    else:
        log.warning(
            "The model with an indicator per %s did not converge in %d iterations",
            key,
            max_iter,
        )

    intercept, coefs = scaling.original_units(best.point)
    model = LinearModel(
        kind="logistic",
        weights=dict(zip(feature_cols, coefs.tolist())),
        intercept=float(intercept),
        threshold=0.5,
        settings=asdict(penalty) | {"max_iter": max_iter, "tol": tol},
        n_rows=moments.n_rows,
        n_iterations=n_iterations,
        objective=best.objective,
        converged=converged,
    )
    return GroupEffects(model, best.groups.select("group", "weight", "n_rows"))


def _read(
    df: DataFrame, point: np.ndarray, penalty: Penalty, n_rows: int
) -> _PassResult:
    """Evaluate the objective and the reduced Newton system at `point`.

    Aggregates each term's gradient and its Hessian entries against the shared terms. Shared terms are indexed first,
    and all group indicators use the next index.
    """
    n_shared = len(point)
    x_cols, h_cols = (
        [f"{prefix}{index}" for index in range(n_shared)] for prefix in "xh"
    )
    scored_df = df.selectExpr(
        "*", f"{weighted_sum('weight', zip(x_cols, map(literal, point)))} AS margin"
    )
    scored_df = scored_df.selectExpr(
        "*", f"{sigmoid('margin')} AS p", f"{log_loss('margin', 'label')} AS loss"
    )
    exploded_df = scored_df.selectExpr(
        "*", f"posexplode({array([*x_cols, '1D'])}) AS (term, value)"
    )
    sums_df = aggregate(
        exploded_df.selectExpr(
            "* EXCEPT (group)", f"IF(term = {n_shared}, group, NULL) AS group"
        ),
        ["term", "group"],
        n_rows="count(1)",
        weight="max(weight)",
        loss=f"sum(loss) / {n_rows}",
        gradient=f"sum((p - label) * value) / {n_rows}",
        **{
            name: f"sum(p * (1 - p) * value * {feature}) / {n_rows}"
            for name, feature in zip(h_cols, x_cols)
        },
    )
    variance = f"(n_rows * (1 - n_rows / {n_rows}) / {n_rows - 1})"
    penalty_exprs = (
        f"{literal(penalty.reg * penalty.mix)} * sqrt({variance}) AS l1",
        f"{literal(penalty.reg * (1 - penalty.mix))} * {variance} AS l2",
        f"term = {n_shared} AND n_rows < {n_rows} AS varies",
    )
    terms_df = checkpoint(
        sums_df.selectExpr("*", *penalty_exprs, "h0 * weight - gradient AS pull")
    )

    penalty_of = "(l1 * abs({0}) + l2 / 2 * {0} * {0})".format
    steps_df = terms_df.selectExpr(
        "*", f"{_optimal_group_weight('pull')} AS best"
    ).selectExpr("*", "best - weight AS move")
    gain = f"{penalty_of('weight')} - {penalty_of('best')} - move * (gradient + h0 * move / 2)"
    hessian_df = steps_df.selectExpr(
        "*", f"posexplode({array(h_cols)}) AS (shared, coupling)"
    )
    system_df = aggregate(
        hessian_df.filter(f"term IN (shared, {n_shared})"),
        ["shared"],
        objective=f"sum(IF(term = shared, loss, {penalty_of('weight')}))",
        gain=f"sum(IF(term = shared, 0D, {gain}))",
        gradient="sum(IF(term = shared, gradient, coupling * move))",
        **{
            name: f"sum(IF(term = shared, {name}, IF(best = 0, 0D, -coupling * {name} / (h0 + l2))))"
            for name in h_cols
        },
    )
    system = np.array(sorted(system_df.collect()))
    objective = float(
        system[0, 1] + newton.penalty(point, *penalty.charges(n_shared - 1))
    )
    return _PassResult(
        point,
        objective,
        terms_df.filter(f"term = {n_shared}"),
        system[:, 3],
        system[:, 4:],
        system[0, 2],
    )


def _optimal_group_weight(linear_term: str) -> str:
    """Return the group weight that minimises the penalised quadratic approximation, by soft thresholding."""
    return f"IF(varies AND abs({linear_term}) > l1, try_divide({linear_term} - sign({linear_term}) * l1, h0 + l2), 0D)"
