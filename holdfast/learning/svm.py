"""Linear support vector machines without an intercept.

With u = 2 * label - 1, the hinge loss of weights w is mean(max(0, 1 - u * w.x)). When a trainer standardises the
features, the weights that it returns apply to the standardised features.
"""

import logging
import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import islice
from typing import Any, Literal, NamedTuple

import numpy as np

from holdfast.learning import newton
from holdfast.learning.examples import Examples, Kernel
from holdfast.learning.hinge import HingeLoss, HingeEvaluation
from holdfast.learning.log_loss import softplus
from holdfast.learning.model import LinearModel
from holdfast.learning.moments import Moments, Scaling
from holdfast.sources.storage import Journal

MAX_STEPS = 100

_PROBES_PER_MACHINE = 24
_PROBES_PER_PASS = 192

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SvmConfig:
    """An SVM's regularisation type and strength, and the margin threshold above which it predicts 1."""

    kind: Literal["svm_l2", "svm_l1"]
    reg: float
    threshold: float = 0.0

    def step(
        self, weights: np.ndarray, neg_grad: np.ndarray, step_no: int
    ) -> np.ndarray:
        """Step along the negative hinge gradient with learning rate 1 / sqrt(step_no), then apply regularisation."""
        learning_rate = 1 / math.sqrt(step_no)
        updated = weights + learning_rate * neg_grad
        return (
            updated - self.reg * learning_rate * weights
            if self.kind == "svm_l2"
            else newton.soft_threshold(updated, self.reg * learning_rate)
        )

    def model(
        self,
        terms: Sequence[str],
        moments: Moments,
        weights: np.ndarray,
        settings: Mapping[str, Any],
        **fit_stats,
    ) -> LinearModel:
        """Build a `LinearModel` from this config, the fitted weights and the moments of the training data."""
        settings = {
            "reg": self.reg,
            "fit_intercept": False,
            "standardise": True,
            **settings,
        }
        scales = zip(moments.scaling.mean.tolist(), moments.scaling.deviation.tolist())
        return LinearModel(
            kind=self.kind,
            weights=dict(zip(terms, weights.tolist())),
            threshold=self.threshold,
            standardised_by=(
                dict(zip(terms, scales)) if settings["standardise"] else None
            ),
            settings=settings,
            n_rows=moments.n_rows,
            **fit_stats,
        )


class TracePoint(NamedTuple):
    """An SVM's weights and hinge loss after a training step."""

    kind: str
    step_no: int
    hinge_loss: float | None
    weights: list[float]


def fit_by_descent(
    examples: Examples,
    configs: Sequence[SvmConfig],
    standardise: bool = True,
    max_steps: int = MAX_STEPS,
    tol: float = 1e-3,
    parts: Collection | None = None,
) -> list[LinearModel]:
    """Fit all configs together by full-batch gradient descent over the rows of `parts`, starting from zero weights.

    From the second step on, a model stops once its weights change by less than `tol * max(|w|, 1)`. A model that does
    not meet this within `max_steps` is not marked `converged`, which is a normal outcome for this trainer.
    """
    n_features = len(examples.terms)
    moments = examples.moments(parts)
    hinge = HingeLoss(
        examples,
        (
            moments.scaling
            if standardise
            else Scaling(np.zeros(n_features), np.ones(n_features))
        ),
        parts,
    )
    active_weights = {config: np.zeros(n_features) for config in configs}
    final_weights = dict(active_weights)
    n_steps = dict.fromkeys(configs, 0)
    for step_no in range(1, max_steps + 1):
        for config, evaluation in _evaluate_exact_loss(
            hinge, active_weights, step_no, max_steps
        ).items():
            previous = active_weights[config]
            updated = active_weights[config] = final_weights[config] = config.step(
                previous, evaluation.pull, step_no
            )
            n_steps[config] = step_no
            if step_no > 1 and math.dist(updated, previous) < tol * max(
                math.hypot(*updated), 1
            ):
                del active_weights[config]
    settings = {"max_iter": max_steps, "tol": tol, "standardise": standardise}
    return [
        config.model(
            examples.terms,
            moments,
            final_weights[config],
            settings,
            n_iterations=n_steps[config],
            converged=config not in active_weights,
        )
        for config in configs
    ]


def trace_descent(
    examples: Examples,
    configs: Sequence[SvmConfig],
    journal: Journal,
    n_steps: int = MAX_STEPS,
    save_every: int = 10,
) -> list[TracePoint]:
    """Run exactly `n_steps` steps on standardised features, saving to `journal` and resuming from its last entry."""
    moments = examples.moments()
    run_metadata = {
        "machines": [asdict(config) for config in configs],
        "n_rows": moments.n_rows,
    }
    state = journal.last() or {
        "run": run_metadata,
        "means": moments.mean.tolist(),
        "trace": [],
    }
    if state["run"] != run_metadata or not np.allclose(
        state["means"], moments.mean, rtol=1e-9
    ):
        raise ValueError(
            f"{journal.folder} holds the progress of a run with other rows or settings"
        )
    trace = [TracePoint(*point) for point in state["trace"]][: n_steps * len(configs)]
    weights = {config: np.zeros(len(examples.terms)) for config in configs}
    weights |= {
        config: np.array(point.weights)
        for config, point in zip(configs, trace[-len(configs) :])
    }

    hinge = HingeLoss(examples, moments.scaling)
    for step_no in range(len(trace) // len(configs) + 1, n_steps + 1):
        for config, evaluation in _evaluate_exact_loss(
            hinge, weights, step_no, n_steps + 1
        ).items():
            weights[config] = config.step(weights[config], evaluation.pull, step_no)
        for config, evaluation in _evaluate_exact_loss(
            hinge, weights, step_no + 1, n_steps + 1
        ).items():
            trace.append(
                TracePoint(
                    config.kind, step_no, evaluation.loss, weights[config].tolist()
                )
            )
        if step_no % save_every == 0 or step_no == n_steps:
            journal.write({**state, "trace": trace}, step_no)
    return trace


def fit_to_optimum(examples: Examples, reg: float, tol: float = 2e-5) -> LinearModel:
    """Minimise hinge loss + reg / 2 * |w|^2 on standardised features, to a relative duality gap of `tol`.

    Runs Newton's method on a smoothed hinge loss, reducing the smoothing in stages. Each pass also yields a dual
    objective value, which is a lower bound on the minimum. Training stops when the best objective so far is within
    tolerance of that bound.
    """
    if reg <= 0:
        raise ValueError(
            f"The penalty must be positive for the optimum to be bounded from below, not {reg}"
        )
    moments, point = examples.moments(), np.zeros((1, len(examples.terms)))
    scaling, n_rows = moments.scaling, moments.n_rows
    if not n_rows:
        return SvmConfig("svm_l2", reg).model(
            examples.terms, moments, point[0], {"tol": tol}
        )
    smoothing, history, lower_bound = 0.5, [], 0.0

    def compute_derivatives(points: np.ndarray, _) -> np.ndarray:
        nonlocal lower_bound
        weights = points[0].copy()
        means = {
            name: total / n_rows
            for name, total in examples.total(
                _make_hinge_kernel(scaling, weights, smoothing)
            ).items()
        }
        history.append((means["hinge"] + reg / 2 * weights @ weights, weights))
        lower_bound = max(
            lower_bound,
            means["support"] - means["soft_pull"] @ means["soft_pull"] / (2 * reg),
        )
        return newton.pack_derivatives(
            np.array([means["soft_hinge"]]),
            -means["soft_pull"][None],
            means["curvature"],
        )

    # The smoothed loss exceeds the hinge loss by less than `smoothing`, so further stages would not improve the result.
    while smoothing > tol * lower_bound / 100:
        point = newton.minimise(
            compute_derivatives,
            point,
            0 * point,
            0 * point + reg,
            MAX_STEPS,
            smoothing**2 / 100,
        ).points
        objective, weights = min(history, key=lambda entry: entry[0])
        if objective - lower_bound <= tol * lower_bound:
            break
        smoothing /= 5
    return build_model_with_bound(
        examples, reg, weights, len(history), objective, lower_bound, tol
    )


def build_model_with_bound(
    examples: Examples,
    reg: float,
    weights: np.ndarray,
    n_steps: int,
    objective: float,
    lower_bound: float,
    tol: float,
) -> LinearModel:
    """Build an L2 SVM model, marked as converged if `objective` is within relative tolerance `tol` of `lower_bound`."""
    if not (converged := bool(objective - lower_bound <= tol * lower_bound)):
        log.warning(
            "After %d steps the objective is %g, but its minimum may be %g",
            n_steps,
            objective,
            lower_bound,
        )
    fit_stats = {
        "n_iterations": n_steps,
        "objective": float(objective),
        "converged": converged,
    }
    return SvmConfig("svm_l2", reg).model(
        examples.terms, examples.moments(), weights, {"tol": tol}, **fit_stats
    )


def _evaluate_exact_loss(
    hinge: HingeLoss,
    weights: Mapping[SvmConfig, np.ndarray],
    next_step: int,
    last_step: int,
) -> dict[SvmConfig, HingeEvaluation]:
    """Evaluate the exact hinge loss at each config's weights. If this needs a data pass, also probe upcoming steps.

    Forecasts only select the probe points. An inaccurate forecast costs an extra pass but never changes a step.
    """
    if not all(hinge.at(w).is_exact for w in weights.values()):
        forecasts = (
            _forecast_probe_points(hinge, config, w, next_step, last_step)
            for config, w in weights.items()
        )
        probes_per_config = min(
            math.ceil(_PROBES_PER_PASS / len(weights)), _PROBES_PER_MACHINE
        )
        hinge.probe(
            np.array(
                [
                    point
                    for points in forecasts
                    for point in islice(points, probes_per_config)
                ]
            )
        )
    return {config: hinge.at(w) for config, w in weights.items()}


def _forecast_probe_points(
    hinge: HingeLoss,
    config: SvmConfig,
    weights: np.ndarray,
    next_step: int,
    last_step: int,
) -> Iterator[np.ndarray]:
    """Yield the points on the predicted descent path where the exact hinge loss is not yet known."""
    for step_no in range(next_step, last_step + 1):
        evaluation = hinge.at(weights)
        if not evaluation.is_exact:
            yield weights
        if evaluation.loss is None:
            return
        weights = config.step(weights, evaluation.pull, step_no)


def _make_hinge_kernel(
    scaling: Scaling, weights: np.ndarray, smoothing: float
) -> Kernel:
    """Build a kernel that sums the exact hinge loss, and the softplus-smoothed loss and its derivatives, at `weights`."""

    def kernel(_, features, labels):
        signed_features = scaling.standardise(features) * (2 * labels - 1)
        slack = 1 - weights @ signed_features
        soft_hinge, support, curvature = softplus(slack / smoothing)
        yield "hinge", np.maximum(slack, 0).sum()
        yield "soft_hinge", smoothing * soft_hinge.sum()
        yield "support", support.sum()
        yield "soft_pull", signed_features @ support
        yield "curvature", (signed_features * curvature) @ signed_features.T / smoothing

    return kernel
