"""Elastic-net logistic regression that fits any number of models in a few shared passes over the data.

Every model minimises the objective of `pyspark.ml`'s `LogisticRegression`:

    mean log loss + reg * sum(mix * |w * sd| + (1 - mix) / 2 * (w * sd)^2)

where w is a feature's weight and sd its sample standard deviation over the training rows. The intercept is not
penalised, and a constant feature gets a weight of 0.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import batched

import numpy as np

from holdfast.learning import newton
from holdfast.learning.examples import Examples
from holdfast.learning.indicators import Indicators
from holdfast.learning.log_loss import LossSums, SparseDesign
from holdfast.learning.model import LinearModel
from holdfast.learning.moments import Moments, Scaling

MAX_ITER = 100
TOLERANCE = 1e-7

# Limits memory use per step. If the models exceed this limit, they are trained in several batches.
_HESSIAN_ENTRIES_PER_PASS = 1 << 24
# An L1 penalty larger than any gradient, which forces a weight to stay at zero.
_EXCLUDED_TERM_PENALTY = 1e12

log = logging.getLogger(__name__)


@dataclass(frozen=True, order=True)
class Penalty:
    """Elastic-net penalty with regularisation strength `reg` and L1 ratio `mix`."""

    reg: float = 0.0
    mix: float = 0.0

    def __post_init__(self):
        if self.reg < 0 or not 0 <= self.mix <= 1:
            raise ValueError(
                f"reg must be at least 0 and mix between 0 and 1, not {self.reg} and {self.mix}"
            )

    def charges(self, n_features: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the L1 and L2 penalty coefficients for the intercept and the standardised weights."""
        penalised = np.arange(n_features + 1) > 0
        return penalised * (self.reg * self.mix), penalised * (
            self.reg * (1 - self.mix)
        )


@dataclass(frozen=True)
class Candidate:
    """A model to fit: its penalty, the parts of the data to train on and the terms it may use. None means all."""

    penalty: Penalty = Penalty()
    parts: tuple | None = None
    terms: tuple[str, ...] | None = None


def fit_logistic(
    examples: Examples,
    candidates: Sequence[Candidate],
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
    indicators: Indicators | None = None,
) -> list[LinearModel]:
    """Fit all candidates to relative tolerance `tol` and return models with weights in the features' original units.

    The `indicators` replace the features they are derived from. The cost of both a data pass and a Newton step is
    linear in the number of indicators.
    """
    indicators = indicators or Indicators(examples, {})
    n_dense = len(examples.terms) + 1
    batch_size = max(
        _HESSIAN_ENTRIES_PER_PASS // (n_dense * (n_dense + indicators.size)), 1
    )
    batches = batched(candidates, batch_size)
    models = [
        model
        for batch in batches
        for model in _fit_candidate_batch(examples, indicators, batch, max_iter, tol)
    ]
    if n_unconverged := sum(not model.converged for model in models):
        log.warning(
            "%d of %d logistic models did not converge in %d iterations",
            n_unconverged,
            len(models),
            max_iter,
        )
    return models


def log_odds(positive_rate: np.ndarray | float) -> np.ndarray:
    """Return the log odds of the positive rate, clipped to stay finite when only one class is present."""
    positive_rate = np.clip(positive_rate, 1e-12, 1 - 1e-12)
    return np.log(positive_rate / (1 - positive_rate))


def _fit_candidate_batch(
    examples: Examples,
    indicators: Indicators,
    candidates: Sequence[Candidate],
    max_iter: int,
    tol: float,
) -> list[LinearModel]:
    subsets = {
        c.parts: tuple(examples.moments_by_part) if c.parts is None else c.parts
        for c in candidates
    }
    moments = {subset: examples.moments(parts) for subset, parts in subsets.items()}
    scalings = {
        subset: subset_moments.scaling for subset, subset_moments in moments.items()
    }
    indicator_values = {
        subset: _scaled_indicator_values(indicators.counts(parts), moments[subset])
        for subset, parts in subsets.items()
    }
    terms = [*examples.terms, *indicators.terms]
    n_dense = len(examples.terms) + 1
    default_terms = tuple(term for term in terms if term not in indicators.features)
    row_counts = np.array([moments[candidate.parts].n_rows for candidate in candidates])
    model_terms = [
        default_terms if candidate.terms is None else candidate.terms
        for candidate in candidates
    ]
    l1, l2 = np.stack(
        [
            _penalty_coefficients(c.penalty, set(allowed), terms)
            for c, allowed in zip(candidates, model_terms)
        ],
        axis=1,
    )

    def compute_derivatives(coefs: np.ndarray, model_indices: np.ndarray) -> np.ndarray:
        rows_by_subset = defaultdict(list)
        tasks_by_part = defaultdict(list)
        for row, model_index in enumerate(model_indices):
            rows_by_subset[candidates[model_index].parts].append(row)
        for subset, rows in rows_by_subset.items():
            task = subset, scalings[subset], indicator_values[subset], coefs[rows]
            for part in subsets[subset]:
                tasks_by_part[part].append(task)

        def compute_block_sums(part, features, labels):
            term_indices = indicators.places(features)
            for subset, scaling, values, subset_coefs in tasks_by_part[part]:
                yield subset, LossSums.of(
                    subset_coefs,
                    scaling.design(features),
                    labels,
                    SparseDesign(term_indices, values),
                )

        derivatives = np.zeros(
            (len(coefs), 1 + coefs.shape[1] * (1 + n_dense) + indicators.size)
        )
        for subset, total in examples.total(
            compute_block_sums, list(tasks_by_part), kind=LossSums
        ).items():
            derivatives[rows_by_subset[subset]] = (
                total.packed() / moments[subset].n_rows
            )
        return derivatives

    baseline_coefs, gradients, hessians = map(
        np.array, zip(*(_fit_intercept_only(moments[c.parts]) for c in candidates))
    )
    initial_coefs = np.zeros(l1.shape)
    initial_coefs[:, :n_dense], _ = newton.step(
        baseline_coefs, gradients, hessians, l1[:, :n_dense], l2[:, :n_dense]
    )
    result = newton.minimise(
        compute_derivatives, initial_coefs, l1, l2, max_iter, tol, indicators.size
    )

    models = []
    settings = {
        "max_iter": max_iter,
        "tol": tol,
        "fit_intercept": True,
        "standardise": True,
    }
    for candidate, allowed, n_rows, coefs, objective, n_iterations, converged in zip(
        candidates, model_terms, row_counts, *result
    ):
        intercept, weights = scalings[candidate.parts].original_units(coefs[:n_dense])
        weights_by_term = dict(
            zip(
                terms,
                [
                    *weights.tolist(),
                    *(
                        coefs[n_dense:] * indicator_values[candidate.parts] + 0.0
                    ).tolist(),
                ],
            )
        )
        model = LinearModel(
            kind="logistic",
            weights={term: weights_by_term[term] for term in allowed},
            intercept=float(intercept),
            threshold=0.5,
            settings=asdict(candidate.penalty) | settings,
            n_rows=int(n_rows),
            n_iterations=int(n_iterations),
            objective=float(objective) if n_rows else None,
            converged=bool(converged),
        )
        models.append(model)
    return models


def _scaled_indicator_values(counts: np.ndarray, moments: Moments) -> np.ndarray:
    """Return each indicator's value scaled to unit variance. Indicators are not centred, to preserve sparsity."""
    frequencies = counts / max(moments.n_rows, 1)
    return Scaling(
        frequencies, np.sqrt(counts * (1 - frequencies) / max(moments.n_rows - 1, 1))
    ).factor


def _penalty_coefficients(
    penalty: Penalty, allowed: set[str], terms: Sequence[str]
) -> np.ndarray:
    l1, l2 = penalty.charges(len(terms))
    return np.array(
        [
            np.where(
                [True, *(term in allowed for term in terms)], l1, _EXCLUDED_TERM_PENALTY
            ),
            l2,
        ]
    )


def _fit_intercept_only(moments: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the coefficients, gradient and Hessian of the optimal intercept-only model from the moments alone."""
    n_coefs = len(moments.mean)
    positive_rate = moments.positive_share if moments.n_rows else 0.5
    coefs = np.zeros(n_coefs)
    gradient = np.zeros(n_coefs)
    hessian = np.eye(n_coefs)
    coefs[0] = log_odds(positive_rate)
    gradient[1:] = -moments.label_covariance
    hessian[1:, 1:] = moments.correlation
    return coefs, gradient, positive_rate * (1 - positive_rate) * hessian
