"""Batched optimiser that updates the weights of many models from summed derivatives between data passes.

Implements the proximal Newton method (Lee, Sun and Saunders, 2014). Arrays have one row per model.

The trailing weights may belong to sparse indicator terms, which can be very numerous. In that case the Hessian has
rows only for the dense weights, and only the diagonal of the sparse-by-sparse block is stored.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Added to the Hessian diagonal to keep it invertible when features are constant or duplicated.
_DAMPING = 1e-10
# On perfectly separable data the loss tends to 0 and has no minimum. Below this loss, the tolerance becomes absolute.
_LOSS_FLOOR = 1e-3
# Relative precision limit of floating-point sums over many rows.
_ROUNDING_TOLERANCE = 1e-13
_MAX_SWEEPS = 200

# Called with the coefficients and row indices of the active models. Returns each model's mean loss, gradient and
# Hessian in the `pack_derivatives` format.
Derivatives = Callable[[np.ndarray, np.ndarray], np.ndarray]


class OptimisationResult(NamedTuple):
    points: np.ndarray
    objectives: np.ndarray
    n_iterations: np.ndarray
    converged: np.ndarray


def pack_derivatives(
    loss: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    diagonal: np.ndarray | None = None,
) -> np.ndarray:
    """Flatten the loss and derivatives into one row per model so they can be summed across blocks."""
    return np.column_stack(
        [
            loss,
            gradient,
            hessian.reshape(len(loss), -1),
            *(() if diagonal is None else [diagonal]),
        ]
    )


def unpack_derivatives(
    packed: np.ndarray, n_coefs: int, n_sparse: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    loss, gradient, hessian, diagonal = np.split(
        packed, [1, n_coefs + 1, packed.shape[1] - n_sparse], axis=1
    )
    return (
        loss[:, 0],
        gradient,
        hessian.reshape(len(packed), n_coefs - n_sparse, n_coefs),
        diagonal,
    )


def minimise(
    compute_derivatives: Derivatives,
    initial_coefs: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    max_iter: int,
    tol: float,
    n_sparse: int = 0,
) -> OptimisationResult:
    """Minimise loss + sum(l1 * |w| + l2 / 2 * w^2) for each model, calling `compute_derivatives` once per iteration.

    A model converges when its next step has a predicted relative decrease in the objective below `tol`. That final
    step is still taken, and is evaluated unless the decrease is within rounding error, so each returned objective
    matches the returned coefficients. A step that increases the objective is halved (backtracking).
    """
    coefs = initial_coefs.copy()
    trial_coefs = initial_coefs.copy()
    objectives = np.full(len(initial_coefs), np.inf)
    n_iterations = np.zeros(len(initial_coefs), dtype=int)
    converged, finished = np.zeros((2, len(initial_coefs)), dtype=bool)
    while (active := np.flatnonzero(~finished)).size:
        loss, *derivatives = unpack_derivatives(
            compute_derivatives(trial_coefs[active], active),
            initial_coefs.shape[1],
            n_sparse,
        )
        trial_objectives = loss + penalty(trial_coefs[active], l1[active], l2[active])
        improved = trial_objectives <= objectives[active]
        accepted = active[improved]
        rejected = active[~improved]
        trial_coefs[rejected] = (coefs[rejected] + trial_coefs[rejected]) / 2
        coefs[accepted], objectives[accepted] = (
            trial_coefs[accepted],
            trial_objectives[improved],
        )
        n_iterations[active] += ~converged[active]
        finished[active] = converged[active] | (n_iterations[active] >= max_iter)

        needs_step = improved & ~finished[active]
        to_update = active[needs_step]
        gradient, hessian, diagonal = (
            derivative[needs_step] for derivative in derivatives
        )
        trial_coefs[to_update], decrease = step(
            coefs[to_update], gradient, hessian, l1[to_update], l2[to_update], diagonal
        )
        scale = np.maximum(np.abs(objectives[to_update]), _LOSS_FLOOR)
        converged[to_update] = decrease <= max(tol, _ROUNDING_TOLERANCE) * scale
        at_optimum = to_update[decrease <= _ROUNDING_TOLERANCE * scale]
        coefs[at_optimum], finished[at_optimum] = trial_coefs[at_optimum], True
    return OptimisationResult(coefs, objectives, n_iterations, converged)


def step(
    coefs: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    diagonal: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimiser of the quadratic loss approximation plus the exact penalty, and the predicted decrease."""
    n_dense = hessian.shape[1]
    sparse_diagonal = np.empty((len(coefs), 0)) if diagonal is None else diagonal
    damped_hessian = _Arrow(
        hessian[:, :, :n_dense], hessian[:, :, n_dense:], sparse_diagonal
    ).plus(np.full_like(coefs, _DAMPING))
    new_coefs = _solve_lasso(
        damped_hessian.plus(l2), gradient - damped_hessian.times(coefs), l1, coefs
    )
    delta = new_coefs - coefs
    loss_change = np.einsum(
        "ki,ki->k", gradient + damped_hessian.times(delta) / 2, delta
    )
    return new_coefs, penalty(coefs, l1, l2) - penalty(new_coefs, l1, l2) - loss_change


def soft_threshold(values: np.ndarray, threshold: np.ndarray | float) -> np.ndarray:
    """Shrink each value toward zero by `threshold`, stopping at zero."""
    return values - np.clip(values, -threshold, threshold)


def penalty(coefs: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    return (l1 * np.abs(coefs) + l2 / 2 * coefs**2).sum(axis=-1)


class _Arrow(NamedTuple):
    """Batch of symmetric block-arrowhead matrices, with full dense and cross blocks and a diagonal sparse block."""

    dense: np.ndarray
    cross: np.ndarray
    diagonal: np.ndarray

    def plus(self, diagonal: np.ndarray) -> "_Arrow":
        n_dense = self.dense.shape[1]
        dense = self.dense + diagonal[:, :n_dense, None] * np.eye(n_dense)
        return _Arrow(dense, self.cross, self.diagonal + diagonal[:, n_dense:])

    def times(self, vectors: np.ndarray) -> np.ndarray:
        v_dense, v_sparse = np.split(vectors, [self.dense.shape[1]], axis=1)
        sparse_product = (
            _batch_matvec(self.cross.mT, v_dense) + self.diagonal * v_sparse
        )
        return np.hstack(
            [
                _batch_matvec(self.dense, v_dense)
                + _batch_matvec(self.cross, v_sparse),
                sparse_product,
            ]
        )


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[:, :, None])[:, :, 0]


def _solve_lasso(
    hessian: _Arrow,
    linear_term: np.ndarray,
    l1: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise w.hessian.w / 2 + linear_term.w + l1.|w|.

    A coordinate descent sweep selects the active set of nonzero weights. A linear solve then updates them jointly,
    subject to their signs, which would otherwise take hundreds of sweeps with correlated features. The sparse weights
    are eliminated from that solve using the Schur complement, so its cost is linear in their number.
    """
    (dense, cross, diagonal), weights = hessian, initial_weights.copy()
    n_dense = dense.shape[1]
    w_dense = weights[:, :n_dense]
    w_sparse = weights[:, n_dense:]

    def compute_objective(coefs: np.ndarray) -> np.ndarray:
        return (
            coefs * (hessian.times(coefs) / 2 + linear_term) + l1 * np.abs(coefs)
        ).sum(axis=1)

    for _ in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        active = (weights != 0) | (l1 == 0)
        rhs = -(linear_term + l1 * np.sign(weights))
        inv_diagonal = active[:, n_dense:] / diagonal
        schur_complement = dense - (cross * inv_diagonal[:, None]) @ cross.mT
        system = np.where(
            active[:, :n_dense, None] & active[:, None, :n_dense],
            schur_complement,
            np.eye(n_dense),
        )
        reduced_rhs = active[:, :n_dense] * (
            rhs[:, :n_dense] - _batch_matvec(cross, inv_diagonal * rhs[:, n_dense:])
        )
        dense_target = np.linalg.solve(system, reduced_rhs[:, :, None])[:, :, 0]
        target = np.hstack(
            [
                dense_target,
                inv_diagonal
                * (rhs[:, n_dense:] - _batch_matvec(cross.mT, dense_target)),
            ]
        )
        sign_flips = (l1 > 0) & (target * weights < 0)
        step_size = np.divide(
            weights, weights - target, out=np.ones_like(weights), where=sign_flips
        ).min(axis=1, keepdims=True)
        # With many weights, a sign flips almost immediately. A full step with flipped weights zeroed is often better.
        truncated = weights + step_size * (target - weights)
        projected = np.where(sign_flips, 0, target)
        weights[:] = np.where(
            (compute_objective(projected) < compute_objective(truncated))[:, None],
            projected,
            truncated,
        )
        solved_weights = weights.copy()

        w_sparse[:] = (
            soft_threshold(
                -linear_term[:, n_dense:] - _batch_matvec(cross.mT, w_dense),
                l1[:, n_dense:],
            )
            / diagonal
        )
        dense_linear_term = linear_term[:, :n_dense] + _batch_matvec(cross, w_sparse)
        for j in range(n_dense):
            residual = (
                dense[:, j, j] * w_dense[:, j]
                - np.einsum("ki,ki->k", dense[:, j], w_dense)
                - dense_linear_term[:, j]
            )
            w_dense[:, j] = soft_threshold(residual, l1[:, j]) / dense[:, j, j]
        if np.allclose(
            weights,
            np.where(step_size == 1, solved_weights, previous_weights),
            rtol=1e-9,
            atol=1e-11,
        ):
            break
    return weights
