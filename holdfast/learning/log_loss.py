"""Per-task computation of the log loss and its derivatives over a block of examples."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from holdfast.learning import newton

# A Hessian costs far more than a gradient. Adjacent models in a parameter grid are similar, so each group shares one.
# Losses and gradients are still computed per model, so this can add an iteration but cannot change the minimum.
_HESSIANS_PER_BLOCK = 4
# Process examples in chunks small enough for the margins of all models to fit in the CPU cache.
_MARGINS_PER_CHUNK = 1 << 15


def softplus(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log(1 + exp(value)) and its first and second derivatives, avoiding overflow."""
    odds = np.exp(np.minimum(values, 500))
    denominator = odds + 1
    sigmoid = np.divide(odds, denominator, out=odds)
    return (
        np.maximum(np.log(denominator), values),
        sigmoid,
        np.divide(sigmoid, denominator, out=denominator),
    )


def pointwise_log_loss(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each example's log loss and its first and second derivatives with respect to the margin."""
    signs = 1 - 2 * labels
    loss, slope, curvature = softplus(margins * signs)
    return loss, slope * signs, curvature


class SparseDesign(NamedTuple):
    """Sparse design matrix for indicator terms. `places` has one row per categorical code column, holding each
    example's term index, or `len(values)` if it has none. `values` holds the value of each term when it is active.
    """

    places: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LossSums:
    """Summed loss, gradient and second derivative per coefficient vector, plus one Hessian per group of vectors.

    Hessians have rows for the dense terms only. `diagonals` approximates the sparse-by-sparse block: it is exact when
    an example has one active sparse term, and an upper bound when it has several.
    """

    loss: np.ndarray
    gradient: np.ndarray
    curve: np.ndarray
    hessians: np.ndarray
    diagonals: np.ndarray

    @classmethod
    def of(
        cls,
        coefs: np.ndarray,
        design: np.ndarray,
        labels: np.ndarray,
        sparse: SparseDesign | None = None,
    ):
        term_indices, values = sparse or (np.empty((0, len(labels)), int), np.empty(0))
        signs = 1 - 2 * labels
        n_dense = len(design)
        groups = _assign_hessian_groups(len(coefs))
        signed_design = design * signs
        averaging_matrix = (
            np.equal.outer(np.unique(groups), groups) / np.bincount(groups)[:, None]
        )
        loss = np.zeros(len(coefs))
        curvature = np.zeros(len(coefs))
        gradient = np.zeros(coefs.shape)
        hessians = np.zeros((len(averaging_matrix), n_dense, coefs.shape[1]))
        diagonals = np.zeros((len(averaging_matrix), len(values)))
        chunk_size = max(_MARGINS_PER_CHUNK // len(coefs), 256)
        for start in range(0, len(labels), chunk_size):
            x, sign, indices = (
                array[..., start : start + chunk_size]
                for array in (signed_design, signs, term_indices)
            )
            inverted_indexes = [
                _index_examples_by_term(column, len(values)) for column in indices
            ]
            margins = coefs[:, :n_dense] @ x
            for column, (active, _, _) in zip(indices, inverted_indexes):
                margins[:, active] += coefs[:, n_dense + column[active]] * (
                    values[column[active]] * sign[active]
                )
            losses, slopes, curvatures = softplus(margins)
            group_curvatures = averaging_matrix @ curvatures
            loss += losses.sum(axis=1)
            curvature += curvatures.sum(axis=1)
            gradient[:, :n_dense] += slopes @ x.T
            hessians[:, :, :n_dense] += [
                (x * weights) @ x.T for weights in group_curvatures
            ]
            for active, terms, offsets in inverted_indexes:
                weights, n_active_terms = group_curvatures[:, active], (
                    indices[:, active] < len(values)
                ).sum(axis=0)
                cross_products = weights[:, None] * (x[:, active] * sign[active])
                signed_slopes = slopes[:, active] * sign[active]
                gradient[:, n_dense + terms] += (
                    np.add.reduceat(signed_slopes, offsets, axis=-1) * values[terms]
                )
                hessians[:, :, n_dense + terms] += (
                    np.add.reduceat(cross_products, offsets, axis=-1) * values[terms]
                )
                diagonals[:, terms] += (
                    np.add.reduceat(weights * n_active_terms, offsets, axis=-1)
                    * values[terms] ** 2
                )
        return cls(loss, gradient, curvature, hessians, diagonals)

    def __add__(self, other: "LossSums") -> "LossSums":
        return LossSums(
            *(
                left + right
                for left, right in zip(vars(self).values(), vars(other).values())
            )
        )

    def packed(self) -> np.ndarray:
        """Pack the derivatives for `newton`, rescaling each group's Hessian to each model's total curvature."""
        groups = _assign_hessian_groups(len(self.loss))
        group_curvature = self.hessians[groups, 0, 0]
        scale = np.divide(
            self.curve,
            group_curvature,
            out=np.ones_like(self.curve),
            where=group_curvature > 0,
        )[:, None]
        return newton.pack_derivatives(
            self.loss,
            self.gradient,
            self.hessians[groups] * scale[:, None],
            self.diagonals[groups] * scale,
        )


def _index_examples_by_term(
    term_indices: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of examples with an active term (sorted by term), the distinct terms and their offsets."""
    active = np.argsort(term_indices, kind="stable")[
        : np.count_nonzero(term_indices < n_terms)
    ]
    return active, *np.unique(term_indices[active], return_index=True)


def _assign_hessian_groups(n_models: int) -> np.ndarray:
    return np.arange(n_models) * min(n_models, _HESSIANS_PER_BLOCK) // n_models
