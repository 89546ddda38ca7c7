"""Mergeable means and covariances, and the feature scaling derived from them."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from holdfast.functions.sql import literal, quote

_MIN_SCALE = 1e-100


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and sample standard deviation. A constant feature has deviation 0 and standardises to 0."""

    mean: np.ndarray
    deviation: np.ndarray

    @property
    def factor(self) -> np.ndarray:
        return np.divide(
            1.0,
            self.deviation,
            out=np.zeros_like(self.deviation),
            where=self.deviation > 0,
        )

    def standardise(self, features: np.ndarray) -> np.ndarray:
        """Standardise a matrix with one row per feature and one column per example."""
        return (features - self.mean[:, None]) * self.factor[:, None]

    def expressions(self, columns: Iterable[str]) -> list[str]:
        """Return the SQL expressions that standardise the given columns."""
        scales = zip(columns, self.mean, self.factor)
        return [
            f"(({quote(column)} - {literal(mean)}) * {literal(factor)})"
            for column, mean, factor in scales
        ]

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: a row of ones for the intercept, followed by the standardised features."""
        return np.vstack([np.ones(features.shape[1]), self.standardise(features)])

    def original_units(self, coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert standardised `coefs` to an intercept and weights that give the same margins on unscaled features."""
        weights = coefs[..., 1:] * self.factor + 0.0
        return coefs[..., 0] - (weights * self.mean).sum(axis=-1), weights


def power_of_two_scale(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return a power of two near each range's largest magnitude. Dividing by it keeps sums of squares finite."""
    magnitude = np.where(low <= high, np.maximum(np.abs(low), np.abs(high)), 0)
    return np.ldexp(0.5, np.frexp(np.maximum(magnitude, _MIN_SCALE))[1])


@dataclass(frozen=True)
class Moments:
    """Count, means, centred cross products and ranges of the features, with the label appended as the last variable.

    Adding two instances merges their statistics without the catastrophic cancellation of raw sums of squares.
    `products` is computed on values divided by `unit`, so it cannot overflow for finite inputs.
    """

    n_rows: int
    mean: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, labels: np.ndarray) -> "Moments":
        values = np.vstack([features, labels])
        low, high = values.min(axis=1), values.max(axis=1)
        scale = power_of_two_scale(low, high)
        values /= scale[:, None]
        mean = values.mean(axis=1)
        values -= mean[:, None]
        return cls(len(labels), mean * scale, values @ values.T, low, high)

    @classmethod
    def empty(cls, n_features: int) -> "Moments":
        size = n_features + 1
        return cls(
            0,
            np.zeros(size),
            np.zeros((size, size)),
            np.full(size, np.inf),
            np.full(size, -np.inf),
        )

    @classmethod
    def from_json(cls, payload: dict) -> "Moments":
        return cls(
            **{
                name: value if name == "n_rows" else np.array(value)
                for name, value in payload.items()
            }
        )

    def to_json(self) -> dict:
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    def __add__(self, other: "Moments") -> "Moments":
        n_rows = self.n_rows + other.n_rows
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        other_fraction = other.n_rows / max(n_rows, 1)
        scale = power_of_two_scale(low, high)
        delta = other.mean / scale - self.mean / scale
        within = sum(
            moments.products * np.outer(moments.unit / scale, moments.unit / scale)
            for moments in (self, other)
        )
        between = self.n_rows * other_fraction * np.outer(delta, delta)
        return Moments(
            n_rows,
            (self.mean / scale + other_fraction * delta) * scale,
            within + between,
            low,
            high,
        )

    @property
    def unit(self) -> np.ndarray:
        return power_of_two_scale(self.low, self.high)

    @property
    def positive_share(self) -> float:
        return float(self.mean[-1])

    @property
    def has_both_labels(self) -> bool:
        return bool(self.low[-1] < self.high[-1])

    @property
    def correlation(self) -> np.ndarray:
        """The mean cross products of the standardised features."""
        factor = self.scaling.factor * self.unit[:-1]
        return self.products[:-1, :-1] / max(self.n_rows, 1) * np.outer(factor, factor)

    @property
    def label_covariance(self) -> np.ndarray:
        """The covariance of each standardised feature with the label."""
        return (
            self.products[-1, :-1]
            / max(self.n_rows, 1)
            * (self.scaling.factor * self.unit[:-1])
            * self.unit[-1]
        )

    @property
    def scaling(self) -> Scaling:
        stddev = np.sqrt(self.products.diagonal() / max(self.n_rows - 1, 1)) * self.unit
        return Scaling(self.mean[:-1], np.where(self.low < self.high, stddev, 0.0)[:-1])
