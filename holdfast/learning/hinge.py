"""Evaluate the hinge loss and its gradient at many weight vectors in few passes.

Let z be an example's features multiplied by its label as +1 or -1. The example contributes to the loss and gradient
only while w.z < 1, so a small change in w only affects whether examples near that margin boundary are active. For each
probed point, a pass therefore returns the sums over all examples plus a fixed number of the nearest examples. These
give exact sums for any weights within a radius (`reach`) of the point, and a good approximation outside it.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from holdfast.learning.examples import Examples
from holdfast.learning.moments import Scaling

N_NEAREST = 256

# Extrapolated gradient changes are clipped to this fraction of the largest possible gradient.
_FORECAST_LIMIT = 0.1
_PROBE_BATCH_SIZE = 8


class HingeEvaluation(NamedTuple):
    """The mean hinge loss and its negative gradient (`pull`). Both are extrapolated unless `is_exact` is true."""

    loss: float | None
    pull: np.ndarray
    is_exact: bool


@dataclass(frozen=True)
class _Probe:
    """Statistics at one point: count and sum of active z (w.z < 1), and the nearest z with their signed distances."""

    sums: np.ndarray
    nearest: np.ndarray
    distances: np.ndarray

    @classmethod
    def keeping_nearest(
        cls, sums: np.ndarray, examples: np.ndarray, distances: np.ndarray
    ) -> "_Probe":
        abs_distances = np.abs(distances)
        kth = min(N_NEAREST, len(distances)) - 1
        indices = np.flatnonzero(abs_distances <= np.partition(abs_distances, kth)[kth])
        if len(indices) > N_NEAREST:
            indices = indices[np.argpartition(abs_distances[indices], kth)[:N_NEAREST]]
        return cls(sums, examples.take(indices, axis=1), distances[indices])

    def __add__(self, other: "_Probe") -> "_Probe":
        nearest = np.hstack([self.nearest, other.nearest])
        distances = np.hstack([self.distances, other.distances])
        return self.keeping_nearest(self.sums + other.sums, nearest, distances)

    @property
    def reach(self) -> float:
        """The distance the weights can move before an example outside `nearest` could cross the margin boundary."""
        return (
            np.abs(self.distances).max() * (1 - 1e-6)
            if len(self.distances) == N_NEAREST
            else np.inf
        )


class HingeLoss:
    """Hinge loss evaluator for a set of scaled examples, exact in a neighbourhood of every probed point."""

    def __init__(
        self, examples: Examples, scaling: Scaling, parts: Collection | None = None
    ):
        self._examples = examples
        self._scaling = scaling
        self._parts = parts
        moments = examples.moments(parts)
        self._n_rows = moments.n_rows
        # Measure distances in whitened feature space to maximise the radius within which evaluations are exact.
        offset = (moments.scaling.mean - scaling.mean) * scaling.factor
        std = moments.scaling.deviation * scaling.factor
        scale = np.where((offset != 0) | (std != 0), np.hypot(offset, std), 1)
        offset, std = offset / scale, std / scale
        gram = moments.correlation * np.outer(std, std) + np.outer(offset, offset)
        cholesky_factor = np.linalg.cholesky(
            gram + np.diag(np.where(gram.diagonal() > 0, gram.diagonal() / 1e6, 1))
        )
        self._metric = scale[:, None] * cholesky_factor
        self._whiten = np.linalg.inv(cholesky_factor) / scale
        self._points = np.empty((0, len(offset)))
        self._reaches = np.empty(0)
        self._probes = []

    def probe(self, points: np.ndarray) -> None:
        """Compute and cache statistics in one pass, so that evaluations at and near `points` are exact."""
        scaling, whitening = self._scaling, self._whiten
        slack_weights = np.column_stack([np.ones(len(points)), -points])

        def probe_block(_, features, labels):
            signed = scaling.standardise(features) * (2 * labels - 1)
            augmented = np.vstack([np.ones(len(labels)), signed])
            normalised = augmented / np.maximum(
                np.linalg.norm(whitening @ signed, axis=0), 1e-100
            )
            for start in range(0, len(slack_weights), _PROBE_BATCH_SIZE):
                distances = (
                    slack_weights[start : start + _PROBE_BATCH_SIZE] @ normalised
                )
                for index, (sums, point_distances) in enumerate(
                    zip((distances > 0).astype(float) @ augmented.T, distances), start
                ):
                    yield index, _Probe.keeping_nearest(
                        sums, augmented, point_distances
                    )

        probes = self._examples.total(
            probe_block, self._parts, kind=_Probe, size=N_NEAREST * slack_weights.nbytes
        )
        for index, probe in sorted(probes.items()):
            self._points = np.vstack([self._points, points[index]])
            self._reaches = np.append(self._reaches, probe.reach)
            self._probes.append(probe)

    def at(self, weights: np.ndarray) -> HingeEvaluation:
        """Evaluate the loss and negative gradient at `weights` from cached probes, without another pass."""
        if not self._probes:
            return HingeEvaluation(
                None, np.zeros_like(weights), is_exact=not self._n_rows
            )
        distances = np.linalg.norm((weights - self._points) @ self._metric, axis=1)
        in_radius = (distances < self._reaches) | (distances == 0)
        index = (
            np.where(in_radius, distances, np.inf).argmin()
            if in_radius.any()
            else distances.argmin()
        )
        probe = self._probes[index]
        point = self._points[index]
        # Outside the probe's radius, extrapolate linearly from the change at its edge.
        fraction = 1.0 if in_radius[index] else self._reaches[index] / distances[index]
        delta = np.zeros_like(probe.sums)
        if fraction * distances[index] > 0:
            is_active = (point + fraction * (weights - point)) @ probe.nearest[1:] < 1
            delta = (
                probe.nearest
                @ (is_active - (probe.distances > 0).astype(float))
                / fraction
            )
        if not in_radius[index]:
            delta /= max(
                np.linalg.norm(self._whiten @ delta[1:])
                / (_FORECAST_LIMIT * self._n_rows),
                1,
            )
        means = (probe.sums + delta) / self._n_rows
        return HingeEvaluation(
            float(means[0] - weights @ means[1:]), means[1:], bool(in_radius[index])
        )
