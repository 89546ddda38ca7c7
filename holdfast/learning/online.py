"""Online logistic regression, trained one batch at a time with bounded state."""

import base64
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np

from holdfast.learning import newton
from holdfast.learning.examples import Examples
from holdfast.learning.log_loss import LossSums, pointwise_log_loss
from holdfast.learning.logistic import MAX_ITER, TOLERANCE
from holdfast.learning.model import LinearModel
from holdfast.learning.moments import Moments, Scaling

# Default coreset capacity. The loss exceeds the optimum by roughly (number of weights) / (2 * MEMORY_ROWS).
MEMORY_ROWS = 10_000

# Divided by the coreset size, this gives an L2 penalty just large enough to prevent divergence on separable data.
_RIDGE = 1e-6


@dataclass(frozen=True)
class Coreset:
    """A weighted sample that gives an unbiased estimate of the loss over all examples, for any model weights.

    Uses priority sampling (Duffield, Lund and Thorup, 2007). `table` holds the top `capacity + 1` examples in
    descending priority order, one per column. Its rows are the priority, importance, label and features.
    """

    capacity: int
    table: np.ndarray

    @classmethod
    def of(cls, capacity: int, table: np.ndarray) -> "Coreset":
        return cls(
            capacity, table[:, np.argsort(-table[0], kind="stable")[: capacity + 1]]
        )

    def __add__(self, other: "Coreset") -> "Coreset":
        return self.of(self.capacity, np.hstack([self.table, other.table]))

    @property
    def threshold(self) -> float:
        """The priority that an example must exceed to be included in the sample."""
        return (
            self.table[0, self.capacity] if self.table.shape[1] > self.capacity else 0.0
        )

    def derivatives(self, coefs: np.ndarray, scaling: Scaling) -> np.ndarray:
        """Estimate the log loss and its derivatives, summed over all examples."""
        sample = self.table[:, : self.capacity]
        sample_weights = np.maximum(self.threshold / sample[1], 1)
        design = scaling.design(sample[3:])
        loss, slope, curvature = (
            sample_weights * values
            for values in pointwise_log_loss(coefs @ design, sample[2])
        )
        return newton.pack_derivatives(
            loss.sum(keepdims=True),
            (design @ slope)[None],
            (design * curvature) @ design.T,
        )


@dataclass(frozen=True)
class OnlineLogistic:
    """Online learner state: the current model, plus the moments and a coreset of all examples seen so far.

    Each update fits the full new batch together with the coreset. Outliers, which can contribute the most loss, are
    the most likely to be sampled. Sampling depends only on the features, so a poor early model cannot bias it and
    batch order does not matter.
    """

    model: LinearModel
    moments: Moments
    memory: Coreset

    @classmethod
    def untrained(
        cls, terms: Sequence[str], coreset_capacity: int = MEMORY_ROWS
    ) -> "OnlineLogistic":
        model = LinearModel("logistic", dict.fromkeys(terms, 0.0), threshold=0.5)
        return cls(
            model,
            Moments.empty(len(terms)),
            Coreset(coreset_capacity, np.empty((len(terms) + 3, 0))),
        )

    @classmethod
    def from_json(cls, payload: dict) -> "OnlineLogistic":
        model = LinearModel(**payload["model"])
        table = np.frombuffer(base64.b64decode(payload["memory"]), "<f8").reshape(
            len(model.weights) + 3, -1
        )
        return cls(
            model,
            Moments.from_json(payload["moments"]),
            Coreset(payload["memory_rows"], table),
        )

    def to_json(self) -> dict:
        return {
            "model": asdict(self.model),
            "moments": self.moments.to_json(),
            "memory_rows": self.memory.capacity,
            "memory": base64.b64encode(
                self.memory.table.astype("<f8").tobytes()
            ).decode(),
        }

    def learn(self, batch: Examples) -> "OnlineLogistic":
        """Train on a new batch and return the updated learner."""
        if not batch.moments().n_rows:
            return self
        moments = self.moments + batch.moments()
        scaling = moments.scaling
        coreset = self.memory + self._sample(batch, moments)

        def estimate_derivatives(coefs: np.ndarray, _) -> np.ndarray:
            return coreset.derivatives(coefs[0], scaling) / moments.n_rows

        def compute_full_batch_derivatives(coefs: np.ndarray, _) -> np.ndarray:
            batch_totals = batch.total(
                lambda _, x, y: [("sums", LossSums.of(coefs, scaling.design(x), y))],
                kind=LossSums,
            )
            return (
                batch_totals["sums"].packed()
                + self.memory.derivatives(coefs[0], scaling)
            ) / moments.n_rows

        coefs = np.zeros((1, len(batch.terms) + 1))
        ridge = coefs + _RIDGE / coreset.table.shape[1]
        # Warm-start on the coreset, which needs no pass over the batch and leaves only one or two full-batch steps.
        for compute_derivatives in (
            estimate_derivatives,
            compute_full_batch_derivatives,
        ):
            coefs, _, _, converged = newton.minimise(
                compute_derivatives, coefs, 0 * ridge, ridge, MAX_ITER, TOLERANCE
            )
        intercept, weights = scaling.original_units(coefs[0])
        fitted_params = {
            "weights": dict(zip(batch.terms, weights.tolist())),
            "intercept": float(intercept),
        }
        model = replace(
            self.model,
            **fitted_params,
            n_rows=moments.n_rows,
            converged=bool(converged[0]),
        )
        return OnlineLogistic(model, moments, coreset)

    def _sample(self, batch: Examples, moments: Moments) -> Coreset:
        scaling, seed = moments.scaling, moments.n_rows
        capacity = self.memory.capacity
        threshold = self.memory.threshold

        def sample_block(
            _, features: np.ndarray, labels: np.ndarray
        ) -> Iterator[tuple[str, Coreset]]:
            importance = 1 + (scaling.standardise(features) ** 2).mean(axis=0)
            # Seed the RNG from the block's contents so that a retried task samples the same examples.
            uniform_draws = 1 - np.random.default_rng(
                [seed, zlib.crc32(features.tobytes())]
            ).random(len(labels))
            table = np.vstack(
                [importance / uniform_draws, importance, labels, features]
            )
            yield "sample", Coreset.of(capacity, table[:, table[0] > threshold])

        return batch.total(sample_block, kind=Coreset)["sample"]
