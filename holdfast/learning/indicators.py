"""Implicit one-hot encoding, so that a high-cardinality feature stores only one value per example."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np

from holdfast.learning.examples import Examples


class Indicators:
    """One-hot terms named `<feature>=<code>`. `codes` maps each categorical feature to its codes in ascending order.

    If there are any categorical features, term frequencies are computed in one pass.
    """

    def __init__(self, examples: Examples, codes: Mapping[str, Sequence[int]]):
        self.features = tuple(codes)
        self.size = sum(map(len, codes.values()))
        self._rows = [examples.terms.index(feature) for feature in codes]
        self._codes = [
            np.array(feature_codes, np.int64) for feature_codes in codes.values()
        ]

        def count_terms(part, features, _):
            yield part, np.bincount(
                self.places(features).ravel(), minlength=self.size + 1
            )[:-1]

        self._counts = examples.total(count_terms) if codes else {}

    @property
    def terms(self) -> list[str]:
        return [
            f"{feature}={code}"
            for feature, codes in zip(self.features, self._codes)
            for code in codes.tolist()
        ]

    def counts(self, parts: Iterable) -> np.ndarray:
        """Return the number of examples in which each term is active, summed over the given parts."""
        return sum((self._counts.get(part, 0) for part in parts), np.zeros(self.size))

    def places(self, features: np.ndarray) -> np.ndarray:
        """Return the active term's index for each categorical feature and example, or `size` for an unknown code."""
        indices = np.empty((len(self._rows), features.shape[1]), np.int64)
        offset = 0
        for term_indices, row, codes in zip(indices, self._rows, self._codes):
            positions = np.minimum(
                np.searchsorted(codes, features[row]), len(codes) - 1
            )
            term_indices[:] = np.where(
                codes[positions] == features[row], offset + positions, self.size
            )
            offset += len(codes)
        return indices
