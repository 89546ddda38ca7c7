"""Sketch-based aggregates that summarise any number of rows in a fixed amount of memory."""

from collections.abc import Iterable

# A KLL sketch of this size has a rank error of at most 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384
# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def quantiles(value: str, probabilities: Iterable[float]) -> str:
    """Return an array of approximate quantiles of a double, each an observed value; null without non-NaN values."""
    return read_quantiles(quantile_sketch(value), probabilities)


def quantile_sketch(value: str) -> str:
    """Aggregate a double into a KLL sketch that can be queried for quantiles later."""
    return f"kll_sketch_agg_double({value}, {_QUANTILE_SKETCH_SIZE})"


def read_quantiles(sketch: str, probabilities: Iterable[float]) -> str:
    """Extract approximate quantiles from a `quantile_sketch`; null if the sketch is empty."""
    ranks = f"CAST(split('{' '.join(map(str, probabilities))}', ' ') AS array<double>)"
    return f"IF(kll_sketch_get_n_double({sketch}) > 0, kll_sketch_get_quantile_double({sketch}, {ranks}), NULL)"


def approx_distinct_hashes(hash_expr: str) -> str:
    """Estimate the number of distinct non-null values of a 64-bit hash."""
    return f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_DISTINCT_SKETCH_BITS}))"
