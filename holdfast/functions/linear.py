"""The arithmetic of linear classifiers. Arguments are SQL expressions."""

from collections.abc import Iterable
from itertools import batched

# Longer sums are bracketed in groups, which keeps the expression tree shallow enough to analyse.
_TERMS_PER_GROUP = 64


def weighted_sum(intercept: str, terms: Iterable[tuple[str, str]]) -> str:
    """The intercept plus each value times its weight, added from left to right."""
    summands = [intercept, *(f"({value}) * {weight}" for value, weight in terms)]
    while len(summands) > 1:
        summands = [
            f"({' + '.join(group)})" for group in batched(summands, _TERMS_PER_GROUP)
        ]
    return summands[0]


def sigmoid(margin: str) -> str:
    """The probability that a logistic margin stands for. Extreme margins give 0 or 1, not NaN."""
    return f"(1D / (1D + exp(-({margin}))))"


def log_loss(margin: str, label: str) -> str:
    """The negative log-likelihood of a 0/1 label, in a form that cannot overflow."""
    return f"(log1p(exp(-abs({margin}))) + greatest({margin}, 0D) - ({label}) * ({margin}))"


def predicted_class(score: str, threshold: str) -> str:
    """1 where the score is strictly above the threshold, else 0; null for a null score."""
    return f"int(({score}) > ({threshold}))"
