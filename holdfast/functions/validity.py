"""Value validation expressions. Each predicate is null for a null input, so filters drop such rows."""

from holdfast.functions.sql import quote


def is_finite(column: str) -> str:
    """Check that a value is neither NaN nor infinite.

    Spark sorts NaN above infinity, so two comparisons suffice, and both can be pushed down to the scan.
    """
    return f"({quote(column)} > double('-inf') AND {quote(column)} < double('inf'))"


def finite_or_null(column: str) -> str:
    """Cast to double, replacing NaN and infinities with null so that aggregates skip them."""
    return f"IF({is_finite(column)}, double({quote(column)}), NULL)"


def is_valid_code(column: str) -> str:
    """Check that a category code is non-negative, so it can index a one-hot vector."""
    return f"({quote(column)} >= 0)"


def is_non_empty_text(column: str) -> str:
    """Check that a string is non-empty. Whitespace-only strings count as non-empty."""
    return f"({quote(column)} <> '')"
