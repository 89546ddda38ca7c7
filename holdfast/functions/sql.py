"""Safe quoting of identifiers and literals in SQL expressions."""

import math
from collections.abc import Iterable
from numbers import Integral

# An unescaped dollar sign would let Spark substitute `${...}` variables inside a literal.
_TEXT_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Format `value` as a SQL literal that round-trips exactly. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, str):
        return f"'{value.translate(_TEXT_ESCAPES)}'"
    if isinstance(value, Integral):
        return str(value)
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    """Build a struct with one named field per expression."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND, or return TRUE if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "TRUE"


def one_of(expression: str, values: Iterable) -> str:
    """Build an IN predicate, or return FALSE if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression}) IN ({in_list})" if in_list else "FALSE"
