"""Date arithmetic that does not depend on the session time zone."""

from holdfast.functions.sql import quote

_MICROS_PER_DAY = 86_400_000_000


def utc_week_start(column: str) -> str:
    """Return the Monday of the timestamp's week in UTC, as a date."""
    micros = f"unix_micros({quote(column)})"
    utc_date = f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}))"
    return f"trunc({utc_date}, 'week')"
