"""Specification of a model's input columns."""

from dataclasses import dataclass

from holdfast.functions.sql import all_of
from holdfast.functions.validity import is_valid_code, is_finite, is_non_empty_text


@dataclass(frozen=True)
class FeatureColumns:
    """Input columns in feature order. `codes` are one-hot encoded, `texts` are string-indexed, and the rest are numeric."""

    columns: tuple[str, ...]
    codes: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()

    def __post_init__(self):
        if unknown_cols := set(self.categories) - set(self.columns):
            raise ValueError(
                f"Codes and texts must be among the input columns: {sorted(unknown_cols)}"
            )

    @property
    def categories(self) -> tuple[str, ...]:
        return (*self.codes, *self.texts)

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.categories)

    def is_valid(self, column: str) -> str:
        """Return a SQL predicate for a valid value: a non-negative code, non-empty text or a finite number."""
        if column in self.codes:
            return is_valid_code(column)
        return is_non_empty_text(column) if column in self.texts else is_finite(column)

    def all_valid(self) -> str:
        return all_of(map(self.is_valid, self.columns))
