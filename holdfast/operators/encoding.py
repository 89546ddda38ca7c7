"""Categorical encoding: one-hot encoding for code columns and string indexing for text columns.

A code is used directly as the index into a one-hot vector whose length is the maximum code, so the maximum code and any
larger unseen code map to the all-zero baseline. A text is indexed by descending frequency, with ties broken by code
point, and unseen text gets the last index.
"""

import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import array, literal, quote, struct
from holdfast.operators.inputs import FeatureColumns
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import add_row_numbers
from holdfast.operators.reshape import aggregate, melt
from holdfast.sources.storage import checkpoint

# Up to this many levels in total, vocabularies are inlined as array literals. Above it they use a lookup table.
MAX_INLINE_LEVELS = 256
# Codes below this each get a dense column. An input's remaining codes share one column. Does not affect results.
MAX_DENSE_CODES = 24


@dataclass(frozen=True)
class InlineVocabulary:
    """A small vocabulary in rank order, inlined as an array literal to avoid a join."""

    texts: tuple[str, ...]

    @property
    def size(self) -> int:
        return len(self.texts)

    def attach(self, df: DataFrame, column: str) -> DataFrame:
        return df

    def rank(self, column: str) -> str:
        """Return a SQL expression for the zero-based rank of the column's text, which is null if out of vocabulary."""
        vocabulary_expr = f"CAST({array(map(literal, self.texts))} AS array<string>)"
        return f"double(nullif(array_position({vocabulary_expr}, string({quote(column)})), 0) - 1)"


@dataclass(frozen=True)
class TableVocabulary:
    """A vocabulary of any size, stored as a lookup table of `text` and `rank`. Call `attach` before using `rank`."""

    table: DataFrame
    size: int
    _alias: str = field(default_factory=lambda: f"_rank_{uuid.uuid4().hex[:8]}")

    def attach(self, df: DataFrame, column: str) -> DataFrame:
        keyed_df = df.selectExpr("*", f"string({quote(column)}) AS _text")
        ranks_df = self.table.selectExpr("text AS _text", f"rank AS {self._alias}")
        return lookup_join(keyed_df, ranks_df, ["_text"], "left").drop("_text")

    def rank(self, column: str) -> str:
        return f"double({self._alias})"


@dataclass(frozen=True)
class Encoder:
    """A fitted encoder: each code column's distinct codes in ascending order, and each text column's vocabulary."""

    inputs: FeatureColumns
    codes: Mapping[str, tuple[int, ...]] = field(default_factory=dict)
    vocabularies: Mapping[str, InlineVocabulary | TableVocabulary] = field(
        default_factory=dict
    )

    def n_slots(self, column: str) -> int:
        """Return the length of a code column's one-hot vector."""
        return max(self.codes[column], default=0)

    def attach(self, df: DataFrame) -> DataFrame:
        """Join in the vocabulary lookup columns that the feature expressions need."""
        for column, vocabulary in self.vocabularies.items():
            df = vocabulary.attach(df, column)
        return df

    def features(self) -> dict[str, str]:
        """Map feature names to SQL expressions over the output of `attach`, excluding those in `sparse_codes`.

        Codes that never occurred are omitted. Their indicators are constant, so no model can weight them, and an
        outlier code of one million then adds one feature instead of a million.
        """
        features = {}
        for column in self.inputs.columns:
            if column in self.codes:
                dense_codes = (
                    code for code in self.codes[column][:-1] if code < MAX_DENSE_CODES
                )
                features |= {
                    f"{column}={code}": f"double({quote(column)} = {code})"
                    for code in dense_codes
                }
            else:
                features[column] = self._scalar(column)
        return features

    def sparse_codes(self) -> dict[str, tuple[int, ...]]:
        """Return the non-baseline codes too large for a dense column, for each column that has any."""
        remaining = {
            column: codes[bisect_left(codes, MAX_DENSE_CODES) : -1]
            for column, codes in self.codes.items()
        }
        return {column: codes for column, codes in remaining.items() if codes}

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add `features`: an array of doubles with the one-hot vectors, text ranks and numeric values in input order."""
        array_exprs = (
            (
                one_hot_encode(column, self.n_slots(column))
                if column in self.codes
                else f"array({self._scalar(column)})"
            )
            for column in self.inputs.columns
        )
        return self.attach(df).selectExpr(
            *map(quote, df.columns), f"concat({', '.join(array_exprs)}) AS features"
        )

    def assemble_sparse(
        self, df: DataFrame, one_hot_cols: Collection[str] = ()
    ) -> DataFrame:
        """Add a sparse feature vector: its length `n_features`, and the `positions` and `entries` of its non-zero values.

        Text columns in `one_hot_cols` are one-hot encoded by rank, dropping the last, instead of using the rank itself.
        """
        entry_structs, n_features = [], 0
        for column in self.inputs.columns:
            if column in self.codes:
                index_expr = quote(column)
                width = self.n_slots(column)
            elif column in one_hot_cols:
                index_expr = self.vocabularies[column].rank(column)
                width = max(self.vocabularies[column].size - 1, 0)
            else:
                index_expr, width = "0", 1
            is_one_hot = column in self.codes or column in one_hot_cols
            entry_expr = (
                f"double({index_expr} >= 0 AND {index_expr} < {width})"
                if is_one_hot
                else self._scalar(column)
            )
            entry_structs.append(
                struct(
                    position=f"bigint({index_expr}) + {n_features}", entry=entry_expr
                )
            )
            n_features += width
        sparse_df = self.attach(df).selectExpr(
            "*", f"filter({array(entry_structs)}, cell -> cell.entry <> 0) AS _cells"
        )
        output_exprs = (
            f"{n_features}L AS n_features",
            "_cells.position AS positions",
            "_cells.entry AS entries",
        )
        return sparse_df.selectExpr(*map(quote, df.columns), *output_exprs)

    def _scalar(self, column: str) -> str:
        if vocabulary := self.vocabularies.get(column):
            return f"coalesce({vocabulary.rank(column)}, {vocabulary.size}D)"
        return f"double({quote(column)})"


def fit_encoder(df: DataFrame, inputs: FeatureColumns) -> Encoder:
    """Fit an encoder on the valid values in `df`."""
    return fit_encoders(df, inputs, ["TRUE"])[0]


def fit_encoders(
    df: DataFrame,
    inputs: FeatureColumns,
    predicates: Sequence[str],
    all_codes: bool = True,
) -> list[Encoder]:
    """Fit one encoder on the subset of rows matching each SQL predicate, counting all subsets in a single scan.

    Models need one weight per distinct code. If `all_codes` is False, high-cardinality inputs keep only the maximum code.
    """
    if not inputs.categories:
        return [Encoder(inputs) for _ in predicates]
    subset_cols = [f"_subset{index}" for index in range(len(predicates))]
    flagged_df = df.selectExpr(
        "*",
        *(
            f"{predicate} AS {column}"
            for predicate, column in zip(predicates, subset_cols)
        ),
    )
    values_df = melt(
        flagged_df,
        inputs.categories,
        lambda name: f"IF({inputs.is_valid(name)}, string({quote(name)}), NULL)",
        subset_cols,
    )
    count_exprs = {column: f"count_if({column})" for column in subset_cols}
    levels_df = aggregate(
        values_df.filter("value IS NOT NULL"), ["position", "value"], **count_exprs
    )
    level_rows = levels_df.take(MAX_INLINE_LEVELS + 1)
    if len(level_rows) <= MAX_INLINE_LEVELS:
        return [
            _build_inline_encoder(inputs, level_rows, column) for column in subset_cols
        ]
    levels_df = checkpoint(levels_df)
    return [
        _build_table_encoder(
            inputs, levels_df.filter(f"{column} > 0"), column, all_codes
        )
        for column in subset_cols
    ]


def string_index(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Add `<column>_index` for each text column: its frequency rank, or null for null, empty and unseen text."""
    encoder = fit_encoder(
        df if fit_on is None else fit_on,
        FeatureColumns(tuple(columns), texts=tuple(columns)),
    )
    index_exprs = (
        f"{encoder.vocabularies[column].rank(column)} AS {quote(column + '_index')}"
        for column in columns
    )
    return encoder.attach(df).selectExpr(*map(quote, df.columns), *index_exprs)


def one_hot(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Add a one-hot encoded `<column>_vector` for each code column."""
    max_code_exprs = (f"greatest(max({quote(column)}), 0)" for column in columns)
    (sizes,) = (df if fit_on is None else fit_on).selectExpr(*max_code_exprs).collect()
    vector_exprs = (
        f"{one_hot_encode(column, size)} AS {quote(column + '_vector')}"
        for column, size in zip(columns, sizes)
    )
    return df.selectExpr("*", *vector_exprs)


def assemble_features(
    df: DataFrame, inputs: FeatureColumns, fit_on: DataFrame | None = None
) -> DataFrame:
    """Add the `features` array, using an encoder fitted on `fit_on`, or on `df` by default."""
    return _fit_layout_encoder(df if fit_on is None else fit_on, inputs).assemble(df)


def sparse_features(
    df: DataFrame,
    inputs: FeatureColumns,
    one_hot_cols: Collection[str] = (),
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Like `assemble_features`, but in the sparse format of `Encoder.assemble_sparse`. Supports vectors of any length."""
    return _fit_layout_encoder(
        df if fit_on is None else fit_on, inputs
    ).assemble_sparse(df, one_hot_cols)


def labeled_examples(
    df: DataFrame, numeric_cols: Sequence[str], label_col: str = "label"
) -> DataFrame:
    """Select `label` and a `features` array. Apply `array_to_vector` to use it with any `pyspark.ml` estimator."""
    features_expr = array(f"double({quote(column)})" for column in numeric_cols)
    return df.selectExpr(
        f"double({quote(label_col)}) AS label", f"{features_expr} AS features"
    )


def one_hot_encode(column: str, size: int) -> str:
    """Return a SQL array of `size` doubles with 1.0 at the code's index, or all zeros if the code is out of range."""
    code = quote(column)
    one_hot_expr = f"concat(array_repeat(0D, int({code})), array(1D), array_repeat(0D, int({size - 1} - {code})))"
    return (
        f"IF({code} >= 0 AND {code} < {size}, {one_hot_expr}, array_repeat(0D, {size}))"
    )


def _fit_layout_encoder(df: DataFrame, inputs: FeatureColumns) -> Encoder:
    """Fit an encoder for vector assembly only, which needs just the maximum code of each code column."""
    return fit_encoders(df, inputs, ["TRUE"], all_codes=False)[0]


def _build_inline_encoder(
    inputs: FeatureColumns, levels: list, count_col: str
) -> Encoder:
    seen = {column: [] for column in inputs.categories}
    for level in sorted(levels, key=lambda level: (-level[count_col], level.value)):
        if level[count_col]:
            seen[inputs.categories[level.position]].append(level.value)
    codes = {column: tuple(sorted(map(int, seen[column]))) for column in inputs.codes}
    return Encoder(
        inputs,
        codes,
        {column: InlineVocabulary(tuple(seen[column])) for column in inputs.texts},
    )


def _build_table_encoder(
    inputs: FeatureColumns, levels_df: DataFrame, count_col: str, all_codes: bool
) -> Encoder:
    codes, vocabularies = {}, {}
    for position, column in enumerate(inputs.categories):
        column_levels_df = levels_df.filter(f"position = {position}")
        if column in inputs.codes:
            codes_df = column_levels_df.selectExpr(
                "bigint(value)" if all_codes else "max(bigint(value))"
            ).dropna()
            codes[column] = tuple(sorted(codes_df.toArrow()[0].to_pylist()))
        else:
            numbered_df = add_row_numbers(
                column_levels_df.orderBy(F.desc(count_col), "value"), "place"
            )
            ranks_df = numbered_df.selectExpr("value AS text", "place - 1 AS rank")
            vocabularies[column] = TableVocabulary(ranks_df, column_levels_df.count())
    return Encoder(inputs, codes, vocabularies)
