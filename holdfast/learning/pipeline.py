"""A pipeline that fits, saves and applies a feature encoder and a classifier together."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import literal, one_of, quote
from holdfast.learning.examples import Examples
from holdfast.learning.indicators import Indicators
from holdfast.learning.logistic import MAX_ITER, Candidate, Penalty, fit_logistic
from holdfast.learning.model import LinearModel
from holdfast.operators.encoding import (
    Encoder,
    InlineVocabulary,
    TableVocabulary,
    fit_encoder,
)
from holdfast.operators.inputs import FeatureColumns
from holdfast.operators.joins import lookup_join
from holdfast.operators.prepare import complete_cases
from holdfast.operators.reshape import union_all
from holdfast.sources.storage import Journal
from holdfast.sources.tables import create_local_df
from holdfast.sources.versioned import VersionedTable


@dataclass(frozen=True)
class FittedPipeline:
    """A fitted encoder and model for scoring raw rows."""

    encoder: Encoder
    model: LinearModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add `margin`, `probability` and `prediction` columns, all null for rows with an invalid input."""
        encoded_df, offsets = self.encoder.attach(df), []
        for index, (column, codes) in enumerate(self.encoder.sparse_codes().items()):
            weights = ((code, self.model.weights[f"{column}={code}"]) for code in codes)
            lookup_df = create_local_df(
                df.sparkSession, weights, f"_code bigint, _weight{index} double"
            )
            keyed_df = encoded_df.selectExpr("*", f"bigint({quote(column)}) AS _code")
            encoded_df = lookup_join(keyed_df, lookup_df, ["_code"], "left").drop(
                "_code"
            )
            offsets.append(f"coalesce(_weight{index}, 0D)")
        scored_df = self.model.score(
            encoded_df,
            self.encoder.features(),
            self.encoder.inputs.all_valid(),
            offsets,
        )
        return scored_df.drop(*set(encoded_df.columns) - set(df.columns))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the `weight` of every `term`, including the intercept. Indicator slots unseen in training get 0."""
        unused_slot_dfs = [
            spark.range(
                0,
                self.encoder.n_slots(column),
                1,
                1 + self.encoder.n_slots(column) // 10_000_000,
            )
            .filter(f"NOT {one_of('id', codes)}")
            .selectExpr(f"concat({literal(column + '=')}, id) AS term", "0D AS weight")
            for column, codes in self.encoder.codes.items()
            if len(codes) <= self.encoder.n_slots(column)
        ]
        return union_all(
            [
                create_local_df(
                    spark, self.model.terms(), "term string, weight double"
                ),
                *unused_slot_dfs,
            ]
        )

    def save(self, spark: SparkSession, path: str) -> int:
        """Save the pipeline as a new version under `path`, keeping earlier versions, and return the version number."""
        vocabularies = {}
        for column, vocabulary in self.encoder.vocabularies.items():
            if isinstance(vocabulary, InlineVocabulary):
                vocabularies[column] = {"texts": vocabulary.texts}
            else:
                version = _vocabulary_table(spark, path).write(vocabulary.table)
                vocabularies[column] = {
                    "table_version": version,
                    "size": vocabulary.size,
                }
        encoder_state = {
            "inputs": asdict(self.encoder.inputs),
            "codes": self.encoder.codes,
            "vocabularies": vocabularies,
        }
        return Journal(spark, path).write(
            {**encoder_state, "model": asdict(self.model)}
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "FittedPipeline":
        """Load the given version of the pipeline, defaulting to the latest."""
        journal = Journal(spark, path)
        payload = journal.last() if version is None else journal.read(version)
        if payload is None:
            raise FileNotFoundError(f"No model has been saved in {path}")
        vocabularies = {
            column: (
                InlineVocabulary(tuple(entry["texts"]))
                if "texts" in entry
                else TableVocabulary(
                    _vocabulary_table(spark, path).read([entry["table_version"]]),
                    entry["size"],
                )
            )
            for column, entry in payload["vocabularies"].items()
        }
        inputs = FeatureColumns(
            **{role: tuple(columns) for role, columns in payload["inputs"].items()}
        )
        codes = {
            column: tuple(seen_codes) for column, seen_codes in payload["codes"].items()
        }
        return cls(
            Encoder(inputs, codes, vocabularies), LinearModel(**payload["model"])
        )


def fit_pipeline(
    train_df: DataFrame,
    inputs: FeatureColumns,
    penalty: Penalty,
    max_iter: int = MAX_ITER,
) -> FittedPipeline:
    """Fit the encoder and a logistic model on the labelled rows whose inputs are all valid."""
    train_df = complete_cases(train_df, inputs)
    encoder = fit_encoder(train_df, inputs)
    codes = encoder.sparse_codes()
    with Examples(
        encoder.attach(train_df),
        encoder.features() | {column: quote(column) for column in codes},
    ) as examples:
        (model,) = fit_logistic(
            examples,
            [Candidate(penalty)],
            max_iter,
            indicators=Indicators(examples, codes),
        )
    return FittedPipeline(encoder, model)


def _vocabulary_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, f"{path}/vocabularies")
