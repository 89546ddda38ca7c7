"""Fitted linear classifiers and their confusion matrices on cached examples."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.linear import predicted_class, sigmoid, weighted_sum
from holdfast.functions.sql import literal, quote
from holdfast.learning.examples import Examples
from holdfast.learning.indicators import Indicators
from holdfast.learning.moments import Scaling
from holdfast.sources.tables import create_local_df

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with one weight per term, which predicts 1 when the score exceeds `threshold`.

    The score is a probability for kind 'logistic' and the margin for any other kind. If the weights apply to
    standardised features, `standardised_by` holds each term's mean and standard deviation. The remaining fields are
    training metadata; `converged` is false if the iteration limit was reached before the stopping criterion was met.
    """

    kind: str
    weights: Mapping[str, float]
    intercept: float = 0.0
    threshold: float = 0.0
    standardised_by: Mapping[str, Sequence[float]] | None = None
    settings: Mapping[str, Any] = field(default_factory=dict)
    n_rows: int = 0
    n_iterations: int = 0
    objective: float | None = None
    converged: bool = True

    def terms(self) -> list[tuple[str, float]]:
        """Return the (term, weight) pairs, followed by the intercept."""
        return [*self.weights.items(), (INTERCEPT, self.intercept)]

    def in_original_units(self) -> "LinearModel":
        """Return an equivalent model that gives the same margins on unscaled features."""
        if self.standardised_by is None:
            return self
        scaling = Scaling(
            *np.array([self.standardised_by[term] for term in self.weights]).T
        )
        intercept, weights = scaling.original_units(
            np.array([self.intercept, *self.weights.values()])
        )
        weights_by_term = dict(zip(self.weights, weights.tolist()))
        return replace(
            self,
            weights=weights_by_term,
            intercept=float(intercept),
            standardised_by=None,
        )

    def summary(self) -> dict:
        """Return the model's metadata, excluding its weights."""
        return {
            "kind": self.kind,
            "intercept": self.intercept,
            "n_features": len(self.weights),
            "n_classes": 2,
            "threshold": self.threshold,
        }

    def score(
        self,
        df: DataFrame,
        features: Mapping[str, str] | None = None,
        condition: str = "TRUE",
        offsets: Sequence[str] = (),
    ) -> DataFrame:
        """Add `margin`, `probability` and `prediction` columns, all null for rows that do not match `condition`.

        Terms are read from columns of the same name, unless `features` maps them to SQL expressions. Terms omitted
        from `features` must be covered by `offsets`, which are SQL expressions added directly to the margin.
        """
        unscaled = self.in_original_units()
        features = (
            {term: quote(term) for term in unscaled.weights}
            if features is None
            else features
        )
        terms = (
            (expr, literal(unscaled.weights[term]))
            for term, expr in features.items()
            if unscaled.weights[term]
        )
        margin = f"IF({condition}, {' + '.join([weighted_sum(literal(unscaled.intercept), terms), *offsets])}, NULL)"
        probability, score_column = (
            (sigmoid("margin"), "probability")
            if self.kind == "logistic"
            else ("NULL", "margin")
        )
        return (
            df.selectExpr("*", f"{margin} AS margin")
            .selectExpr("*", f"double({probability}) AS probability")
            .selectExpr(
                "*",
                f"{predicted_class(score_column, literal(self.threshold))} AS prediction",
            )
        )

    @property
    def margin_threshold(self) -> float:
        """The decision threshold expressed as a margin."""
        if self.kind != "logistic":
            return self.threshold
        with np.errstate(divide="ignore"):
            return float(np.log(self.threshold) - np.log(1 - self.threshold))


def build_scorecard_table(
    spark: SparkSession, models: Sequence[LinearModel]
) -> DataFrame:
    """Build a table for `Scorecards.load` from models that share the same features, with IDs starting at 1."""
    unscaled = [model.in_original_units() for model in models]
    rows = [
        (model_id, m.kind, m.intercept, m.threshold, *m.weights.values())
        for model_id, m in enumerate(unscaled, start=1)
    ]
    weight_schema = ", ".join(
        f"{quote('w_' + term)} double" for term in unscaled[0].weights
    )
    return create_local_df(
        spark,
        rows,
        f"model_id bigint, kind string, intercept double, threshold double, {weight_schema}",
    )


class ConfusionMatrix(NamedTuple):
    """Row counts by predicted and true class. A metric is None when its denominator is zero."""

    tp: int = 0
    fp: int = 0
    tn: int = 0
    fn: int = 0

    @property
    def n_rows(self) -> int:
        return sum(self)

    @property
    def n_correct(self) -> int:
        return self.tp + self.tn

    @property
    def accuracy(self) -> float | None:
        return self.n_correct / self.n_rows if self.n_rows else None

    @property
    def majority_accuracy(self) -> float | None:
        return (
            max(self.tp + self.fn, self.fp + self.tn) / self.n_rows
            if self.n_rows
            else None
        )

    @property
    def balanced_accuracy(self) -> float | None:
        """The mean recall of the two classes, which equals the ROC AUC of the predicted labels."""
        n_pos = self.tp + self.fn
        n_neg = self.fp + self.tn
        return (self.tp / n_pos + self.tn / n_neg) / 2 if n_pos and n_neg else None


def evaluate(
    examples: Examples,
    models: Sequence[LinearModel],
    parts: Collection | None = None,
    indicators: Indicators | None = None,
) -> Mapping[Any, list[ConfusionMatrix]]:
    """Evaluate every model on every part in a single pass, mapping each part to one `ConfusionMatrix` per model."""
    models, indicators = [
        model.in_original_units() for model in models
    ], indicators or Indicators(examples, {})
    terms = [*examples.terms, *indicators.terms, None]
    weights = np.array(
        [[model.weights.get(term, 0.0) for term in terms] for model in models]
    ).reshape(-1, len(terms))
    dense_weights, sparse_weights = np.split(weights, [len(examples.terms)], axis=1)
    intercepts = np.array([model.intercept for model in models])[:, None]
    thresholds = np.array([model.margin_threshold for model in models])[:, None]

    def count_outcomes(part, features, labels):
        margins = sum(
            (sparse_weights[:, indices] for indices in indicators.places(features)),
            dense_weights @ features + intercepts,
        )
        predicted = margins > thresholds
        tp = (predicted & (labels == 1)).sum(axis=1)
        n_pos = int(labels.sum())
        fp = predicted.sum(axis=1) - tp
        yield part, np.column_stack([tp, fp, len(labels) - n_pos - fp, n_pos - tp])

    results = defaultdict(lambda: [ConfusionMatrix()] * len(models))
    for part, counts in examples.total(count_outcomes, parts).items():
        results[part] = [ConfusionMatrix(*row) for row in counts.tolist()]
    return results
