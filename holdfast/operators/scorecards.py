"""Apply stored linear scoring rules to a DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Row

from holdfast.functions.linear import predicted_class, sigmoid, weighted_sum
from holdfast.functions.sql import array, literal, quote, struct
from holdfast.operators.reshape import union_all

# Maximum number of rules per task. Longer lists are applied in batches (pages) of this size.
RULES_PER_PAGE = 1000


@dataclass(frozen=True)
class Scorecards:
    """Linear scoring rules, each with a `model_id`, `kind`, `intercept`, `threshold` and weights `w_<measure>`.

    The rules are inlined as literals in the query plan, so scoring needs no join or shuffle and supports streaming.
    """

    measures: tuple[str, ...]
    pages: tuple[tuple[Row, ...], ...]

    @classmethod
    def load(
        cls,
        rules_df: DataFrame,
        measures: Sequence[str],
        rules_per_page: int = RULES_PER_PAGE,
    ) -> "Scorecards":
        """Load the rules, ordered by `model_id`."""
        sorted_df = rules_df.orderBy("model_id")
        rules = sorted_df.take(rules_per_page + 1)
        if len(rules) > rules_per_page:
            rules = sorted_df.toLocalIterator()
        return cls(tuple(measures), tuple(batched(rules, rules_per_page)))

    @property
    def rules(self) -> list[Row]:
        return [rule for page in self.pages for rule in page]

    def apply(self, df: DataFrame) -> DataFrame:
        """Score each row with each rule, adding `model_id`, `kind`, `margin`, `probability`, `score` and `prediction`.

        The score is the probability for kind 'logistic' and the margin for other kinds, whose probability is null.
        """
        return self._with_rules(df).drop("_rule")

    def explain(self, df: DataFrame, baseline: Mapping[str, float]) -> DataFrame:
        """Score like `apply` and add `reasons`: the measures that lower the margin relative to `baseline`.

        `contributions` holds each one's weight times its difference from the baseline, most negative first.
        """
        contributions = (
            struct(
                amount=f"_rule.{quote('w_' + m)} * ({quote(m)} - {literal(baseline[m])})",
                place=str(i),
                name=literal(m),
            )
            for i, m in enumerate(self.measures)
        )
        negative_contributions = f"sort_array(filter({array(contributions)}, effect -> effect.amount < 0)) AS _against"
        explained = self._with_rules(df).selectExpr("*", negative_contributions)
        reason_exprs = "_against.name AS reasons", "_against.amount AS contributions"
        return explained.selectExpr("*", *reason_exprs).drop("_rule", "_against")

    def predictions(self) -> dict[int, str]:
        """Return a row-level SQL expression for each rule's predicted class, keyed by `model_id`."""

        def build_prediction_expr(rule: Row) -> str:
            margin = weighted_sum(
                literal(rule.intercept),
                ((quote(m), literal(rule[f"w_{m}"])) for m in self.measures),
            )
            return predicted_class(
                sigmoid(margin) if rule.kind == "logistic" else margin,
                literal(rule.threshold),
            )

        return {rule.model_id: build_prediction_expr(rule) for rule in self.rules}

    def _with_rules(self, df: DataFrame) -> DataFrame:
        margin = weighted_sum(
            "_rule.intercept",
            ((quote(m), f"_rule.{quote('w_' + m)}") for m in self.measures),
        )
        page_dfs = [
            df.selectExpr("*", f"explode({self._constant(page)}) AS _rule")
            for page in self.pages or [()]
        ]
        return (
            union_all(page_dfs)
            .selectExpr("*", "_rule.model_id", "_rule.kind", f"{margin} AS margin")
            .selectExpr(
                "*", f"IF(kind = 'logistic', {sigmoid('margin')}, NULL) AS probability"
            )
            .selectExpr("*", "coalesce(probability, margin) AS score")
            .selectExpr(
                "*", f"{predicted_class('score', '_rule.threshold')} AS prediction"
            )
        )

    def _constant(self, page: Sequence[Row]) -> str:
        numeric_fields = (
            "intercept",
            "threshold",
            *(f"w_{measure}" for measure in self.measures),
        )
        schema = {
            "model_id": "bigint",
            "kind": "string",
            **dict.fromkeys(numeric_fields, "double"),
        }
        rules = array(
            struct(**{name: literal(rule[name]) for name in schema}) for rule in page
        )
        return f"CAST({rules} AS array<struct<{', '.join(f'{quote(name)}: {t}' for name, t in schema.items())}>>)"
