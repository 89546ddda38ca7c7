"""Count-based classification metrics. Inputs have a 0/1 `label`; rows with a null label are ignored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.linear import predicted_class
from holdfast.functions.sql import array, literal, quote
from holdfast.operators.reshape import aggregate, with_blank_row

_ACCURACY = "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy"


def apply_threshold(scored: DataFrame, score: str, threshold: float) -> DataFrame:
    """Set `prediction` to 1 where the score is strictly above the threshold, else to 0."""
    return scored.withColumn(
        "prediction", F.expr(predicted_class(quote(score), literal(float(threshold))))
    )


def accuracy(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `n_rows` and the fraction of rows whose `prediction` equals the label."""
    return confusion_matrix(scored, by).selectExpr(
        *map(quote, by), "n_rows", "accuracy"
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion counts, `n_rows`, `accuracy` and the majority-class baseline `majority_accuracy`."""
    counts = aggregate(
        scored,
        by,
        tp="count_if(prediction = 1 AND label = 1)",
        fp="count_if(prediction = 1 AND label = 0)",
        tn="count_if(prediction = 0 AND label = 0)",
        fn="count_if(prediction = 0 AND label = 1)",
    )
    baseline_expr = (
        "try_divide(greatest(tp + fn, fp + tn), tp + fp + tn + fn) AS majority_accuracy"
    )
    return counts.selectExpr(
        "*", "tp + fp + tn + fn AS n_rows", _ACCURACY, baseline_expr
    )


def select_misclassified(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns from rows whose `prediction` differs from the label."""
    return scored.filter("prediction <> label").selectExpr(*map(quote, columns))


def threshold_sweep(
    scored: DataFrame, by: Sequence[str], score: str, cutoffs: Sequence[str]
) -> DataFrame:
    """Compute confusion counts at each cutoff. `cutoffs` are SQL expressions over the `by` columns, in ascending order.

    Rows are pre-aggregated by the number of cutoffs they exceed, so only those counts are exploded per cutoff.
    """
    n_exceeded = " + ".join(predicted_class(quote(score), cutoff) for cutoff in cutoffs)
    level_counts = aggregate(
        scored.selectExpr(*map(quote, by), "label", f"{n_exceeded} AS level"),
        [*by, "level"],
        n_pos="count_if(label = 1)",
        n_neg="count_if(label = 0)",
    )
    exploded = level_counts.selectExpr(
        "*", f"posexplode({array(cutoffs)}) AS (position, cutoff)"
    )
    counts = aggregate(
        exploded.selectExpr("*", "position + 1 AS step_no"),
        [*by, "step_no", "cutoff"],
        tp="sum(IF(level >= step_no, n_pos, 0))",
        fp="sum(IF(level >= step_no, n_neg, 0))",
        tn="sum(IF(level < step_no, n_neg, 0))",
        fn="sum(IF(level < step_no, n_pos, 0))",
    )
    return counts.selectExpr("*", _ACCURACY)


def calibration_curve(
    scored: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Return the `mean_probability` and observed positive `rate` for each non-empty, equal-width bin."""
    bin_expr = f"least(int(floor({n_bins:d} * probability)), {n_bins - 1:d}) AS bin_no"
    binned = scored.selectExpr("*", bin_expr)
    return aggregate(
        binned,
        [*by, "bin_no"],
        n_rows="count(1)",
        mean_probability="avg(probability)",
        rate="avg(label)",
    )


def pairwise_agreement(
    labelled: DataFrame, predictions: Mapping[int, str]
) -> DataFrame:
    """For each pair of models, count the rows that both, one or neither classifies correctly.

    `predictions` maps model ids to SQL expressions. Rows are pre-aggregated by their pattern of correct and incorrect
    predictions. Comparing models on those few patterns avoids a self-join or exploding the table per pair.
    """
    model_ids = sorted(predictions)
    correctness_exprs = ", ".join(
        f"IF({predictions[model_id]} = label, '+', '-')" for model_id in model_ids
    )
    patterns = with_blank_row(
        labelled.selectExpr(f"concat({correctness_exprs}) AS pattern")
    )
    pattern_counts = aggregate(patterns, ["pattern"], n="count(pattern)")
    ids_expr = f"CAST({array(map(literal, model_ids))} AS array<bigint>)"
    model_pairs = (
        pattern_counts.selectExpr("*", f"posexplode({ids_expr}) AS (a, model_a)")
        .selectExpr("*", f"posexplode({ids_expr}) AS (b, model_b)")
        .filter("a < b")
        .selectExpr(
            "model_a",
            "model_b",
            "n",
            "substr(pattern, a + 1, 1) || substr(pattern, b + 1, 1) AS verdict",
        )
    )
    outcomes = {
        "both_right": "++",
        "only_a_right": "+-",
        "only_b_right": "-+",
        "both_wrong": "--",
    }
    return aggregate(
        model_pairs,
        ["model_a", "model_b"],
        **{
            name: f"sum(IF(verdict = '{outcome}', n, 0))"
            for name, outcome in outcomes.items()
        },
        agreement="try_divide(sum(IF(verdict IN ('++', '--'), n, 0)), sum(n))",
    )
