"""Evaluation jobs for the stored scorecards, run on labelled students whose five core measures are all finite."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.validity import finite_or_null
from holdfast.operators import metrics, ranking
from holdfast.operators.isotonic import fit_isotonic_levels
from holdfast.operators.ordering import repartition_for_explode
from holdfast.operators.reshape import melt, positions_to_names, with_blank_row
from holdfast.operators.scorecards import Scorecards
from holdfast.plans import students
from holdfast.sources.storage import checkpoint

__all__ = [
    "accuracy_report",
    "threshold_sweep",
    "best_threshold",
    "roc_auc",
    "approx_roc_auc",
    "roc_curve",
    "school_metrics",
    "model_agreement",
    "auc_difference_test",
    "calibration_table",
    "margin_to_probability",
    "single_measure_auc",
]

_MODEL = ["model_id"]
_RIGHT = {"tp": "prediction = 1 AND label = 1", "tn": "prediction = 0 AND label = 0"}


def accuracy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorecard's confusion matrix and accuracy, along with the majority-class baseline."""
    return metrics.confusion_matrix(
        _score_examples_or_placeholder(spark, tables), _MODEL
    ).drop("n_rows")


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each scorecard at 19 thresholds: probabilities 0.05 to 0.95 if logistic, else margins -2.25 to 2.25."""
    thresholds = [
        f"IF(is_probability, {step / 20}D, {(step - 10) / 4}D)" for step in range(1, 20)
    ]
    scored_df = _score_examples_or_placeholder(spark, tables).selectExpr(
        "*", "kind = 'logistic' AS is_probability"
    )
    return metrics.threshold_sweep(
        scored_df, [*_MODEL, "is_probability"], "score", thresholds
    ).drop("is_probability")


def best_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Find the threshold that maximizes each scorecard's accuracy, searching all of its distinct margins."""
    return ranking.best_threshold(_score_examples(spark, tables), "margin", _MODEL)


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorecard's exact ROC AUC, both from its margins and from its predicted classes.

    The AUC from predicted classes equals balanced accuracy and understates how well a model ranks.
    """
    scorecards, examples_df = _load_ranking_inputs(spark, tables)
    auc_df = ranking.roc_auc(
        scorecards.apply(with_blank_row(examples_df)), "margin", _MODEL, counts=_RIGHT
    )
    label_auc_expr = "(try_divide(tp, n_pos) + try_divide(tn, n_neg)) / 2 AS auc_label"
    return auc_df.selectExpr(
        "model_id", "n_pos", "n_neg", "auc AS auc_score", label_auc_expr
    )


def approx_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate each scorecard's ROC AUC to within 0.002, for tables too large to rank in full."""
    return ranking.approx_roc_auc(
        _score_examples_or_placeholder(spark, tables), "margin", _MODEL
    )


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorecard's full ROC curve, with one point per distinct margin."""
    scorecards, examples_df = _load_ranking_inputs(spark, tables)
    return ranking.roc_curve(scorecards.apply(examples_df), "margin", _MODEL)


def school_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorecard's accuracy and ROC AUC per school, to show where it underperforms."""
    scorecards, examples_df = _load_ranking_inputs(spark, tables)
    scored_df = scorecards.apply(examples_df).filter(f"{students.SCHOOL} IS NOT NULL")
    auc_df = ranking.roc_auc(
        scored_df,
        "margin",
        [*_MODEL, students.SCHOOL],
        counts={"n_correct": "prediction = label"},
    )
    return auc_df.selectExpr(
        "model_id",
        students.SCHOOL,
        "n_pos + n_neg AS n_rows",
        "n_correct / (n_pos + n_neg) AS accuracy",
        "auc",
    )


def model_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise agreement between scorecards, and how often each is correct when they disagree."""
    return metrics.pairwise_agreement(
        _examples(spark, tables), students.read_scorecards(spark, tables).predictions()
    )


def auc_difference_test(spark: SparkSession, tables: str) -> DataFrame:
    """Test each pair of scorecards for a statistically significant difference in ROC AUC."""
    scorecards, examples_df = _load_ranking_inputs(spark, tables)
    indexed_df = checkpoint(
        examples_df.drop(students.SCHOOL).selectExpr(
            "*", "monotonically_increasing_id() AS example"
        )
    )
    return ranking.compare_aucs(
        scorecards.apply(indexed_df), "margin", *_MODEL, "example"
    )


def calibration_table(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the logistic scorecards' predicted probabilities with observed retention in ten probability bins."""
    scored_df = students.read_scorecards(spark, tables, "kind = 'logistic'").apply(
        _examples(spark, tables)
    )
    return metrics.calibration_curve(scored_df, _MODEL).withColumnRenamed(
        "rate", "retention_rate"
    )


def margin_to_probability(spark: SparkSession, tables: str) -> DataFrame:
    """Calibrate margins to retention probabilities by isotonic regression, for each scorecard of any kind."""
    levels_df = fit_isotonic_levels(_score_examples(spark, tables), "margin", *_MODEL)
    return levels_df.withColumnsRenamed(
        {"low": "min_margin", "high": "max_margin", "n_positive": "n_retained"}
    )


def single_measure_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each measure's univariate ROC AUC for retention, over the labelled rows where it is finite.

    An AUC near 0.5 indicates an uninformative feature, and one near 0 or 1 suggests target leakage.
    """
    labelled_df = students.labelled(students.read(spark, tables)).selectExpr(
        "label", *students.MEASURES
    )
    melted_df = melt(
        with_blank_row(labelled_df), students.MEASURES, finite_or_null, keep=["label"]
    )
    return positions_to_names(
        ranking.roc_auc(melted_df, "value", ["position"], mostly_ties=True),
        students.MEASURES,
    )


def _examples(spark: SparkSession, tables: str) -> DataFrame:
    df = students.filter_labelled_finite(
        students.read(spark, tables), students.CORE_MEASURES
    )
    return df.selectExpr(students.SCHOOL, "label", *students.CORE_MEASURES)


def _load_ranking_inputs(
    spark: SparkSession, tables: str
) -> tuple[Scorecards, DataFrame]:
    """Load the scorecards and the examples, with partitions small enough for reports that shuffle every score."""
    scorecards = students.read_scorecards(spark, tables)
    return scorecards, repartition_for_explode(
        _examples(spark, tables), copies=len(scorecards.rules)
    )


def _score_examples(spark: SparkSession, tables: str) -> DataFrame:
    return students.read_scorecards(spark, tables).apply(_examples(spark, tables))


def _score_examples_or_placeholder(spark: SparkSession, tables: str) -> DataFrame:
    """Like `_score_examples`, but add a placeholder row so reports list every scorecard even on empty input."""
    return students.read_scorecards(spark, tables).apply(
        with_blank_row(_examples(spark, tables))
    )
