"""SVM hyperparameter tuning on a validation set. All candidates share the same passes over the data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from holdfast.learning.examples import Examples
from holdfast.learning.model import LinearModel, build_scorecard_table
from holdfast.learning.svm import SvmConfig, fit_by_descent
from holdfast.operators import metrics, ranking
from holdfast.operators.ordering import repartition_for_explode
from holdfast.operators.scorecards import Scorecards
from holdfast.operators.split import HashSplit

# Each function aggregates scored rows into one metric value per model. Higher is better.
METRICS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "auc": lambda scored_df: ranking.roc_auc(scored_df, "margin", ["model_id"]).select(
        "model_id", "auc"
    ),
    "accuracy": lambda scored_df: metrics.accuracy(scored_df, ["model_id"]).select(
        "model_id", "accuracy"
    ),
}


@dataclass(frozen=True)
class SvmTuningResult:
    """Each candidate's model and validation metric, plus the best config and its model refitted on all rows."""

    trials: dict[SvmConfig, tuple[LinearModel, float | None]]
    best: SvmConfig
    model: LinearModel


def tune_svms(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    configs: Sequence[SvmConfig],
    validation_split: HashSplit,
    metric: str = "auc",
) -> SvmTuningResult:
    """Fit each config on the first subset of `validation_split`, evaluate it on the second, and refit the best.

    Ties go to the earlier config. Features must be finite. Each fit standardises them using its own training rows.
    """
    with Examples(
        validation_split.assign(train_df), feature_cols, part="split_name"
    ) as examples:
        models = fit_by_descent(examples, configs, parts=validation_split.names[:1])
        trials = dict(
            zip(
                configs,
                zip(
                    models,
                    evaluate_models(validation_split.test(train_df), models, metric),
                ),
            )
        )
        best_config = max(configs, key=lambda config: trials[config][1] or 0)
        (model,) = fit_by_descent(examples, [best_config])
    return SvmTuningResult(
        trials,
        best_config,
        replace(model, settings={**model.settings, "tuning_metric": metric}),
    )


def evaluate_models(
    df: DataFrame, models: Sequence[LinearModel], metric: str = "auc"
) -> list[float | None]:
    """Return each model's metric on the labelled rows, or None where it is undefined."""
    scorecards = Scorecards.load(
        build_scorecard_table(df.sparkSession, models), list(models[0].weights)
    )
    scored_df = scorecards.apply(
        repartition_for_explode(df, copies=len(models)) if metric == "auc" else df
    )
    metric_by_model = dict(METRICS[metric](scored_df).collect())
    return [metric_by_model.get(rule.model_id) for rule in scorecards.rules]
