"""Regularisation tuning for logistic regression, based on validation accuracy.

Regardless of the grid size and the number of folds, the table is scanned twice: once to fit the encoders and once to
cache the examples. All candidates then share the same passes over the cache.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import product
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.sql import one_of, quote
from holdfast.learning.examples import Examples
from holdfast.learning.indicators import Indicators
from holdfast.learning.logistic import Candidate, Penalty, fit_logistic
from holdfast.learning.model import ConfusionMatrix, evaluate
from holdfast.learning.pipeline import FittedPipeline
from holdfast.operators.encoding import fit_encoders
from holdfast.operators.inputs import FeatureColumns
from holdfast.operators.prepare import complete_cases
from holdfast.operators.split import HashSplit, assign_folds


class Trial(NamedTuple):
    """The result of fitting one penalty without the `held_out` split and evaluating on that split."""

    penalty: Penalty
    held_out: Any
    n_fit: int
    objective: float | None
    result: ConfusionMatrix


@dataclass(frozen=True)
class TuningResult:
    """All trials and the best penalty. With `refit`, also the pipeline refitted on all rows and its training result."""

    trials: list[Trial]
    best: Penalty
    pipeline: FittedPipeline | None
    training_result: ConfusionMatrix | None


def build_penalty_grid(
    reg_percents: Iterable[int], mix_percents: Iterable[int]
) -> list[Penalty]:
    """Return every combination of reg and mix. Both are given in percent so that no endpoint is lost to rounding."""
    return [
        Penalty(reg / 100, mix / 100)
        for reg, mix in product(reg_percents, mix_percents)
    ]


def grid_search(
    train_df: DataFrame,
    feature_cols: FeatureColumns,
    grid: Sequence[Penalty],
    validation_split: HashSplit,
    refit: bool = True,
) -> TuningResult:
    """Fit each penalty on the first subset of `validation_split` and evaluate it on the second."""
    return _tune(
        validation_split.assign(train_df),
        feature_cols,
        grid,
        "split_name",
        validation_split.names,
        validation_split.names[1:],
        refit,
    )


def cross_validate(
    train_df: DataFrame,
    feature_cols: FeatureColumns,
    grid: Sequence[Penalty],
    key: str,
    seed: int,
    n_folds: int = 3,
    refit: bool = True,
) -> TuningResult:
    """Evaluate each penalty with k-fold cross-validation."""
    folds = tuple(range(n_folds))
    return _tune(
        assign_folds(train_df, key, n_folds, seed),
        feature_cols,
        grid,
        "fold",
        folds,
        folds,
        refit,
    )


def select_best_penalty(trials: Iterable[Trial]) -> Penalty:
    """Return the penalty with the highest mean accuracy (as exact fractions). Ties go to the lowest reg, then mix."""
    scores = {}
    for trial in trials:
        accuracy = Fraction(trial.result.n_correct, max(trial.result.n_rows, 1))
        scores[trial.penalty] = scores.get(trial.penalty, 0) + accuracy
    return min(scores, key=lambda penalty: (-scores[penalty], penalty))


def _tune(
    df: DataFrame,
    feature_cols: FeatureColumns,
    grid: Sequence[Penalty],
    split_col: str,
    all_splits: tuple,
    holdouts: tuple,
    refit: bool,
) -> TuningResult:
    df = complete_cases(df, feature_cols)
    train_splits = {
        holdout: tuple(split for split in all_splits if split != holdout)
        for holdout in holdouts
    }
    train_sets = [*train_splits.values(), *([all_splits] if refit else [])]
    # Fit one encoder per training set. Features are keyed by their expressions, so duplicates are cached only once.
    encoders = dict(
        zip(
            train_sets,
            fit_encoders(
                df,
                feature_cols,
                [one_of(quote(split_col), train_set) for train_set in train_sets],
            ),
        )
    )
    features, codes, terms = {}, {}, {}
    for train_set, encoder in encoders.items():
        df, dense, sparse = (
            encoder.attach(df),
            encoder.features().values(),
            encoder.sparse_codes(),
        )
        features |= {feature: feature for feature in dense} | {
            column: quote(column) for column in sparse
        }
        codes |= {
            column: sorted({*codes.get(column, ()), *column_codes})
            for column, column_codes in sparse.items()
        }
        terms[train_set] = (
            *dense,
            *(
                f"{column}={code}"
                for column, column_codes in sparse.items()
                for code in column_codes
            ),
        )

    with Examples(df, features, split_col) as examples:
        trial_params = list(product(grid, holdouts))
        indicators = Indicators(examples, codes)
        candidates = [
            Candidate(penalty, train_splits[holdout], terms[train_splits[holdout]])
            for penalty, holdout in trial_params
        ]
        models = fit_logistic(examples, candidates, indicators=indicators)
        results = evaluate(examples, models, holdouts, indicators)
        trials = [
            Trial(
                penalty, holdout, model.n_rows, model.objective, results[holdout][index]
            )
            for index, ((penalty, holdout), model) in enumerate(
                zip(trial_params, models)
            )
        ]
        best_penalty = select_best_penalty(trials)
        if not refit:
            return TuningResult(trials, best_penalty, None, None)
        (model,) = fit_logistic(
            examples,
            [Candidate(best_penalty, all_splits, terms[all_splits])],
            indicators=indicators,
        )
        confusion_matrices = (
            matrix
            for (matrix,) in evaluate(
                examples, [model], all_splits, indicators
            ).values()
        )
    term_by_expr = {
        feature: term for term, feature in encoders[all_splits].features().items()
    }
    weights = {
        term_by_expr.get(feature, feature): weight
        for feature, weight in model.weights.items()
    }
    pipeline = FittedPipeline(encoders[all_splits], replace(model, weights=weights))
    return TuningResult(
        trials,
        best_penalty,
        pipeline,
        ConfusionMatrix(*map(sum, zip(*confusion_matrices))),
    )
