"""Slow, simple reference implementations of the encoders and estimators that share no code with the library."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd


def encode(
    train_df: pd.DataFrame, df: pd.DataFrame, columns, one_hot_cols=(), string_cols=()
) -> pd.DataFrame:
    """Encode `df` as one column per feature, using encodings fitted on `train_df`."""
    features = {}
    for column in columns:
        if column in one_hot_cols:
            features |= {
                f"{column}={k}": df[column] == k
                for k in range(int(train_df[column].max()))
            }
        elif column in string_cols:
            counts = Counter(train_df[column])
            ranked = sorted(counts, key=lambda value: (-counts[value], value))
            features[column] = [
                ranked.index(value) if value in counts else len(ranked)
                for value in df[column]
            ]
        else:
            features[column] = df[column]
    return pd.DataFrame(features, index=df.index).astype(float)


def sample_stddevs(x: np.ndarray) -> np.ndarray:
    return np.where(np.ptp(x, axis=0) > 0, x.std(axis=0, ddof=1), 0)


def standardise(x) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    return (x - x.mean(axis=0)) / np.where(
        sample_stddevs(x) > 0, sample_stddevs(x), np.inf
    )


@dataclass
class Logistic:
    intercept: float
    weights: np.ndarray

    @classmethod
    def fit(cls, x, y, reg: float = 0.01, l1_ratio: float = 0.1) -> "Logistic":
        """Fit an elastic-net logistic regression by running accelerated proximal gradient descent to convergence."""
        x = np.asarray(x, dtype=float)
        y = np.asarray(y, dtype=float)
        design = np.column_stack([np.ones(len(y)), standardise(x)])
        penalty_mask = np.arange(design.shape[1]) > 0
        step_size = 1 / (np.linalg.norm(design, 2) ** 2 / (4 * len(y)) + reg)
        coef = lookahead = np.zeros(design.shape[1])
        momentum_steps = 0
        for _ in range(50_000):
            gradient = (
                design.T @ (_sigmoid(design @ lookahead) - y) / len(y)
                + reg * (1 - l1_ratio) * penalty_mask * lookahead
            )
            new_coef = lookahead - step_size * gradient
            new_coef = np.sign(new_coef) * np.maximum(
                np.abs(new_coef) - step_size * reg * l1_ratio * penalty_mask, 0
            )
            if np.abs(new_coef - lookahead).max() < 1e-11:
                break
            momentum_steps = (
                0
                if (lookahead - new_coef) @ (new_coef - coef) > 0
                else momentum_steps + 1
            )
            coef, lookahead = new_coef, new_coef + momentum_steps / (
                momentum_steps + 3
            ) * (new_coef - coef)
        weights = new_coef[1:] / np.where(
            sample_stddevs(x) > 0, sample_stddevs(x), np.inf
        )
        return cls(new_coef[0] - weights @ x.mean(axis=0), weights)

    def margins(self, x) -> np.ndarray:
        return np.asarray(x, dtype=float) @ self.weights + self.intercept

    def probabilities(self, x) -> np.ndarray:
        return _sigmoid(self.margins(x))

    def accuracy(self, x, y) -> float:
        return float(np.mean((self.margins(x) > 0) == (np.asarray(y) == 1)))

    def objective(self, x, y, reg: float = 0.01, l1_ratio: float = 0.1) -> float:
        margins = self.margins(x)
        scaled_weights = self.weights * sample_stddevs(np.asarray(x, dtype=float))
        loss = np.mean(np.logaddexp(0, margins) - np.asarray(y, dtype=float) * margins)
        return float(
            loss
            + reg
            * np.sum(
                l1_ratio * np.abs(scaled_weights)
                + (1 - l1_ratio) / 2 * scaled_weights**2
            )
        )


def svm_path(x, y, kind: str, reg: float, tol: float = 1e-3) -> list[np.ndarray]:
    """Return the SVM weights after each full-batch gradient step."""
    signed_x = (
        np.asarray(x, dtype=float) * (2 * np.asarray(y, dtype=float) - 1)[:, None]
    )
    history = [np.zeros(signed_x.shape[1])]
    for step in range(1, 101):
        step_size, w = step**-0.5, history[-1]
        v = w + step_size * signed_x[signed_x @ w < 1].sum(axis=0) / len(signed_x)
        history.append(
            v - reg * step_size * w
            if kind == "svm_l2"
            else np.sign(v) * np.maximum(np.abs(v) - reg * step_size, 0)
        )
        if step > 1 and np.linalg.norm(history[-1] - w) < tol * max(
            np.linalg.norm(history[-1]), 1
        ):
            break
    return history[1:]


def svm_objective(x: np.ndarray, y, weights: np.ndarray, reg: float = 0.01) -> float:
    return float(
        np.maximum(1 - (2 * np.asarray(y) - 1) * (x @ weights), 0).mean()
        + reg / 2 * weights @ weights
    )


def svm_minimum(x: np.ndarray, y, reg: float = 0.01) -> float:
    """Return the minimum objective value of an L2-regularised SVM, using the ellipsoid method."""
    signed_x = x * (2 * np.asarray(y) - 1)[:, None]
    dim = x.shape[1]
    centre = np.zeros(dim)
    shape_matrix = np.eye(dim) * 2 / reg
    best_objective = np.inf
    while True:
        best_objective = min(best_objective, svm_objective(x, y, centre, reg))
        gradient = reg * centre - signed_x[signed_x @ centre < 1].sum(axis=0) / len(
            signed_x
        )
        if (squared_gap_bound := gradient @ shape_matrix @ gradient) < 1e-16:
            return best_objective
        direction = shape_matrix @ gradient / np.sqrt(squared_gap_bound)
        centre = centre - direction / (dim + 1)
        shape_matrix = (
            dim**2
            / (dim**2 - 1)
            * (shape_matrix - 2 / (dim + 1) * np.outer(direction, direction))
        )


def auc(scores, labels) -> float | None:
    """Return the ROC AUC: the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positives = [score for score, label in zip(scores, labels) if label == 1]
    negatives = np.array([score for score, label in zip(scores, labels) if label == 0])
    if not positives or not len(negatives):
        return None
    return float(
        np.mean(
            [
                np.mean(score > negatives) + np.mean(score == negatives) / 2
                for score in positives
            ]
        )
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
