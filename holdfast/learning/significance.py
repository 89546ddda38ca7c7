"""Classical and cluster-robust standard errors for unregularised logistic regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from holdfast.functions.sql import quote
from holdfast.learning.examples import Examples
from holdfast.learning.log_loss import pointwise_log_loss
from holdfast.learning.logistic import Candidate, fit_logistic
from holdfast.learning.model import INTERCEPT, LinearModel
from holdfast.learning.moments import Scaling
from holdfast.operators.reshape import aggregate
from holdfast.sources.tables import create_local_df

_OUTPUT_SCHEMA = "term string, weight double, std_error double, clustered_std_error double, z_value double, n_rows bigint"


def weight_significance(
    df: DataFrame, feature_cols: Sequence[str], cluster_col: str
) -> DataFrame:
    """Return each term's maximum-likelihood `weight`, `std_error`, `clustered_std_error`, `z_value` and `n_rows`.

    The clustered error uses the sandwich estimator, which allows correlation between rows with the same `cluster_col`
    value. A row with a null value forms its own cluster. Features must be finite, and constant features get null
    standard errors.
    """
    with Examples(df, feature_cols) as examples:
        (model,) = fit_logistic(examples, [Candidate()], tol=1e-12)
        scaling = examples.moments().scaling
        intercept = model.intercept
        coefficients = np.array([*model.weights.values()])

        def compute_fisher_information(_, features, labels):
            design = scaling.design(features)
            yield "sum", (
                design
                * pointwise_log_loss(intercept + coefficients @ features, labels)[2]
            ) @ design.T

        fisher_information = examples.total(compute_fisher_information).get(
            "sum", np.zeros((len(feature_cols) + 1,) * 2)
        )

    # Compute both covariance matrices on standardised features, where they are well conditioned.
    classical_cov = np.linalg.pinv(fisher_information, hermitian=True)
    clustered_cov = (
        classical_cov
        @ _sum_score_outer_products(df, model, scaling, cluster_col)
        @ classical_cov
    )
    to_intercept = np.array([1, *(-scaling.mean * scaling.factor)])
    factors = np.array([1, *scaling.factor])
    variances = (
        [to_intercept @ cov @ to_intercept, *cov.diagonal()[1:]]
        for cov in (classical_cov, clustered_cov)
    )
    std_errors = [
        (np.sqrt(np.maximum(variance, 0)) * factors).tolist() for variance in variances
    ]
    report_rows = []
    terms = [(INTERCEPT, intercept), *model.weights.items()]
    for (term, weight), factor, std_error, clustered_error in zip(
        terms, factors, *std_errors
    ):
        stats = (
            (
                std_error,
                clustered_error,
                weight / clustered_error if clustered_error else None,
            )
            if factor and model.n_rows
            else (None,) * 3
        )
        report_rows.append((term, weight, *stats, model.n_rows))
    return create_local_df(df.sparkSession, report_rows, _OUTPUT_SCHEMA)


def _sum_score_outer_products(
    df: DataFrame, model: LinearModel, scaling: Scaling, cluster_col: str
) -> np.ndarray:
    """Sum the outer product of each cluster's total gradient with itself over all clusters."""
    design_exprs = ["1", *scaling.expressions(model.weights)]
    gradient_cols = [f"g{index}" for index in range(len(design_exprs))]
    gradient_exprs = (
        f"(label - probability) * {expr} AS {name}"
        for name, expr in zip(gradient_cols, design_exprs)
    )
    scored_df = model.score(
        df.select("label", *map(quote, [cluster_col, *model.weights]))
    )
    per_row_df = scored_df.selectExpr(quote(cluster_col), *gradient_exprs)
    cluster_is_null = f"{quote(cluster_col)} IS NULL"
    per_cluster_df = aggregate(
        per_row_df.filter(f"NOT {cluster_is_null}"),
        [cluster_col],
        **{name: f"sum({name})" for name in gradient_cols},
    )
    all_clusters_df = per_cluster_df.union(per_row_df.filter(cluster_is_null))
    products_df = all_clusters_df.selectExpr(
        *(f"nvl(sum({a} * {b}), 0)" for a in gradient_cols for b in gradient_cols)
    )
    return np.reshape(products_df.first(), (len(gradient_cols), len(gradient_cols)))
