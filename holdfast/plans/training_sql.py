"""DuckDB reference queries for the `training` jobs with fully specified, deterministic update steps."""

from holdfast.plans.students_sql import (
    CORE_MEASURES,
    CORE_FINITE,
    LABELLED,
    render_per_column,
    union_per_column,
)

_STANDARDISED = "coalesce((@ - avg(@) OVER ()) / nullif(stddev_samp(@) OVER (), 0), 0)"
_SIGNED_EXAMPLES = f"""signed AS MATERIALIZED (
    SELECT {render_per_column(f"(2 * label - 1) * {_STANDARDISED} AS z_@", CORE_MEASURES)}
    FROM {LABELLED} WHERE {CORE_FINITE})"""
_MARGIN = render_per_column("w_@ * z_@", CORE_MEASURES, " + ")
_NORM = f"sqrt({render_per_column('w_@ * w_@', CORE_MEASURES, ' + ')})"
_PENALTY_UPDATES = {
    "svm_l2": "v_@ - 0.01 * rate * w_@",
    "svm_l1": "sign(v_@) * greatest(abs(v_@) - 0.05 * rate, 0)",
}


def _gradient_descent_cte(model_name: str, tol: float) -> str:
    """Build a recursive CTE containing the model's weights after each gradient descent step."""
    negative_gradient = f"(SELECT coalesce(avg(CASE WHEN {_MARGIN} < 1 THEN z_@ ELSE 0 END), 0) FROM signed)"
    return f"""{model_name} AS (
        SELECT 0 AS step_no, {render_per_column("0::DOUBLE AS w_@", CORE_MEASURES)}, 0::DOUBLE AS change
        UNION ALL
        SELECT step_no + 1, {render_per_column(_PENALTY_UPDATES[model_name], CORE_MEASURES)},
               sqrt({render_per_column(f"pow({_PENALTY_UPDATES[model_name]} - w_@, 2)", CORE_MEASURES, " + ")})
        FROM (SELECT *, 1 / sqrt(step_no + 1) AS rate, {render_per_column(f"w_@ + rate * {negative_gradient} AS v_@", CORE_MEASURES)}
              FROM {model_name} WHERE step_no < 100 AND (step_no < 2 OR change >= {tol} * greatest({_NORM}, 1))))"""


def _final_weights(model_name: str) -> str:
    row_template = f"""SELECT '@' AS term, w_@ AS weight, step_no AS n_steps, (SELECT count(*) FROM signed) AS n_rows
              FROM {model_name} ORDER BY step_no DESC LIMIT 1"""
    return f"WITH RECURSIVE {_SIGNED_EXAMPLES}, {_gradient_descent_cte(model_name, 0.001)} SELECT * FROM ({union_per_column(row_template, CORE_MEASURES)})"


SVM_L2 = _final_weights("svm_l2")

SVM_L1 = _final_weights("svm_l1")

SVM_DESCENT_TRACE = f"""
WITH RECURSIVE {_SIGNED_EXAMPLES}, {_gradient_descent_cte("svm_l2", 0)}, {_gradient_descent_cte("svm_l1", 0)}
SELECT model, step_no, (SELECT avg(greatest(1 - ({_MARGIN}), 0)) FROM signed) AS hinge_loss, {_NORM} AS weight_norm,
       {render_per_column("(w_@ <> 0)::INT", CORE_MEASURES, " + ")} AS n_nonzero
FROM ({union_per_column("SELECT '@' AS model, * FROM @", _PENALTY_UPDATES)}) WHERE step_no > 0"""
