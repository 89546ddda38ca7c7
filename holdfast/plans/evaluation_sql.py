"""DuckDB SQL equivalents of the `evaluation` jobs."""

from holdfast.plans.students_sql import (
    CORE_FINITE,
    LABELLED,
    MARGIN,
    MEASURES,
    PREDICTION,
    SCORE,
    union_per_column,
    join_scorecards,
)

_EXAMPLES = (
    f"(SELECT *, row_number() OVER () AS example FROM {LABELLED} WHERE {CORE_FINITE})"
)
_SCORED = f"""scored AS MATERIALIZED (
    SELECT example, schoolid, label, model_id, kind, {MARGIN} AS margin, {SCORE} AS score, {PREDICTION} AS prediction
    FROM {join_scorecards(_EXAMPLES)})"""
_CLASS_SIZES = (
    "count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg"
)


def _confusion_counts(predicted_positive: str) -> str:
    return f"""count(*) FILTER ({predicted_positive} AND label = 1) AS tp,
               count(*) FILTER ({predicted_positive} AND label = 0) AS fp,
               count(*) FILTER (label = 0) - fp AS tn, count(*) FILTER (label = 1) - tp AS fn,
               (tp + tn) / nullif(count(label), 0) AS accuracy"""


def _mid_rank(group: str, order_by: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {group}, {order_by})"
    return f"rank() OVER (PARTITION BY {group} ORDER BY {order_by}) + ({tie_count} - 1) / 2"


def _auc(mid_rank: str) -> str:
    """Build the SQL expression for ROC AUC from the rank sum of the positive rows."""
    return f"(sum(label * {mid_rank}) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)"


ACCURACY_REPORT = f"""
WITH {_SCORED}
SELECT model_id, {_confusion_counts("prediction = 1")}, greatest(avg(label), 1 - avg(label)) AS majority_accuracy
FROM scorecards LEFT JOIN scored USING (model_id) GROUP BY model_id"""

THRESHOLD_SWEEP = f"""
WITH {_SCORED},
steps AS (
    SELECT model_id, step::INT AS step_no, CASE WHEN kind = 'logistic' THEN step / 20 ELSE (step - 10) / 4 END AS cutoff
    FROM (SELECT model_id, kind, unnest(range(1, 20)) AS step FROM scorecards))
SELECT model_id, step_no, cutoff, {_confusion_counts("score > cutoff")}
FROM steps LEFT JOIN scored USING (model_id) GROUP BY model_id, step_no, cutoff"""

BEST_THRESHOLD = f"""
WITH {_SCORED},
candidates AS (
    SELECT model_id, margin AS cutoff, count(*) OVER model AS n_rows,
           (sum(label) OVER model + sum(1 - 2 * label) OVER (model ORDER BY margin))::BIGINT AS n_correct
    FROM scored WINDOW model AS (PARTITION BY model_id))
SELECT model_id, cutoff, n_correct, n_rows, n_correct / n_rows AS accuracy
FROM candidates QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY n_correct DESC, cutoff) = 1"""

ROC_AUC = f"""
WITH {_SCORED},
ranked AS (
    SELECT model_id, label, {_mid_rank("model_id", "margin")} AS by_margin,
           {_mid_rank("model_id", "prediction")} AS by_class
    FROM scored)
SELECT model_id, {_CLASS_SIZES}, {_auc("by_margin")} AS auc_score, {_auc("by_class")} AS auc_label
FROM scorecards LEFT JOIN ranked USING (model_id) GROUP BY model_id"""

ROC_CURVE = f"""
WITH {_SCORED}
SELECT DISTINCT model_id, dense_rank() OVER falling AS point_no, margin,
       (sum(label) OVER falling)::BIGINT AS tp, (sum(1 - label) OVER falling)::BIGINT AS fp,
       sum(label) OVER falling / nullif(sum(label) OVER model, 0) AS tpr,
       sum(1 - label) OVER falling / nullif(sum(1 - label) OVER model, 0) AS fpr
FROM scored WINDOW model AS (PARTITION BY model_id), falling AS (PARTITION BY model_id ORDER BY margin DESC)"""

SCHOOL_METRICS = f"""
WITH {_SCORED}
SELECT model_id, schoolid, count(*) AS n_rows, avg((prediction = label)::INT) AS accuracy, {_auc("place")} AS auc
FROM (SELECT *, {_mid_rank("model_id, schoolid", "margin")} AS place FROM scored WHERE schoolid IS NOT NULL)
GROUP BY model_id, schoolid"""

MODEL_AGREEMENT = f"""
WITH {_SCORED},
pairs AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b
    FROM scorecards a JOIN scorecards b ON a.model_id < b.model_id),
verdicts AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b, a.prediction = a.label AS a_ok, b.prediction = b.label AS b_ok
    FROM scored a JOIN scored b USING (example))
SELECT model_a, model_b, count(*) FILTER (a_ok AND b_ok) AS both_right,
       count(*) FILTER (a_ok AND NOT b_ok) AS only_a_right, count(*) FILTER (b_ok AND NOT a_ok) AS only_b_right,
       count(*) FILTER (NOT a_ok AND NOT b_ok) AS both_wrong, avg((a_ok = b_ok)::INT) AS agreement
FROM pairs LEFT JOIN verdicts USING (model_a, model_b) GROUP BY model_a, model_b"""

CALIBRATION_TABLE = f"""
WITH {_SCORED}
SELECT model_id, least(floor(10 * score), 9)::INT AS bin_no, count(*) AS n_rows, avg(score) AS mean_probability,
       avg(label) AS retention_rate
FROM scored WHERE kind = 'logistic' GROUP BY 1, 2"""

SINGLE_MEASURE_AUC = union_per_column(
    f"""SELECT '@' AS column_name, {_CLASS_SIZES}, {_auc("place")} AS auc
        FROM (SELECT label, {_mid_rank("true", "@")} AS place FROM {LABELLED} WHERE isfinite(@))""",
    MEASURES,
)

AUC_DIFFERENCE_TEST = f"""
WITH {_SCORED},
placed AS (
    SELECT example, model_id, label,
           {_mid_rank("model_id", "margin")} - ({_mid_rank("model_id, label", "margin")}) AS below
    FROM scored),
pairs AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b, {_CLASS_SIZES},
           sum(label * a.below) / n_pos / n_neg AS auc_a, sum(label * b.below) / n_pos / n_neg AS auc_b,
           sqrt(var_samp(a.below - b.below) FILTER (label = 1) / n_neg / n_neg / n_pos
                + var_samp(a.below - b.below) FILTER (label = 0) / n_pos / n_pos / n_neg) AS std_error
    FROM placed a JOIN placed b USING (example, label) WHERE a.model_id < b.model_id GROUP BY 1, 2)
SELECT *, (auc_a - auc_b) / nullif(std_error, 0) AS z_value FROM pairs WHERE n_pos > 1 AND n_neg > 1"""
