"""DuckDB reference queries for the `scoring` jobs."""

from holdfast.plans.students_sql import (
    CORE_MEASURES,
    CORE_IMPUTED,
    CORE_FINITE,
    LABELLED_MEAN,
    MAIN_SCORECARD,
    MARGIN,
    PREDICTION,
    PROBABILITY,
    RECORD_KEY,
    render_per_column,
    join_scorecards,
)

_IMPUTED_STUDENTS = f"(SELECT {RECORD_KEY}, {CORE_IMPUTED}, {render_per_column('(isfinite(s.@) IS NOT TRUE)::INT', CORE_MEASURES, ' + ')} n FROM students s)"

SCORE_STUDENTS = f"""
SELECT {RECORD_KEY}, model_id, n AS n_filled, {MARGIN} AS margin, {PROBABILITY} AS probability, {PREDICTION} AS prediction
FROM {join_scorecards(_IMPUTED_STUDENTS)}"""

AT_RISK_STUDENTS = f"""
SELECT schoolid, row_number() OVER (PARTITION BY schoolid ORDER BY min({MARGIN}), studentid)::INT AS risk_rank,
       studentid, min({MARGIN}) AS margin
FROM {join_scorecards("students", MAIN_SCORECARD)}
WHERE label_school_start_cal_year = (SELECT max(label_school_start_cal_year) FROM students)
  AND studentid IS NOT NULL AND schoolid IS NOT NULL AND {CORE_FINITE}
GROUP BY schoolid, studentid QUALIFY risk_rank <= 25"""

APPLY_THRESHOLD = f"""
SELECT {RECORD_KEY}, model_id, {PROBABILITY} AS probability, ({PROBABILITY} > 0.7)::INT AS prediction
FROM {join_scorecards("students")} WHERE kind = 'logistic' AND {CORE_FINITE}"""

_CONTRIBUTIONS = ", ".join(
    f"{{amount: w_@ * (@ - {LABELLED_MEAN}), place: {index}, name: '@'}}".replace(
        "@", measure
    )
    for index, measure in enumerate(CORE_MEASURES)
)

RISK_REASONS = f"""
SELECT {RECORD_KEY}, model_id, margin, [e.name FOR e IN effects IF e.amount < 0] AS reasons,
       [e.amount FOR e IN effects IF e.amount < 0] AS contributions
FROM (SELECT *, {MARGIN} AS margin, list_sort([{_CONTRIBUTIONS}]) AS effects
      FROM {join_scorecards(_IMPUTED_STUDENTS)} WHERE {PREDICTION} = 0)"""
