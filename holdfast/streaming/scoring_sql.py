"""DuckDB reference queries for the final results of the streaming `scoring` jobs."""

from holdfast.plans.students_sql import (
    CORE_IMPUTED,
    CORE_FINITE,
    HAS_RECORD_KEY,
    IS_LATEST,
    MAIN_SCORECARD,
    MARGIN,
    PREDICTION,
    RECORD_KEY,
    join_scorecards,
)

STREAM_SCORING = f"""
SELECT update_id, model_id, studentid, {MARGIN} AS margin, {PREDICTION} AS prediction
FROM {join_scorecards(f"(SELECT DISTINCT update_id, studentid, {CORE_IMPUTED} FROM student_updates)")}"""

STREAM_LATEST_RISK = f"""
SELECT {RECORD_KEY}, update_id, schoolid, CASE WHEN {CORE_FINITE} THEN {MARGIN} END AS margin,
       CASE WHEN {CORE_FINITE} THEN {PREDICTION} END AS prediction
FROM {join_scorecards("student_updates", MAIN_SCORECARD)} WHERE {HAS_RECORD_KEY} QUALIFY {IS_LATEST}"""
