"""DuckDB reference SQL for the final results of the streaming `monitoring` jobs."""

from holdfast.plans.students_sql import (
    CORE_FINITE,
    HAS_FINAL_OUTCOME,
    LABEL,
    MEASURES,
    PREDICTION,
    union_per_column,
    join_scorecards,
)

_DISTINCT_UPDATES = "(SELECT DISTINCT ON (update_id) * FROM student_updates)"

STREAM_WEEKLY_ACCURACY = f"""
SELECT model_id, date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE AS week_start, count(*) AS n_updates,
       sum({LABEL})::BIGINT AS n_retained, avg(({PREDICTION} = {LABEL})::INT) AS accuracy
FROM {join_scorecards(_DISTINCT_UPDATES)} WHERE {HAS_FINAL_OUTCOME} AND changed_at IS NOT NULL AND {CORE_FINITE} GROUP BY 1, 2"""

STREAM_MEASURE_DRIFT = union_per_column(
    f"""WITH usual AS (SELECT avg(@) AS mean, nullif(stddev_samp(@), 0) AS deviation FROM students WHERE isfinite(@))
        SELECT '@' AS column_name, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
               stddev_samp(x) AS stddev_value,
               (avg(x) - (SELECT mean FROM usual)) / (SELECT deviation FROM usual) AS shift
        FROM (SELECT CASE WHEN isfinite(@) THEN @ END AS x FROM {_DISTINCT_UPDATES})""",
    MEASURES,
)
