"""DuckDB reference queries for the `profiling` jobs."""

from itertools import combinations

from holdfast.plans.students_sql import (
    CATEGORICAL_COLUMNS,
    COMPARISON_COLUMNS,
    COMPLETE_STUDENTS,
    HAS_FINAL_OUTCOME,
    IMPUTED_COLUMNS,
    FEATURE_COLUMNS,
    LABELLED,
    MEASURES,
    hash_bucket,
    union_per_column,
    valid,
)

_STRING_COLUMNS = ["income_frequency", "retained_completed_sy", "special_education"]
_FUNNEL_COLUMNS = [
    "gradelevel",
    "income",
    "special_education",
    "free_reduced_lunch_group",
    *MEASURES[1:],
    "family_size",
]
_FUNNEL_FILTERS = ["true", HAS_FINAL_OUTCOME, *map(valid, _FUNNEL_COLUMNS)]

DESCRIBE_COLUMNS = " UNION ALL ".join(
    [
        union_per_column(
            """SELECT '@' AS column_name, count(@) AS n_values, avg(@) AS mean_value, stddev_samp(@) AS stddev_value,
                      min(@)::DOUBLE AS min_value, max(@)::DOUBLE AS max_value,
                      NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
               FROM students WHERE isfinite(@)""",
            [column for column in COMPARISON_COLUMNS if column not in _STRING_COLUMNS],
        ),
        union_per_column(
            "SELECT '@', count(@), NULL, NULL, NULL, NULL, min(@), max(@) FROM students",
            _STRING_COLUMNS,
        ),
    ]
)

NON_NULL_COUNTS = union_per_column(
    "SELECT '@' AS column_name, count(*) AS n_rows, count(@) AS n_non_null FROM passengers WHERE age IS NOT NULL",
    ["survived", "pclass", "sex", "age", "sibsp", "parch", "fare"],
)

CLASS_BALANCE = f"""
SELECT label::INT AS label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM {LABELLED} GROUP BY 1"""

COLUMN_MEANS = union_per_column(
    f"""SELECT '@' AS column_name, count(*) FILTER (isfinite(@)) AS n_values, count(*) - n_values AS n_missing,
               avg(@) FILTER (isfinite(@)) AS mean_value FROM {LABELLED}""",
    IMPUTED_COLUMNS,
)

COUNT_ROWS = f"""
SELECT count(*) AS n_rows, count(*) FILTER ({HAS_FINAL_OUTCOME}) AS n_matching, n_matching / nullif(n_rows, 0) AS share
FROM students"""

FILTER_FUNNEL = f"""
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY step_no) - n_rows, 0) AS n_dropped
FROM ({" UNION ALL ".join(
    f"SELECT {step} AS step_no, '{name}' AS step_name, count(*) AS n_rows "
    f"FROM students WHERE {' AND '.join(_FUNNEL_FILTERS[: step + 1])}"
    for step, name in enumerate(["all", "labelled", *_FUNNEL_COLUMNS]))})"""

MODEL_INPUT_AUDIT = f"""
WITH checked AS (SELECT *, {" + ".join(f"(NOT {valid(column)})::INT" for column in FEATURE_COLUMNS)} AS faults FROM {LABELLED}),
cells AS ({" UNION ALL ".join(
    f"SELECT '{column}' AS column_name, {column} IS NULL AS absent, {valid(column)} AS ok, faults, label FROM checked"
    for column in FEATURE_COLUMNS)})
SELECT column_name, count(*) FILTER (absent) AS n_null, count(*) FILTER (NOT absent AND NOT ok) AS n_invalid,
       count(*) FILTER (NOT ok AND faults = 1) AS n_sole_fault,
       avg(label) FILTER (ok) AS retention_valid, avg(label) FILTER (NOT ok) AS retention_faulty
FROM (SELECT unnest({FEATURE_COLUMNS}) AS column_name) LEFT JOIN cells USING (column_name) GROUP BY column_name"""

JOIN_FANOUT_AUDIT = f"""
SELECT copies, count(*) AS n_students, copies * count(*) AS n_rows, count(*) * pow(copies, 12) AS joined_rows
FROM (SELECT count(*) AS copies FROM {LABELLED} WHERE studentid IS NOT NULL GROUP BY studentid) GROUP BY copies
UNION ALL
SELECT 0, 0, count(*), 0 FROM {LABELLED} WHERE studentid IS NULL HAVING count(*) > 0"""

SCHOOL_YEAR_RETENTION = """
SELECT schoolid, label_school_start_cal_year, count(DISTINCT studentid) AS n_students,
       count(*) FILTER (retained_completed_sy = 'RETAINED') AS n_retained,
       count(*) FILTER (retained_completed_sy = 'IN YEAR WITHDRAW') AS n_in_year,
       count(*) FILTER (retained_completed_sy = 'BETWEEN SY WITHDRAW') AS n_between,
       count(*) - n_retained - n_in_year - n_between AS n_other,
       n_retained / nullif(n_retained + n_in_year + n_between, 0) AS retention_rate
FROM students WHERE schoolid IS NOT NULL AND label_school_start_cal_year IS NOT NULL GROUP BY 1, 2"""

CATEGORY_OUTCOME_RATES = union_per_column(
    f"""SELECT '@' AS column_name, @::VARCHAR AS category, count(*) AS n_rows, sum(label)::BIGINT AS n_retained,
               avg(label) AS retention_rate FROM {LABELLED} WHERE @ IS NOT NULL GROUP BY @""",
    [*CATEGORICAL_COLUMNS, "special_education"],
)

YEARLY_MEASURE_PROFILE = union_per_column(
    """WITH cells AS (
           SELECT feature_school_start_cal_year, CASE WHEN isfinite(@) THEN @ END AS x
           FROM students WHERE feature_school_start_cal_year IS NOT NULL)
       SELECT feature_school_start_cal_year, '@' AS column_name, count(x) AS n_values, count(*) - count(x) AS n_missing,
              avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
              (avg(x) - (SELECT avg(x) FROM cells)) / (SELECT nullif(stddev_samp(x), 0) FROM cells) AS shift
       FROM cells GROUP BY 1""",
    MEASURES,
)

SPLIT_BALANCE_REPORT = f"""
SELECT CASE WHEN {hash_bucket(1)} >= 7000 THEN 'test' WHEN {hash_bucket(2)} >= 7000 THEN 'validation'
            ELSE 'fit' END AS split_name,
       count(*) AS n_rows, count(DISTINCT studentid) AS n_students, sum(label)::BIGINT AS n_retained,
       avg(label) AS retention_rate, count(*) / sum(count(*)) OVER () AS share
FROM {COMPLETE_STUDENTS} GROUP BY 1"""

UNSEEN_CATEGORY_REPORT = f"""
SELECT column_name, category, reason, count(DISTINCT update_id) AS n_updates, min(update_id) AS first_update_id
FROM ({union_per_column(
    '''SELECT '@' AS column_name, @::VARCHAR AS category, update_id,
              CASE WHEN @ < 0 THEN 'negative' WHEN @ < (SELECT max(@) FROM students) THEN 'empty_slot'
                   ELSE 'above_maximum' END AS reason
       FROM student_updates WHERE @ IS NOT NULL AND @ NOT IN (SELECT @ FROM students WHERE @ >= 0)''', CATEGORICAL_COLUMNS)}
    UNION ALL
    SELECT 'special_education', special_education, update_id, 'unseen_text' FROM student_updates
    WHERE special_education <> ''
      AND special_education NOT IN (SELECT special_education FROM students WHERE special_education <> ''))
GROUP BY 1, 2, 3"""

MEASURE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM students WHERE isfinite({a}) AND isfinite({b})"""
    for a, b in combinations(MEASURES, 2)
)
