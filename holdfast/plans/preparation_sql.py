"""DuckDB SQL equivalents of the `preparation` jobs."""

from holdfast.plans.students_sql import (
    CATEGORICAL_COLUMNS,
    COMPARISON_COLUMNS,
    COMPLETE_STUDENTS,
    CORE_MEASURES,
    CORE_IMPUTED,
    HAS_FINAL_OUTCOME,
    IMPUTED_COLUMNS,
    FEATURE_COLUMNS,
    LABEL,
    LABELLED,
    LABELLED_MEAN,
    MEASURES,
    RECORD_KEY,
    hash_bucket,
    render_per_column,
)

_ZERO_FILLED_COLUMNS = MEASURES[4:11]
_INTEGER_COLUMNS = [column for column in IMPUTED_COLUMNS if column not in CORE_MEASURES]

SELECT_COLUMNS = "SELECT survived, pclass, sex, age, sibsp, parch, fare FROM passengers"

DROP_COLUMNS = f"SELECT retained_completed_sy, {render_per_column('@', FEATURE_COLUMNS)} FROM students"

FILTER_IN = f"SELECT {RECORD_KEY}, retained_completed_sy FROM students WHERE {HAS_FINAL_OUTCOME}"

COMPLETE_CASES = """
SELECT passengerid, pclass, sex, age, sibsp, parch, fare FROM passengers
WHERE pclass >= 0 AND sex <> '' AND isfinite(age) AND isfinite(sibsp) AND isfinite(parch) AND isfinite(fare)"""

BINARY_LABEL = f"SELECT {RECORD_KEY}, retained_completed_sy, label FROM {LABELLED}"

LABELLED_STUDENTS = (
    f"SELECT {render_per_column('@', COMPARISON_COLUMNS)}, label FROM {LABELLED}"
)

RETENTION_MODEL_TABLE = (
    f"SELECT {render_per_column('@', FEATURE_COLUMNS)}, label FROM {COMPLETE_STUDENTS}"
)

EXCLUDE_FIRST_VALUE = f"""
SELECT {RECORD_KEY}, income FROM students
WHERE income IS DISTINCT FROM (
    SELECT income FROM students
    ORDER BY studentid NULLS LAST, label_school_start_cal_year NULLS LAST, income NULLS LAST LIMIT 1)"""

IMPUTE_MEAN = f"""
SELECT {RECORD_KEY}, {render_per_column("@", IMPUTED_COLUMNS)}, label
FROM (SELECT {RECORD_KEY}, label, {CORE_IMPUTED}, {render_per_column(f"coalesce(@, trunc({LABELLED_MEAN})::INT) AS @", _INTEGER_COLUMNS)}
      FROM {LABELLED})"""

IMPUTE_FROM_TRAINING = f"""
WITH sides AS (
    SELECT *, CASE WHEN {hash_bucket(1, "passengerid")} < 8000 THEN 'train' ELSE 'test' END AS split_name,
           {render_per_column("isfinite(@) IS NOT TRUE AS @_filled", ["age", "fare"])}
    FROM passengers)
SELECT passengerid, split_name,
       {render_per_column('''CASE WHEN @_filled
                     THEN (SELECT coalesce(avg(@), 0) FROM sides WHERE split_name = 'train' AND isfinite(@))
                     ELSE @ END AS @''', ["age", "fare"])},
       age_filled, fare_filled
FROM sides"""

FILL_CONSTANT = f"""
SELECT {RECORD_KEY}, {render_per_column("CASE WHEN @ IS NULL OR isnan(@) THEN 0 ELSE @ END AS @", _ZERO_FILLED_COLUMNS)},
       {render_per_column("(s.@ IS NULL OR isnan(s.@))::INT", _ZERO_FILLED_COLUMNS, " + ")} AS n_filled
FROM students s"""

JOIN_ON_KEY = f"""
SELECT {RECORD_KEY}, family_size, income, avg_math_unit_score, update_id, label
FROM (SELECT {RECORD_KEY}, family_size, income FROM students)
JOIN (SELECT {RECORD_KEY}, avg_math_unit_score FROM students) USING ({RECORD_KEY})
JOIN (SELECT {RECORD_KEY}, update_id, {LABEL} AS label FROM student_updates WHERE {HAS_FINAL_OUTCOME}) USING ({RECORD_KEY})"""

TRAIN_TEST_SPLIT = f"""
SELECT {RECORD_KEY}, CASE WHEN {hash_bucket(1)} < 7000 THEN 'train' ELSE 'test' END AS split_name FROM students"""

STRING_INDEX = """
SELECT passengerid, sex, sex_index FROM passengers
LEFT JOIN (SELECT sex, (row_number() OVER (ORDER BY count(*) DESC, sex) - 1)::DOUBLE AS sex_index
           FROM passengers WHERE sex <> '' GROUP BY sex) USING (sex)"""

_ONE_HOT_TEMPLATE = "[(@ = k)::DOUBLE FOR k IN range(slots_@)]"

ONE_HOT = f"""
SELECT {RECORD_KEY}, {render_per_column("@", CATEGORICAL_COLUMNS)}, {render_per_column(f"{_ONE_HOT_TEMPLATE} AS @_vector", CATEGORICAL_COLUMNS)}
FROM (SELECT *, {render_per_column("max(@) OVER () AS slots_@", CATEGORICAL_COLUMNS)} FROM students WHERE {render_per_column("@ >= 0", CATEGORICAL_COLUMNS, " AND ")})"""

ASSEMBLE_FEATURES = f"""
WITH sides AS (SELECT *, CASE WHEN {hash_bucket(1)} < 7000 THEN 'train' ELSE 'test' END AS split_name FROM {COMPLETE_STUDENTS}),
train AS (SELECT * FROM sides WHERE split_name = 'train'),
ranks AS (
    SELECT special_education, row_number() OVER (ORDER BY count(*) DESC, special_education) - 1 AS place
    FROM train GROUP BY special_education),
encoded AS (
    SELECT *, coalesce(place, (SELECT count(*) FROM ranks))::DOUBLE AS text_index,
           {render_per_column("(SELECT coalesce(max(@), 0) FROM train) AS slots_@", CATEGORICAL_COLUMNS)}
    FROM sides LEFT JOIN ranks USING (special_education))
SELECT {RECORD_KEY}, split_name, label,
       {render_per_column(_ONE_HOT_TEMPLATE, ["gradelevel"])} || [text_index]
       || {render_per_column(_ONE_HOT_TEMPLATE, ["free_reduced_lunch_group", "family_size"], " || ")}
       || [{render_per_column("@::DOUBLE", MEASURES)}] AS features
FROM encoded"""

LABELED_EXAMPLES = f"""
SELECT label, [{render_per_column("@", CORE_MEASURES)}] AS features
FROM (SELECT label, {CORE_IMPUTED} FROM {LABELLED} WHERE studentid IS NOT NULL)"""

_RANKS_CTE = """@_ranks AS (
    SELECT @, row_number() OVER (ORDER BY count(*) DESC, @) - 1 AS @_rank FROM usable WHERE @ <> '' GROUP BY @)"""

SPARSE_FEATURES = f"""
WITH usable AS (SELECT * FROM passengers SEMI JOIN ({COMPLETE_CASES}) USING (passengerid)),
{render_per_column(_RANKS_CTE, ["sex", "cabin", "ticket"])},
sized AS (
    SELECT *, max(pclass) OVER () AS classes,
           {render_per_column("(SELECT greatest(count(*) - 1, 0) FROM @_ranks) AS @s", ["cabin", "ticket"])}
    FROM usable {render_per_column("LEFT JOIN @_ranks USING (@)", ["sex", "cabin", "ticket"], " ")}),
vectors AS (
    SELECT passengerid, classes + 5 + cabins + tickets AS n_features,
           [pclass] || range(classes, classes + 5)
           || [classes + 5 + cabin_rank, classes + 5 + cabins + ticket_rank] AS p,
           [(pclass < classes)::DOUBLE, sex_rank, age, sibsp, parch, fare,
            (cabin_rank < cabins)::DOUBLE, (ticket_rank < tickets)::DOUBLE] AS v
    FROM sized)
SELECT passengerid, n_features, [p[i] FOR i IN range(1, 9) IF v[i] <> 0] AS positions,
       [e FOR e IN v IF e <> 0] AS entries
FROM vectors"""
