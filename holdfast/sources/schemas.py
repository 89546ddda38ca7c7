"""Input table schemas, with columns in storage order."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def column_range(schema: StructType, first: str, last: str) -> tuple[str, ...]:
    """Return the column names from `first` to `last` inclusive, in schema order."""
    return tuple(schema.names[schema.names.index(first) : schema.names.index(last) + 1])


STUDENTS = _build_schema(
    studentid=BIGINT,
    schoolid=BIGINT,
    label_school_start_cal_year=INT,
    label_school_year=STRING,
    feature_school_start_cal_year=INT,
    feature_school_year=STRING,
    retained_started_sy=STRING,
    retained_completed_sy_inc=STRING,
    retained_started_sy_inc=STRING,
    retained_funding_sy=STRING,
    retained_funding_sy_inc=STRING,
    income_annual=DOUBLE,
    income_grouped=STRING,
    free_reduced_lunch_group_name=STRING,
    n_activities_todo=INT,
    n_activities_done=INT,
    avg_ela_course_grade=DOUBLE,
    avg_math_course_grade=DOUBLE,
    avg_science_course_grade=DOUBLE,
    income_frequency=STRING,
    retained_completed_sy=STRING,
    gradelevel=INT,
    special_education=STRING,
    free_reduced_lunch_group=INT,
    family_size=INT,
    income=DOUBLE,
    min_math_unit_score=DOUBLE,
    avg_math_unit_score=DOUBLE,
    max_math_unit_score=DOUBLE,
    std_math_unit_score=DOUBLE,
    math_unit_n_1_ace=INT,
    math_unit_n_1_mastery=INT,
    math_unit_n_1_nomastery=INT,
    n_software_call=INT,
    n_hardware_call=INT,
    n_material_call=INT,
    avg_lesson_ontrack_status1=DOUBLE,
    std_lesson_ontrack_status1=DOUBLE,
    avg_lesson_ontrack_status2=DOUBLE,
    std_lesson_ontrack_status2=DOUBLE,
    num_active_con=INT,
    days_reg_recvd_school_start=INT,
    days_enroll_apv_school_start=INT,
)

STUDENT_UPDATES = StructType(
    [
        *_build_schema(update_id=BIGINT, changed_at=TIMESTAMP, received_at=TIMESTAMP),
        *STUDENTS,
    ]
)

PASSENGERS = _build_schema(
    passengerid=BIGINT,
    survived=INT,
    pclass=INT,
    full_name=STRING,
    sex=STRING,
    age=DOUBLE,
    sibsp=INT,
    parch=INT,
    ticket=STRING,
    fare=DOUBLE,
    cabin=STRING,
    embarked=STRING,
)

TEXT_LINES = _build_schema(
    line_id=BIGINT, file_name=STRING, line_no=BIGINT, line_text=STRING
)

SCORECARDS = _build_schema(
    model_id=BIGINT,
    kind=STRING,
    intercept=DOUBLE,
    threshold=DOUBLE,
    w_income=DOUBLE,
    w_min_math_unit_score=DOUBLE,
    w_avg_math_unit_score=DOUBLE,
    w_max_math_unit_score=DOUBLE,
    w_std_math_unit_score=DOUBLE,
)

TABLES = {
    "students": STUDENTS,
    "student_updates": STUDENT_UPDATES,
    "passengers": PASSENGERS,
    "student_csv": TEXT_LINES,
    "passenger_csv": TEXT_LINES,
    "scorecards": SCORECARDS,
}
