"""Ingestion jobs that load and validate raw files and merge the update feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import quote
from holdfast.operators import csv_lines
from holdfast.operators.joins import keys_not_null
from holdfast.operators.reshape import use_all_cores
from holdfast.operators.upsert import upsert
from holdfast.plans import students
from holdfast.sources.schemas import PASSENGERS, STUDENTS
from holdfast.sources.storage import resolve_output_dir
from holdfast.sources.tables import read_table
from holdfast.sources.versioned import VersionedTable

__all__ = [
    "student_csv_load",
    "passenger_csv_scan",
    "csv_schema_report",
    "csv_type_drift",
    "merge_student_updates",
]


def route_student_lines(lines_df: DataFrame) -> DataFrame:
    """Validate lines against the student schema and add their `destination`: 'accepted', 'quarantine' or 'skipped'.

    Only quarantined lines keep their raw text. Partitioning the write by destination parses the lines only once and
    commits the accepted and quarantined rows together.
    """
    destination_expr = "CASE status WHEN 'ok' THEN 'accepted' WHEN 'skipped' THEN 'skipped' ELSE 'quarantine' END"
    parsed_df = csv_lines.parse_strictly(lines_df, STUDENTS).selectExpr(
        "*", f"{destination_expr} AS destination"
    )
    passthrough_columns = (
        quote(column)
        for column in parsed_df.columns
        if column not in ("line_text", "destination")
    )
    return parsed_df.selectExpr(
        *passthrough_columns,
        "IF(destination = 'quarantine', line_text, NULL) AS line_text",
        "destination",
    )


def load_student_lines(lines_df: DataFrame, output: str) -> DataFrame:
    """Overwrite `<output>/students` with the given lines and return the stored table."""
    routed_df = route_student_lines(lines_df.filter(csv_lines.IS_RECORD))
    return VersionedTable(lines_df.sparkSession, f"{output}/students").replace(
        routed_df, partition_by=["destination"]
    )


def read_loaded(
    spark: SparkSession, output: str, versions: Sequence[int] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the typed accepted rows, and the quarantined lines with their source, raw text and rejection reason."""
    stored_df = VersionedTable(spark, f"{output}/students").read(versions)
    return (
        stored_df.filter("destination = 'accepted'").selectExpr(
            "file_name", "line_no", *STUDENTS.names
        ),
        stored_df.filter("destination = 'quarantine'").selectExpr(
            "file_name", "line_no", "line_text", "status AS reason"
        ),
    )


def student_csv_load(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the raw student files into a typed table, and quarantine the lines that fail schema validation.

    Returns every non-header, non-empty line with its `status` and, if that is 'ok', its 43 values.
    """
    stored_df = load_student_lines(
        _read_line_table(spark, tables, "student_csv"),
        resolve_output_dir(spark, output, "student-load"),
    )
    return stored_df.selectExpr("line_id", "status", *STUDENTS.names)


def passenger_csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the raw passenger files leniently: keep a corrupt line's parseable fields and flag it as `malformed`."""
    return csv_lines.parse_leniently(
        _read_line_table(spark, tables, "passenger_csv"), PASSENGERS, keep=["line_id"]
    )


def csv_schema_report(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the type of each passenger column from all lines of the raw files, with its value and null counts."""
    return csv_lines.infer_types(
        _read_line_table(spark, tables, "passenger_csv"),
        len(PASSENGERS),
        header_order="line_id",
    )


def csv_type_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Find the student files and lines whose values would cause a numeric column to be inferred as a string."""
    return csv_lines.detect_type_drift(
        _read_line_table(spark, tables, "student_csv"), STUDENTS
    )


def merge_updates(
    extract_df: DataFrame, updates_df: DataFrame, output: str
) -> DataFrame:
    """Upsert a batch of updates into `<output>/merged`, which is initialized from the extract, and return that table.

    Updates with a null student or year key go to `<output>/rejected`. For both tables, the merge is idempotent and
    independent of batch order.
    """
    merged_table, rejected_table = (
        VersionedTable(extract_df.sparkSession, f"{output}/{name}")
        for name in ("merged", "rejected")
    )
    null_key_df = updates_df.filter(f"NOT ({keys_not_null(students.RECORD_KEY)})")
    if rejected_table.versions():
        null_key_df = null_key_df.unionByName(rejected_table.read())
    rejected_table.write(null_key_df.dropDuplicates(["update_id"]))
    current_df = merged_table.read() if merged_table.versions() else extract_df
    return merged_table.replace(
        upsert(current_df, updates_df, students.RECORD_KEY, students.UPDATE_ORDER)
    )


def merge_student_updates(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert late outcomes, corrections and new students into the extract, keeping the latest update per student-year.

    Returns the merged table, with the source `update_id` of each changed row.
    """
    output = resolve_output_dir(spark, output, "student-merge")
    merged_df = merge_updates(
        students.read(spark, tables), students.read_updates(spark, tables), output
    )
    return merged_df.selectExpr(*STUDENTS.names, "update_id")


def _read_line_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return use_all_cores(read_table(spark, tables, name))
