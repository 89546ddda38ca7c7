"""Streaming ingestion of student CSV files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.reshape import aggregate, use_all_cores
from holdfast.plans.ingest import read_loaded, route_student_lines
from holdfast.sources.csv_files import number_lines, stream_lines
from holdfast.sources.storage import resolve_output_dir
from holdfast.sources.tables import FILES_PER_BATCH, create_local_df, stream_table
from holdfast.sources.versioned import VersionedTable
from holdfast.streaming.runner import MergingTable, drain

__all__ = ["stream_csv_ingest", "stream_csv_folder"]

_STATUSES = ("skipped", "bad_shape", "bad_value", "ok")


def stream_csv_ingest(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest raw student CSV lines incrementally with exactly-once semantics, and return a per-file report.

    Accepted rows and quarantined lines are appended to `<output>/students`, partitioned by destination. The report
    counts each file's skipped, malformed, unparseable and accepted lines.
    """
    lines_df = stream_table(spark, tables, "student_csv", files_per_batch)
    return _ingest(
        lines_df,
        use_all_cores,
        resolve_output_dir(spark, output, "student-stream-load"),
    )


def stream_csv_folder(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest student CSV files as they arrive in a directory. Otherwise the same as `stream_csv_ingest`."""
    lines_df = stream_lines(spark, folder, files_per_batch)
    return _ingest(
        lines_df, number_lines, resolve_output_dir(spark, output, "student-folder-load")
    )


def read_ingested(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """Return the accepted rows and quarantined lines from all committed batches."""
    return read_loaded(
        spark, output, VersionedTable(spark, f"{output}/students").versions()
    )


def _ingest(
    lines_df: DataFrame, preprocess: Callable[[DataFrame], DataFrame], output: str
) -> DataFrame:
    spark = lines_df.sparkSession
    count_exprs = {
        f"n_{status}": f"count_if(status = '{status}')" for status in _STATUSES
    }
    sum_exprs = {name: f"sum({name})" for name in count_exprs}
    students_table = VersionedTable(spark, f"{output}/students")
    report_table = MergingTable(
        spark, f"{output}/report", lambda df: aggregate(df, ["file_name"], **sum_exprs)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        students_table.write(
            route_student_lines(preprocess(batch_df)),
            batch_id,
            partition_by=["destination"],
        )
        report_table.upsert(
            aggregate(students_table.read([batch_id]), ["file_name"], **count_exprs),
            batch_id,
        )

    drain(spark, lines_df.writeStream.foreachBatch(process_batch), output)
    if not report_table.exists():
        return create_local_df(
            spark,
            [],
            ", ".join(
                ["file_name string", *(f"{name} bigint" for name in count_exprs)]
            ),
        )
    return report_table.read()
