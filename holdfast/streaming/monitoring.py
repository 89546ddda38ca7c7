"""Streaming jobs that monitor student updates for model degradation and feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import utc_week_start
from holdfast.operators.profile import numeric_summary
from holdfast.operators.reshape import aggregate
from holdfast.plans import students
from holdfast.sources.storage import resolve_output_dir
from holdfast.sources.tables import FILES_PER_BATCH, create_local_df, stream_table
from holdfast.sources.versioned import VersionedTable
from holdfast.streaming.runner import drain, deduplicate_stream, skip_committed_batches

__all__ = ["stream_weekly_accuracy", "stream_measure_drift"]


def stream_weekly_accuracy(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Compute each scorecard's accuracy per event-time week and write it to `<output>/figures`.

    There is no watermark, so an outcome that arrives months late still updates the week in which it was recorded.
    """
    updates_df = stream_table(spark, tables, "student_updates", files_per_batch).filter(
        "changed_at IS NOT NULL"
    )
    outcomes_df = students.filter_labelled_finite(
        updates_df, students.CORE_MEASURES
    ).selectExpr(
        "update_id",
        f"{utc_week_start('changed_at')} AS week_start",
        "label",
        *students.CORE_MEASURES,
    )
    weekly_accuracy_df = aggregate(
        students.read_scorecards(spark, tables).apply(
            deduplicate_stream(outcomes_df, "update_id")
        ),
        ["model_id", "week_start"],
        n_updates="count(1)",
        n_retained="count_if(label = 1)",
        accuracy="count_if(prediction = label) / count(1)",
    )
    return _run_streaming_aggregate(
        weekly_accuracy_df, resolve_output_dir(spark, output, "weekly-accuracy")
    )


def stream_measure_drift(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running statistics per measure in `<output>/figures` and compare them with the baseline extract.

    `shift` is the stream mean minus the baseline mean, divided by the baseline standard deviation.
    """
    updates_df = stream_table(spark, tables, "student_updates", files_per_batch)
    deduplicated_df = deduplicate_stream(
        updates_df.selectExpr("update_id", *students.MEASURES), "update_id"
    )
    running_stats_df = _run_streaming_aggregate(
        numeric_summary(deduplicated_df, students.MEASURES),
        resolve_output_dir(spark, output, "measure-drift"),
    )
    extract_stats_df = numeric_summary(students.read(spark, tables), students.MEASURES)
    baseline_df = extract_stats_df.selectExpr(
        "column_name", "mean_value AS usual_mean", "stddev_value AS usual_stddev"
    )
    broadcast_stats_df = F.broadcast(running_stats_df)
    return baseline_df.join(broadcast_stats_df, "column_name", "left").selectExpr(
        "column_name",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n_missing, 0) AS n_missing",
        "mean_value",
        "stddev_value",
        "try_divide(mean_value - usual_mean, usual_stddev) AS shift",
    )


def _run_streaming_aggregate(aggregated_df: DataFrame, output: str) -> DataFrame:
    """Run a small streaming aggregation, writing a full snapshot per micro-batch, and return the latest snapshot."""
    spark = aggregated_df.sparkSession
    table = VersionedTable(spark, f"{output}/figures")
    drain(
        spark,
        aggregated_df.writeStream.outputMode("complete").foreachBatch(
            skip_committed_batches(table, table.write)
        ),
        output,
    )
    return (
        table.read()
        if table.versions()
        else create_local_df(spark, [], aggregated_df.schema)
    )
