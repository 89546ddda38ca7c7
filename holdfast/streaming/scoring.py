"""Streaming jobs that score student updates."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.validity import finite_or_null
from holdfast.operators.impute import fill_missing, compute_means
from holdfast.operators.joins import keys_not_null
from holdfast.plans import students
from holdfast.sources.storage import resolve_output_dir
from holdfast.sources.tables import FILES_PER_BATCH, create_local_df, stream_table
from holdfast.streaming.runner import UpsertTable, drain, deduplicate_stream

__all__ = ["stream_scoring", "stream_latest_risk"]


def stream_scoring(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each deduplicated update with every scorecard and append to the Parquet table `<output>/scores`.

    Missing core measures are imputed with the means of the labelled rows in the student extract.
    """
    output = resolve_output_dir(spark, output, "update-scores")
    means = compute_means(
        students.labelled(students.read(spark, tables)), students.CORE_MEASURES
    )
    stream_df = stream_table(spark, tables, "student_updates", files_per_batch)
    updates = deduplicate_stream(
        stream_df.selectExpr("update_id", students.KEY, *students.CORE_MEASURES),
        "update_id",
    )
    scored = students.read_scorecards(spark, tables).apply(fill_missing(updates, means))
    scores = scored.selectExpr(
        "update_id", "model_id", students.KEY, "margin", "prediction"
    )
    drain(
        spark,
        scores.writeStream.format("parquet").option("path", f"{output}/scores"),
        output,
    )
    return spark.read.schema(scores.schema).parquet(f"{output}/scores")


def stream_latest_risk(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the main scorecard's prediction for the latest update of each student-year into `<output>/risk`.

    A late-arriving older update never overwrites a newer one. If the latest update is missing a core measure, the
    margin and prediction are null.
    """
    output = resolve_output_dir(spark, output, "latest-risk")
    stream_df = stream_table(spark, tables, "student_updates", files_per_batch).filter(
        keys_not_null(students.RECORD_KEY)
    )
    base_cols = (*students.RECORD_KEY, *students.UPDATE_ORDER, students.SCHOOL)
    updates = stream_df.selectExpr(
        *base_cols,
        *(
            f"{finite_or_null(measure)} AS {measure}"
            for measure in students.CORE_MEASURES
        ),
    )
    scores = (
        students.read_main_scorecard(spark, tables)
        .apply(updates)
        .selectExpr(*base_cols, "margin", "prediction")
    )
    risk_table = UpsertTable(
        spark, f"{output}/risk", students.RECORD_KEY, students.UPDATE_ORDER
    )
    drain(spark, scores.writeStream.foreachBatch(risk_table.upsert), output)
    return (
        risk_table.read()
        if risk_table.exists()
        else create_local_df(spark, [], scores.schema)
    ).drop("changed_at")
