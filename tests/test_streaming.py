"""Tests that streaming results are consistent across micro-batch sizes, restarts and replays."""

import os
import shutil
import time
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from holdfast.plans import students
from holdfast.plans.ingest_sql import STUDENT_LINES
from holdfast.plans.students_sql import CORE_MEASURES, CORE_FINITE
from holdfast.sources.storage import Journal
from holdfast.sources.tables import create_local_df
from holdfast.streaming import (
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    scoring,
    scoring_sql,
)
from holdfast.streaming.learning import stream_online_logistic
from holdfast.streaming.runner import UpsertTable
from tests.brute_force import Logistic
from tests.helpers import (
    assert_matches_sql,
    query_to_pandas,
    collect_sorted,
    write_text_files,
)

JOBS = [
    (ingest.stream_csv_ingest, ingest_sql.STREAM_CSV_INGEST),
    (scoring.stream_scoring, scoring_sql.STREAM_SCORING),
    (scoring.stream_latest_risk, scoring_sql.STREAM_LATEST_RISK),
    (monitoring.stream_weekly_accuracy, monitoring_sql.STREAM_WEEKLY_ACCURACY),
    (monitoring.stream_measure_drift, monitoring_sql.STREAM_MEASURE_DRIFT),
]
STREAMED_FILES = ("student_updates.parquet", "student_csv.parquet")


def backdate(path) -> None:
    os.utime(path, (time.time() - 60 * 86_400,) * 2)


def run_with_interruptions(spark, job, tables_dir: str, work_dir: Path):
    """Run the job with no input files, then only the last file, then all files after a simulated crash.

    The late-arriving files have their modification times set back 60 days to simulate a backfill.
    """
    input_dir = work_dir / "tables"
    output_dir = work_dir / "output"
    shutil.copytree(
        tables_dir,
        input_dir,
        ignore=lambda parent, names: names if parent.endswith(STREAMED_FILES) else (),
    )

    def add_files_and_run(*part_indexes: int):
        for table in STREAMED_FILES:
            for index in part_indexes:
                copied_path = shutil.copy(
                    Path(tables_dir) / table / f"part-{index}.parquet",
                    input_dir / table,
                )
                if index < 2:
                    backdate(copied_path)
        return job(spark, str(input_dir), str(output_dir), files_per_batch=1)

    add_files_and_run().collect()
    add_files_and_run(2)
    # Clear the checkpoint commit log to simulate a crash between write and commit, forcing a batch replay.
    for commit_file in (output_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    add_files_and_run(0, 1)
    return add_files_and_run()


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_result_is_consistent_across_batching_restarts_and_replays(
    spark, awkward, tmp_path, job, sql
):
    assert_matches_sql(
        run_with_interruptions(spark, job, awkward, tmp_path), sql, awkward
    )


def test_online_model_is_saved_per_batch_and_applies_updates_exactly_once(
    spark, awkward, tmp_path
):
    resumed_result = run_with_interruptions(
        spark, stream_online_logistic, awkward, tmp_path
    ).first()
    labelled_df = students.filter_labelled_finite(
        students.read_updates(spark, awkward), students.CORE_MEASURES
    )
    assert (
        resumed_result.n_updates == labelled_df.select("update_id").distinct().count()
    )
    assert resumed_result.log_loss == approx(
        stream_online_logistic(spark, awkward).first().log_loss, abs=0.01
    )
    assert Journal(spark, f"{tmp_path}/output/model").numbers() == [0, 1, 2]


@pytest.mark.parametrize("order", ["label", "avg_math_unit_score"])
def test_online_log_loss_is_near_optimal_on_sorted_nearly_separable_updates(
    spark, sample, tmp_path, order
):
    columns = ", ".join(["update_id", *CORE_MEASURES])
    pdf = query_to_pandas(
        sample,
        f"SELECT DISTINCT {columns} FROM student_updates WHERE {CORE_FINITE} ORDER BY 1",
    )
    noisy_scores = pdf.avg_math_unit_score + 0.3 * np.random.default_rng(1).logistic(
        size=len(pdf)
    )
    pdf = pdf.assign(label=noisy_scores > noisy_scores.mean()).sort_values(order)
    pdf[students.OUTCOME] = np.where(
        pdf.label, students.RETAINED, students.IN_YEAR_WITHDRAWAL
    )
    (tmp_path / "student_updates.parquet").mkdir()
    for batch_id, row_indexes in enumerate(np.array_split(np.arange(len(pdf)), 6)):
        pdf.iloc[row_indexes].to_parquet(
            path := tmp_path / "student_updates.parquet" / f"{batch_id}.parquet"
        )
        os.utime(path, (time.time() - 100 + batch_id,) * 2)
    optimal_loss = Logistic.fit(pdf[CORE_MEASURES], pdf.label, reg=0).objective(
        pdf[CORE_MEASURES], pdf.label, reg=0
    )
    assert (
        stream_online_logistic(spark, str(tmp_path), files_per_batch=1).first().log_loss
        < optimal_loss + 0.002
    )


def test_csv_folder_stream_ingests_files_exactly_once(spark, awkward, tmp_path):
    write_text_files(awkward, tmp_path / "files")
    first_file, *late_files = sorted((tmp_path / "files").iterdir())
    (tmp_path / "live").mkdir()
    shutil.copy(first_file, tmp_path / "live")
    for backfill_files in ([], late_files, []):
        for file in backfill_files:
            backdate(shutil.copy(file, tmp_path / "live"))
        report_df = ingest.stream_csv_folder(
            spark, str(tmp_path / "live"), str(tmp_path / "output"), files_per_batch=3
        )
    counts_sql = f"SELECT * EXCLUDE file_name FROM ({ingest_sql.STREAM_CSV_INGEST})"
    assert_matches_sql(report_df.drop("file_name"), counts_sql, awkward)
    accepted_df, quarantined_df = ingest.read_ingested(spark, str(tmp_path / "output"))
    valid_lines_sql = f"SELECT line_no, income FROM {STUDENT_LINES} WHERE status = 'ok'"
    assert_matches_sql(
        accepted_df.select("line_no", "income"), valid_lines_sql, awkward
    )
    invalid_lines_sql = f"SELECT line_no, line_text, status AS reason FROM {STUDENT_LINES} WHERE status LIKE 'bad%'"
    assert_matches_sql(quarantined_df.drop("file_name"), invalid_lines_sql, awkward)


def test_upsert_table_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], ["at"], compact_every=2)
    latest_by_key = {}
    for batch_id, updates in enumerate(
        [[(1, 5), (1, 4)], [(2, 1), (1, 3)], [(2, 2)], [], [(1, 1), (3, 1)]]
    ):
        table.upsert(create_local_df(spark, updates, "key int, at int"), batch_id)
        latest_by_key = dict(sorted([*latest_by_key.items(), *updates]))
        assert collect_sorted(table.read()) == list(latest_by_key.items())


def test_streaming_job_preserves_session_config_and_stops_queries(spark, awkward):
    original_conf = spark.conf.getAll
    scoring.stream_scoring(spark, awkward)
    assert (spark.conf.getAll, spark.streams.active) == (original_conf, [])
