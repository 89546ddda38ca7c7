"""Tests for persisted batch job outputs, including idempotent reruns and failed writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from holdfast import cli
from holdfast.learning.pipeline import FittedPipeline
from holdfast.plans import (
    experiments,
    ingest,
    ingest_sql,
    passengers,
    scoring,
    students,
    training,
    workflows,
)
from holdfast.sources.csv_files import read_lines
from holdfast.sources.storage import Journal, resolve_output_dir, get_shared_dir
from holdfast.sources.versioned import VersionedTable
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted,
    write_text_files,
)


def fake_session(master: str, conf: dict):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_output_dir_defaults_to_cluster_checkpoint_dir():
    cluster_session = fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert resolve_output_dir(cluster_session, None, "job").startswith(
        "hdfs:///shared/holdfast/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_session("yarn", {}))


def test_journal_entry_cannot_be_overwritten(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "odd [name] {here}"))
    assert (
        journal.last(),
        journal.write({"text": "Sí"}),
        journal.write({"n": 2}, 7),
    ) == (None, 0, 7)
    with pytest.raises(FileExistsError):
        journal.write({}, 7)
    assert (journal.numbers(), journal.read(0), journal.last()) == (
        [0, 7],
        {"text": "Sí"},
        {"n": 2},
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(0, 100, 1, 4).selectExpr(
                "IF(id = 99, raise_error('stopped'), id) AS id"
            )
        )
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]
    assert (
        collect_sorted(table.replace(table.read().where("id > 1")))
        == collect_sorted(table.read())
        == [(2,)]
    )


@pytest.mark.parametrize("partition_by", [[], ["side"]])
def test_direct_parquet_read_cannot_union_versions(spark, tmp_path, partition_by):
    table = VersionedTable(spark, str(tmp_path))
    df = spark.range(4).selectExpr("id", "int(id % 2) AS side")
    versions = [table.write(df, partition_by=partition_by) for _ in range(2)]
    assert (
        table.read(versions).count(),
        collect_sorted(spark.read.parquet(table.location())),
    ) == (8, collect_sorted(df))
    with pytest.raises(PySparkException):
        spark.read.parquet(str(tmp_path))


def test_csv_load_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        result_df = ingest.student_csv_load(spark, awkward, str(tmp_path))
    accepted_df, quarantined_df = ingest.read_loaded(spark, str(tmp_path))
    valid_df = result_df.where("status = 'ok'").drop("line_id", "status")
    assert_same_rows(accepted_df.select(valid_df.columns).collect(), valid_df.collect())
    bad_lines_sql = f"FROM {ingest_sql.STUDENT_LINES} WHERE status LIKE 'bad%'"
    assert_matches_sql(
        quarantined_df,
        f"SELECT file_name, line_no, line_text, status AS reason {bad_lines_sql}",
        awkward,
    )
    assert {path.name.partition(".")[2] for path in tmp_path.rglob("part-*")} == {
        "c000.gz.parquet"
    }


def test_text_file_load_matches_table_load(spark, awkward, tmp_path):
    write_text_files(awkward, tmp_path / "files")
    loaded_df = ingest.load_student_lines(
        read_lines(spark, str(tmp_path / "files")), str(tmp_path / "output")
    )
    expected_sql = f"SELECT line_no, status, income FROM ({ingest_sql.STUDENT_CSV_LOAD}) JOIN student_csv USING (line_id)"
    assert_matches_sql(
        loaded_df.select("line_no", "status", "income"), expected_sql, awkward
    )


def test_incremental_merge_with_replayed_batch_matches_full_merge(
    spark, awkward, tmp_path
):
    extract_df = students.read(spark, awkward)
    updates_df = students.read_updates(spark, awkward)
    for remainder in (1, 0, 1):
        merged_df = ingest.merge_updates(
            extract_df, updates_df.where(f"update_id % 2 = {remainder}"), str(tmp_path)
        )
    assert_matches_sql(
        merged_df.drop("changed_at"), ingest_sql.MERGE_STUDENT_UPDATES, awkward
    )
    null_key_sql = "SELECT DISTINCT update_id FROM student_updates WHERE studentid + label_school_start_cal_year IS NULL"
    assert_matches_sql(
        VersionedTable(spark, f"{tmp_path}/rejected").read().select("update_id"),
        null_key_sql,
        awkward,
    )


def test_rescoring_replaces_current_scores(spark, awkward, empty, tmp_path):
    for input_dir in (awkward, empty):
        scoring.score_students(spark, input_dir, str(tmp_path))
    scores_table = VersionedTable(spark, f"{tmp_path}/scores")
    assert scores_table.read().isEmpty() and not scores_table.read([0]).isEmpty()


def test_refit_preserves_previous_model_version(spark, awkward, tmp_path):
    result = training.refit_after_merge(spark, awkward, str(tmp_path)).collect()
    for version, version_label in enumerate(("before", "after")):
        saved_model = FittedPipeline.load(spark, f"{tmp_path}/model", version).model
        assert saved_model.terms() == [
            (row.term, row.weight)
            for row in result
            if row.model_version == version_label
        ]


def test_cross_validation_refits_best_model_on_all_folds(spark, awkward, tmp_path):
    best_rows = (
        experiments.cross_validate(spark, awkward, str(tmp_path))
        .where("is_best")
        .collect()
    )
    model = FittedPipeline.load(spark, f"{tmp_path}/model").model
    assert (model.settings["reg"], model.settings["mix"]) == (
        best_rows[0].reg_pct / 100,
        best_rows[0].mix_pct / 100,
    )
    assert model.n_rows == sum(row.n_test for row in best_rows)


def test_saved_model_scores_without_training_data(spark, awkward, tmp_path):
    expected = training.fit_save_and_score(
        spark, awkward, str(tmp_path / "here")
    ).collect()
    shutil.copytree(tmp_path / "here" / "model", tmp_path / "elsewhere")
    scored_df = training.score_updates(
        students.read_updates(spark, awkward), f"{tmp_path}/elsewhere"
    )
    assert_same_rows(scored_df.collect(), expected)


def test_holdout_data_does_not_leak_into_tuned_model(spark, awkward):
    full_df = passengers.read(spark, awkward)
    overrides = {
        "survived": "1 - survived",
        "sex": "'other'",
        "pclass": "40",
        "age": "age * 9",
    }
    altered_df = passengers.SPLIT.test(full_df).selectExpr(
        *(f"{overrides.get(c, c)} AS {c}" for c in full_df.columns)
    )
    before, after = (
        workflows.survival_workflow(df).drop("n_test", "test_accuracy").collect()
        for df in (full_df, passengers.SPLIT.train(full_df).unionByName(altered_df))
    )
    assert_same_rows(after, before)


@pytest.mark.parametrize(
    ("name", "table", "reports"),
    [
        (
            "survival_model",
            "passengers",
            {"schema": 12, "non_null_counts": 7, "candidates": 180, "settings": 6},
        ),
        (
            "retention_model",
            "students",
            {"schema": 43, "candidates": 90, "settings": 6, "accuracy": 2},
        ),
        (
            "classifier_comparison",
            "students",
            {"profile": 17, "class_balance": 2, "summaries": 3},
        ),
    ],
)
def test_cli_csv_job_matches_table_job(spark, awkward, tmp_path, name, table, reports):
    input_dir = str(tmp_path / "input")
    output_dir = str(tmp_path / "output")
    df = spark.read.parquet(str(Path(awkward) / f"{table}.parquet"))
    options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.toDF(*(column.title() for column in df.columns)).write.csv(input_dir, **options)
    cli.main([f"{name}_from_csv", input_dir, "--output", output_dir])
    expected_df = cli.load_jobs()[f"{name}_job"](spark, awkward)
    assert_same_rows(
        VersionedTable(spark, f"{output_dir}/result").read().collect(),
        expected_df.collect(),
    )
    saved_reports = Journal(spark, f"{output_dir}/reports").last()
    assert {report: len(saved_reports[report]) for report in reports} == reports


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("survival_model", "passengers"),
        ("retention_model", "students"),
        ("classifier_comparison", "students"),
    ],
)
def test_csv_with_na_and_float_formatted_integers_matches_table_job(
    spark, awkward, tmp_path, name, table
):
    # pandas writes an integer column containing nulls as floats (e.g. 3.0), with NA for the nulls.
    pd.read_parquet(Path(awkward) / f"{table}.parquet").to_csv(
        tmp_path / "input.csv", index=False, na_rep="NA"
    )
    csv_result_df = cli.load_jobs()[f"{name}_from_csv"](
        spark, str(tmp_path / "input.csv")
    )
    assert_same_rows(
        csv_result_df.collect(),
        cli.load_jobs()[f"{name}_job"](spark, awkward).collect(),
    )


def test_passenger_csv_allows_missing_id_but_requires_a_valid_row(
    spark, sample, tmp_path
):
    pdf = pd.read_parquet(
        Path(sample) / "passengers.parquet", columns=list(passengers.MODEL_COLUMNS)
    )
    pdf.to_csv(tmp_path / "plain.csv", index=False, na_rep="?")
    result = workflows.survival_model_from_csv(
        spark, str(tmp_path / "plain.csv"), str(tmp_path / "output")
    ).first()
    assert (
        0.77 < result.n_train / (result.n_train + result.n_test) < 0.83
        and result.test_accuracy > 0.7
    )
    assert (
        Journal(spark, f"{tmp_path}/output/reports").last()["unreadable_values"]["age"]
        == pdf.age.isna().sum()
    )

    pdf.assign(pclass="first").to_csv(tmp_path / "worded.csv", index=False)
    with pytest.raises(ValueError, match="no usable row.*pclass"):
        workflows.survival_model_from_csv(spark, str(tmp_path / "worded.csv"))


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.load_jobs())
