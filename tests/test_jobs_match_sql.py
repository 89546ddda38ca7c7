"""Check that every job with a SQL equivalent exactly matches DuckDB's result for that query."""

from importlib import import_module

import pytest

from tests.helpers import assert_matches_sql

MODULES = [
    *(
        f"holdfast.plans.{name}"
        for name in (
            "ingest",
            "profiling",
            "preparation",
            "training",
            "scoring",
            "evaluation",
        )
    ),
    *(f"holdfast.streaming.{name}" for name in ("ingest", "scoring", "monitoring")),
]


def jobs_with_sql():
    for module_name in MODULES:
        jobs_module = import_module(module_name)
        sql_module = import_module(f"{module_name}_sql")
        for job_name in jobs_module.__all__:
            if hasattr(sql_module, job_name.upper()):
                yield pytest.param(
                    getattr(jobs_module, job_name),
                    getattr(sql_module, job_name.upper()),
                    id=job_name,
                )


@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(("job", "sql"), list(jobs_with_sql()))
def test_job_matches_reference_sql(spark, request, job, sql, inputs):
    data_dir = request.getfixturevalue(inputs)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
