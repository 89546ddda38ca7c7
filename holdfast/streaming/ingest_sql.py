"""DuckDB reference SQL for the final result of the streaming ingestion job."""

from holdfast.plans.ingest_sql import STUDENT_LINES
from holdfast.plans.students_sql import render_per_column

STREAM_CSV_INGEST = f"""
SELECT file_name, {render_per_column("count(*) FILTER (status = '@') AS n_@", ["skipped", "bad_shape", "bad_value", "ok"])}
FROM {STUDENT_LINES} GROUP BY file_name"""
