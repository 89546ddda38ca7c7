"""Readers that load CSV files as typed rows or as numbered text lines."""

import codecs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.operators.ordering import add_row_numbers_by_run
from holdfast.sources.tables import FILES_PER_BATCH, file_stream_reader

_LINE_WITH_ORIGIN = (
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS block",
    "value AS line_text",
)


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ",",
    encoding: str = "UTF-8",
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read CSV files with a header. If `schema` is omitted, it is inferred from all rows, which costs an extra scan.

    Quotes inside a quoted field are escaped by doubling, as in RFC 4180. Any alias of UTF-8 is accepted, and
    additional `options` are passed to Spark's reader.
    """
    if codecs.lookup(encoding).name == "utf-8":
        encoding = "UTF-8"
    reader = spark.read.options(**{"header": True, "escape": '"', **options})
    return reader.csv(
        path, schema=schema, sep=sep, encoding=encoding, inferSchema=schema is None
    )


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as `file_name`, `line_no` and `line_text`, the input schema of the strict CSV operators."""
    return number_lines(spark.read.text(path).selectExpr(*_LINE_WITH_ORIGIN))


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from text files as they arrive in a directory. Pass each micro-batch to `number_lines`."""
    return (
        file_stream_reader(spark, files_per_batch)
        .text(input_dir)
        .selectExpr(*_LINE_WITH_ORIGIN)
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file. Lines must still be in read order. Large files stay split across tasks."""
    numbered_df = add_row_numbers_by_run(
        lines, by=["file_name"], run="block", alias="line_no"
    )
    return numbered_df.select("file_name", "line_no", "line_text")
