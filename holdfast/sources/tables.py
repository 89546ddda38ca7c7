"""Batch and streaming readers for the input tables, and helpers for casting columns and building small DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegralType, StructField, StructType

from holdfast.functions.sql import quote
from holdfast.sources.schemas import TABLES

# Caps the micro-batch size when there is a backlog, which also limits reprocessing after a failure.
FILES_PER_BATCH = 1000

# By default, Spark silently skips new files with a modification time over a week older than the latest file seen.
_MAX_FILE_AGE = "100000d"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<tables>/<name>.parquet` using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{tables}/{name}.parquet")


def stream_table(
    spark: SparkSession, tables: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read `<tables>/<name>.parquet` as a file stream, oldest files first."""
    # The file source requires a directory or a glob. The braces make this a glob, which also matches a single file.
    glob_pattern = f"{tables}/{{{name}.parquet}}"
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(TABLES[name])
        .parquet(glob_pattern)
    )


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that picks up new files regardless of modification time, e.g. after a `cp -p` backfill."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, columns: Sequence[str]
) -> DataFrame:
    """Select `columns` with their declared names and types. Values that cannot be cast, such as '?', become null.

    Names are matched case-insensitively, and integer columns accept '3.0' but not '3.5'. This makes a file with an
    inferred schema consistent with the declared table.
    """
    source_fields = _find_columns(df, columns)
    return df.selectExpr(
        *(
            f"{_cast_expr(source_fields[name], schema[name])} AS {quote(name)}"
            for name in columns
        )
    )


def unreadable_values(
    df: DataFrame, schema: StructType, columns: Sequence[str]
) -> dict[str, int]:
    """Count `conform_to_schema` cast failures per column, omitting zero counts. Skips the scan if all types match."""
    failure_exprs = {
        name: f"count({quote(field.name)}) - count({_cast_expr(field, schema[name])})"
        for name, field in _find_columns(df, columns).items()
        if field.dataType != schema[name].dataType
    }
    counts = df.selectExpr(*failure_exprs.values()).first() if failure_exprs else ()
    return {name: count for name, count in zip(failure_exprs, counts) if count}


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. model weights) as a local relation, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _find_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, StructField]:
    fields_by_name = {field.name.lower(): field for field in df.schema}
    if missing := [name for name in columns if name.lower() not in fields_by_name]:
        raise ValueError(f"The input lacks these columns: {', '.join(missing)}")
    return {name: fields_by_name[name.lower()] for name in columns}


def _cast_expr(source: StructField, target: StructField) -> str:
    column = quote(source.name)
    target_type = target.dataType.simpleString()
    if isinstance(source.dataType, IntegralType) or not isinstance(
        target.dataType, IntegralType
    ):
        return f"try_cast({column} AS {target_type})"
    decimal_expr = f"try_cast({column} AS decimal(38, 18))"
    return f"IF({decimal_expr} = floor({decimal_expr}), try_cast({decimal_expr} AS {target_type}), NULL)"
