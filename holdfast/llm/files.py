"""Streaming file I/O from Spark tasks, on any filesystem PyArrow supports: shared disk, HDFS, S3, GCS or Azure."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

BUFFER_BYTES = 1 << 20


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Qualify `path` with Spark's default filesystem and working directory, so it resolves the same on every node."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.makeQualified(hadoop_path).toString()


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively list the `path` of every non-empty file whose name matches the glob, without reading its content."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(directory).select("path")


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem for a URI and the path within it."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes partial output."""
    fs, path = resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)
