"""Shared storage: the cluster's checkpoint directory and append-only journals of small JSON documents."""

import json
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return the job's output directory: `output` if given, otherwise a unique path under the shared directory."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_dir(spark)}/holdfast/{job_name}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


class Journal:
    """An append-only log of numbered JSON documents in a directory on any file system that Spark can write to.

    Entries are immutable and written atomically, so the latest entry is always a safe recovery point.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __contains__(self, number: int) -> bool:
        return self._files.exists(self._entry(number))

    def numbers(self) -> list[int]:
        """Return all entry numbers in ascending order."""
        journal_path = self._path(self.folder)
        if not self._files.exists(journal_path):
            return []
        file_names = (
            status.getPath().getName()
            for status in self._files.listStatus(journal_path)
        )
        return sorted(
            int(name[:10]) for name in file_names if re.fullmatch(r"\d{10}\.json", name)
        )

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def read(self, number: int) -> dict:
        stream = self._files.open(self._entry(number))
        try:
            return json.loads(
                self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            )
        finally:
            stream.close()

    def last(self) -> dict | None:
        """Return the highest-numbered entry, or None if the journal is empty."""
        numbers = self.numbers()
        return self.read(numbers[-1]) if numbers else None

    def write(self, document: dict, number: int | None = None) -> int:
        """Write an entry and return its number, which defaults to the next in sequence."""
        number = self.next_number() if number is None else number
        temp_path = self._path(f"{self.folder}/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        if number in self or not self._files.rename(temp_path, self._entry(number)):
            raise FileExistsError(
                f"Another job has written entry {number} of {self.folder}"
            )
        return number

    def _entry(self, number: int):
        return self._path(f"{self.folder}/{number:010d}.json")
