"""Versioned output tables that tolerate reruns and interrupted jobs without deleting any files."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.storage import Journal


class VersionedTable:
    """A table stored as gzip Parquet versions in `<folder>/v<n>-<token>/`, with a journal as its commit log.

    A version is committed only once its journal entry exists. An interrupted write leaves the table unchanged, readers
    are isolated from writers, and a job can write a new version while reading the previous one. Batch jobs write a
    full snapshot per version and read the latest; streaming jobs write one version per micro-batch.

    Version directories avoid Hive-style partition names, so a plain Parquet read of the root directory fails rather
    than combining all versions. External tools should read the path returned by `location`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._journal = Journal(spark, f"{folder}/_versions")

    def __contains__(self, version: int) -> bool:
        return version in self._journal

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return self._journal.numbers()

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write `rows` as the given version (default: the next). Rewriting a committed version is a no-op."""
        version = self._journal.next_number() if version is None else version
        if version not in self:
            version_dir = f"v{version}-{uuid.uuid4().hex[:12]}"
            rows.write.parquet(
                f"{self.folder}/{version_dir}",
                partitionBy=list(partition_by),
                compression="gzip",
            )
            self._journal.write(
                {"location": version_dir, "schema": rows.schema.jsonValue()}, version
            )
        return version

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the latest version, or the union of the given versions."""
        entries = [
            self._journal.read(version)
            for version in (self.versions()[-1:] if versions is None else versions)
        ]
        if not entries:
            raise FileNotFoundError(f"Nothing has been written to {self.folder}")
        schema = StructType.fromJson(entries[-1]["schema"])
        reader = self.spark.read.schema(schema).options(
            basePath=self.folder, ignoreInvalidPartitionPaths=True
        )
        stored_df = reader.parquet(
            *(f"{self.folder}/{entry['location']}" for entry in entries)
        )
        return stored_df.to(schema.toNullable())

    def location(self, version: int | None = None) -> str:
        """Return the Parquet directory of the given version (default: the latest)."""
        if (
            entry := (
                self._journal.last() if version is None else self._journal.read(version)
            )
        ) is None:
            raise FileNotFoundError(f"Nothing has been written to {self.folder}")
        return f"{self.folder}/{entry['location']}"

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `rows` as a new snapshot of the table and read it back."""
        return self.read([self.write(rows, partition_by=partition_by)])
