"""Versioned output directories that can be rewritten without risking data loss.

Overwriting a directory deletes it first, so a job that fails mid-write leaves readers with no data.
Instead, each write goes to a new numbered subdirectory, which becomes visible once it has a commit
marker. Nothing is ever deleted; expiring old versions is left to the storage retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulcast.runtime import small_table
from haulcast.sources import files

_COMMIT_MARKER = "_COMPLETE"


class VersionedFolder:
    """A directory of numbered versions. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> dict[int, str]:
        """Return the paths of committed versions keyed by version number, oldest first."""
        paths = [
            marker.rpartition("/")[0]
            for marker in files.glob(self.spark, f"{self.root}/v*/{_COMMIT_MARKER}")
        ]
        return {int(path.rpartition("/v")[2].partition("-")[0]): path for path in paths}

    def latest(self) -> str:
        """Return the path of the latest committed version, which supersedes all earlier ones."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        return versions[max(versions)]

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield a new path to write to, and commit it as a version if the block succeeds."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        path = f"{self.root}/v{version:010d}-{uuid.uuid4().hex[:8]}"
        yield path
        files.write_text(self.spark, f"{path}/{_COMMIT_MARKER}", "")


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the latest Parquet version in ``folder`` and return the rows read back."""
    with VersionedFolder(df.sparkSession, folder).new_version() as path:
        df.write.parquet(path)
    return read_parts(df.sparkSession, [path], df.schema)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version published to ``folder``."""
    return spark.read.parquet(VersionedFolder(spark, folder).latest())


def append_new_rows(folder: VersionedFolder, df: DataFrame, key: Sequence[str]) -> None:
    """Append the rows whose key is not already in ``folder``. Each version is an increment, not a snapshot."""
    if folder.versions():
        df = df.join(read_appended(folder, df.schema), list(key), "left_anti")
    with folder.new_version() as path:
        df.write.parquet(path)


def read_appended(folder: VersionedFolder, schema: StructType | str) -> DataFrame:
    """Read all committed versions in ``folder`` as one DataFrame."""
    return read_parts(folder.spark, list(folder.versions().values()), schema)


def read_parts(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet directories as one DataFrame, which is empty if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else small_table(spark, [], schema)
    )
