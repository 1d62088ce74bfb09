"""Parquet directories bucketed by key, so that joins and aggregations on that key avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulcast.functions.values import quoted


@dataclass(frozen=True)
class BucketedLayout:
    """Spark's bucketed layout with ``count`` buckets.

    Spark only reads bucketing metadata from its catalog. The directory is registered as an external table only
    while planning a read or running a write, so any session can use it without a persistent metastore.
    """

    key: Sequence[str]
    count: int

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the bucket key into one partition per bucket."""
        return df.repartition(self.count, *map(quoted, self.key))

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory. Each task writes one file per bucket it has rows for."""
        with self._in_catalog(df.sparkSession, path, df.schema) as table_name:
            df.write.insertInto(table_name)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory that was written with this layout."""
        with self._in_catalog(spark, path, schema) as table_name:
            return spark.table(table_name)

    @contextmanager
    def _in_catalog(
        self, spark: SparkSession, path: str, schema: StructType
    ) -> Iterator[str]:
        table_name = f"haulcast_{uuid.uuid4().hex}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(map(quoted, self.key))}) INTO {self.count} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
