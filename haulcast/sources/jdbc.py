"""Read and write database tables over JDBC. The caller supplies the URL, credentials and JDBC driver jar."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from haulcast.operators.columns import nan_to_null

_JDBC_BATCH_SIZE = "10000"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections per job."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(
        self, spark: SparkSession, table: str, split_on: str | None = None
    ) -> DataFrame:
        """Read a table with predicate pushdown and column pruning.

        ``split_on`` is an integer partition column, such as ``row_id``; each connection reads one range
        of it. Without it the table is read over a single connection, which only suits small tables.
        """
        properties = {
            "fetchsize": _JDBC_BATCH_SIZE,
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        if split_on is not None:
            quoted_column = '"' + split_on.replace('"', '""') + '"'
            bounds_query = f"(SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table}) bounds"
            lower_bound, upper_bound = spark.read.jdbc(
                self.url, bounds_query, properties=properties
            ).first()
            if lower_bound is not None:
                properties.update(
                    partitionColumn=split_on,
                    lowerBound=str(lower_bound),
                    upperBound=str(upper_bound),
                    numPartitions=str(self.connections),
                )
        return nan_to_null(spark.read.jdbc(self.url, table, properties=properties))

    def write(self, df: DataFrame, table: str, append: bool = False) -> None:
        """Create a table from ``df``, or append to an existing one, in batches over parallel connections."""
        properties = {
            "batchsize": _JDBC_BATCH_SIZE,
            "numPartitions": str(self.connections),
            **self.properties,
        }
        nan_to_null(df).write.jdbc(
            self.url, table, "append" if append else "errorifexists", properties
        )
