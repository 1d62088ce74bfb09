"""Unpivot the numeric columns of several tables so that a single aggregation can profile them all."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get

from haulcast.functions.values import constant, quoted
from haulcast.runtime import union_all


class SummaryStats(NamedTuple):
    """The count, mean, sample standard deviation and range of a column. Undefined statistics are None."""

    n: int
    mean: float | None
    std: float | None
    min: float | None
    max: float | None


class StackedSeries:
    """All columns of the given tables, unpivoted to ``(series, value)`` rows, excluding null and NaN.

    ``series`` is an index into ``labels``. Table and column names are added only to results, which
    avoids per-row string processing.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.labels: list[tuple[str, str]] = []
        stacked_dfs = []
        for table, df in tables.items():
            values_sql = ", ".join(f"double({quoted(name)})" for name in df.columns)
            exploded_df = df.selectExpr(f"posexplode(array({values_sql}))")
            stacked_dfs.append(
                exploded_df.selectExpr(
                    f"pos + {len(self.labels)} AS series", "col AS value"
                )
            )
            self.labels += [(table, name) for name in df.columns]
        self.values = union_all(stacked_dfs).filter(
            "value IS NOT NULL AND NOT isnan(value)"
        )

    def each(self) -> DataFrame:
        """Return one row per series, including empty series."""
        return self.values.sparkSession.range(
            len(self.labels), numPartitions=1
        ).selectExpr("int(id) AS series")

    def aggregate(self, *agg_exprs: Column) -> DataFrame:
        """Aggregate ``value`` per series, including empty series."""
        return (
            self.values.unionByName(self.each(), allowMissingColumns=True)
            .groupBy("series")
            .agg(*agg_exprs)
        )

    def summarize(self) -> DataFrame:
        """Compute the ``SummaryStats`` fields for each series."""
        agg_exprs = (
            "count(value) AS n",
            "avg(value) AS mean",
            "std(value) AS std",
            "min(value) AS min",
        )
        return self.aggregate(*map(expr, agg_exprs), F.max("value").alias("max"))

    @cached_property
    def summaries(self) -> list[SummaryStats]:
        """Summary statistics for each series, cached after the first access."""
        return [SummaryStats(*row[1:]) for row in sorted(self.summarize().collect())]

    def lookup(self, constants: Sequence, data_type: str = "double") -> Column:
        """Look up each row's value in ``constants``, which has one entry per series."""
        return get(constant(list(constants), f"array<{data_type}>"), "series")

    def labelled(self, df: DataFrame) -> DataFrame:
        """Replace the ``series`` column with ``table_name`` and ``column_name``."""
        tables, columns = zip(*self.labels)
        label_cols = self.lookup(tables, "string").alias("table_name"), self.lookup(
            columns, "string"
        ).alias("column_name")
        return df.select(*label_cols, "*").drop("series")
