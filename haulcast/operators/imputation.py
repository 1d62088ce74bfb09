"""Imputing missing and invalid values.

The replacement value is computed once and embedded in the plan as a literal. Later passes over the
result need no join and all see exactly the same value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, desc, lit, when

from haulcast.functions.values import as_column, measure
from haulcast.operators.columns import Transform, drop_incomplete, nan_to_null
from haulcast.runtime import map_concurrently


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill null and NaN with the column's mode, using the smallest value on ties. Also supports string columns."""
    return fit_modes(df, columns)(df)


def impute_negative_values(df: DataFrame, column: str) -> DataFrame:
    """Replace negative values with the mean of the non-negative values. Missing values stay missing."""
    return fit_repair(df, column)(df)


def fit_modes(df: DataFrame, columns: Sequence[str]) -> Transform:
    """Fit ``impute_mode`` on ``df`` and return a transform for any DataFrame with the same columns."""

    def build_fill_expr(name: str) -> Column:
        counts_df = (
            drop_incomplete(df, [name]).groupBy(as_column(name).alias("value")).count()
        )
        # Collect the value as a string, so that Python's time zone cannot shift a timestamp.
        mode_row = (
            counts_df.orderBy(desc("count"), "value")
            .selectExpr("string(value)")
            .first()
        )
        return coalesce(
            as_column(name),
            lit(mode_row[0] if mode_row else None).cast(df.schema[name].dataType),
        )

    fill_exprs = dict(
        zip(columns, map_concurrently(df.sparkSession, build_fill_expr, columns))
    )
    return lambda input_df: nan_to_null(input_df).withColumns(fill_exprs)


def fit_repair(df: DataFrame, column: str) -> Transform:
    """Fit ``impute_negative_values`` on ``df`` and return a transform for any DataFrame with ``column``."""
    value = measure(column)
    mean = df.filter(value >= 0).agg(avg(value)).collect()[0][0]
    return lambda input_df: input_df.withColumn(
        column, when(value < 0, mean).otherwise(value)
    )
