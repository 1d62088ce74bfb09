"""Bucketing numeric columns, and sorting and consolidating categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, lit, min_by, struct, when

from haulcast.functions.values import as_column, constant, quoted
from haulcast.operators.aggregates import group_by_non_null_keys
from haulcast.operators.joins import equi_join
from haulcast.operators.quantiles import exact_quantiles


def bucketize_by_quantile(
    df: DataFrame,
    column: str,
    output_column: str,
    probabilities: Sequence[float],
    labels: Sequence[str],
) -> DataFrame:
    """Label each value by the first exact quantile that it does not exceed.

    Missing values and values above the last quantile get the last label. Equal values always
    share a bucket, which ``ntile`` does not guarantee.
    """
    if len(labels) != len(probabilities) + 1:
        raise ValueError("there must be one more label than fractions")
    thresholds = exact_quantiles(df, column, probabilities).values
    bucket_exprs = [
        when(as_column(column) <= lit(threshold), label)
        for threshold, label in zip(thresholds, labels)
    ]
    return df.withColumn(output_column, coalesce(*bucket_exprs, lit(labels[-1])))


def sort_by_category_order(
    df: DataFrame, column: str, order: Sequence[str]
) -> DataFrame:
    """Filter to the categories in ``order``, sort by that order and add a 1-based ``position``."""
    position = array_position(
        constant(list(order), "array<string>"), as_column(column)
    ).cast("int")
    return (
        df.select(position.alias("position"), "*")
        .filter("position > 0")
        .orderBy("position")
    )


def assign_priority_category(
    df: DataFrame,
    keys: Sequence[str],
    category_column: str,
    label_column: str,
    worst_first: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Assign one category to all rows of a group: its worst if the first row's label is 1, else its best.

    Listed categories take priority over unlisted ones, and ties go to the first row. Rows with a missing key
    are dropped. The result leaks the label, so it must never be used as a model feature.
    """

    def select_top_category(ranking: Sequence[str]) -> Column:
        position = array_position(
            constant(list(ranking), "array<string>"), as_column(category_column)
        )
        rank = when(position > 0, position).otherwise(len(ranking) + 1)
        return min_by(quoted(category_column), struct(rank, *map(quoted, order_by)))

    first_label = min_by(quoted(label_column), struct(*map(quoted, order_by)))
    category_expr = when(first_label == 1, select_top_category(worst_first)).otherwise(
        select_top_category(worst_first[::-1])
    )
    group_categories_df = group_by_non_null_keys(df, keys).agg(
        category_expr.alias(category_column)
    )
    return equi_join(df.drop(category_column), group_categories_df, keys).select(
        *map(quoted, df.columns)
    )
