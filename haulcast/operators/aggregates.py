"""Grouped aggregations. Rows with a missing group key are excluded.

All of them use partial aggregation before the shuffle, so they are robust to skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, count_if, expr, lit, when

from haulcast.functions.values import any_flag, as_column, measure, quoted
from haulcast.operators.columns import drop_incomplete
from haulcast.runtime import collect_bounded, repartition_by_size

MAX_CROSSTAB_COLUMNS = 1000


def group_by_non_null_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys``, dropping rows where any key is missing."""
    return drop_incomplete(df, keys).groupBy(*map(quoted, keys))


def group_mean(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return each group's row count as ``n`` and the mean of each column as ``mean_<column>``."""
    mean_exprs = [avg(measure(name)).alias(f"mean_{name}") for name in columns]
    return group_by_non_null_keys(df, keys).agg(count("*").alias("n"), *mean_exprs)


def group_count(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the non-null values of ``column`` in each group as ``n``."""
    return group_by_non_null_keys(df, keys).agg(count(quoted(column)).alias("n"))


def group_sum_threshold(
    df: DataFrame, keys: Sequence[str], column: str, threshold: float
) -> DataFrame:
    """Sum ``column`` per group as ``total`` (0 if all values are null) and add an ``above_threshold`` flag."""
    total = coalesce(F.sum(quoted(column)), lit(0))
    return group_by_non_null_keys(df, keys).agg(
        total.alias("total"), (total > threshold).alias("above_threshold")
    )


def group_any(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return 1 for each group in which any value of ``column`` is 1, otherwise 0."""
    return group_by_non_null_keys(df, keys).agg(any_flag(column).alias(column))


def most_frequent(column: str, count_col: str) -> Column:
    """Return an aggregate expression for the mode of pre-counted values. Ties go to the smallest value."""
    return expr(
        f"min(named_struct('rarity', -{quoted(count_col)}, 'value', {quoted(column)})).value"
    )


def group_mode(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's mode, omitting groups with no values. Ties go to the smallest value.

    Values are counted first, so no task has to hold all distinct values of a group.
    """
    counts_df = group_by_non_null_keys(df, [*keys, column]).agg(
        count("*").alias("_count")
    )
    return counts_df.groupBy(*map(quoted, keys)).agg(
        most_frequent(column, "_count").alias(column)
    )


def mean_then_mode(
    df: DataFrame, keys: Sequence[str], column: str, category_col: str, digits: int = 6
) -> DataFrame:
    """Average ``column`` per group and category, then keep one category for each distinct mean.

    Each category has exactly one mean, so categories with the same mean tie for the mode and the smallest is kept.
    The mean is rounded before it is used as a group key, as floating-point sums depend on summation order.
    """
    means_df = group_by_non_null_keys(df, [*keys, category_col]).agg(
        F.round(avg(measure(column)), digits).alias(column)
    )
    return group_by_non_null_keys(means_df, [*keys, column]).agg(
        F.min(quoted(category_col)).alias(category_col)
    )


def crosstab(
    df: DataFrame,
    row_col: str,
    column: str,
    aliases: Mapping[object, str] | None = None,
) -> DataFrame:
    """Count rows by ``row_col``, pivoted into one zero-filled column per value of ``column``.

    ``aliases`` maps the pivot values to their output column names. If omitted, the distinct values are
    collected first and the columns are named ``<column>_<value>``.
    """
    if aliases is None:
        distinct_df = (
            drop_incomplete(df, [row_col, column]).select(quoted(column)).distinct()
        )
        values = collect_bounded(
            distinct_df, MAX_CROSSTAB_COLUMNS, "columns in a cross table"
        )[0].to_pylist()
        aliases = {value: f"{column}_{value}" for value in sorted(values)}
    pivot_col = as_column(column)
    count_exprs = [
        count_if(pivot_col == value).alias(alias) for value, alias in aliases.items()
    ]
    filtered_df = df.filter(pivot_col.isin(list(aliases)))
    return (
        group_by_non_null_keys(filtered_df, [row_col]).agg(*count_exprs)
        if count_exprs
        else filtered_df.select(quoted(row_col))
    )


def crosstab_percent(
    df: DataFrame,
    row_col: str,
    column: str,
    aliases: Mapping[object, str] | None = None,
) -> DataFrame:
    """Return a crosstab with each count expressed as a percentage of its row total."""
    counts_df = crosstab(df, row_col, column, aliases)
    count_cols = [quoted(name) for name in counts_df.columns[1:]]
    total_sql = " + ".join(count_cols)
    return counts_df.selectExpr(
        quoted(row_col),
        *(f"100D * {col} / ({total_sql}) AS {col}" for col in count_cols),
    )


def majority_label(
    df: DataFrame, key: str, label_col: str, class_names: tuple[str, str]
) -> DataFrame:
    """Count labels 0 and 1 per key in columns named by ``class_names``, and add the ``majority`` class name. Ties are dropped."""
    negative_count, positive_count = map(as_column, class_names)
    counts_df = crosstab(df, key, label_col, dict(enumerate(class_names)))
    return counts_df.filter(negative_count != positive_count).withColumn(
        "majority",
        when(positive_count > negative_count, class_names[1]).otherwise(class_names[0]),
    )


def cumulative_sums_as_of(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    """Add to each probe row the cumulative sums of the events with the same keys at or before its ``time_col``.

    All other event columns are summed, and the sum is null if no events match. Null times sort first. A union and
    a window are used instead of a range join, so probes are never paired with individual events. If given,
    ``partition_keys`` must be a subset of ``keys``, and rows that match on them are co-located in one partition.
    """
    value_cols = [name for name in events_df.columns if name not in (*keys, time_col)]
    union_df = events_df.unionByName(
        probes_df.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    if partition_keys:
        union_df = repartition_by_size(union_df, *map(quoted, partition_keys))
    ordered_window = Window.partitionBy(*map(quoted, keys)).orderBy(
        quoted(time_col), "_is_probe"
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed_df = union_df.withColumns(
        {name: F.sum(quoted(name)).over(cumulative_window) for name in value_cols}
    )
    return summed_df.filter("_is_probe").select(
        *map(quoted, [*probes_df.columns, *value_cols])
    )
