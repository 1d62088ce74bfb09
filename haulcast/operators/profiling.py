"""Data profiling: missing values, distinct values, key uniqueness, summary statistics and calendar counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    lit,
    map_from_arrays,
    month,
    posexplode,
    try_element_at,
    weekday,
    when,
)

from haulcast.functions.timestamps import WEEKDAYS
from haulcast.functions.values import as_column, constant, quoted
from haulcast.operators.aggregates import group_by_non_null_keys
from haulcast.operators.columns import drop_incomplete, nan_to_null, get_numeric_columns
from haulcast.operators.quantiles import (
    QUARTILES,
    approx_quantiles_agg,
    grouped_quantiles,
)
from haulcast.operators.series import StackedSeries
from haulcast.runtime import union_all


def first_rows(df: DataFrame, id_column: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the lowest values of a unique integer column, with a 1-based ``position``.

    The ids are collected first by scanning only that column. The other columns are then read only from the
    files and row groups that can contain those ids.
    """
    row_id = as_column(id_column)
    ids = (
        df.select(row_id)
        .filter(row_id.isNotNull())
        .orderBy(row_id)
        .limit(n)
        .toArrow()[0]
        .to_pylist()
    )
    position = array_position(constant(ids, "array<bigint>"), row_id).cast("int")
    return df.filter(row_id <= lit(max(ids, default=None))).select(
        position.alias("position"), "*"
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return each column's data type and its counts of missing and non-missing values. NaN counts as missing."""
    non_null_counts = ", ".join(f"count({quoted(name)})" for name in df.columns)
    column_name, data_type = (
        get(constant(list(values), "array<string>"), "pos")
        for values in zip(*df.dtypes)
    )
    return (
        nan_to_null(df)
        .selectExpr("count(*) AS n_rows", f"array({non_null_counts}) AS present")
        .selectExpr("n_rows", "posexplode(present) AS (pos, n_present)")
        .withColumns(
            {
                "column_name": column_name,
                "data_type": data_type,
                "n_missing": expr("n_rows - n_present"),
            }
        )
        .selectExpr(
            "column_name",
            "data_type",
            "n_missing",
            "n_present",
            "n_missing > 0 AS has_missing",
        )
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each non-null value, most frequent first."""
    return (
        group_by_non_null_keys(df, [column])
        .agg(count("*").alias("n"))
        .orderBy(desc("n"), quoted(column))
    )


def get_distinct_values(df: DataFrame) -> DataFrame:
    """Return the distinct values of every column, including null.

    Numeric values go in ``number_value``; all others are cast to string and go in ``text_value``.
    """
    numeric_columns = set(get_numeric_columns(df))
    distinct_dfs = []
    for names, values_df in _distinct_values_by_type(df):
        text_expr, number_expr = (
            ("NULL", "col") if names[0] in numeric_columns else ("col", "NULL")
        )
        distinct_dfs.append(
            values_df.selectExpr(
                "column_name",
                f"string({text_expr}) AS text_value",
                f"double({number_expr}) AS number_value",
            )
        )
    return union_all(distinct_dfs)


def count_distinct(df: DataFrame) -> DataFrame:
    """Return the exact distinct count of every column, both excluding and including null."""
    flag_dfs = (
        values_df.selectExpr("column_name", "col IS NOT NULL AS present")
        for _, values_df in _distinct_values_by_type(df)
    )
    count_exprs = count_if("present").alias("n_distinct"), count("*").alias(
        "n_distinct_with_null"
    )
    return union_all(flag_dfs).groupBy("column_name").agg(*count_exprs)


def estimate_distinct(df: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimate each column's non-null distinct count with HyperLogLog++, for when there are too many values to shuffle."""
    counts = array(
        *(approx_count_distinct(quoted(name), relative_error) for name in df.columns)
    )
    counts_by_column = map_from_arrays(constant(df.columns, "array<string>"), counts)
    return (
        nan_to_null(df)
        .agg(counts_by_column.alias("counts"))
        .selectExpr("explode(counts) AS (column_name, n_distinct)")
    )


def check_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row reporting whether ``keys`` form a unique key, with counts of duplicate and null-key rows."""
    has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
    key_counts_df = (
        nan_to_null(df).groupBy(*map(quoted, keys)).agg(count("*").alias("_copies"))
    )
    totals_df = key_counts_df.selectExpr(
        "coalesce(sum(_copies), 0) AS n_rows",
        f"count_if(NOT ({has_null_key})) AS n_keys",
        f"coalesce(sum(_copies) FILTER (WHERE {has_null_key}), 0) AS rows_without_key",
    )
    return totals_df.selectExpr(
        "*",
        "n_rows - n_keys - rows_without_key AS repeated_rows",
        "n_rows = n_keys AS is_key",
    )


def describe(series: StackedSeries) -> DataFrame:
    """Return the count, mean, sample standard deviation, minimum, exact quartiles and maximum of each series."""
    quartiles = series.lookup(_exact_quantiles(series, QUARTILES), "array<double>")
    summary_df = series.summarize().withColumn("q", quartiles)
    return series.labelled(
        summary_df.selectExpr(
            "series",
            "n",
            "mean",
            "std",
            "min",
            "q[0] AS q1",
            "q[1] AS median",
            "q[2] AS q3",
            "max",
        )
    )


def compute_percentiles(
    series: StackedSeries, percentiles: Sequence[int], rank_error: float | None = None
) -> DataFrame:
    """Return each series' size ``n`` and its ``value`` at each percentile, exact unless ``rank_error`` is given."""
    probabilities = [percentile / 100 for percentile in percentiles]
    if rank_error is None:
        quantiles = series.lookup(
            _exact_quantiles(series, probabilities), "array<double>"
        )
    else:
        quantiles = approx_quantiles_agg("value", probabilities, rank_error)
    quantiles_df = series.aggregate(count("value").alias("n"), quantiles.alias("found"))
    quantiles_df = quantiles_df.select(
        "*", posexplode(constant(list(percentiles), "array<int>"))
    )
    return series.labelled(
        quantiles_df.selectExpr("series", "col AS percent", "n", "found[pos] AS value")
    )


def count_by_calendar_unit(
    df: DataFrame, date_column: str, hour_column: str
) -> DataFrame:
    """Count rows by hour of day, by weekday (Monday is 1) and by month, skipping rows with a missing date or hour."""
    date = as_column(date_column)
    counts_df = (
        drop_incomplete(df, [date_column, hour_column])
        .groupBy(as_column(hour_column).cast("int"), weekday(date) + 1, month(date))
        .count()
        .toDF("hour", "weekday", "month", "n")
    )
    day_name = try_element_at(constant(list(WEEKDAYS), "array<string>"), "position")
    label = when(col("dimension") == "weekday", day_name).otherwise(
        col("position").cast("string")
    )
    return (
        counts_df.unpivot("n", ["hour", "weekday", "month"], "dimension", "position")
        .groupBy("dimension", "position")
        .agg(label.alias("label"), F.sum("n").alias("n"))
    )


def _exact_quantiles(
    series: StackedSeries, probabilities: Sequence[float]
) -> list[tuple | None]:
    quantiles = grouped_quantiles(series.values, "value", probabilities, by=["series"])
    return [
        quantiles[(i,)].values if (i,) in quantiles else None
        for i in range(len(series.labels))
    ]


def _distinct_values_by_type(df: DataFrame) -> list[tuple[list[str], DataFrame]]:
    """Return the column names and distinct ``(column_name, col)`` pairs for each data type.

    Columns of the same type are unpivoted without a cast, and each type's scan reads only its own columns.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in df.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)
    normalized_df = nan_to_null(df)
    result = []
    for names in columns_by_type.values():
        pairs_df = normalized_df.selectExpr(
            f"posexplode(array({', '.join(map(quoted, names))}))"
        ).distinct()
        result.append(
            (
                names,
                pairs_df.select(
                    get(constant(names, "array<string>"), "pos").alias("column_name"),
                    "col",
                ),
            )
        )
    return result
