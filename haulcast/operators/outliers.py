"""Detecting and removing outliers using IQR fences or a quantile threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    get,
    inline,
    lit,
    struct,
    when,
)

from haulcast.functions.values import as_column
from haulcast.operators.columns import Transform, drop_incomplete, nan_to_null
from haulcast.operators.quantiles import approx_quantiles_agg, exact_quantiles

# Distance from the quartiles to the fences, in interquartile ranges (Tukey's rule).
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fence:
    """IQR outlier bounds for one column. A column with no values has no quartiles, so every row is rejected."""

    column: str
    q1: float | None
    q3: float | None

    @property
    def low(self) -> float | None:
        return (
            None if self.q1 is None else self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    @property
    def high(self) -> float | None:
        return (
            None if self.q3 is None else self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    def accepts(self) -> Column:
        """Return a predicate that is true within the bounds (inclusive) and never true for a missing value."""
        return (
            lit(False)
            if self.q1 is None
            else as_column(self.column).between(self.low, self.high)
        )


def fit_fences(
    df: DataFrame,
    columns: Sequence[str],
    rank_error: float | None = None,
    in_turn: bool = True,
) -> list[Fence]:
    """Fit one fence per column, on the rows that pass the previous fences if ``in_turn`` is set, else on all rows.

    The quartiles are exact unless ``rank_error`` is given. Previous fences are applied as
    literals, so every pass is a plain filtered scan.
    """
    fences: list[Fence] = []
    for column in columns:
        input_df = apply_fences(df, fences) if in_turn else df
        if rank_error is None:
            quartiles = exact_quantiles(input_df, column, (0.25, 0.75)).values
        else:
            approx_quartiles_df = input_df.agg(
                approx_quantiles_agg(column, (0.25, 0.75), rank_error)
            )
            quartiles = approx_quartiles_df.collect()[0][0] or (None, None)
        fences.append(Fence(column, *quartiles))
    return fences


def apply_fences(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Keep the rows that pass all fences."""
    for fence in fences:
        df = df.filter(fence.accepts())
    return df


def remove_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with outliers or missing values, one column at a time, and convert any remaining NaN to null.

    Pass the table as stored: the filters cannot be pushed down to the file scan once NaN has been replaced.
    """
    return fit_outlier_filter(df, columns)(df)


def fit_outlier_filter(df: DataFrame, columns: Sequence[str]) -> Transform:
    """Fit ``remove_outliers`` on ``df`` and return a transform for any DataFrame with the same columns."""
    fences = fit_fences(df, columns)
    return lambda input_df: nan_to_null(apply_fences(input_df, fences))


def filter_above_quantile(df: DataFrame, column: str, probability: float) -> DataFrame:
    """Return the rows strictly above a column's exact quantile, which is added as ``threshold``. NaN is excluded."""
    threshold = lit(exact_quantiles(df, column, [probability]).values[0]).cast("double")
    return (
        drop_incomplete(df, [column])
        .filter(as_column(column) > threshold)
        .withColumn("threshold", threshold)
    )


def first_failed_fence(fences: Sequence[Fence]) -> Column:
    """Return the column name of the first fence that a row fails, or null if it passes them all."""
    return coalesce(
        *(when(fence.accepts(), None).otherwise(fence.column) for fence in fences)
    )


def build_fence_report(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return one row per fence with its bounds and its input and output row counts, computed in one pass."""
    count_exprs = [count("*")]
    passes_fences = lit(True)
    for fence in fences:
        passes_fences &= fence.accepts()
        count_exprs.append(count_if(passes_fences))
    step_structs = [
        struct(
            lit(step + 1),
            lit(fence.column),
            get("counts", step),
            *(
                lit(bound).cast("double")
                for bound in (fence.q1, fence.q3, fence.low, fence.high)
            ),
            get("counts", step + 1),
        )
        for step, fence in enumerate(fences)
    ]
    return (
        df.agg(array(*count_exprs).alias("counts"))
        .select(inline(array(*step_structs)))
        .toDF(
            "step",
            "column_name",
            "rows_in",
            "q1",
            "q3",
            "low_fence",
            "high_fence",
            "rows_out",
        )
    )
