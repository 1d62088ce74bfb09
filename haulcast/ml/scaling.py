"""Standard scaling with the population standard deviation. Spark ML's scaler uses the sample standard deviation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulcast.functions.values import quoted
from haulcast.operators.series import StackedSeries

# Maps each column name to its (mean, standard deviation).
Scales = Mapping[str, Sequence[float]]


def fit_scales(df: DataFrame, columns: Sequence[str]) -> Scales:
    """Compute each column's mean and standard deviation in one pass, ignoring missing values. Constant columns get scale 1."""
    if not columns:
        return {}
    agg_exprs = map(
        expr, ("avg(value)", "stddev_pop(value)", "min(value)", "max(value)")
    )
    stats_df = StackedSeries(
        {"fitted": df.selectExpr(*map(quoted, columns))}
    ).aggregate(*agg_exprs)
    scales = {}
    for name, (_, mean, std, min_value, max_value) in zip(
        columns, sorted(stats_df.collect())
    ):
        if mean is not None and not math.isfinite(mean):
            raise ValueError(f"cannot standardise {name}, which holds infinite values")
        scales[name] = (
            (min_value or 0.0, 1.0) if min_value == max_value else (mean, std)
        )
    return scales


def standardize(df: DataFrame, scales: Scales) -> DataFrame:
    """Replace each column in ``scales`` with its standardised values, preserving nulls."""
    scaled_cols = {
        name: expr(f"({quoted(name)} - {mean!r}D) / {std!r}D")
        for name, (mean, std) in scales.items()
    }
    return df.withColumns(scaled_cols)
