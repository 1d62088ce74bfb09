"""Aggregations for distribution charts: histograms, density curves, box plots and scatter plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    try_divide,
)
from pyspark.sql.types import StructType

from haulcast.functions.values import measure, quoted
from haulcast.operators.columns import drop_incomplete
from haulcast.operators.numbering import explode_range
from haulcast.operators.outliers import Fence
from haulcast.operators.quantiles import QUARTILES, grouped_quantiles
from haulcast.operators.series import StackedSeries, SummaryStats
from haulcast.runtime import small_table

# Values are binned into cells of a hundredth of the bandwidth, and the kernel is truncated at
# ten bandwidths. The combined approximation error is well under 0.1% of the peak density.
_CELLS_PER_BANDWIDTH = 100
_KERNEL_CUTOFF = 10


def histogram(series: StackedSeries, bins: int | Sequence[int]) -> DataFrame:
    """Count values in equal-width bins from each series' minimum to its maximum, including empty bins.

    ``bins`` is either a single bin count or one per series. An empty series produces no rows.
    """
    bin_counts = [bins] * len(series.labels) if isinstance(bins, int) else list(bins)
    if not 1 <= min(bin_counts) <= max(bin_counts) < 2**31:
        raise ValueError(
            "a histogram needs at least one bin, and no more than an integer can number"
        )
    lows, highs = zip(*map(_get_histogram_range, series.summaries))
    k = series.lookup(bin_counts, "int")
    low = series.lookup(lows)
    high = series.lookup(highs)

    binned_df = series.values.select(
        "series", _bin_index(col("value"), low, high, k).alias("bin"), lit(1).alias("n")
    )
    empty_bins_df = explode_range(
        series.each().filter(low.isNotNull()), lit(0), k - 1, "bin"
    )
    empty_bins_df = empty_bins_df.selectExpr("series", "int(bin)", "0")
    start, end = (_bin_edge(col("bin") + offset, low, high, k) for offset in (0, 1))
    grouped = binned_df.union(empty_bins_df).groupBy("series", "bin")
    return series.labelled(
        grouped.agg(
            start.alias("bin_start"), end.alias("bin_end"), F.sum("n").alias("n")
        )
    )


def auto_bin_counts(series: StackedSeries) -> list[int]:
    """Return a bin count for each series: the larger of the Sturges and Freedman-Diaconis estimates."""
    quartiles = grouped_quantiles(series.values, "value", (0.25, 0.75), by=["series"])
    bin_counts = []
    for i, summary in enumerate(series.summaries):
        if summary.min == summary.max:
            bin_counts.append(1)
            continue
        q1, q3 = quartiles[(i,)].values
        fd_bins = (
            (summary.max - summary.min) * summary.n ** (1 / 3) / (2 * (q3 - q1))
            if q3 > q1
            else 0
        )
        bin_counts.append(math.ceil(max(math.log2(summary.n) + 1, fd_bins)))
    return bin_counts


def compute_joint_histogram(
    df: DataFrame, x: str, y: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count complete rows in a ``bins`` by ``bins`` grid over two numeric columns. Empty cells are omitted."""
    points_df = drop_incomplete(df, [*by, x, y])
    ranges = map(
        _get_histogram_range,
        StackedSeries({"points": points_df.select(quoted(x), quoted(y))}).summaries,
    )
    bin_exprs, edge_exprs, k = [], [], lit(bins)
    for axis, column, bounds in zip("xy", (x, y), ranges):
        low, high = (lit(bound).cast("double") for bound in bounds)
        bin_exprs.append(_bin_index(measure(column), low, high, k).alias(f"{axis}_bin"))
        for offset, side in enumerate(("start", "end")):
            edge_exprs.append(
                _bin_edge(col(f"{axis}_bin") + offset, low, high, k).alias(
                    f"{axis}_{side}"
                )
            )
    return (
        points_df.select(*map(quoted, by), *bin_exprs)
        .groupBy(*map(quoted, by), "x_bin", "y_bin")
        .agg(*edge_exprs, count("*").alias("n"))
    )


def estimate_density(series: StackedSeries, num_points: int = 200) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate at evenly spaced points from each series' minimum to its maximum.

    The bandwidth follows Scott's rule. Values are binned into narrow cells before any kernel is
    evaluated, so the per-row cost does not depend on ``num_points``. A series with fewer than two
    distinct values produces no rows.
    """
    if num_points < 2:
        raise ValueError("a curve needs at least two points")
    kde_params = [
        (
            None
            if s.min == s.max
            else {
                "n": s.n,
                "low": s.min,
                "width": s.max - s.min,
                "h": s.std * s.n**-0.2,
            }
        )
        for s in series.summaries
    ]
    curve = series.lookup(
        kde_params, "struct<n: bigint, low: double, width: double, h: double>"
    ).alias("curve")
    last_index = num_points - 1
    x = f"(curve.low + point * curve.width / {last_index})"
    grid_position = f"(centre - curve.low) / curve.width * {last_index}"
    radius = f"{_KERNEL_CUTOFF * last_index} * curve.h / curve.width"

    cells_df = (
        series.values.select("*", curve)
        .filter("curve IS NOT NULL")
        .groupBy(
            "series",
            expr(f"rint((value - curve.low) / curve.h * {_CELLS_PER_BANDWIDTH})"),
        )
        .agg(count("*").alias("weight"), avg("value").alias("centre"))
    )
    kernels_df = (
        cells_df.select("series", "weight", "centre", curve)
        .selectExpr(
            "*",
            f"explode(sequence(greatest(floor({grid_position} - {radius}), 0), least(ceil({grid_position} + {radius}), {last_index})))"
            " AS point",
        )
        .selectExpr(
            "series",
            "int(point)",
            f"weight * exp(-0.5D * pow(({x} - centre) / curve.h, 2)) AS mass",
        )
    )
    grid_df = series.each().selectExpr(
        "series", f"explode(sequence(0, {last_index})) AS point", "0D AS mass"
    )
    kernel_sums_df = (
        grid_df.union(kernels_df)
        .groupBy("series", "point")
        .agg(F.sum("mass").alias("mass"), curve)
    )
    return series.labelled(
        kernel_sums_df.filter("curve IS NOT NULL").selectExpr(
            "series",
            "point",
            f"{x} AS x",
            "mass / (curve.n * curve.h * sqrt(2 * pi())) AS density",
        )
    )


def compute_box_stats(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute box plot statistics per group. Intended for low-cardinality grouping keys.

    The quartiles are exact, and the whiskers are the most extreme values within the IQR fences.
    """
    keys = [f"_key_{i}" for i in range(len(by))]
    values_df = (
        drop_incomplete(df, [*by, column])
        .select(*map(quoted, by), measure(column))
        .toDF(*keys, "value")
    )
    stat_names = ("q1", "median", "q3", "low", "high")
    stats_by_group = {}
    for group, quartiles in grouped_quantiles(
        values_df, "value", QUARTILES, keys
    ).items():
        fence = Fence("value", quartiles.values[0], quartiles.values[2])
        stats_by_group[group] = (*quartiles.values, fence.low, fence.high)

    if keys:
        schema = StructType([values_df.schema[key] for key in keys])
        for name in stat_names:
            schema = schema.add(name, "double")
        # Safe to broadcast: one row per group, and grouped_quantiles has already checked the group count.
        lookup_df = small_table(
            df.sparkSession,
            [(*group, *stats) for group, stats in stats_by_group.items()],
            schema,
        )
        with_stats_df = values_df.join(broadcast(lookup_df), keys)
    else:
        stats = stats_by_group.get((), (0.0,) * len(stat_names))
        with_stats_df = values_df.withColumns(
            {name: lit(value) for name, value in zip(stat_names, stats)}
        )

    within_fences = "value BETWEEN low AND high"
    agg_exprs = (
        "count(*) AS n",
        *(f"first({name}) AS {name}" for name in stat_names[:3]),
        f"min(value) FILTER (WHERE {within_fences}) AS whisker_low",
        f"max(value) FILTER (WHERE {within_fences}) AS whisker_high",
        f"count_if(NOT {within_fences}) AS n_outliers",
    )
    return (
        with_stats_df.groupBy(*keys)
        .agg(*map(expr, agg_exprs))
        .filter("n > 0")
        .withColumnsRenamed(dict(zip(keys, by)))
    )


def _get_histogram_range(summary: SummaryStats) -> tuple[float | None, float | None]:
    if summary.n and summary.min == summary.max:
        return summary.min - 0.5, summary.max + 0.5
    return summary.min, summary.max


def _bin_index(value: Column, low: Column, high: Column, k: Column) -> Column:
    return least(floor(try_divide(k * (value - low), high - low)), k - 1).cast("int")


def _bin_edge(index: Column, low: Column, high: Column, k: Column) -> Column:
    return low + index * (high - low) / k
