"""Exact and approximate quantiles. Null and NaN values are ignored.

Spark's ``percentile`` collects every distinct value of a column in one task. This module computes
exact quantiles from histograms instead. The first pass counts values in narrow log-scale buckets to
locate the bucket containing each target rank. If that bucket has a single distinct value, as it does
for most sensor readings, the search is complete. Otherwise another pass subdivides only that bucket.
Input rows are never shuffled or sorted; only per-bucket aggregates leave the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, percentile_approx
from pyspark.sql.types import StructType

from haulcast.functions.values import measure, quoted
from haulcast.operators.columns import drop_incomplete
from haulcast.runtime import collect_bounded, small_table

QUARTILES = (0.25, 0.5, 0.75)
MAX_BUCKETS = 5_000_000

# Number of buckets per factor of e in the first pass, and per subdivided bucket in later passes.
_BUCKET_RESOLUTION = 4096
# The log of the largest double is below 710, so capping there gives infinity its own bucket.
_LOG_BUCKET_EXPR = f"bigint(rint(signum(_value) * least(log1p(abs(_value)), 710) * {_BUCKET_RESOLUTION}))"


@dataclass(frozen=True)
class Quantiles:
    """The value count and one quantile per requested fraction (None if there are no values)."""

    n: int
    values: tuple[float | None, ...]


class _Bracket(NamedTuple):
    """A search range ``[low, high]`` within one log-scale bucket, and the target value's ``rank`` in that range."""

    cell: int
    low: float
    high: float
    rank: int


def exact_quantiles(
    df: DataFrame, column: str, fractions: Sequence[float]
) -> Quantiles:
    """Compute exact, linearly interpolated quantiles of one column."""
    return grouped_quantiles(df, column, fractions).get(
        (), Quantiles(0, (None,) * len(fractions))
    )


def grouped_quantiles(
    df: DataFrame, column: str, fractions: Sequence[float], by: Sequence[str] = ()
) -> dict[tuple, Quantiles]:
    """Compute exact quantiles per group, for a modest number of groups of any size. Null keys are excluded."""
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"fractions must lie from 0 through 1: {list(fractions)}")
    values_df = drop_incomplete(df, [*by, column]).selectExpr(
        *map(quoted, by), f"double({quoted(column)}) AS _value"
    )
    values_df = values_df.withColumn("_cell", expr(_LOG_BUCKET_EXPR))

    group_sizes, brackets = {}, {}
    for group, bucket_stats in _collect_bucket_stats(values_df, by, "_cell").items():
        group_sizes[group] = int(bucket_stats["_n"].to_numpy().sum())
        for fraction in fractions:
            position = fraction * (group_sizes[group] - 1)
            for rank in (math.floor(position), math.ceil(position)):
                brackets[group, rank] = _find_bracket(bucket_stats, rank)
    while unresolved := {
        target: bracket
        for target, bracket in brackets.items()
        if bracket.low < bracket.high
    }:
        brackets.update(_refine_brackets(values_df, by, unresolved))

    def interpolate(group: tuple, fraction: float) -> float:
        position = fraction * (group_sizes[group] - 1)
        lower = brackets[group, math.floor(position)].low
        upper = brackets[group, math.ceil(position)].low
        return (
            lower
            if lower == upper or math.isinf(lower)
            else lower + (upper - lower) * (position % 1)
        )

    return {
        group: Quantiles(n, tuple(interpolate(group, f) for f in fractions))
        for group, n in group_sizes.items()
    }


def approx_quantiles_agg(
    column: str, fractions: Sequence[float], rank_error: float
) -> Column:
    """Build an aggregate expression for approximate quantiles with a relative rank error of at most ``rank_error``.

    It runs in a single pass and returns actual column values. The sketch targets half the error to allow for merging.
    """
    if not 0 < rank_error < 1:
        raise ValueError(f"rank_error must lie between 0 and 1, not {rank_error}")
    return percentile_approx(
        measure(column), list(fractions), math.ceil(2 / rank_error)
    )


def _collect_bucket_stats(
    values_df: DataFrame, by: Sequence[str], *bucket_cols: str
) -> dict[tuple, pa.Table]:
    """Collect the count, minimum and maximum of each group's non-empty buckets, in ascending order."""
    stats_df = values_df.groupBy(*map(quoted, by), *bucket_cols).agg(
        expr("count(*) AS _n"), expr("min(_value) AS _min"), expr("max(_value) AS _max")
    )
    table = collect_bounded(
        stats_df, MAX_BUCKETS, "quantile cells; ask for fewer groups at a time"
    ).sort_by("_min")
    if not by:
        return {(): table} if table.num_rows else {}
    indexed_table = table.append_column("_row", pa.array(np.arange(table.num_rows)))
    groups = indexed_table.group_by(list(by), use_threads=False).aggregate(
        [("_row", "list")]
    )
    keys = zip(*(groups[name].to_pylist() for name in by))
    return {
        key: table.take(row_indices.values)
        for key, row_indices in zip(keys, groups["_row_list"])
    }


def _find_bracket(bucket_stats: pa.Table, rank: int) -> _Bracket:
    cumulative_counts = np.cumsum(bucket_stats["_n"].to_numpy())
    index = int(np.searchsorted(cumulative_counts, rank, side="right"))
    bucket, n, low, high = (
        bucket_stats[name][index].as_py() for name in ("_cell", "_n", "_min", "_max")
    )
    rank_in_bucket = rank - (int(cumulative_counts[index]) - n)
    if rank_in_bucket == 0:
        return _Bracket(bucket, low, low, 0)
    if rank_in_bucket == n - 1:
        return _Bracket(bucket, high, high, 0)
    return _Bracket(bucket, low, high, rank_in_bucket)


def _refine_brackets(
    values_df: DataFrame, by: Sequence[str], brackets: dict[tuple, _Bracket]
) -> dict[tuple, _Bracket]:
    """Split each unresolved bracket into equal-width sub-buckets and keep the one containing the target rank."""
    bounds = {
        target: (*target[0], bracket.cell, bracket.low, bracket.high)
        for target, bracket in brackets.items()
    }
    bracket_ids = {
        bound: bracket_id
        for bracket_id, bound in enumerate(dict.fromkeys(bounds.values()))
    }
    join_keys = [*by, "_cell"]
    schema = StructType([values_df.schema[key] for key in join_keys])
    schema = (
        schema.add("_low", "double").add("_high", "double").add("_bracket", "integer")
    )
    # Safe to broadcast: at most two rows per group and fraction, and the groups have passed the size check.
    lookup_df = small_table(
        values_df.sparkSession,
        [(*bound, bracket_id) for bound, bracket_id in bracket_ids.items()],
        schema,
    )
    in_range_df = (
        values_df.join(broadcast(lookup_df), join_keys)
        .filter("_value BETWEEN _low AND _high")
        .withColumn(
            "_part",
            expr(f"floor((_value - _low) / (_high - _low) * {_BUCKET_RESOLUTION})"),
        )
    )
    sub_buckets = _collect_bucket_stats(in_range_df, ["_bracket"], "_cell", "_part")
    return {
        target: _find_bracket(sub_buckets[(bracket_ids[bounds[target]],)], bracket.rank)
        for target, bracket in brackets.items()
    }
