"""Bootstrap confidence intervals for group means.

Each group is split into shards of bounded size. A resample draws as many rows as the group has, with
replacement. The number of draws per shard is derived from the group's seed alone, and each shard then
samples its rows with its own seed. This gives an exact bootstrap without loading a large group into one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, count, expr, lit, xxhash64
from pyspark.sql.types import StructType

from haulcast.functions.values import measure, quoted
from haulcast.operators.columns import drop_incomplete
from haulcast.operators.joins import equi_join
from haulcast.operators.numbering import explode_range
from haulcast.runtime import (
    estimate_input_bytes,
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)

register_pickle_by_value(__name__)

SHARD_VALUES = 2048

# Occurrences of a frequent value are distributed across shards in batches of this size.
_DRAW_BATCH_SIZE = 64
_BYTES_PER_TASK = 4 << 20
_RESAMPLE_COLUMNS = ("ends", "sums", "sizes")


def bootstrap_mean(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return each group's size ``n``, exact ``mean`` and percentile interval (``ci_low``, ``ci_high``).

    The draws depend only on the seed and the group's values, not on how the input is partitioned.
    """
    key_aliases = [f"_group_{i}" for i in range(len(keys))]
    values_df = (
        drop_incomplete(df, [*keys, column])
        .select(*map(quoted, keys), measure(column))
        .toDF(*key_aliases, "value")
    )
    shards_df = _pieces(values_df, key_aliases, shard_values).withColumn(
        "seed", xxhash64(lit(seed), *key_aliases)
    )

    tails = [(1 - confidence) / 2, (1 + confidence) / 2]
    resample_fields = StructType.fromDDL(
        ", ".join(f"{name} array<double>" for name in _RESAMPLE_COLUMNS)
    )
    schema = StructType([*shards_df.drop("counted").schema, *resample_fields])
    resampled_df = shards_df.mapInArrow(
        partial(_resample, resamples=resamples, tails=tails), schema
    )

    # A single-shard group has no partial sums to merge and passes through both aggregations as one row.
    resample_aggs = (
        "sum(n) AS n",
        "sum(total) AS total",
        "min(lowest) AS lowest",
        "max(highest) AS highest",
        "min(ends[0]) AS low",
        "min(ends[1]) AS high",
        "try_divide(sum(part.sums), sum(part.sizes)) AS drawn_mean",
    )
    ci_aggs = (
        f"least(max(highest), greatest(min(lowest), coalesce(min({bound}), percentile(drawn_mean, {tail}D)))) AS ci_{bound}"
        for bound, tail in zip(("low", "high"), tails)
    )
    return (
        resampled_df.selectExpr(
            "*", "posexplode_outer(arrays_zip(sums, sizes)) AS (resample, part)"
        )
        .groupBy(*key_aliases, "resample")
        .agg(*map(expr, resample_aggs))
        .groupBy(*key_aliases)
        .agg(*map(expr, ("max(n) AS n", "max(total) / max(n) AS mean", *ci_aggs)))
        .withColumnsRenamed(dict(zip(key_aliases, keys)))
    )


def _pieces(values_df: DataFrame, keys: list[str], shard_values: int) -> DataFrame:
    """Return one row per shard of about ``shard_values`` rows, with its row offset (``before``) and group size."""
    counts_df = materialize(
        values_df.groupBy(*keys, "value").agg(count("*").alias("copies"))
    )
    large_groups_df = (
        counts_df.groupBy(*keys)
        .agg(ceil(F.sum("copies") / shard_values).alias("shards"))
        .filter("shards > 1")
    )
    joined_df = equi_join(counts_df, materialize(large_groups_df), keys, "left")
    batches_df = explode_range(
        joined_df, lit(0), expr(f"(copies - 1) DIV {_DRAW_BATCH_SIZE}"), "lot"
    ).selectExpr(
        *keys,
        "value",
        f"least(copies - lot * {_DRAW_BATCH_SIZE}, {_DRAW_BATCH_SIZE}) AS copies",
        "pmod(xxhash64(value, lot), shards) AS shard",
    )
    window_sum_prefix = f"sum(sum(copies)) OVER (PARTITION BY {', '.join(keys)}"
    offset_exprs = (
        f"{window_sum_prefix} ORDER BY shard) - sum(copies) AS before",
        f"{window_sum_prefix}) AS group_rows",
    )
    offsets_df = (
        batches_df.filter("shard IS NOT NULL")
        .groupBy(*keys, "shard")
        .agg(*map(expr, offset_exprs))
    )
    shard_aggs = (
        "sum(copies) AS n",
        "sum(value * copies) AS total",
        "min(value) AS lowest",
        "max(value) AS highest",
        "sort_array(collect_list(struct(value, copies))) AS counted",
    )
    # Resampling costs far more than the data size suggests, so Spark must not coalesce these partitions.
    num_cores = values_df.sparkSession.sparkContext.defaultParallelism
    max_partitions = get_shuffle_partitions(values_df.sparkSession)
    num_partitions = max(
        num_cores,
        min(max_partitions, estimate_input_bytes(values_df) // _BYTES_PER_TASK),
    )
    return (
        batches_df.repartition(num_partitions, *keys, "shard")
        .groupBy(*keys, "shard")
        .agg(*map(expr, shard_aggs))
        .join(offsets_df, [*keys, "shard"], "left")
        .withColumns(
            {
                "before": coalesce("before", lit(0)),
                "group_rows": coalesce("group_rows", "n"),
            }
        )
    )


def _resample(
    batches: Iterator[pa.RecordBatch], resamples: int, tails: list[float]
) -> Iterator[pa.RecordBatch]:
    """Add each shard's resample ``sums`` and ``sizes``, or the interval bounds (``ends``) for a single-shard group."""
    for batch in batches:
        values, counts = (
            field.to_numpy() for field in batch["counted"].values.flatten()
        )
        bounds = pairwise(batch["counted"].offsets.to_pylist())
        shard_results = []
        for (start, end), shard in zip(
            bounds, batch.select(["seed", "before", "group_rows"]).to_pylist()
        ):
            rows = np.repeat(values[start:end], counts[start:end])
            sums, sizes = _draw(rows, resamples, **shard)
            is_single_shard = len(rows) == shard["group_rows"]
            shard_results.append(
                (np.quantile(sums / sizes, tails), None, None)
                if is_single_shard
                else (None, sums, 1.0 * sizes)
            )
        result = batch.drop_columns("counted")
        for name, column in zip(_RESAMPLE_COLUMNS, zip(*shard_results)):
            result = result.append_column(
                name, pa.array(column, pa.list_(pa.float64()))
            )
        yield result


def _draw(
    rows: np.ndarray, resamples: int, seed: int, before: int, group_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the values drawn from a shard in each resample."""
    count_draws_before = partial(
        _count_draws_before_row,
        group_rows=group_rows,
        resamples=resamples,
        seed=seed % 2**64,
    )
    sizes = count_draws_before(before + len(rows)) - count_draws_before(before)
    sample_indices = np.random.default_rng([seed % 2**64, 0, before]).integers(
        len(rows), size=sizes.sum()
    )
    sums = np.zeros(resamples)
    sums[sizes > 0] = np.add.reduceat(
        rows[sample_indices], (np.cumsum(sizes) - sizes)[sizes > 0]
    )
    return sums, sizes


def _count_draws_before_row(
    row: int, group_rows: int, resamples: int, seed: int
) -> np.ndarray:
    """Count each resample's draws before index ``row``. Each bisection step has its own seed, so all shards agree."""
    low = 0
    high = group_rows
    draws_below = np.zeros(resamples, np.int64)
    draws_in_range = np.full(resamples, group_rows)
    while low < row < high:
        middle = (low + high) // 2
        lower_half_draws = np.random.default_rng([seed, 1, middle]).binomial(
            draws_in_range, (middle - low) / (high - low)
        )
        if row <= middle:
            high, draws_in_range = middle, lower_half_draws
        else:
            low = middle
            draws_below = draws_below + lower_half_draws
            draws_in_range = draws_in_range - lower_half_draws
    return draws_below + draws_in_range * (row == high)
