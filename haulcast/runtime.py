"""Helpers for shared storage, checkpointing, concurrent actions, partition sizing and bounded collects."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 12

_SMALLEST_PIECE_BYTES = 256 << 10
# Approximate minimum size at which Spark assigns a file split its own task.
_OWN_TASK_BYTES = 2 << 20
# In a hash table or a sort, narrow rows take roughly 30x their Parquet size.
GROUPED_TASK_BYTES = 4 << 20
_MOST_GROUPED_TASKS = 20_000
_UNKNOWN_BYTES = 1 << 60


def resolve_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set it as the checkpoint directory if none is set.

    On a cluster it must be configured in ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="haulcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, chosen: str | None = None) -> str:
    """Return ``chosen`` if given, otherwise a unique path under the shared directory."""
    return (
        chosen.rstrip("/")
        if chosen
        else f"{resolve_shared_dir(spark)}/haulcast-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so it survives executor loss and keeps its partitioning."""
    resolve_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    Unlike a checkpoint, this allows column pruning and gives the optimizer accurate size statistics.
    """
    path = resolve_output_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply ``action`` to independent items in a thread pool so that their Spark jobs run concurrently.

    After a failure, pending items are cancelled.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        # Each wrapper holds its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def memoize(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Cache the result of ``compute`` on first call. Concurrent callers block and share the same result."""
    lock, cached = threading.Lock(), cache(compute)

    def wrapper() -> Result:
        with lock:
            return cached()

    return wrapper


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table. Raise instead of truncating if it has more than ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return table


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, with size statistics available to the optimizer."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def estimate_input_bytes(df: DataFrame) -> int:
    """Return Spark's total size estimate for the inputs of ``df``. Sources of unknown size count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if it has too few input splits for expensive per-row work downstream.

    Large inputs already have enough splits and tiny ones would not benefit, so both are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    num_partitions = min(cores, input_bytes // _SMALLEST_PIECE_BYTES)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and input_bytes < cores * _OWN_TASK_BYTES
        else df
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partition count at which each partition fits in memory, or 1 if the input size is unknown."""
    input_bytes = 0 if df.isStreaming else estimate_input_bytes(df)
    return (
        min(1 + input_bytes // GROUPED_TASK_BYTES, _MOST_GROUPED_TASKS)
        if input_bytes < _UNKNOWN_BYTES
        else 1
    )


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input to keep partition sizes bounded.

    Downstream aggregations and windows that include these keys reuse this shuffle.
    """
    num_partitions = estimate_partition_count(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(max(num_partitions, cores), *keys)
        if num_partitions > 1
        else df.repartition(*keys)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
