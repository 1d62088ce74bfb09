"""Helpers for materializing intermediate tables and building document join keys."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from haulcast.functions.values import as_column
from haulcast.runtime import resolve_output_dir, get_shuffle_partitions
from haulcast.sources import files
from haulcast.sources.buckets import BucketedLayout

# Size of a broadcast bitmap, in 64-bit words.
BITMAP_WORDS = 1 << 20

_MATERIALIZE_CONF = {
    # A step's shuffle files are never read once its table is written, and would accumulate without cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class _MaterializationTracker:
    """Thread-safe tracker for the tables that a session is materializing."""

    def __init__(self, spark: SparkSession):
        self._spark, self._lock = spark, threading.Lock()
        self._writers, self._own_settings = 0, {}
        self._made: ContextVar[list[str]] = ContextVar("made")

    @classmethod
    def of(cls, spark: SparkSession) -> _MaterializationTracker:
        return vars(spark).setdefault("_haulcast_steps", cls(spark))

    @contextmanager
    def new_folder(self) -> Iterator[str]:
        """Yield a new output path. The first concurrent writer overrides the session config; the last restores it."""
        path = resolve_output_dir(self._spark)
        self._made.get([]).append(path)
        with self._lock:
            if not self._writers:
                self._own_settings = self._swap_settings(_MATERIALIZE_CONF)
            self._writers += 1
        try:
            yield path
        finally:
            with self._lock:
                self._writers -= 1
                if not self._writers:
                    self._swap_settings(self._own_settings)

    @contextmanager
    def noting_folders(self) -> Iterator[list[str]]:
        """Record the output paths created by this thread, excluding those recorded by a nested block."""
        token = self._made.set([])
        try:
            yield self._made.get()
        finally:
            self._made.reset(token)

    def _swap_settings(self, settings: dict[str, str]) -> dict[str, str]:
        previous = {name: self._spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            self._spark.conf.set(name, value)
        return previous


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and clean up its shuffle files.

    Aggregates are materialized before being joined back to their rows, because Spark only splits skewed join
    keys if both sides come directly from a shuffle.
    """
    with _MaterializationTracker.of(df.sparkSession).new_folder() as path:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def make_rolling_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a ``store`` for successive versions of one table, which deletes the previous version after each write."""
    paths: list[str] = []

    def store_next(df: DataFrame) -> DataFrame:
        with _MaterializationTracker.of(df.sparkSession).new_folder() as path:
            df.write.parquet(path)
        if paths:
            files.remove(df.sparkSession, paths.pop())
        paths.append(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    return store_next


def materialize_bucketed(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize rows just shuffled by ``key`` as a bucketed table, so grouping by it avoids a second shuffle."""
    layout = BucketedLayout(key, get_shuffle_partitions(df.sparkSession))
    with _MaterializationTracker.of(df.sparkSession).new_folder() as path:
        layout.write(df, path)
    return layout.read(df.sparkSession, path, df.schema)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it created."""
    with _MaterializationTracker.of(spark).noting_folders() as temp_paths:
        result = compute()
    result = store(result)
    for path in temp_paths:
        files.remove(spark, path)
    return result


def document_key(id_col: str, *content_cols: str) -> Column:
    """Build a key column ``doc`` that sorts by id and is equal only for rows with the same id and content.

    It is never null, so it is a safe join key even when ids are null or duplicated.
    """
    return struct(
        as_column(id_col).alias("id"),
        xxhash64(*map(as_column, content_cols)).alias("content"),
    ).alias("doc")


def lookup_documents(docs: DataFrame, key: Column, selected: DataFrame) -> DataFrame:
    """Join ``selected`` to ``docs`` on the ``doc`` key, adding the matching document as a struct column ``row``."""
    return (
        docs.select(key, struct("*").alias("row"))
        .dropDuplicates(["doc"])
        .join(selected, "doc")
    )


def bitmap_filtered_join(
    large_df: DataFrame, small_df: DataFrame, *keys: str
) -> DataFrame:
    """Inner join optimized for the case where most rows of ``large_df`` have no match.

    A fixed-size broadcast bitmap filters out most unmatched rows before the shuffle. As it saturates, more false
    positives pass through, but the join result is unchanged.
    """
    word_index = pmod(xxhash64(*keys), BITMAP_WORDS).alias("_word")
    bit_mask = call_function(
        "shiftleft",
        lit(1).cast("long"),
        shiftrightunsigned(xxhash64(*keys), 58).cast("int"),
    )
    bitmap = small_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    candidates = (
        large_df.select("*", word_index)
        .join(broadcast(bitmap), "_word")
        .filter(col("_bits").bitwiseAND(bit_mask) != 0)
    )
    return candidates.select(*large_df.columns).join(small_df, list(keys))
