"""Run queries against size-bounded shards, shuffling each shard once regardless of how many queries it receives."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulcast.functions.values import quoted
from haulcast.runtime import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

QUERIES_AT_ONCE = 256

# Takes a batch of queries and returns one array per output column.
ShardQueryFn = Callable[[pa.Table], Sequence]


def query_shards(
    shards_df: DataFrame,
    queries_df: DataFrame,
    keys: Sequence[str],
    open_shard: Callable[[pa.Table], ShardQueryFn],
    schema: str,
    shard_count: float = math.inf,
) -> DataFrame:
    """Load each shard once with ``open_shard`` and apply the function it returns to that shard's queries.

    ``keys`` are integer columns in both DataFrames that identify a shard. The last key is a zero-based index, which
    distributes shards evenly across partitions. Unlike a cogroup, a task holds only one shard and ``QUERIES_AT_ONCE``
    queries at a time. Shards without queries are never opened, and queries for a missing shard produce no output.
    ``shard_count``, if known, caps the number of partitions.
    """

    def pack_into_struct(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            *keys,
            struct(
                *(quoted(column) for column in df.columns if column not in keys)
            ).alias(struct_name),
        )

    combined_df = pack_into_struct(shards_df, "member").unionByName(
        pack_into_struct(queries_df, "query"), allowMissingColumns=True
    )
    # These partitions are small but compute-heavy, so Spark must not coalesce them by size.
    num_partitions = max(
        1, min(shard_count, get_shuffle_partitions(shards_df.sparkSession))
    )
    partition_id = pmod(
        F.hash(lit(0), *keys[:-1]).cast("long") + col(keys[-1]), num_partitions
    ).cast("int")
    sorted_df = combined_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions(*keys, isnotnull("query"))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return sorted_df.mapInArrow(
        partial(
            _process_shard_batches,
            keys=keys,
            open_shard=open_shard,
            fields=arrow_schema,
        ),
        schema,
    )


def _process_shard_batches(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    open_shard: Callable[[pa.Table], ShardQueryFn],
    fields: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for _, keyed_batches in groupby(
        _split_batches_by_key(batches, keys), lambda keyed_batch: keyed_batch[0]
    ):
        shard_batches, query_fn = [], None
        for _, batch in keyed_batches:
            if len(shard_rows := batch["member"].drop_null()):
                shard_batches.append(pa.RecordBatch.from_struct_array(shard_rows))
            queries = batch["query"].drop_null() if shard_batches else ()
            for start in range(0, len(queries), QUERIES_AT_ONCE):
                query_fn = query_fn or open_shard(pa.Table.from_batches(shard_batches))
                result_columns = query_fn(
                    pa.Table.from_struct_array(queries[start : start + QUERIES_AT_ONCE])
                )
                yield pa.record_batch(
                    list(map(pa.array, result_columns, fields.types)), schema=fields
                )


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at key boundaries and yield ``(key, batch)`` pairs."""
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = 1 + np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1))
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield tuple(key_values[start]), batch[start:stop]
