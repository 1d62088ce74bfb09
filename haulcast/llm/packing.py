"""Pack document chunks into training sequences using best-fit decreasing (Ding et al., ICML 2024)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from haulcast.llm.frames import store
from haulcast.llm.tokens import ID_TYPE
from haulcast.runtime import get_shuffle_partitions


class BestFitPacker:
    """Best-fit bin packer that indexes open bins (context windows) by remaining capacity in a segment tree.

    Leaf ``c`` holds ``c`` if some bin has exactly that much capacity left and 0 otherwise. Each inner node holds
    the maximum of its subtree, so a single root-to-leaf traversal finds the best-fitting bin.
    """

    def __init__(self, window: int):
        self.window, self.opened = window, 0
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the fullest bin it fits in, or to a new bin. Return the bin id and the offset in it."""
        if not 0 < length <= self.window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self.window}"
            )
        if self._most_room[1] < length:
            bin_id, capacity = self.opened, self.window
            self.opened += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._most_room[2 * node] < length)
            capacity = node - self._leaves
            bin_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._with_room[capacity - length].append(bin_id)
            self._refresh(capacity - length)
        return bin_id, self.window - capacity

    def _refresh(self, capacity: int) -> None:
        tree = self._most_room
        node = self._leaves + capacity
        value = capacity if self._with_room[capacity] else 0
        while node and tree[node] != value:
            tree[node] = value
            node, value = node // 2, max(value, tree[node ^ 1])


def pack_chunks(
    chunks: DataFrame, window: int, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in it. ``length`` must be between 1 and ``window``.

    Chunks are hash-partitioned into shards, which are packed in parallel, longest chunk first. Each shard is a
    representative sample of the lengths, so this wastes about one extra window per shard compared with global
    packing. Each task streams its chunks and keeps only the open bins in memory.

    Edge cases: other columns are passed through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Tie-breaking and sharding depend only on row values, so the result is deterministic. Duplicate rows are packed
    separately, and empty input gives an empty result.
    """
    chunks = store(chunks.drop("sequence_id", "offset"))
    num_shards = max(1, math.ceil(chunks.count() / pieces_per_shard))
    hashed = chunks.select(
        struct("*").alias("piece"), "length", xxhash64(struct("*")).alias("draw")
    )
    num_partitions = min(2 * num_shards, get_shuffle_partitions(chunks.sparkSession))
    sharded = hashed.withColumn("shard", pmod("draw", num_shards)).repartition(
        num_partitions, "shard"
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(window)
        current_shard = None
        for batch in batches:
            assignments = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    packer = BestFitPacker(window)
                    current_shard = shard
                bin_id, offset = packer.place(length)
                assignments.append((bin_id * num_shards + shard, offset))
            yield pa.record_batch(
                [batch["piece"], *np.array(assignments, np.int64).reshape(-1, 2).T],
                schema.names,
            )

    schema = (
        StructType([hashed.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = sharded.sortWithinPartitions("shard", desc("length"), "draw").mapInArrow(
        pack_partition, schema
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with its ``ids``, chunk ``offsets``, and ``tokens`` and ``padding`` counts.

    Sequences are padded to ``window``, except those with a power-of-two length, which can be batched at that length.

    Edge cases: chunks with a null sequence id, offset, length or ids are dropped, and identical chunks at the same
    position are deduplicated. Empty input gives an empty result, and other columns are ignored.
    """
    valid_chunks = packed.select("sequence_id", "offset", "length", "ids").dropna()
    sorted_chunks = array_distinct(
        sort_array(collect_list(struct("offset", "length", "ids")))
    )
    token_count = aggregate(
        "parts.length", lit(0).cast("long"), lambda acc, length: acc + length
    )
    sequences = (
        valid_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .withColumn("tokens", token_count)
    )
    pad_length = when(bit_count("tokens") == 1, 0).otherwise(window - col("tokens"))
    pad_bytes = unhex(
        repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length.cast("int"))
    )
    token_bytes = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        concat(token_bytes, pad_bytes).alias("ids"),
        col("parts.offset").alias("offsets"),
        "tokens",
        pad_length.alias("padding"),
    )
