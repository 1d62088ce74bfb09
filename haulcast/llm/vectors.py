"""Shared vector search helpers: input validation, tiling of queries and candidates, and top-k ranking."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from haulcast.functions.values import as_column
from haulcast.llm.texts import segment_positions

QUERIES_PER_BLOCK = 4096
LONG = np.iinfo(np.int64)


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    # Null sorts first and NaN last. Unlike a lambda over the components, this compiles to a plain loop.
    bounds_are_finite = (get(sort_array(vector), 0) > -math.inf) & (
        array_max(vector) < math.inf
    )
    return coalesce((array_size(vector) == 0) | bounds_are_finite, lit(False))


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    """Return deduplicated ``(id, vector, dim)`` rows that have a non-null id and a finite vector."""
    vectors_df = df.select(
        as_column(id_col).cast("long").alias("id"),
        as_column(vector_col).alias("vector"),
    )
    vectors_df = vectors_df.filter(
        isnotnull("id") & is_finite(col("vector"))
    ).distinct()
    return vectors_df.select(
        "id", col("vector").cast(f"array<{element_type}>"), size("vector").alias("dim")
    )


def search_tiles(
    candidates: DataFrame,
    queries: DataFrame,
    query_count: int,
    search: Callable,
    score_type: str,
) -> DataFrame:
    """Apply ``search(queries, candidates)`` to each tile: one block of queries within one ``(dim, shard)`` group.

    ``search`` must return ``(query_id, vec_id, score)`` as three arrays. Both sides of a tile are bounded in size.
    """
    num_blocks = max(1, math.ceil(query_count / QUERIES_PER_BLOCK))
    blocked_queries = queries.withColumn(
        "block", pmod(xxhash64("id", "vector"), num_blocks).cast("int")
    )
    replicated_candidates = candidates.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    output_names = ["query_id", "vec_id", "score"]
    output_types = [
        pa.int64(),
        pa.int64(),
        {"long": pa.int64(), "double": pa.float64()}[score_type],
    ]

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = (
            search(query_block, shard)
            if query_block.num_rows and shard.num_rows
            else ([], [], [])
        )
        return pa.table(list(map(pa.array, hits, output_types)), output_names)

    tile_keys = ("dim", "shard", "block")
    tiles = blocked_queries.groupBy(*tile_keys).cogroup(
        replicated_candidates.groupBy(*tile_keys)
    )
    return tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def top_k_per_query(hits: DataFrame, k: int, score_order: Column) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` hits, breaking ties by smallest id."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def top_k_indices_per_query(
    query_indices: np.ndarray, cost: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` lowest-cost hits in rank order, breaking ties by smallest id."""
    order = np.lexsort((ids, cost, query_indices))
    return order[segment_positions(np.bincount(query_indices)) < k]


class TopKHits:
    """Running top-k hits per query, best first. Slots that are not yet ``filled`` hold the query's score threshold."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self.scores = np.repeat(thresholds[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, LONG.max)
        self.filled = np.zeros(self.scores.shape, bool)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        k = self.scores.shape[1]
        thresholds = self.scores[:, -1][query_indices]
        is_better = (scores > thresholds) | (
            (scores == thresholds) & (ids <= self.ids[:, -1][query_indices])
        )
        updated = np.unique(query_indices[is_better])
        merged = [
            np.concatenate([new[is_better], old[updated].ravel()])
            for new, old in (
                (scores, self.scores),
                (ids, self.ids),
                (is_better, self.filled),
            )
        ]
        top_k = top_k_indices_per_query(
            np.concatenate([query_indices[is_better], np.repeat(updated, k)]),
            ~merged[0],
            merged[1],
            k,
        )
        self.scores[updated], self.ids[updated], self.filled[updated] = (
            arr[top_k].reshape(-1, k) for arr in merged
        )


def exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of the integer rows of ``left`` and ``right``, clipped to the int64 range."""
    floats = left.astype(np.float64), right.astype(np.float64)
    if (
        math.prod(np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in floats)
        < 2.0**52
    ):
        # Below this bound, every partial sum is an integer that float64 represents exactly.
        return (floats[0] @ floats[1].T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.T.astype(object), LONG.min, LONG.max
    ).astype(np.int64)


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))
