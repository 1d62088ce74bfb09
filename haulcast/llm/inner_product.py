"""Exact top-k inner product search using norm buckets (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015).

An inner product is the product of the two norms and the cosine. Once a query has k hits, its k-th score is a
threshold, which implies a minimum cosine for each bucket of vectors with similar norms. If that minimum exceeds 1,
the bucket is skipped. If it is high, a few coordinates are enough to prune most vectors. If it is low, only
norm-based pruning applies. The remaining candidates are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    log1p,
    pmod,
    sqrt,
    transform,
    when,
    xxhash64,
)

from haulcast.llm.frames import store
from haulcast.llm.vectors import (
    LONG,
    TopKHits,
    to_matrix,
    top_k_per_query,
    exact_inner_products,
    is_finite,
    search_tiles,
    select_valid_vectors,
)
from haulcast.runtime import collect_bounded, small_table

# Norms are binned into bands 2% wide, which gives at most about 2,500 bands per dimensionality.
BAND_RATIO = 1.02
MAX_BANDS = 200_000
BUCKET_ROWS = 256
BUCKET_LENGTH_RATIO = 0.9
FOCUS_COORDINATES = 3

# Bounds are computed in floating point, so widen them by this margin to keep rounding errors from pruning a hit.
_MARGIN = 1e-6


def quantize(vector: Column, scale: float) -> Column:
    """Compute ``floor(scale * x)`` for each component in double precision. Non-finite vectors become null."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class InnerProductSearch:
    """Maximum inner product search over integer vectors, sharded by norm into about ``shard_rows`` rows each.

    Coordinate-based pruning is used when a bucket's minimum cosine is at least ``coordinate_cosine``. The tuning
    parameters do not affect the result.

    Edge cases: rows with a null id, a null vector or a null component are ignored. Zero vectors are included.
    Only vectors of the same dimensionality are compared. Products that overflow 64 bits are clamped to the long
    range. Rows are deduplicated on id and vector, and ties are broken by the smaller id. Empty input produces
    empty output, and other columns are ignored.
    """

    shard_rows: int = 8192
    coordinate_cosine: float = 0.6
    id_col: str = "vec_id"
    vector_col: str = "embedding"

    def search(self, vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` matches, excluding its own id.

        Every query first searches one shard of the largest-norm vectors to get a score threshold. It is then routed
        only to the remaining shards whose norms are large enough to reach that threshold.
        """
        vectors_df = self._measured(vectors)
        queries_df = self._measured(queries)
        bands = self._shards_by_band(vectors_df)
        shard = col("first_shard") + pmod(xxhash64("id", "vector"), "shards")
        sharded_df = vectors_df.join(broadcast(bands), ["dim", "band"]).select(
            "id", "vector", "dim", shard.alias("shard")
        )
        search_shard = partial(self._search_shard, k)
        search = partial(
            search_tiles,
            query_count=queries_df.count(),
            search=search_shard,
            score_type="long",
        )

        initial_queries = queries_df.selectExpr(
            "id", "vector", "dim", "0L AS shard", f"{LONG.min}L AS bar"
        )
        initial_hits = store(search(sharded_df.filter("shard = 0"), initial_queries))
        kth_score = when(count("*") >= k, F.min("score"))
        thresholds = initial_hits.groupBy(col("query_id").alias("id")).agg(
            kth_score.alias("bar")
        )
        tiers = bands.select("dim", "first_shard", "shards", "longest").distinct()
        routed_queries = (
            queries_df.join(thresholds, "id", "left")
            .withColumn("bar", coalesce("bar", lit(LONG.min)))
            .join(broadcast(tiers), "dim")
            .filter(col("length") * col("longest") * (1 + _MARGIN) >= col("bar"))
            .withColumn(
                "shard",
                expr("explode(sequence(first_shard, first_shard + shards - 1))"),
            )
            .select(initial_queries.columns)
        )
        remaining_hits = search(
            sharded_df.filter("shard > 0"), routed_queries.filter("shard > 0")
        )
        return top_k_per_query(
            initial_hits.unionByName(remaining_hits), k, desc("score")
        )

    def _measured(self, df: DataFrame) -> DataFrame:
        norm = sqrt(
            aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
        )
        valid_df = select_valid_vectors(
            df, self.id_col, self.vector_col, "long"
        ).withColumn("length", norm)
        return store(
            valid_df.withColumn("band", floor(log1p("length") / math.log(BAND_RATIO)))
        )

    def _shards_by_band(self, rows: DataFrame) -> DataFrame:
        """Group bands, by descending norm, into tiers that fill a shard. Oversized tiers span multiple shards."""
        stats_df = rows.groupBy("dim", "band").agg(
            count("*").alias("rows"), F.max("length").alias("longest")
        )
        stats = collect_bounded(stats_df, MAX_BANDS, "bands of vector lengths")
        stats = stats.sort_by(
            [("dim", "ascending"), ("band", "descending")]
        ).to_pylist()
        plan = []
        for dim, group in groupby(stats, lambda band: band["dim"]):
            bands, first_shard, tier, tier_rows = list(group), 0, [], 0
            for band in bands:
                tier.append(band)
                tier_rows += band["rows"]
                if tier_rows >= self.shard_rows or band is bands[-1]:
                    num_shards = max(1, round(tier_rows / self.shard_rows))
                    plan += [
                        (
                            dim,
                            member["band"],
                            first_shard,
                            num_shards,
                            tier[0]["longest"],
                        )
                        for member in tier
                    ]
                    first_shard, tier, tier_rows = first_shard + num_shards, [], 0
        return small_table(
            rows.sparkSession,
            plan,
            "dim int, band long, first_shard long, shards long, longest double",
        )

    def _search_shard(
        self, k: int, queries: pa.Table, shard: pa.Table
    ) -> tuple[np.ndarray, ...]:
        query_vectors = _TileVectors(queries)
        shard_vectors = _TileVectors(shard)
        top_k = TopKHits(queries["bar"].to_numpy(), k)
        for bucket in _bucket_by_norm(shard_vectors):
            query, candidate = self._candidates(
                query_vectors, shard_vectors, bucket, top_k.scores[:, -1]
            )
            scores = _products(query_vectors, shard_vectors, query, candidate)
            not_self = query_vectors.ids[query] != shard_vectors.ids[candidate]
            top_k.offer(
                query[not_self],
                scores[not_self],
                shard_vectors.ids[candidate[not_self]],
            )
        query, slot = np.nonzero(top_k.filled)
        return (
            query_vectors.ids[query],
            top_k.ids[query, slot],
            top_k.scores[query, slot],
        )

    def _candidates(
        self,
        asked: _TileVectors,
        offered: _TileVectors,
        bucket: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple:
        """Return the (query, candidate) index pairs in the bucket that pass norm and coordinate pruning."""
        max_scores = asked.lengths * offered.lengths[bucket[0]] * (1 + _MARGIN)
        active = np.flatnonzero(max_scores >= thresholds)
        min_cosine = thresholds[active] / np.maximum(max_scores[active], 1)
        use_coords = (min_cosine >= self.coordinate_cosine) & (min_cosine > 0)
        coord_queries = active[use_coords]
        norm_queries = active[~use_coords]

        is_candidate = np.empty((len(active), len(bucket)), bool)
        upper_bounds = np.outer(
            asked.lengths[norm_queries] * (1 + _MARGIN), offered.lengths[bucket]
        )
        is_candidate[~use_coords] = upper_bounds >= thresholds[norm_queries, None]
        # By the triangle inequality, two vectors' angles to any axis differ by at most the angle between them.
        focus = asked.focus[coord_queries]
        angle_diffs = np.abs(
            offered.angles[bucket].T[focus]
            - asked.angles[coord_queries[:, None], focus][:, :, None]
        )
        max_angle = np.arccos(min_cosine[use_coords]) + _MARGIN
        is_candidate[use_coords] = (angle_diffs <= max_angle[:, None, None]).all(axis=1)
        query, candidate = np.nonzero(is_candidate)
        return active[query], bucket[candidate]


class _TileVectors:
    """A tile's vectors with their norms, angles to each axis and the indices of their largest coordinates."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        self.values = to_matrix(rows["vector"])
        self.lengths = np.linalg.norm(self.values, axis=1)
        unit_vectors = self.values / np.maximum(self.lengths, 1)[:, None]
        self.angles = np.arccos(np.clip(unit_vectors, -1, 1))
        self.focus = np.argsort(-np.abs(unit_vectors), axis=1)[:, :FOCUS_COORDINATES]


def _bucket_by_norm(vectors: _TileVectors) -> Iterator[np.ndarray]:
    """Yield the indices of vectors with similar norms, one bucket at a time in descending norm order."""
    order = np.lexsort((vectors.ids, -vectors.lengths))
    start = 0
    while start < len(order):
        bucket = order[start : start + BUCKET_ROWS]
        bucket = bucket[
            vectors.lengths[bucket] >= BUCKET_LENGTH_RATIO * vectors.lengths[bucket[0]]
        ]
        yield bucket
        start += len(bucket)


def _products(
    asked: _TileVectors, offered: _TileVectors, query: np.ndarray, candidate: np.ndarray
) -> np.ndarray:
    """Compute the pairs' exact inner products with one matrix multiplication over their distinct vectors."""
    (rows, row_idx), (cols, col_idx) = _unique_with_inverse(
        query
    ), _unique_with_inverse(candidate)
    return exact_inner_products(asked.values[rows], offered.values[cols])[
        row_idx, col_idx
    ]


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices of an array of small non-negative integers."""
    is_present = np.bincount(values) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[values]
