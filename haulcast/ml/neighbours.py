"""Distributed k-nearest-neighbour (kNN) join using Voronoi partitioning (Lu, Shen, Chen and Ooi, VLDB 2012).

1. Deduplicate identical vectors into one "site", keeping only the point IDs that could appear in a top-k result.
2. Assign each site to the cell of its nearest pivot, and split the cells into blocks of bounded size.
3. Search each site's own block. The k-th neighbour found there gives an upper bound on the true k-th distance.
4. Prune cells with the triangle inequality, and replicate the site to the blocks of the remaining cells.

Pruning is ineffective in high dimensions. In approximate mode, an exact search on a sample of sites estimates
how many of the nearest cells must be searched, and that limit is then applied to all sites.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    first,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from haulcast.functions.values import constant
from haulcast.ml.pivots import VoronoiCells, CenteredPoints, iter_row_slices
from haulcast.operators.joins import equi_join
from haulcast.operators.shards import ShardQueryFn, query_shards
from haulcast.runtime import collect_bounded, materialize, register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_ROWS = 8192
# Caps the broadcast size. Once the cap is reached, larger inputs get more blocks per cell instead of more cells.
MAX_PIVOTS = 16_384

_PROBES = 256


def nearest_neighbours(
    points: DataFrame,
    size: int,
    k: int,
    seed: int = 0,
    slack: float | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` nearest ``neighbours`` of each ``point``, excluding itself, and their Euclidean ``distances``.

    ``points`` must have ``size`` rows, each with a unique ``point`` ID and a finite ``vector`` array, and should be
    materialised. Neighbours are sorted by distance, then ID. If fewer than ``k`` exist, all are returned.

    Without ``slack``, results are exact for any seed and block size. With ``slack``, the mean neighbour distance is
    at most about ``slack`` times the mean distance to the true ``k``-th neighbour. The search falls back to exact
    results if no approximation meets that target.
    """
    site_key = concat_ws(":", *(xxhash64(lit(salt), "vector") for salt in range(2)))
    keyed_df = points.selectExpr(
        "point", "CAST(vector AS array<double>) AS vector"
    ).withColumn("site", site_key)
    # A site's results start with its own points, so fetch one extra to allow for removing the self-match.
    places = k + 1
    point_ids = sort_array(collect_list("point")).alias("numbers")
    sites_df = (
        _first(keyed_df, ["site"], ["point"], places)
        .groupBy("site")
        .agg(first("vector").alias("vector"), point_ids)
    )

    if size <= block_rows:
        candidates_df = _search_own_blocks(
            sites_df.withColumn("block", lit(0)), 1, places
        )
    else:
        pivot_join = _PivotJoin(materialize(sites_df), places, seed, block_rows)
        candidates_df = pivot_join.hits(
            pivot_join.cells_needed(slack) if slack else MAX_PIVOTS
        )
    sorted_neighbours = sort_array(collect_list(struct("distance", "neighbour"))).alias(
        "nearest"
    )
    top_k_df = (
        _first(candidates_df, ["site"], ["distance", "neighbour"], places)
        .groupBy("site")
        .agg(sorted_neighbours)
    )
    # If the input fits in one block, no join key can be skewed enough to overload a task.
    joined_df = (
        keyed_df.join(top_k_df, "site")
        if size <= block_rows
        else equi_join(keyed_df.drop("vector"), top_k_df, ["site"])
    )
    neighbours_df = joined_df.selectExpr(
        "point",
        f"slice(filter(nearest, hit -> hit.neighbour != point), 1, {k}) AS nearest",
    )
    return neighbours_df.selectExpr(
        "point", "nearest.neighbour AS neighbours", "nearest.distance AS distances"
    )


class _PivotJoin:
    """Pivot-based kNN join. Construction partitions the sites into cells and blocks and runs the in-block search."""

    def __init__(self, sites_df: DataFrame, places: int, seed: int, block_rows: int):
        sc = sites_df.sparkSession.sparkContext
        self._places = places
        self._draw = xxhash64(lit(seed), "site")
        # Target an average cell size of half a block, so that most cells fit in a single block.
        num_pivots = min(math.ceil(2 * sites_df.count() / block_rows), MAX_PIVOTS)
        self._pivots = sc.broadcast(
            _vectors_to_matrix(
                sites_df.orderBy(self._draw, "site").limit(num_pivots).toArrow()
            )
        )
        schema = f"{sites_df.schema.toNullable().toDDL()}, cell int, radius double"
        assigned_df = materialize(
            sites_df.mapInArrow(partial(_assign_cells, pivots=self._pivots), schema)
        )

        cell_stats_df = assigned_df.groupBy("cell").agg(
            ceil(F.count("*") / block_rows), F.max("radius")
        )
        cell_ids, *cell_stats = (
            column.to_numpy()
            for column in collect_bounded(cell_stats_df, num_pivots, "cells").columns
        )
        self._blocks = np.zeros(num_pivots, np.int64)
        self._radii = np.zeros(num_pivots)
        self._blocks[cell_ids], self._radii[cell_ids] = cell_stats

        block_id = expr("first_block + pmod(xxhash64(site), blocks)")
        self._members = (
            self._with_blocks(assigned_df)
            .withColumn("block", block_id)
            .drop("first_block", "blocks")
        )
        self._own_hits = materialize(
            _search_own_blocks(self._members, int(self._blocks.sum()), places)
        )
        upper_bound = (
            when(F.count("*") == places, F.max("distance"))
            .otherwise(math.inf)
            .alias("bound")
        )
        self._bounded = self._members.join(
            self._own_hits.groupBy("site").agg(upper_bound), "site"
        )

    def hits(self, max_cells: int) -> DataFrame:
        """Return each site's candidate neighbours from its own cell and up to ``max_cells`` other cells."""
        return self._own_hits.unionByName(self._visit(self._bounded, max_cells))

    def cells_needed(self, slack: float) -> int:
        """Estimate from a sample of sites how many other cells must be searched to stay within ``slack``."""
        sample_df = materialize(
            self._bounded.orderBy(desc(self._draw), "site").limit(_PROBES)
        )
        candidates_df = self._own_hits.join(sample_df, "site", "semi").unionByName(
            self._visit(sample_df, MAX_PIVOTS)
        )
        top_k_df = _first(
            candidates_df, ["site", "visits"], ["distance", "neighbour"], self._places
        )
        top_k_pdf = (
            collect_bounded(top_k_df, _PROBES * self._places * 64, "hits of probes")
            .to_pandas()
            .sort_values("distance")
        )

        def get_top_k_distances(max_cells: int):
            return (
                top_k_pdf[top_k_pdf["visits"] <= max_cells]
                .groupby("site")
                .head(self._places)
                .groupby("site")["distance"]
            )

        # Subtract one because each site's results include a self-match at distance 0.
        max_total_distance = (
            slack * get_top_k_distances(MAX_PIVOTS).max().sum() * (self._places - 1)
        )
        return next(
            (
                int(n)
                for n in sorted(set(top_k_pdf["visits"]))
                if get_top_k_distances(n).sum().sum() <= max_total_distance
            ),
            MAX_PIVOTS,
        )

    def _visit(self, sites_df: DataFrame, max_cells: int) -> DataFrame:
        """Return candidate neighbours of the given sites from blocks other than their own."""
        queries_df = sites_df.selectExpr(
            "site", "vector", "bound", "block AS own_block", "cell AS home"
        )
        routing_fields = "packed binary, stops array<struct<cell: int, visits: int>>"
        schema = (
            f"{queries_df.drop('vector').schema.toNullable().toDDL()}, {routing_fields}"
        )
        routed_df = queries_df.mapInArrow(
            partial(
                _route_to_cells, pivots=self._pivots, radii=self._radii, most=max_cells
            ),
            schema,
        )
        replicated_df = (
            self._with_blocks(routed_df.selectExpr("*", "inline(stops)"))
            .selectExpr(
                "*", "explode(sequence(first_block, first_block + blocks - 1)) AS block"
            )
            .where("blocks > 0 AND block != own_block")
        )
        return _search(
            self._members, replicated_df, int(self._blocks.sum()), self._places
        )

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        block_ranges = {
            "first_block": np.cumsum(self._blocks) - self._blocks,
            "blocks": self._blocks,
        }
        lookup_arrays = {
            name: constant(values.tolist(), "array<long>")
            for name, values in block_ranges.items()
        }
        return df.withColumns(
            {name: get(values, "cell") for name, values in lookup_arrays.items()}
        )


def _first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key. Spark also applies the limit before the shuffle, so skewed keys are safe."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(col("_place") <= count).drop("_place")
    )


def _search_own_blocks(members: DataFrame, blocks: int, places: int) -> DataFrame:
    return _search(
        members,
        members.withColumns({"bound": lit(math.inf), "visits": lit(0)}),
        blocks,
        places,
    )


def _search(members: DataFrame, sent: DataFrame, blocks: int, places: int) -> DataFrame:
    """For each query row in ``sent``, return up to ``places`` nearest points in its ``block`` within its ``bound``.

    Query rows must have either a ``vector`` or a ``packed`` column.
    """
    return query_shards(
        members.select("block", "vector", "numbers"),
        sent.select(
            "block",
            "site",
            "packed" if "packed" in sent.columns else "vector",
            "bound",
            "visits",
        ),
        ["block"],
        partial(_build_block_searcher, places=places),
        "site string, visits int, distance double, neighbour long",
        shard_count=blocks,
    )


def _build_block_searcher(block: pa.Table, places: int) -> ShardQueryFn:
    members = CenteredPoints(_vectors_to_matrix(block))
    point_ids = block["numbers"].combine_chunks()

    def search_block(queries: pa.Table) -> tuple:
        is_packed = "packed" in queries.column_names
        vectors = (
            _unpack_vectors(queries["packed"], members.vectors.shape[1])
            if is_packed
            else _vectors_to_matrix(queries)
        )
        query_idx, member_idx, distances = members.closest(
            vectors, places, queries["bound"].to_numpy()
        )
        matched_ids = point_ids.take(member_idx)
        pair_idx = pc.list_parent_indices(matched_ids).to_numpy()
        neighbours = matched_ids.flatten().to_numpy()
        order = np.lexsort((neighbours, distances[pair_idx], query_idx[pair_idx]))
        sorted_query_idx = query_idx[pair_idx[order]]
        top_k_idx = order[
            np.arange(len(order)) - np.searchsorted(sorted_query_idx, sorted_query_idx)
            < places
        ]
        rows = queries.select(["site", "visits"]).take(query_idx[pair_idx[top_k_idx]])
        return (
            *(column.combine_chunks() for column in rows.columns),
            distances[pair_idx[top_k_idx]],
            neighbours[top_k_idx],
        )

    return search_block


def _assign_cells(
    batches: Iterable[pa.RecordBatch], pivots: Broadcast
) -> Iterator[pa.RecordBatch]:
    pivot_points = CenteredPoints(pivots.value)
    for batch in batches:
        for chunk in iter_row_slices(len(batch), len(pivots.value)):
            vectors = _vectors_to_matrix(batch[chunk])
            row_idx, cell_ids, distances = pivot_points.closest(
                vectors, 1, np.full(len(vectors), np.inf)
            )
            nearest_idx = np.lexsort((distances, row_idx))[
                np.searchsorted(row_idx, np.arange(len(vectors)))
            ]
            assigned_batch = batch[chunk].append_column(
                "cell", pa.array(cell_ids[nearest_idx], pa.int32())
            )
            yield assigned_batch.append_column(
                "radius", pa.array(distances[nearest_idx])
            )


def _route_to_cells(
    batches: Iterable[pa.RecordBatch], pivots: Broadcast, radii: np.ndarray, most: int
) -> Iterator[pa.RecordBatch]:
    """Pack each site's vector and add ``stops``, listing its own cell and up to ``most`` nearest unpruned cells.

    Each entry's ``visits`` is the smallest power-of-two value of ``most`` that includes that cell. A site whose own
    block was too small to give a distance bound is routed to every cell.
    """
    cells = VoronoiCells(CenteredPoints(pivots.value), radii)
    for batch in batches:
        for chunk in iter_row_slices(len(batch), len(radii)):
            home_cells, bounds = (
                batch["home"][chunk].to_numpy(),
                batch["bound"][chunk].to_numpy(),
            )
            row_idx, cell_ids, ranks = cells.in_reach(
                vectors := _vectors_to_matrix(batch[chunk]), home_cells, bounds
            )
            visits = np.where(
                bounds[row_idx] < np.inf, 2 ** np.ceil(np.log2(ranks + 1)), 0
            )
            row_idx, cell_ids, visits = (
                values[visits <= most] for values in (row_idx, cell_ids, visits)
            )
            starts = np.searchsorted(row_idx, np.arange(len(home_cells) + 1))
            fields = [
                np.insert(values, starts[:-1], home_value).astype(np.int32)
                for values, home_value in ((cell_ids, home_cells), (visits, 0))
            ]
            offsets = (starts + np.arange(len(starts))).astype(np.int32)
            target_cells = pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, ["cell", "visits"])
            )
            packed_batch = (
                batch[chunk]
                .drop_columns("vector")
                .append_column("packed", _pack_vectors(vectors))
            )
            yield packed_batch.append_column("stops", target_cells)


def _pack_vectors(vectors: np.ndarray) -> pa.Array:
    """Serialise each vector as a bitmap of its ones, a bitmap of its other non-zero entries, and those entries' values.

    This reduces shuffle size, as a site is replicated to every block it searches and most encoded features are 0 or 1.
    """
    ones_mask = vectors == 1
    non_binary_mask = (vectors != 0) & (vectors != 1)
    rows = zip(
        np.packbits(np.hstack([ones_mask, non_binary_mask]), axis=1),
        vectors,
        non_binary_mask,
    )
    return pa.array(
        [bitmaps.tobytes() + vector[mask].tobytes() for bitmaps, vector, mask in rows],
        pa.binary(),
    )


def _unpack_vectors(packed: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    rows = packed.to_pylist()
    header_size = math.ceil(2 * width / 8)
    bitmaps = np.frombuffer(
        b"".join(row[:header_size] for row in rows), np.uint8
    ).reshape(len(rows), header_size)
    ones_mask, non_binary_mask = np.hsplit(
        np.unpackbits(bitmaps, axis=1, count=2 * width), 2
    )
    vectors = ones_mask.astype(np.float64)
    vectors[non_binary_mask == 1] = np.frombuffer(
        b"".join(row[header_size:] for row in rows)
    )
    return vectors


def _vectors_to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
