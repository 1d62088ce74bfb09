"""Approximate nearest neighbours by Euclidean distance, using beam search over one pruned graph per shard."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc,
    broadcast,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from haulcast.llm.frames import store
from haulcast.llm.proximity_graph import ProximityGraph
from haulcast.llm.texts import to_list_array, segment_ids, matrix_to_list_array
from haulcast.llm.vectors import (
    to_matrix,
    top_k_per_query,
    top_k_indices_per_query,
    select_valid_vectors,
)
from haulcast.operators.shards import ShardQueryFn, query_shards
from haulcast.runtime import collect_bounded, get_shuffle_partitions

MAX_DISTINCT_DIMS = 10_000
# Squaring larger components could overflow a double. All finite 32-bit floats are far below this limit.
MAX_COMPONENT_MAGNITUDE = 1e150

_NODES_SCHEMA = "dim int, shard long, node long, ids array<long>, vector array<double>, edges array<int>"
_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class GraphSearch:
    """Builds and searches a sharded graph index with about ``shard_rows`` vectors per shard, fewer at high dimensions.

    Every query searches every shard, so shards should be as large as recall allows. ``shard_bytes`` caps the size
    of a shard's vectors and edges, and a task must be able to hold a few copies of that in memory.

    Each node keeps ``degree`` edges from the candidates found by a search of width ``build_beam``. With ``alpha``
    above 1, pruning retains longer edges, which shortens paths. A wider ``search_beam`` trades speed for recall.

    Edge cases: a row is ignored if its id is null, or its vector is null, empty, zero, or has a component that is
    null, non-finite or beyond ``MAX_COMPONENT_MAGNITUDE``. Only vectors of the same dimension are compared.
    Identical vectors share one node, so duplicates cannot trap a search. Rows with the same id and vector are
    deduplicated, and ties are broken by the smaller id. Empty input gives empty output, and other columns are ignored.
    """

    degree: int = 32
    alpha: float = 1.2
    build_beam: int = 48
    search_beam: int = 256
    shard_rows: int = 32_768
    shard_bytes: int = 64 << 20
    id_col: str = "vec_id"
    vector_col: str = "embedding"

    def build(self, vectors: DataFrame) -> DataFrame:
        """Build the index as a table with one row per node: its shard, ``vector``, matching ``ids`` and ``edges``."""
        rows = store(self._usable(vectors))
        node_bytes = 8 * col("dim").cast("long") + 6 * self.degree
        num_shards = ceil(
            count("*") / least(lit(self.shard_rows), self.shard_bytes / node_bytes)
        )
        shard_counts = _broadcast_dim_stats(
            rows.groupBy("dim").agg(num_shards.alias("shards"))
        )
        sharded = rows.join(shard_counts, "dim").withColumn(
            "shard", pmod(xxhash64("id", "vector"), "shards")
        )
        # Shards are small but CPU-heavy, so distribute them evenly over a fixed number of tasks.
        num_tasks = min(
            shard_counts.agg(F.sum("shards")).first()[0] or 1,
            4 * get_shuffle_partitions(rows.sparkSession),
        )
        sharded = sharded.withColumn(
            "task", ((col("dim") + col("shard")) % num_tasks).cast("int")
        )
        grouped = sharded.repartitionById(num_tasks, "task").groupBy(
            "task", "dim", "shard"
        )
        return store(
            grouped.applyInArrow(lambda shard: self._build_shard(shard), _NODES_SCHEMA)
        )

    def search(self, index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for the ``k`` nearest rows found, excluding the query's own id.

        The score is the exact distance in double precision. The index is shuffled once: each task loads a shard
        and streams the queries against it.
        """
        valid_queries = self._usable(queries)
        max_shard_ids = _broadcast_dim_stats(
            index.groupBy("dim").agg(F.max("shard").alias("last"))
        )
        shard_queries = valid_queries.join(max_shard_ids, "dim").selectExpr(
            "id", "vector", "dim", "explode(sequence(0L, last)) AS shard"
        )
        hits = query_shards(
            index,
            shard_queries,
            ["dim", "shard"],
            partial(self._open_shard, k),
            _HITS_SCHEMA,
        )
        return top_k_per_query(hits, k, asc("score"))

    def _usable(self, df: DataFrame) -> DataFrame:
        max_magnitude = greatest(array_max("vector"), -array_min("vector"))
        rows = select_valid_vectors(df, self.id_col, self.vector_col, "double")
        return rows.filter(
            (max_magnitude > 0) & (max_magnitude <= MAX_COMPONENT_MAGNITUDE)
        )

    def _build_shard(self, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        points, row_to_point = np.unique(
            to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        # The first nodes are the search entry points: the point nearest the centroid, followed by random ones.
        sort_keys = np.random.default_rng(0).random(len(points))
        sort_keys[np.linalg.norm(points - points.mean(axis=0), axis=1).argmin()] = -1
        order = np.argsort(sort_keys)
        points = points[order]
        row_to_node = np.argsort(order)[row_to_point.ravel()]
        ids_by_node = rows["id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
        graph = ProximityGraph.build(
            points - points[0], self.degree, self.build_beam, self.alpha
        )
        return pa.table(
            {
                "dim": rows["dim"][: len(points)],
                "shard": rows["shard"][: len(points)],
                "node": np.arange(len(points)),
                "ids": to_list_array(ids_by_node, np.bincount(row_to_node)),
                "vector": matrix_to_list_array(points),
                "edges": matrix_to_list_array(graph.edges),
            }
        )

    def _open_shard(self, k: int, nodes: pa.Table) -> ShardQueryFn:
        nodes = nodes.sort_by("node")
        points = to_matrix(nodes["vector"])
        graph = ProximityGraph(points - points[0], to_matrix(nodes["edges"]))
        # A node's ids are sorted. Keep k + 1 of them, since one may be the query's own id.
        first_ids = pc.list_slice(nodes["ids"].combine_chunks(), 0, k + 1)

        def search_batch(queries: pa.Table) -> tuple[np.ndarray, ...]:
            vectors = to_matrix(queries["vector"])
            query_ids = queries["id"].to_numpy()
            neighbours, _ = graph.search(
                vectors - points[0], max(self.search_beam, k + 1)
            )
            query_idx = np.nonzero(neighbours != graph.none)[0]
            node_idx = neighbours[neighbours != graph.none]
            distances = np.linalg.norm(points[node_idx] - vectors[query_idx], axis=1)
            id_lists = first_ids.take(node_idx)
            hit_idx = segment_ids(pc.list_value_length(id_lists).to_numpy())
            ids = id_lists.flatten().to_numpy()
            not_self = ids != query_ids[query_idx[hit_idx]]
            hit_idx, ids = hit_idx[not_self], ids[not_self]
            top_k = top_k_indices_per_query(
                query_idx[hit_idx], distances[hit_idx], ids, k
            )
            return (
                query_ids[query_idx[hit_idx[top_k]]],
                ids[top_k],
                distances[hit_idx[top_k]],
            )

        return search_batch


def _broadcast_dim_stats(stats: DataFrame) -> DataFrame:
    """Collect a table with one row per vector dimension, so it is computed once, and mark it for broadcast."""
    rows = collect_bounded(stats, MAX_DISTINCT_DIMS, "different vector lengths")
    return broadcast(stats.sparkSession.createDataFrame(rows, stats.schema))
