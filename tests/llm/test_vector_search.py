import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, size

from haulcast.llm import inner_product, jobs, jobs_sql, vectors
from haulcast.llm.graph_search import GraphSearch
from haulcast.llm.inner_product import InnerProductSearch, quantize
from haulcast.llm.proximity_graph import ProximityGraph
from haulcast.operators import shards
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, data_dir, rows, count_shuffled_rows

FLOAT_VECTORS_SCHEMA = "vec_id long, embedding array<float>"
INTEGER_VECTORS_SCHEMA = "vec_id long, embedding array<long>"
INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def top_k_neighbours(costs: np.ndarray, query_id: int, k: int) -> list[int]:
    return [
        int(neighbour_id)
        for neighbour_id in np.argsort(costs, kind="stable")
        if neighbour_id != query_id
    ][:k]


def recall(results: list[tuple], points: np.ndarray, k: int) -> float:
    """Return recall@k, asserting that the scores are exact and sorted."""
    hits = 0
    query_ids = sorted({row[0] for row in results})
    for query_id in query_ids:
        distances, query_results = np.linalg.norm(points - points[query_id], axis=1), [
            row for row in results if row[0] == query_id
        ]
        assert [rank for _, rank, _, _ in query_results] == list(range(1, k + 1))
        assert query_results == sorted(query_results, key=lambda row: (row[3], row[2]))
        assert [score for *_, score in query_results] == pytest.approx(
            [distances[neighbour_id] for _, _, neighbour_id, _ in query_results],
            rel=1e-12,
        )
        hits += len(
            {neighbour_id for _, _, neighbour_id, _ in query_results}
            & set(top_k_neighbours(distances, query_id, k))
        )
    return hits / (k * len(query_ids))


def test_relaxed_pruning_keeps_more_edges_and_search_visits_few_points():
    points = np.random.default_rng(0).normal(size=(2000, 4))
    strict_graph, relaxed_graph = (
        ProximityGraph.build(points, degree=24, beam=32, alpha=alpha)
        for alpha in (1.0, 1.3)
    )
    assert (strict_graph.edges != strict_graph.none).sum() < 0.7 * (
        relaxed_graph.edges != relaxed_graph.none
    ).sum()
    assert not (relaxed_graph.edges == np.arange(2000)[:, None]).any()
    neighbours, expanded = relaxed_graph.search(points[-200:], beam=8)
    assert (neighbours == np.arange(1800, 2000)[:, None]).any(axis=1).mean() >= 0.99
    assert expanded.shape[1] < 40


def test_recall_across_shards_and_query_blocks_with_duplicates_and_tight_clusters(
    table, monkeypatch
):
    monkeypatch.setattr(shards, "QUERIES_AT_ONCE", 40)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4500, 32))
    points[::3] = points[0]
    points[1::6] = points[1] + 0.01 * rng.normal(size=(750, 32))
    points = points.astype(np.float32).astype(float)
    df = table(enumerate(points.tolist()), FLOAT_VECTORS_SCHEMA)
    searcher = GraphSearch(shard_rows=1500)
    index_df = searcher.build(df)
    assert index_df.agg(F.sum(size("ids")), count_distinct("shard")).first() == (
        4500,
        3,
    )
    results = rows(searcher.search(index_df, df.where("vec_id % 47 = 0"), 10))
    assert len(results) == 960 and recall(results, points, 10) >= 0.95


def test_index_is_shuffled_once_regardless_of_query_count(spark):
    points_df = spark.range(9000).selectExpr(
        "id AS vec_id", "array(rand(1), rand(2), rand(3), rand(4)) AS embedding"
    )
    searcher = GraphSearch(degree=8, search_beam=8, shard_bytes=80 * 500)
    index_df = searcher.build(points_df.where("vec_id < 1000"))
    for num_queries in (10, 9000):
        results_df = searcher.search(
            index_df, points_df.where(f"vec_id < {num_queries}"), 1
        )
        # Each query is replicated to both shards and gets one hit from each, so it shuffles four rows.
        assert (
            len(results_df.collect()) == num_queries
            and count_shuffled_rows(results_df) == 1000 + 4 * num_queries
        )


def test_graph_search_handles_edge_case_vectors_and_ties(table):
    data = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (2, [1.0, 0.0]),
        (5, [3e38, 0.0]),
    ]
    data += [(6, [0.0, -0.0]), (7, []), (8, [1.0]), (9, [4.0])]
    df = with_conflicting_columns(table(data + INVALID_VECTORS, FLOAT_VECTORS_SCHEMA))
    searcher = GraphSearch()
    results = rows(
        searcher.search(
            searcher.build(df),
            df.where("vec_id IS NULL OR vec_id NOT IN (2, 3, 4, 5, 9)"),
            10,
        )
    )
    assert results == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, 2.0),
        (1, 4, 5, float(np.float32(3e38))),
        (8, 1, 9, 3.0),
    ]


def test_nearest_neighbour_job_meets_recall_target(spark):
    input_dir = data_dir("sf0.1")
    points = np.stack(
        pd.read_parquet(f"{input_dir}/embeddings.parquet").sort_values("vec_id")[
            "embedding"
        ]
    ).astype(float)
    results = rows(jobs.nearest_embeddings(spark, input_dir))
    assert {row[0] for row in results} == set(range(0, len(points), 100))
    assert recall(results, points, 10) >= 0.95


@pytest.mark.parametrize("coordinate_cosine", [0.0, 0.6, 2.0])
def test_inner_product_search_is_exact_for_each_pruning_strategy(
    table, monkeypatch, coordinate_cosine
):
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 100)
    rng = np.random.default_rng(2)
    points = np.floor(
        rng.normal(size=(1500, 4)) * rng.lognormal(2, 0.7, size=(1500, 1))
    ).astype(int)
    points[::3], points[7] = points[1], 0
    df = table(enumerate(points.tolist()), INTEGER_VECTORS_SCHEMA)
    searcher = InnerProductSearch(shard_rows=120, coordinate_cosine=coordinate_cosine)
    expected = [
        (query_id, rank, neighbour_id, int(points[query_id] @ points[neighbour_id]))
        for query_id in range(0, 1500, 7)
        for rank, neighbour_id in enumerate(
            top_k_neighbours(-points @ points[query_id], query_id, 5), 1
        )
    ]
    assert rows(searcher.search(df, df.where("vec_id % 7 = 0"), 5)) == expected


def test_norm_and_coordinate_pruning_each_reduce_computed_products(monkeypatch):
    rng = np.random.default_rng(3)
    original_products = inner_product._products
    pair_counts = []

    def products_spy(
        query_vectors, candidate_vectors, query_indices, candidate_indices
    ):
        pair_counts[-1] += len(query_indices)
        return original_products(
            query_vectors, candidate_vectors, query_indices, candidate_indices
        )

    monkeypatch.setattr(inner_product, "_products", products_spy)
    directions = rng.normal(size=(20_000, 4))
    scales = rng.uniform(900, 1000, size=(20_000, 1)) / np.linalg.norm(
        directions, axis=1, keepdims=True
    )
    shard = pa.table(
        {"id": np.arange(20_000), "vector": (directions * scales).astype(int).tolist()}
    )
    for coordinate_cosine in (2.0, 0.6):
        pair_counts.append(0)
        queries = shard[:50].append_column("bar", pa.array([-(2**63)] * 50))
        InnerProductSearch(coordinate_cosine=coordinate_cosine)._search_shard(
            5, queries, shard
        )
    assert 3 * pair_counts[1] < pair_counts[0] < 50 * 20_000 / 2


def test_inner_product_search_handles_edge_case_vectors_ties_negatives_and_overflow(
    table,
):
    data = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (3, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (4, [0.0, 0.0]),
    ]
    data += [(5, []), (6, []), (7, [2.0**40]), (8, [2.0**41]), (9, [2.0**13 + 2.0**-8])]
    df = with_conflicting_columns(table(data + INVALID_VECTORS, FLOAT_VECTORS_SCHEMA))
    df = df.withColumn("embedding", quantize(col("embedding"), 256))
    results = rows(
        InnerProductSearch().search(
            df, df.where("vec_id IS NULL OR vec_id IN (1, 4, 5, 7) OR vec_id > 9"), 5
        )
    )
    assert results == [
        *(
            (1, rank, *hit)
            for rank, hit in enumerate([(4, 0), (2, -65536), (3, -65536)], 1)
        ),
        *((4, neighbour_id, neighbour_id, 0) for neighbour_id in (1, 2, 3)),
        (5, 1, 6, 0),
        (7, 1, 8, 2**63 - 1),
        (7, 2, 9, 2**63 - 1),
    ]


def test_inner_products_are_exact_beyond_double_precision(table):
    df = table(
        [(1, [2**31 + 1, 1]), (2, [2**30 + 1, 1]), (3, [2**30 + 1, 2])],
        INTEGER_VECTORS_SCHEMA,
    )
    product = (2**31 + 1) * (2**30 + 1)
    assert rows(InnerProductSearch().search(df, df.limit(1), 5)) == [
        (1, 1, 3, product + 2),
        (1, 2, 2, product + 1),
    ]


def test_empty_input_returns_no_results(table):
    empty_df = table([], INTEGER_VECTORS_SCHEMA)
    searcher = GraphSearch()
    assert InnerProductSearch().search(empty_df, empty_df, 5).count() == 0
    assert searcher.search(searcher.build(empty_df), empty_df, 5).count() == 0


def test_inner_product_job_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        jobs.top_inner_products(spark, corpus), jobs_sql.TOP_INNER_PRODUCTS, corpus
    )
