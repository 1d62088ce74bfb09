"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from haulcast.llm.frames import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for each node of the ``(left, right)`` edges. A component id is one of its node ids.

    In each iteration every node merges into itself or a neighbour. Even iterations choose the right endpoint of an
    edge, which collapses a star centred there in one pass. Odd iterations choose the node with the lowest hash,
    which shrinks any graph, including long chains, by a constant factor. Every iteration is materialized, so losing
    an executor only reruns that executor's tasks.
    """
    edges = store(edges.select("left", "right"))
    label_history = []
    while not edges.isEmpty():
        label_history.append(store(_compute_merge_labels(edges, len(label_history))))
        edges = store(contract_edges(edges, label_history[-1]))
    if not label_history:
        return edges.toDF("id", "component")
    labels = reduce(
        lambda acc, step_labels: relabel_nodes(step_labels, "component", acc),
        reversed(label_history),
    )
    return store(labels) if len(label_history) > 1 else labels


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct edges between components, dropping self-loops."""
    merged = relabel_nodes(
        relabel_nodes(edges, "left", labels), "right", labels
    ).filter(col("left") != col("right"))
    return merged.select(
        greatest("left", "right").alias("left"), least("left", "right").alias("right")
    ).distinct()


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Unlabelled nodes keep their own id."""
    mapping = labels.select(col("id").alias(column), col("component").alias("_label"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("_label", column))
        .select(*df.columns)
    )


def _compute_merge_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(node: Column) -> Column:
        return xxhash64(lit(iteration), node) if iteration % 2 else node

    left, right = col("left"), col("right")
    target = (
        when(rank(left) < rank(right), left).otherwise(right)
        if iteration % 2
        else right
    )
    candidates = edges.select(
        explode(array(left, right)).alias("id"), target.alias("offer")
    )
    return candidates.groupBy("id").agg(
        min_by("offer", rank(col("offer"))).alias("component")
    )
