"""Find connected components of similar items from index buckets, without enumerating the pairs in a component.

A thousand near-duplicates have half a million matching pairs, but 999 of them produce the same component. The steps:

1. Buckets that share a representative item (the pivot) are merged into one candidate block.
2. Each member of a block is compared with the pivot. This costs one pair per member and links most near-duplicates.
3. Members outside the block's largest component (the outliers) are compared with the other members in rounds of
   bounded tiles. The first round covers one tile of candidates, and later rounds cover progressively more. Components
   are merged after each round, so an outlier with many matches drops out before it is compared with most of them, and
   tiles only emit edges between components. A round replicates no more outliers than there are members, so its disk
   usage does not grow quadratically with block size.

Any remaining outlier has been compared with its entire block, so the result is the same as for all matching pairs
within buckets. All steps are DataFrame operations.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    max_by,
    struct,
    when,
)

from haulcast.llm.components import connected_components, relabel_nodes
from haulcast.llm.frames import store, make_rolling_materializer
from haulcast.runtime import get_shuffle_partitions, union_all

TILE = ["pivot", "down", "across"]
TILE_LOAD = 1 << 20
ROUND_GROWTH = 32
# Minimum replication budget per round, regardless of member count, since smaller rounds cost more than they save.
ROUND_LOAD = 256 * TILE_LOAD
HOT_BUCKET_ITEMS = 1000
# Caps the broadcast size, at 8 bytes per bucket. Hot buckets beyond this limit are processed like regular buckets.
MAX_HOT_BUCKETS = 100_000

_SAMPLED_PER_HOT_BUCKET = 20
_SCREENED_PER_SIDE = 4096
_MOST_SCREENED_COPIES = 8


class PairVerifier(Protocol):
    """Exact verification of candidate pairs."""

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Filter ``(left, right)`` pairs of a member and its pivot to those that match."""

    def describe(self, members: DataFrame) -> DataFrame:
        """Add the columns ``compare`` needs, plus ``load``: how much of a tile side's ``TILE_LOAD`` a member uses.

        Members that cannot match any other member of their block may be dropped. A block may also be split into
        smaller blocks, each with its own ``pivot`` value, as long as every matching pair falls within one of them.
        """

    def compare(self, outliers: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return ``(left, right)`` edges that connect ``component`` values as the matches within each ``TILE`` do."""


def find_shared_buckets(
    items: DataFrame,
    assign_buckets: Callable[[DataFrame], DataFrame],
    match_condition: Column | None = None,
) -> DataFrame:
    """Return the ``(bucket, id)`` entries that share their bucket with another item.

    ``assign_buckets`` explodes each item into one row per ``bucket``. If given, ``match_condition`` is a predicate on
    two items, aliased ``a`` and ``b``, that the pair must also satisfy. It is useful when sketches are short and
    collide by chance. Hot buckets are detected by sampling, and their members are kept without shuffling by bucket.
    """
    sampled = assign_buckets(
        items.sample(fraction=_SAMPLED_PER_HOT_BUCKET / HOT_BUCKET_ITEMS, seed=0)
    )
    hot_counts = (
        sampled.groupBy("bucket")
        .count()
        .filter(col("count") >= _SAMPLED_PER_HOT_BUCKET)
    )
    hot = broadcast(
        store(hot_counts.orderBy(desc("count")).limit(MAX_HOT_BUCKETS).select("bucket"))
    )

    entries = assign_buckets(items)
    # Restore the original column order so that Spark reuses one shuffle for both sides of the self-join below.
    cold_entries = entries.join(hot, "bucket", "anti").select(entries.columns)
    if match_condition is not None:
        join_condition = (
            expr("a.bucket = b.bucket") & match_condition & expr("a.id != b.id")
        )
        # Force a sort-merge join: Spark estimates one entry per item and would broadcast far too many rows.
        shared = cold_entries.alias("a").join(
            cold_entries.alias("b").hint("merge"), join_condition, "semi"
        )
    else:
        shared = cold_entries.withColumn(
            "size", count("*").over(Window.partitionBy("bucket"))
        ).filter("size > 1")
    return store(
        shared.select("bucket", "id").union(
            entries.join(hot, "bucket", "semi").select("bucket", "id")
        )
    )


def build_candidate_blocks(members: DataFrame, hops: int = 1) -> DataFrame:
    """Return distinct ``(pivot, id)`` rows from materialized ``(bucket, id, rank)`` entries.

    A bucket's pivot is the item with the lowest rank within ``hops`` buckets of it. When items have many buckets,
    a second hop groups all versions of a text under one pivot instead of a dozen.
    """
    assigned = members.withColumn("pivot", struct("rank", "id"))
    for hop in range(hops):
        if hop:
            assigned = assigned.withColumn(
                "pivot", F.min("pivot").over(Window.partitionBy("id"))
            )
        assigned = members.join(
            store(assigned.groupBy("bucket").agg(F.min("pivot").alias("pivot"))),
            "bucket",
        )
    return store(assigned.select(col("pivot.id").alias("pivot"), "id").distinct())


def find_linked_components(blocks: DataFrame, verifier: PairVerifier) -> DataFrame:
    """Return ``(id, component)`` for every item that has a match in one of its candidate blocks."""
    pivot_pairs = (
        blocks.filter(col("id") != col("pivot"))
        .select("id", "pivot")
        .toDF("left", "right")
    )
    labels = connected_components(verifier.confirm(pivot_pairs))
    store_members = make_rolling_materializer()
    store_labels = make_rolling_materializer()
    members = store_members(verifier.describe(_get_unresolved_members(blocks, labels)))
    first = 0
    load_budget = max(ROUND_LOAD, members.agg(F.sum("load")).first()[0] or 0)
    while True:
        grids = store(_compute_tile_grids(members).filter(f"wide > {first}"))
        max_width, outlier_load = grids.agg(F.max("wide"), F.sum("stray_load")).first()
        if max_width is None:
            return labels
        stop = min(
            max(1, first * ROUND_GROWTH), first + int(load_budget // outlier_load)
        )
        merged = connected_components(
            verifier.compare(*_assign_tiles(members.join(grids, "pivot"), first, stop))
        )
        labels = store_labels(
            relabel_nodes(labels, "component", merged).unionByName(merged).distinct()
        )
        if max_width <= stop:
            return labels
        pending = members.join(grids.filter(f"wide > {stop}"), "pivot", "semi")
        members = store_members(
            relabel_nodes(relabel_nodes(pending, "component", merged), "main", merged)
        )
        first = stop


def filter_members_with_candidates(members: DataFrame, prefilter_sql: str) -> DataFrame:
    """Return ``(pivot, id, component, main)`` for members with a candidate in another component of their block.

    ``members`` must be materialized. ``prefilter_sql`` is a cheap, symmetric predicate on two narrow member rows,
    aliased ``a`` and ``b``. Tile size grows with block size, so each member is replicated only a few times.
    """
    counts = members.groupBy("pivot").agg(
        expr("count(*) AS size"), expr("count_if(component != main) AS strays")
    )
    tile_size = f"greatest({_SCREENED_PER_SIDE}, strays / {_MOST_SCREENED_COPIES})"
    grid_dims = (
        f"ceil(size / {tile_size}) AS wide",
        f"ceil(strays / {tile_size}) AS high",
    )
    with_grid = store(
        members.join(
            store(counts.filter("strays > 0").selectExpr("pivot", *grid_dims)), "pivot"
        )
    )
    # These partitions are small but compute-heavy, so repartition explicitly to stop Spark coalescing them by size.
    num_partitions = get_shuffle_partitions(members.sparkSession)
    outliers, candidates = (
        df.repartition(num_partitions, *TILE)
        for df in _assign_tiles(with_grid, 0, sys.maxsize)
    )
    condition = expr(
        " AND ".join(
            [
                *(f"a.{key} = b.{key}" for key in TILE),
                "a.component != b.component",
                prefilter_sql,
            ]
        )
    )
    matches = (
        left.alias("a")
        .join(right.alias("b").hint("merge"), condition, "semi")
        .select("pivot", "id", "component", "main")
        for left, right in (
            (outliers, candidates),
            (candidates.filter("component = main"), outliers),
        )
    )
    return store(union_all(matches).distinct())


def _get_unresolved_members(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of blocks that still have multiple components and unchecked pairs.

    Each row has the member's ``component`` and the block's largest component, ``main``.
    """
    labeled = relabel_nodes(
        blocks.withColumn("component", col("id")), "component", labels
    )
    counts = (
        labeled.filter(col("id") != col("pivot")).groupBy("pivot", "component").count()
    )
    largest = counts.groupBy("pivot").agg(
        max_by("component", "count").alias("main"), count("*").alias("groups")
    )
    return labeled.join(store(largest.filter("groups > 1").drop("groups")), "pivot")


def _compute_tile_grids(members: DataFrame) -> DataFrame:
    """Compute each block's tile grid dimensions: ``high`` rows for its outliers by ``wide`` columns for all members."""
    loads = {
        "wide": F.sum("load"),
        "high": F.sum(when(col("component") != col("main"), col("load"))),
    }
    grid_dims = (ceil(load / TILE_LOAD).alias(name) for name, load in loads.items())
    return (
        members.groupBy("pivot")
        .agg(*grid_dims, loads["high"].alias("stray_load"))
        .filter("high > 0")
    )


def _assign_tiles(
    members: DataFrame, first: int, stop: int
) -> tuple[DataFrame, DataFrame]:
    """Return the outliers and candidates of each tile in grid columns ``[first, stop)``."""
    members = members.filter(f"wide > {first}")
    grid_columns = f"explode(sequence({first}L, least({stop}L, wide) - 1)) AS across"
    outliers = members.filter("component != main").selectExpr(
        "*", "pmod(xxhash64(id), high) AS down", grid_columns
    )
    assigned = members.selectExpr("*", "pmod(xxhash64(id), wide) AS across")
    candidates = assigned.filter(f"across >= {first} AND across < {stop}")
    return outliers, candidates.selectExpr(
        "*", "explode(sequence(0L, high - 1)) AS down"
    )
