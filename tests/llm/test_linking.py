import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import expr, lit

from haulcast.llm import linking
from haulcast.llm.components import connected_components
from haulcast.llm.simhash import BlockIndex
from tests.llm.support import find_connected_components


def canonicalize_labels(labels_df) -> dict[int, int]:
    pairs = [tuple(row) for row in labels_df.collect()]
    assert len(dict(pairs)) == len(pairs)
    return find_connected_components(dict(pairs), pairs)


class CountingPairMatcher:
    """Match items that have close sketches and satisfy a condition, counting the candidate pairs evaluated."""

    def __init__(self, items_df, index, condition="true"):
        self.items, self.tried = items_df, 0
        self.linked = index.are_close("a.sketch", "b.sketch") & expr(condition)

    def confirm(self, pairs_df):
        self.tried += pairs_df.count()
        joined_df = pairs_df.join(self.items.alias("a"), expr("left = a.id"))
        joined_df = joined_df.join(self.items.alias("b"), expr("right = b.id"))
        return joined_df.filter(self.linked).select("left", "right")

    def describe(self, members_df):
        return members_df.join(self.items, "id").withColumn(
            "load", lit(linking.TILE_LOAD // 16)
        )

    def compare(self, unmatched_df, candidates_df):
        pairs_df = unmatched_df.alias("a").join(candidates_df.alias("b"), linking.TILE)
        self.tried += pairs_df.count()
        return (
            pairs_df.filter(self.linked)
            .select("a.component", "b.component")
            .toDF("left", "right")
        )


def compute_linked_groups(items_df, index, matcher, hops=1) -> dict[int, int]:
    members_df = linking.find_shared_buckets(
        items_df, index.entries, index.are_close("a.sketch", "b.sketch")
    )
    return canonicalize_labels(
        linking.find_linked_components(
            linking.build_candidate_blocks(members_df.withColumn("rank", lit(0)), hops),
            matcher,
        )
    )


def test_connected_components_handles_chains_stars_self_loops_and_duplicate_edges(
    table,
):
    rng = random.Random(1)
    edges = [
        *pairwise(range(60)),
        *((1999, leaf) for leaf in range(1000, 1999)),
        (-5, -5),
        (2**62, -(2**62)),
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(100)
    ] * 2
    actual = canonicalize_labels(
        connected_components(table(edges, "left long, right long"))
    )
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("blocks, hops", [(4, 1), (6, 2)])
def test_components_match_brute_force_when_pivots_are_unmatched(
    table, monkeypatch, without_broadcasts, blocks, hops
):
    monkeypatch.setattr(linking, "ROUND_GROWTH", 4)
    monkeypatch.setattr(linking, "HOT_BUCKET_ITEMS", 40)
    rng = random.Random(2)
    centres = [rng.getrandbits(63) for _ in range(3)]
    sketches = [
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(63), n % 4))
        for n in range(400)
    ]
    items_df = table(enumerate(sketches), "id long, sketch long")
    index = BlockIndex(radius=3, blocks=blocks)
    matcher = CountingPairMatcher(
        items_df, index, "a.id % 7 = b.id % 7 AND least(a.id, b.id) > 20"
    )
    edges = [
        (a, b)
        for a, b in combinations(range(21, 400), 2)
        if a % 7 == b % 7 and (sketches[a] ^ sketches[b]).bit_count() <= 3
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert compute_linked_groups(items_df, index, matcher, hops) == expected


def test_large_component_is_linked_without_all_pairs_comparison(spark):
    items_df = spark.range(3000).select(
        "id", expr("shiftleft(1L, int(id % 60))").alias("sketch")
    )
    index = BlockIndex(radius=3, blocks=4)
    matcher = CountingPairMatcher(items_df, index)
    assert compute_linked_groups(items_df, index, matcher) == dict.fromkeys(
        range(3000), 0
    )
    assert matcher.tried <= 4 * 3000


def test_unmatched_row_replication_stays_within_round_load_limit(spark, monkeypatch):
    monkeypatch.setattr(linking, "ROUND_LOAD", 8 * linking.TILE_LOAD)
    items_df = spark.range(64).withColumn("sketch", lit(0))
    matcher = CountingPairMatcher(
        items_df, BlockIndex(radius=3, blocks=4), "a.id + b.id = 100"
    )
    replicated_counts = []
    original_compare = matcher.compare

    def counting_compare(unmatched_df, candidates_df):
        replicated_counts.append(unmatched_df.count())
        return original_compare(unmatched_df, candidates_df).filter("left != right")

    matcher.compare = counting_compare
    actual = canonicalize_labels(
        linking.find_linked_components(
            items_df.selectExpr("0L AS pivot", "id"), matcher
        )
    )
    assert actual == {
        item: min(item, 100 - item) for item in range(37, 64) if item != 50
    }
    assert max(replicated_counts) <= 2 * 64
