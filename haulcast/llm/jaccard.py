"""Exact Jaccard similarity verification of shingle sets, for candidate pairs and for blocks that share a pivot.

Two sets are similar if their symmetric difference is at most ``(1 - s) / (1 + s)`` of their combined sizes. Within a
block, each set is delta-encoded as ``changes``: its symmetric difference from the pivot. Two sets differ only in the
changes they do not share, so a set that is too far from the pivot can only match through shared changes.
Near-duplicates share almost all of their shingles but few of their changes, so an inverted index on changes
remains selective.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from haulcast.llm.frames import store
from haulcast.llm.linking import TILE
from haulcast.llm.minhash import MultiIndex
from haulcast.llm.texts import segment_ids, segment_positions

# Fixed load per member, added to its number of changes. This caps each side of a tile at 4,096 members.
_MEMBER_WEIGHT = 256


@dataclass(frozen=True)
class JaccardVerifier:
    """A ``PairVerifier`` for ``(id, sketch, n_shingles, own)`` items whose ``shingles`` are stored in ``sets``."""

    items: DataFrame
    sets: DataFrame
    index: MultiIndex
    similarity: Fraction

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold. Full sets are joined only for pairs within the Hamming radius."""
        numerator, denominator = self.similarity.as_integer_ratio()
        candidates = _join_both_sides(pairs, self.items, "sketch").filter(
            self.index.are_close("left_sketch", "right_sketch")
        )
        overlap = "bigint(size(array_intersect(left_shingles, right_shingles)))"
        is_similar = f"{overlap} * {denominator + numerator} >= (bigint(size(left_shingles)) + size(right_shingles)) * {numerator}"
        return (
            _join_both_sides(candidates.select("left", "right"), self.sets, "shingles")
            .filter(is_similar)
            .select("left", "right")
        )

    def describe(self, members: DataFrame) -> DataFrame:
        """Add each member's ``changes`` and ``slack``, and prune the members that cannot match.

        ``slack`` is the member's share of a pair's allowed difference, minus its changes. A pair matches if its two
        slacks plus the gain from shared changes sum to at least 0. A member is pruned if it fails that check against
        the block's maximum slack at every ``sharable`` count, even assuming that all sharable changes are shared.
        """
        numerator, denominator = self.similarity.as_integer_ratio()
        changes_expr = "concat(array_except(shingles, centre), array_except(centre, shingles)) AS changes"
        deltas_df = store(
            members.join(self.items.select("id", "n_shingles", "own"), "id")
            .join(self.sets, "id")
            .join(self.sets.toDF("pivot", "centre"), "pivot")
            .select(*members.columns, "n_shingles", "own", expr(changes_expr))
            .withColumn(
                "slack",
                expr(
                    f"n_shingles * {denominator - numerator}L - size(changes) * {denominator + numerator}L"
                ),
            )
            .withColumns(
                {
                    "sharable": size("changes") - col("own"),
                    "load": size("changes") + _MEMBER_WEIGHT,
                }
            )
        )
        max_slack_df = (
            deltas_df.groupBy("pivot", "sharable")
            .agg(F.max("slack"))
            .toDF("crowd", "other_sharable", "other_slack")
        )
        can_match = expr(
            f"slack + other_slack + {self._gain} * least(sharable, other_sharable) >= 0"
        )
        return deltas_df.join(
            store(max_slack_df), (col("pivot") == col("crowd")) & can_match, "semi"
        )

    def compare(self, unmatched: DataFrame, candidates: DataFrame) -> DataFrame:
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        columns = [*TILE, "component", "main", "slack", "changes"]
        unmatched, candidates = (
            side.select(columns).toDF(*columns) for side in (unmatched, candidates)
        )
        gain = self._gain
        tiles = unmatched.groupBy(TILE).cogroup(candidates.groupBy(TILE))
        return tiles.applyInArrow(
            lambda left, right: _find_spanning_edges(left, right, gain),
            "`left` long, `right` long",
        )

    @property
    def _gain(self) -> int:
        """The slack a pair regains per shared change, which no longer counts against either set."""
        return 2 * sum(self.similarity.as_integer_ratio())


def _join_both_sides(pairs: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    for side in ("left", "right"):
        pairs = pairs.join(
            lookup_df.select("id", column).toDF(side, f"{side}_{column}"), side
        )
    return pairs


def _find_spanning_edges(
    unmatched: pa.Table, candidates: pa.Table, gain: int
) -> pa.Table:
    """Return one edge per component merge in a tile, skipping rows already merged into the main component."""
    changes, slacks = (
        pc.list_flatten(candidates["changes"]).to_numpy(),
        candidates["slack"].to_numpy(),
    )
    order = np.argsort(changes)
    changes, postings = (
        changes[order],
        segment_ids(pc.list_value_length(candidates["changes"]).to_numpy())[order],
    )
    labels = np.concatenate(
        [candidates["component"], unmatched["component"], unmatched["main"][:1]]
    )
    candidate_labels = labels[: len(candidates)]
    unmatched_labels = labels[len(candidates) :]
    edges = []
    for row_idx, (row_changes, slack) in enumerate(
        zip(unmatched["changes"], unmatched["slack"].to_pylist())
    ):
        if unmatched_labels[row_idx] == labels[-1]:
            continue
        starts, stops = (
            np.searchsorted(changes, row_changes.values.to_numpy(), side)
            for side in ("left", "right")
        )
        hits = postings[
            np.repeat(starts, stops - starts) + segment_positions(stops - starts)
        ]
        is_match = (
            slack + slacks + gain * np.bincount(hits, minlength=len(candidates)) >= 0
        )
        merged_labels = np.union1d(
            candidate_labels[is_match], unmatched_labels[row_idx]
        )
        if len(merged_labels) > 1:
            root = labels[-1] if labels[-1] in merged_labels else merged_labels[0]
            edges += [(label, root) for label in merged_labels if label != root]
            labels[np.isin(labels, merged_labels)] = root
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["left", "right"])
