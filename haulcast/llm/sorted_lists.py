"""The threshold algorithm (Fagin, Lotem and Naor, PODS 2001) for top-k inner product search within one shard.

Each dimension has a list of the shard's rows sorted by that component. An anchor scans the list in descending order
where its own component is positive, and in ascending order where it is negative. The components at the current
depth give a threshold that is an upper bound on the score of every unseen row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from haulcast.llm.texts import lengths_to_offsets, segment_ids, segment_positions
from haulcast.llm.vectors import LONG, TopKHits, exact_inner_products


class ScoreRanges(NamedTuple):
    """Inclusive score ranges from ``low`` to ``high``, sorted by the row index of their ``anchor``."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SortedLists:
    """An index of a shard's rows, with one descending and one ascending list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        ascending = np.argsort(vectors, axis=0, kind="stable")
        self._lists = np.hstack([ascending[::-1], ascending]).T.astype(np.int32)

    def search(
        self, anchors: np.ndarray, ranges: ScoreRanges, allowed: np.ndarray, k: int
    ) -> tuple[TopKHits, np.ndarray]:
        """Return the top ``k`` rows in each score range, and the number of rows scored per anchor.

        ``allowed[row, anchor]`` masks the rows eligible for each anchor. All anchors scan in lockstep, doubling the
        step size each iteration. An anchor stops once the threshold is strictly below the k-th best score of each
        of its ranges, so no unseen row can even tie. Until a range has ``k`` hits, its lower bound is used instead.
        """
        list_mask = np.vstack([anchors.T > 0, anchors.T < 0])
        top_k = TopKHits(ranges.low, k)
        unseen = allowed.copy()
        is_active, depth = ranges.low <= ranges.high, 0
        while is_active.any() and depth < len(self.ids):
            active_ranges = np.flatnonzero(is_active)
            min_cutoffs = np.full(len(anchors), LONG.max)
            range_counts = np.bincount(
                ranges.anchor[active_ranges], minlength=len(anchors)
            )
            np.minimum.at(
                min_cutoffs,
                ranges.anchor[active_ranges],
                top_k.scores[active_ranges, -1],
            )
            start = depth
            depth = min(2 * depth + 1, len(self.ids))

            newly_seen = (
                self._sorted_access(list_mask, start, depth)
                & unseen
                & (range_counts > 0)
            )
            unseen ^= newly_seen
            rows = np.flatnonzero(newly_seen.any(axis=1))
            scores = exact_inner_products(self.vectors[rows], anchors)
            # Only the few scores that reach an anchor's lowest cutoff are checked against each of its ranges.
            row, anchor = np.nonzero(newly_seen[rows] & (scores >= min_cutoffs))
            pair_idx = segment_ids(range_counts[anchor])
            range_idx = active_ranges[
                lengths_to_offsets(range_counts)[anchor[pair_idx]]
                + segment_positions(range_counts[anchor])
            ]
            candidate_scores = scores[row, anchor][pair_idx]
            ids = self.ids[rows[row[pair_idx]]]
            in_range = candidate_scores <= ranges.high[range_idx]
            top_k.offer(range_idx[in_range], candidate_scores[in_range], ids[in_range])

            thresholds = np.where(
                unseen.any(axis=0), self._thresholds(anchors, depth), LONG.min
            )
            is_active[active_ranges] = (
                thresholds[ranges.anchor[active_ranges]]
                >= top_k.scores[active_ranges, -1]
            )
        return top_k, (allowed & ~unseen).sum(axis=0)

    def _sorted_access(
        self, list_mask: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Mark the rows each anchor visits between two depths. An anchor that scans no list visits all at the end."""
        visited = np.full((len(self.ids), list_mask.shape[1]), stop == len(self.ids))
        for rows, anchor_mask in zip(self._lists[:, start:stop], list_mask):
            visited[rows] |= anchor_mask
        return visited

    def _thresholds(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        dimensions = np.tile(np.arange(anchors.shape[1]), 2)
        last_read = self.vectors[self._lists[:, depth - 1], dimensions]
        return exact_inner_products(
            np.hstack([anchors.clip(min=0), anchors.clip(max=0)]), last_read[None]
        )[:, 0]
