import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulcast.llm.hard_negatives import HardNegativeMiner
from haulcast.llm.sorted_lists import SortedLists, ScoreRanges
from haulcast.llm.vectors import LONG
from tests.llm.support import with_conflicting_columns
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, label string, embedding array<long>"


def brute_force_triplets(data: list[tuple], anchors: list[tuple]) -> list[tuple]:
    def distinct_valid_rows(records: list[tuple]) -> set[tuple]:
        return {
            (id_, label, tuple(v))
            for id_, label, v in records
            if None not in (id_, label, v) and None not in v
        }

    triplets = []
    for anchor_id, anchor_label, anchor_vector in distinct_valid_rows(anchors):
        ranked = sorted(
            (
                -max(
                    LONG.min,
                    min(LONG.max, sum(x * y for x, y in zip(anchor_vector, vector))),
                ),
                id_,
                label == anchor_label,
            )
            for id_, label, vector in distinct_valid_rows(data)
            if id_ != anchor_id and len(vector) == len(anchor_vector)
        )
        positives = [(id_, -cost) for cost, id_, same_label in ranked if same_label][:5]
        negatives = [(id_, -cost) for cost, id_, same_label in ranked if not same_label]
        for pos_rank, (pos_id, pos_score) in enumerate(positives, 1):
            hard_negatives = [
                (id_, score)
                for id_, score in negatives
                if 50 * pos_score <= 100 * score <= 95 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, n, id_, pos_score, score, pos_rank)
                for n, (id_, score) in enumerate(hard_negatives[:3], 1)
            ]
    return sorted(triplets)


@settings(max_examples=150)
@given(
    st.integers(0, 2**32),
    st.integers(1, 80),
    st.integers(1, 5),
    st.sampled_from([1, 3, 50]),
)
def test_threshold_algorithm_finds_top_k_in_each_score_range(
    seed, size, dimensions, max_abs
):
    rng = np.random.default_rng(seed)
    vectors, anchors = (
        rng.integers(-max_abs, max_abs + 1, (n, dimensions)) for n in (size, 6)
    )
    ids = rng.permutation(size)
    allowed = rng.random((size, 6)) < 0.8
    low = rng.integers(-(max_abs**2), max_abs**2 + 1, 15)
    score_ranges = ScoreRanges(
        np.sort(rng.integers(6, size=15)),
        low,
        low + rng.integers(-1, 3 * max_abs**2, 15),
    )
    top_k, _ = SortedLists(ids, vectors).search(anchors, score_ranges, allowed, 3)
    for i, (anchor, low, high) in enumerate(zip(*score_ranges)):
        scores = vectors @ anchors[anchor]
        eligible = allowed[:, anchor] & (low <= scores) & (scores <= high)
        filled = top_k.filled[i]
        actual = list(zip(-top_k.scores[i, filled], top_k.ids[i, filled]))
        assert actual == sorted(zip(-scores[eligible], ids[eligible]))[:3]


def test_search_terminates_early_without_scoring_every_row():
    vectors = np.random.default_rng(0).normal(0, 100, (20_000, 3)).astype(np.int64)
    anchors = np.array([[5, -3, 2], [-1, 0, 0]])
    score_ranges = ScoreRanges(np.arange(2), np.full(2, LONG.min), np.full(2, LONG.max))
    top_k, num_scored = SortedLists(np.arange(20_000), vectors).search(
        anchors, score_ranges, np.ones((20_000, 2), bool), 5
    )
    assert (top_k.scores == -np.sort(-anchors @ vectors.T)[:, :5]).all()
    assert num_scored[0] < 2000 and num_scored[1] < 20


def test_search_continues_when_threshold_equals_kth_score():
    # The list is scanned in reverse, so the smallest tied ids are reached last.
    sorted_lists = SortedLists(np.arange(100), np.full((100, 1), 7))
    score_ranges = ScoreRanges(np.zeros(1, int), np.zeros(1, int), np.full(1, 7))
    top_k, _ = sorted_lists.search(
        np.ones((1, 1), int), score_ranges, np.ones((100, 1), bool), 3
    )
    assert top_k.ids.tolist() == [[0, 1, 2]]


@pytest.mark.parametrize("shard_rows", [40, 10_000])
def test_triplets_match_brute_force_on_edge_cases(
    table, without_broadcasts, shard_rows
):
    rng = np.random.default_rng(1)
    # Skewed data: half the rows share one label, and a third share one vector.
    data = [
        (n, "abcd"[n % 2 * (n % 3 + 1)], rng.integers(-9, 10, 4).tolist())
        for n in range(420)
    ]
    data += [(n, "ab"[n % 2], [5, -5, 5, 0]) for n in range(420, 630)] + data[:30]
    data += [
        (700, "a", [0, 0, 0, 0]),
        (702, "alone", [1, 2, 3, 4]),
        (704, "", [3, 3, 3, 3]),
        (706, "", [-1] * 4),
    ]
    data += [
        (None, "a", [9] * 4),
        (708, None, [9] * 4),
        (710, "a", None),
        (712, "a", [9, None, 9, 9]),
    ]
    data += [(714, "a", [4, 4]), (715, "a", [3, 3]), (716, "b", [2, 2])]
    data += [(718, "a", []), (719, "a", []), (721, "b", [])]
    data += [
        (722, "a", [2**62] * 3),
        (723, "a", [4, 0, 0]),
        (725, "b", [1, 0, 0]),
        (2, "b", [1, 1, 1, 9]),
    ]
    anchors = [row for row in data if (row[0] or 0) % 2 == 0]
    vectors_df, anchors_df = (
        with_conflicting_columns(table(records, VECTORS_SCHEMA)).repartition(3)
        for records in (data, anchors)
    )
    actual = rows(HardNegativeMiner(shard_rows=shard_rows).mine(vectors_df, anchors_df))
    assert actual == brute_force_triplets(data, anchors)
    assert {anchor_id for anchor_id, *_ in actual if anchor_id >= 700} == {
        700,
        714,
        718,
        722,
    }


def test_score_range_bounds_are_inclusive(table):
    data = [(0, "a", [1]), (1, "a", [100]), *((n, "b", [n]) for n in (49, 50, 95, 96))]
    triplets_df = HardNegativeMiner().mine(
        table(data, VECTORS_SCHEMA), table(data[:1], VECTORS_SCHEMA)
    )
    assert rows(triplets_df) == [(0, 1, 1, 95, 100, 95, 1), (0, 1, 2, 50, 100, 50, 1)]


def test_empty_input_returns_no_triplets(table):
    assert (
        HardNegativeMiner()
        .mine(table([], VECTORS_SCHEMA), table([(1, "a", [1])], VECTORS_SCHEMA))
        .count()
        == 0
    )


def test_rejects_lowest_share_above_highest_share():
    with pytest.raises(ValueError, match="shares"):
        HardNegativeMiner(lowest_share=0.9, highest_share=0.5)
