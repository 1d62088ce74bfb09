import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from haulcast.operators.numbering import (
    explode_range,
    find_missing_ids,
    find_missing_ranges,
    add_row_number,
)
from tests.support import rows

IDS = (
    st.integers(-5, 40)
    | st.integers(2**62, 2**62 + 9)
    | st.integers(-(2**63), 2**63 - 1)
)


@given(ids=st.lists(IDS, unique=True, max_size=60))
def test_row_numbers_are_consecutive_in_sort_order(table, ids):
    numbered = add_row_number(table([(i,) for i in ids], "id bigint"), ["id"], "n")
    assert rows(numbered) == [(i, n) for n, i in enumerate(sorted(ids))]


def test_row_numbers_restart_per_group_and_break_ties(table):
    data = [
        (2.0, 1, "a"),
        (2.0, 0, "a"),
        (None, 0, "a"),
        (math.nan, 0, "a"),
        (-1.0, 0, None),
        (9.0, 0, None),
    ]
    df = table(
        [(i, *row) for i, row in enumerate(data)], "id int, x double, tie int, g string"
    )
    numbered = add_row_number(
        df, ["x", "tie"], "n", within=["g"], size_name="size"
    ).select("id", "n", "size")
    assert rows(numbered) == [
        (0, 2, 4),
        (1, 1, 4),
        (2, 0, 4),
        (3, 3, 4),
        (4, 0, 2),
        (5, 1, 2),
    ]


def test_large_group_with_skewed_ids_is_split_across_partitions(spark):
    df = spark.range(1_000_000).selectExpr(
        "if(id % 100 = 0, id + 1000000000000000, id) AS id", "1 AS class"
    )
    numbered = add_row_number(df, ["id"], "n", within=["class"])
    partition_stats = (
        numbered.groupBy(spark_partition_id()).agg(F.count("n"), F.sum("n")).collect()
    )
    assert sum(total for _, _, total in partition_stats) == 999_999 * 1_000_000 // 2
    assert max(count for _, count, _ in partition_stats) < 500_000


@given(ids=st.lists(IDS | st.none(), max_size=60))
def test_missing_ranges_match_sorted_scan(table, ids):
    present = [-1, *sorted({i for i in ids if i is not None and i >= 0})]
    expected = [
        (a + 1, b - 1, b - a - 1) for a, b in zip(present, present[1:]) if b - a > 1
    ]
    assert (
        rows(find_missing_ranges(table([(i,) for i in ids], "id bigint"), "id"))
        == expected
    )


@pytest.mark.parametrize(
    ("first", "last", "ranges"),
    [(0, None, [(2, 3, 2)]), (3, 6, [(3, 3, 1), (5, 6, 2)])],
)
def test_missing_ranges_within_bounds(table, first, last, ranges):
    assert (
        rows(
            find_missing_ranges(
                table([(0,), (1,), (4,), (4,)], "id int"), "id", first, last
            )
        )
        == ranges
    )


def test_find_missing_ids_returns_one_row_per_id(table):
    assert rows(
        find_missing_ids(table([(0,), (1,), (4,), (None,)], "id int"), "id", 0, 5)
    ) == [(2,), (3,), (5,)]


def test_explode_range_emits_every_value_of_long_range(table):
    exploded = explode_range(
        table([(-3, 20_000)], "a int, b int"), col("a"), col("b"), "i"
    )
    assert rows(exploded.select("i")) == [(i,) for i in range(-3, 20_001)]
