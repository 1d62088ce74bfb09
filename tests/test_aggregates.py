import math

from haulcast.functions.values import map_category, bucketize_three_way
from haulcast.operators import aggregates
from haulcast.operators.categories import (
    sort_by_category_order,
    assign_priority_category,
    bucketize_by_quantile,
)
from tests.support import rows


def test_group_mean_ignores_null_keys_and_nan_values(table):
    df = table(
        [("a", 1.0), ("a", math.nan), ("a", 3.0), ("b", None), (None, 9.0)],
        "k string, x double",
    )
    assert rows(aggregates.group_mean(df, ["k"], ["x"])) == [
        ("a", 3, 2.0),
        ("b", 1, None),
    ]


def test_group_mode_breaks_ties_by_smallest_value(table):
    df = table(
        [(1, v) for v in ("b", "a", "c", "b", "a", "c", None, None, None)]
        + [(2, None)],
        "k int, v string",
    )
    assert rows(aggregates.group_mode(df, ["k"], "v")) == [(1, "a")]


def test_group_any_and_sum_are_zero_for_all_null_group(table):
    df = table([(1, None), (2, 0), (2, 1), (3, 2)], "k int, v int")
    assert rows(aggregates.group_any(df, ["k"], "v")) == [(1, 0), (2, 1), (3, 0)]
    assert rows(aggregates.group_sum_threshold(df, ["k"], "v", 1)) == [
        (1, 0, False),
        (2, 1, False),
        (3, 2, True),
    ]


def test_crosstab_infers_pivot_columns_and_fills_with_zero(table):
    df = table(
        [("x", "b"), ("x", "a"), ("x", "a"), ("x", "a"), ("y", "b"), ("z", None)],
        "r string, c string",
    )
    counts_df = aggregates.crosstab(df, "r", "c")
    assert (counts_df.columns, rows(counts_df)) == (
        ["r", "c_a", "c_b"],
        [("x", 3, 1), ("y", 0, 1)],
    )
    assert rows(aggregates.crosstab_percent(df, "r", "c")) == [
        ("x", 75.0, 25.0),
        ("y", 0.0, 100.0),
    ]
    assert aggregates.crosstab_percent(df.filter("c IS NULL"), "r", "c").count() == 0


def test_majority_label_drops_tied_groups(table):
    df = table(
        [("tie", 0), ("tie", 1), ("bad", 1), ("bad", None), ("good", 0)],
        "k string, y int",
    )
    result = aggregates.majority_label(df, "k", "y", ("no", "yes"))
    assert rows(result) == [("bad", 0, 1, "yes"), ("good", 1, 0, "no")]


def test_mean_then_mode_merges_categories_with_equal_means(table):
    df = table(
        [(1, "b", 1), (1, "b", 3), (1, "a", 2), (1, "c", 5)], "k int, c string, x int"
    )
    assert rows(aggregates.mean_then_mode(df, ["k"], "x", "c")) == [
        (1, 2.0, "a"),
        (1, 5.0, "c"),
    ]


def test_middle_bucket_includes_both_bounds(table):
    df = table([(v,) for v in (14.0, 15.0, 20.0, 21.0, None, math.nan)], "x double")
    assert (
        "".join(
            row[0]
            for row in df.select(
                bucketize_three_way("x", 15, 20, ("L", "M", "H"))
            ).collect()
        )
        == "LMMHLL"
    )


def test_equal_values_share_a_quantile_bucket(table):
    df = table([(v,) for v in (1, 1, 1, 1, 2, 3, 4, None)], "x int")
    bucketized_df = bucketize_by_quantile(df, "x", "band", (0.33, 0.75), "LMH")
    assert "".join(row.band for row in bucketized_df.collect()) == "LLLLMHHH"


def test_map_category_returns_null_for_unmapped_values(table):
    df = table([("Fog",), ("fog",), (None,)], "t string")
    assert df.select(map_category("t", {"Fog": "Average"})).collect() == [
        ("Average",),
        (None,),
        (None,),
    ]


def test_categories_are_sorted_in_given_order(table):
    df = table([("a",), ("z",), ("other",), (None,)], "c string")
    assert sort_by_category_order(df, "c", ["z", "m", "a"]).collect() == [
        (1, "z"),
        (3, "a"),
    ]


def test_first_row_label_selects_worst_or_best_category(table):
    data = [
        (1, 0, 1, "Good"),
        (1, 1, 0, "Bad"),
        (2, 2, 0, "Odd"),
        (2, 3, 1, "Bad"),
        (2, 4, 1, "Good"),
    ]
    df = table([*data, (None, 5, 1, "Bad")], "k int, id int, late int, c string")

    def collect_categories(worst_first):
        return [
            c
            for _, c in rows(
                assign_priority_category(
                    df, ["k"], "c", "late", worst_first, ["id"]
                ).select("id", "c")
            )
        ]

    assert collect_categories(["Bad", "Good"]) == ["Bad", "Bad", "Good", "Good", "Good"]
    assert collect_categories([]) == ["Good", "Good", "Odd", "Odd", "Odd"]
