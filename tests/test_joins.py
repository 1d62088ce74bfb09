from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from haulcast.functions.timestamps import HOUR, SECOND
from haulcast.operators import skew, time_joins
from haulcast.operators.joins import complete_case_join, equi_join
from tests.support import parse_timestamp, get_physical_plan, rows

INTERVAL_COLUMNS = ("start", "end")
INTERVALS_SCHEMA = "id int, k string, start timestamp_ntz, end timestamp_ntz"
READINGS_SCHEMA = "k string, time timestamp_ntz, v int"


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 1 and another third have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE int(id) END AS k"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(
    table, lopsided, without_broadcasts, how, nulls_match
):
    right = table(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (-5, "e")], "key bigint, v string"
    )
    salted = equi_join(
        lopsided, right, {"k": "key"}, how, nulls_match=nulls_match, rows_per_task=100
    )
    assert skew.SALT_COL in get_physical_plan(salted)
    unsalted = lopsided.join(
        right, expr("k <=> key" if nulls_match else "k = key"), how
    ).drop("key")
    assert salted.columns == unsalted.columns
    assert rows(salted) == rows(unsalted)


def test_broadcast_join_is_not_salted(table, lopsided):
    joined = equi_join(
        lopsided, table([(1, "a")], "k int, v string"), ["k"], rows_per_task=100
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        joined
    ) and skew.SALT_COL not in get_physical_plan(joined)


def test_salting_splits_hot_keys_within_rows_per_task_limit(lopsided):
    hot_keys = skew.find_hot_keys(lopsided, ["k"], rows_per_task=100)
    assert {row[0] for row in hot_keys.collect()} == {1, None}
    bucket_sizes = (
        skew.add_salt(lopsided, ["k"], hot_keys).groupBy("k", skew.SALT_COL).count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] <= 100
    assert skew.find_hot_keys(lopsided, ["id"], rows_per_task=100) is None


def test_conflicting_column_names_are_suffixed(table):
    joined = equi_join(
        table([(1, "l")], "k int, v string"),
        table([(1, "r")], "k int, v string"),
        ["k"],
        suffix="_2",
    )
    assert (joined.columns, rows(joined)) == (["k", "v", "v_2"], [(1, "l", "r")])


def test_complete_case_join_drops_rows_with_missing_values_on_either_side(table):
    left = table([(1, 1.0), (2, float("nan")), (3, 1.0), (4, 1.0)], "k int, x double")
    right = table([(1, "a"), (2, "b"), (3, None)], "k int, t string")
    assert rows(complete_case_join(left, right, ["k"])) == [(1, 1.0, "a")]


def test_explode_time_grid_drops_empty_intervals_unless_keep_empty(table):
    intervals = table(
        [
            (1, "r", parse_timestamp("09:00"), parse_timestamp("08:59")),
            (2, "r", None, parse_timestamp("09:00")),
        ],
        INTERVALS_SCHEMA,
    )
    assert time_joins.explode_time_grid(intervals, INTERVAL_COLUMNS, HOUR).count() == 0
    exploded = time_joins.explode_time_grid(
        intervals, INTERVAL_COLUMNS, HOUR, keep_empty=True
    )
    assert rows(exploded.select("id", "slot")) == [(1, None), (2, None)]


@pytest.fixture(scope="module")
def hourly(table):
    return table(
        [("r", parse_timestamp("00:00") + hour * HOUR, hour) for hour in range(48)],
        READINGS_SCHEMA,
    )


def collect_matched_values(joined):
    return [value for (value,) in rows(joined.select("v"))]


def test_snapped_grid_join_expands_interval_to_grid_boundaries(table, hourly):
    intervals = table(
        [
            (1, "r", parse_timestamp("07:00"), parse_timestamp("13:10")),
            (1, "r", parse_timestamp("08:00"), parse_timestamp("14:00")),
        ],
        INTERVALS_SCHEMA,
    )
    assert collect_matched_values(
        time_joins.snapped_grid_join(
            intervals, hourly, ["k"], INTERVAL_COLUMNS, "time", 6 * HOUR
        )
    ) == [6, 12, 18]


def test_anchored_grid_join_steps_from_exact_interval_start(table, hourly):
    intervals = table(
        [
            (1, "r", parse_timestamp("05:20"), parse_timestamp("07:20")),
            (2, "r", parse_timestamp("10:00"), parse_timestamp("11:59")),
        ],
        INTERVALS_SCHEMA,
    )
    assert collect_matched_values(
        time_joins.anchored_grid_join(
            intervals, hourly, ["k"], INTERVAL_COLUMNS, "time", HOUR
        )
    ) == [10, 11]


def test_very_long_interval_matches_all_readings_without_exploding_full_range(
    table, hourly
):
    intervals = table(
        [
            (
                1,
                "r",
                parse_timestamp("1900-01-01 00:00"),
                parse_timestamp("9999-12-31 00:00"),
            ),
            (2, "r", parse_timestamp("05:00"), None),
        ],
        INTERVALS_SCHEMA,
    )
    grid_joined = time_joins.anchored_grid_join(
        intervals, hourly, ["k"], INTERVAL_COLUMNS, "time", SECOND
    )
    interval_joined = time_joins.interval_join(
        intervals, hourly, ["k"], INTERVAL_COLUMNS, "time", closed=False, bucket=SECOND
    )
    assert (
        collect_matched_values(grid_joined)
        == collect_matched_values(interval_joined)
        == list(range(48))
    )
    assert (
        time_joins.anchored_grid_join(
            intervals, hourly.filter("v < 0"), ["k"], INTERVAL_COLUMNS, "time", SECOND
        ).count()
        == 0
    )


def test_exploded_intervals_are_never_broadcast(table, hourly):
    intervals = table(
        [(1, "r", parse_timestamp("00:00"), parse_timestamp("2020-01-01 00:00"))],
        INTERVALS_SCHEMA,
    )
    assert "Broadcast" not in get_physical_plan(
        time_joins.anchored_grid_join(
            intervals, hourly, ["k"], INTERVAL_COLUMNS, "time", HOUR
        )
    )
    assert "Broadcast" not in get_physical_plan(
        time_joins.interval_join(
            intervals, hourly, ["k"], INTERVAL_COLUMNS, "time", closed=True
        )
    )


def test_time_of_day_join_does_not_wrap_around_midnight(table, hourly):
    intervals = table(
        [
            (1, "r", parse_timestamp("22:00"), parse_timestamp("2019-01-02 03:00")),
            (2, "r", parse_timestamp("07:00"), parse_timestamp("2019-01-02 09:00")),
        ],
        INTERVALS_SCHEMA,
    )
    assert collect_matched_values(
        time_joins.time_of_day_join(intervals, hourly, ["k"], INTERVAL_COLUMNS, "time")
    ) == [7, 8, 9]


def test_nearest_hour_join_does_not_fall_back_to_other_hours(table, hourly):
    events = table(
        [
            (1, "r", parse_timestamp("02:30"), None),
            (2, "r", parse_timestamp("05:10"), None),
        ],
        INTERVALS_SCHEMA,
    )
    joined = time_joins.nearest_hour_join(
        events, hourly.filter("v != 5"), ["k"], "start", "time", "left"
    )
    assert collect_matched_values(joined) == [None, 2]


TIMES = st.none() | st.integers(-60, 60).map(
    lambda step: parse_timestamp("1970-01-01 00:00") + step * timedelta(minutes=30)
)
KEYS = st.sampled_from(["a", "a", "b", None])


@given(
    spans=st.lists(st.tuples(KEYS, TIMES, TIMES), min_size=10, max_size=25),
    readings=st.lists(st.tuples(KEYS, TIMES), min_size=20, max_size=50),
    closed=st.booleans(),
    bucket=st.sampled_from([HOUR, 7 * HOUR]),
)
def test_interval_join_matches_brute_force(table, spans, readings, closed, bucket):
    readings += [(key, bound) for key, *bounds in spans for bound in bounds]
    expected = [
        (i, j)
        for i, (key, start, end) in enumerate(spans)
        for j, (reading_key, time) in enumerate(readings)
        if None not in (key, start, end, time) and key == reading_key
        if (start <= time <= end if closed else start < time < end)
    ]
    left = table([(i, *span) for i, span in enumerate(spans)], INTERVALS_SCHEMA)
    right = table(
        [(*reading, j) for j, reading in enumerate(readings)], READINGS_SCHEMA
    )
    joined = time_joins.interval_join(
        left, right, ["k"], INTERVAL_COLUMNS, "time", closed=closed, bucket=bucket
    )
    assert rows(joined.select("id", "v")) == expected
