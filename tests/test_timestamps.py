from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from haulcast.functions import timestamps as times
from tests.support import parse_timestamp


def evaluate(table, values, dtype, expression):
    return [
        row[0]
        for row in table([(value,) for value in values], f"x {dtype}")
        .select(expression)
        .collect()
    ]


def test_parsing_truncates_fractional_seconds_and_ignores_utc_offset(table):
    strings = [
        "2019-01-01 07:00:00.9+05:00",
        "2019-01-01 07:00:00-06:00",
        "2019-01-01 07:00:00.123456789",
    ]
    assert (
        evaluate(table, strings, "string", times.parse_timestamp("x"))
        == [parse_timestamp("07:00")] * 3
    )
    with_fraction = [
        parse_timestamp("07:00:00.9"),
        parse_timestamp("07:00"),
        parse_timestamp("07:00:00.123456"),
    ]
    assert (
        evaluate(
            table, strings, "string", times.parse_timestamp("x", keep_fraction=True)
        )
        == with_fraction
    )
    assert (
        evaluate(table, strings, "string", times.strip_offset("x"))
        == ["2019-01-01 07:00:00"] * 3
    )


def test_malformed_strings_parse_to_null(table):
    # Synthetic inputs, each invalid in exactly one way.
    malformed = [
        None,
        "",
        "soon",
        " 2019-01-01 07:00:00",
        "2019-01-01 07:00:00\n",
        "2019-01-01T07:00:00",
        "2019-01-01 07:00",
        "2019-01-01 07:00:00.",
        "2019-01-01 07:00:00+0500",
        "2019-02-30 07:00:00",
        "2019-01-01 24:00:00",
        "2019-01-01 07:00:60",
        "0000-01-01 07:00:00",
    ]
    assert evaluate(table, malformed, "string", times.parse_timestamp("x")) == [
        None
    ] * len(malformed)


def test_strict_parsing_raises_on_malformed_input_but_allows_null(table):
    strict_expr = times.parse_timestamp("x", strict=True)
    assert evaluate(table, [None, "2019-01-01 07:00:00"], "string", strict_expr) == [
        None,
        parse_timestamp("07:00"),
    ]
    with pytest.raises(PySparkException, match="not a timestamp: soon"):
        evaluate(table, ["soon"], "string", strict_expr)


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(table):
    parsed = times.parse_timestamp("x", keep_fraction=True)
    strings = ["2019-03-10 02:30:00.5"]
    assert evaluate(table, strings, "string", times.format_timestamp(parsed)) == [
        "2019-03-10 02:30:00"
    ]
    assert evaluate(table, strings, "string", times.floor_time(parsed, times.HOUR)) == [
        parse_timestamp("2019-03-10 02:00")
    ]


def test_combine_date_hhmm_returns_null_for_invalid_times(table):
    hhmm_values = [0, 100, 2330, 2359, 2400, 975, -100, None]
    df = table(
        [(date(2019, 1, 1), hhmm) for hhmm in hhmm_values] + [(None, 700)],
        "day date, hour int",
    )
    result = [
        row[0] for row in df.select(times.combine_date_hhmm("day", "hour")).collect()
    ]
    assert (
        result
        == [
            parse_timestamp("00:00"),
            parse_timestamp("01:00"),
            parse_timestamp("23:30"),
            parse_timestamp("23:59"),
        ]
        + [None] * 5
    )


def test_round_time_rounds_half_to_even(table):
    values = [
        parse_timestamp("00:30"),
        parse_timestamp("01:30"),
        parse_timestamp("02:30:00.000001"),
        None,
    ]
    assert evaluate(table, values, "timestamp_ntz", times.round_time("x")) == [
        parse_timestamp("00:00"),
        parse_timestamp("02:00"),
        parse_timestamp("03:00"),
        None,
    ]


def test_ceil_time_leaves_boundary_timestamps_unchanged(table):
    ceil_expr = times.ceil_time("x", 6 * times.HOUR)
    assert evaluate(
        table,
        [parse_timestamp("06:00"), parse_timestamp("06:00:01")],
        "timestamp_ntz",
        ceil_expr,
    ) == [parse_timestamp("06:00"), parse_timestamp("12:00")]


@given(
    values=st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
        min_size=1,
        max_size=30,
    ),
    step=st.sampled_from(
        [timedelta(seconds=1), timedelta(minutes=15), timedelta(hours=6)]
    ),
)
def test_floor_ceil_and_round_match_pandas(table, values, step):
    for spark_fn, pandas_method in (
        (times.floor_time, "floor"),
        (times.ceil_time, "ceil"),
        (times.round_time, "round"),
    ):
        expected = getattr(pd.DatetimeIndex(values), pandas_method)(step)
        assert evaluate(table, values, "timestamp_ntz", spark_fn("x", step)) == list(
            expected
        )


def test_duration_hours_and_crosses_midnight(table):
    intervals = [
        (parse_timestamp("23:00"), parse_timestamp("2019-01-02 00:00")),
        (parse_timestamp("09:30"), parse_timestamp("08:00")),
        (None, parse_timestamp("08:00")),
    ]
    df = table(intervals, "a timestamp_ntz, b timestamp_ntz")
    result = df.select(
        times.duration_hours("a", "b"), times.crosses_midnight("a", "b")
    ).collect()
    assert result == [(1.0, 1), (-1.5, 0), (None, None)]


def test_rejects_non_positive_step(spark):
    with pytest.raises(ValueError, match="positive"):
        times.floor_time("x", timedelta(0))
