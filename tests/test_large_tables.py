"""Test shuffle counts and partition sizing for operations on large tables."""

import math
import re

from haulcast import runtime
from haulcast.operators.dedupe import distinct_rows
from haulcast.plans.recipes import load_cleaned_tables
from haulcast.plans.trip_conditions import (
    average_distinct_traffic,
    get_distinct_traffic_readings,
)
from tests.support import parse_timestamp, data_dir, get_physical_plan, rows


def test_distinct_rows_scales_partition_count_with_input_size(table, monkeypatch):
    values = [0.0, -0.0, None, None, math.nan, -math.nan, 1.5, 1.5, 2.5]
    readings_df = runtime.materialize(table(enumerate(values), "id long, value double"))
    monkeypatch.setattr(
        runtime, "GROUPED_TASK_BYTES", runtime.estimate_input_bytes(readings_df) // 30
    )
    distinct_df = distinct_rows(readings_df, "id")
    assert (
        get_physical_plan(distinct_df).count("Exchange") == 1
        and distinct_df.rdd.getNumPartitions() > 30
    )
    assert distinct_df.columns == readings_df.columns and rows(
        distinct_df.select("id")
    ) == [(0,), (2,), (4,), (6,), (8,)]


def test_cumulative_sums_do_not_group_or_materialize_traffic_readings(
    spark, stored_plans, without_broadcasts
):
    trips, traffic = load_cleaned_tables(
        spark, data_dir("sf0.001"), ["truck_schedule", "traffic"]
    ).values()
    plan = get_physical_plan(average_distinct_traffic(trips, traffic))
    assert not stored_plans and not re.search(
        r"Exchange hashpartitioning.*previous#", plan
    )


def test_traffic_deduplication_and_previous_timestamp_share_one_shuffle(table):
    readings = [
        ("r", 0, 7.0, parse_timestamp(time))
        for time in ("01:00", "01:00", "02:00", "02:00", "02:00")
    ]
    distinct_df = get_distinct_traffic_readings(
        table(
            readings,
            "route_id string, accident int, no_of_vehicles double, datetime timestamp_ntz",
        )
    )
    assert get_physical_plan(distinct_df).count("Exchange") == 1
    assert rows(distinct_df.select("datetime", "previous")) == [
        (parse_timestamp("01:00"), None),
        (parse_timestamp("02:00"), parse_timestamp("01:00")),
    ]
