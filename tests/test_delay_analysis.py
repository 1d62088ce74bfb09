"""Compare the delay analysis and profiling jobs with pandas reference implementations."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from haulcast.operators.aggregates import cumulative_sums_as_of
from haulcast.plans import cleaning, delay_analysis, extracts, profiles
from tests.support import get_physical_plan, rows

INTERVAL_COLUMNS = ["departure_date", "estimated_arrival"]


@pytest.fixture(scope="module")
def read(rough_data):
    return lambda table_name: pd.read_parquet(f"{rough_data}/{table_name}.parquet")


@pytest.fixture(scope="module")
def sent(read):
    inserts = read("schedule_inserts")
    for column in INTERVAL_COLUMNS:
        text = inserts[column].str.extract(
            r"^(\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d)(?:\.\d+)?(?:[+-]\d\d:\d\d)?\Z"
        )[0]
        inserts[column] = pd.to_datetime(
            text, format="%Y-%m-%d %H:%M:%S", errors="coerce"
        )
    return inserts


@pytest.fixture(scope="module")
def trips(sent):
    ordered = sent.dropna(subset="row_index").sort_values(
        ["event_date", "batch_no", "insert_id"], na_position="first"
    )
    return ordered.drop_duplicates("row_index", keep="last").query("delay in [0, 1]")


@pytest.fixture(scope="module")
def traffic(read):
    readings = read("traffic")
    hour = readings["hour"].where(
        readings["hour"].between(0, 2359) & (readings["hour"] % 100 < 60)
    )
    return readings.assign(
        time=pd.to_datetime(readings["date"])
        + pd.to_timedelta(hour // 100 * 60 + hour % 100, "m")
    )


def assert_matches_pandas(df, expected: pd.DataFrame) -> None:
    actual = (
        df.toArrow()
        .to_pandas()
        .set_index(df.columns[: expected.index.nlevels])
        .sort_index()
    )
    assert list(actual.index) == list(expected.sort_index().index)
    np.testing.assert_allclose(
        actual.astype(float), expected.sort_index().astype(float), rtol=1e-9, atol=1e-12
    )


def compute_pairwise_stats(numeric_df: pd.DataFrame) -> pd.DataFrame:
    corr_matrix = numeric_df.corr()
    not_null = numeric_df.notna()
    stats = {
        (a, b): ((not_null[a] & not_null[b]).sum(), corr_matrix[a][b])
        for a, b in product(numeric_df, numeric_df)
    }
    return pd.DataFrame(stats).T


def test_cumulative_sums_include_ties_and_order_nulls_first(table):
    events = table(
        [("a", None, 1), ("a", 5, 10), ("a", 5, 100), ("b", 1, 1000)],
        "k string, t int, amount long",
    )
    probes = table(
        [("a", 4), ("a", 5), ("a", 5), ("b", 0), ("c", 9)], "k string, t int"
    )
    assert [
        row[2] for row in rows(cumulative_sums_as_of(probes, events, ["k"], "t"))
    ] == [1, 111, 111, None, None]


def test_delay_by_vehicle_count(spark, rough_data, trips, traffic):
    joined = trips.dropna(subset="route_id").merge(
        traffic.dropna(subset="no_of_vehicles"), on="route_id"
    )
    trip_readings = joined.query("departure_date < time < estimated_arrival")
    distinct = trip_readings.drop_duplicates(
        ["row_index", "no_of_vehicles", "accident"]
    )
    expected = distinct.groupby("no_of_vehicles")["delay"].agg(["size", "sum", "mean"])
    assert_matches_pandas(
        delay_analysis.delay_by_vehicle_count(spark, rough_data), expected
    )


def test_delay_by_driver_traits(spark, rough_data, read, trips):
    drivers = (
        read("drivers")
        .drop(columns="row_id")
        .drop_duplicates()
        .dropna(subset="vehicle_no")
    )
    joined = trips.merge(drivers, left_on="truck_id", right_on="vehicle_no")
    numeric_traits = {
        "ratings": joined["ratings"],
        "speed": np.floor(joined["average_speed_mph"]),
    }
    group_keys = {
        name: values.map("{:.0f}".format, na_action="ignore")
        for name, values in numeric_traits.items()
    }
    aggregations = {"delay": ["size", "sum", "mean"], "average_speed_mph": "mean"}
    group_keys["driving_style"] = joined["driving_style"]
    expected = pd.concat(
        {
            name: joined.groupby(key).agg(aggregations)
            for name, key in group_keys.items()
        }
    )
    assert_matches_pandas(
        delay_analysis.delay_by_driver_traits(spark, rough_data), expected
    )


def test_delay_factor_correlations(spark, rough_data, read):
    training_trips = read("training_trips")
    category_lookup = read("weather_categories").set_index("description")["category"]
    bin_edges = [
        -np.inf,
        *training_trips["avg_no_of_vehicles"].quantile([0.33, 0.66]),
        np.inf,
    ]
    numeric_df = training_trips[["load_capacity_pounds", "delay", "distance"]].assign(
        traffic_class=pd.cut(
            training_trips["avg_no_of_vehicles"], bin_edges, labels=[1, 2, 0]
        ).astype(float),
        weather_category=training_trips["route_description"]
        .map(category_lookup)
        .rank(method="dense"),
    )
    assert_matches_pandas(
        delay_analysis.delay_factor_correlations(spark, rough_data),
        compute_pairwise_stats(numeric_df),
    )


def test_vehicle_correlations(spark, rough_data, read):
    numeric_df = read("trucks")[["truck_age", "load_capacity_pounds", "mileage_mpg"]]
    assert_matches_pandas(
        profiles.vehicle_correlations(spark, rough_data),
        compute_pairwise_stats(numeric_df),
    )


def test_large_table_summaries(spark, rough_data, read, sent):
    duration_hours = (
        sent["estimated_arrival"] - sent["departure_date"]
    ).dt.total_seconds() / 3600
    tables = {
        "traffic": read("traffic")[["no_of_vehicles", "accident"]],
        "schedule_inserts": sent[["delay"]].assign(trip_duration=duration_hours),
        "routes_weather": read("routes_weather")[
            ["temp", "wind_speed", "humidity", "pressure"]
        ],
    }
    expected = pd.concat(
        {name: numeric_df.describe().T for name, numeric_df in tables.items()}
    )
    assert_matches_pandas(profiles.large_table_summaries(spark, rough_data), expected)


def test_route_length_by_outcome_counts_trips_with_nulls_in_other_columns(
    spark, rough_data, read
):
    joined = (
        read("truck_schedule")
        .dropna(subset="route_id")
        .merge(read("routes"), on="route_id")
    )
    expected = joined.groupby("delay").agg(
        {"route_id": "size", "distance": "mean", "average_hours": "mean"}
    )
    assert_matches_pandas(
        delay_analysis.route_length_by_outcome(spark, rough_data), expected
    )


def test_natural_key_checks_include_traffic_table(spark, rough_data, traffic):
    checks = {
        row.table_name: row
        for row in profiles.natural_key_checks(spark, rough_data).collect()
    }
    keys = traffic[["route_id", "time"]].dropna()
    assert len(checks) == 7
    assert checks["traffic"].rows_without_key == len(traffic) - len(keys)
    assert checks["traffic"].repeated_rows == keys.duplicated().sum()


@pytest.mark.parametrize(
    "job, pushed",
    [
        (
            extracts.accidents_in_heavy_traffic,
            "GreaterThanOrEqual(no_of_vehicles,2000.0)",
        ),
        (delay_analysis.high_traffic_readings, "GreaterThan(no_of_vehicles,"),
        (cleaning.clean_city_weather, "LessThanOrEqual(pressure,"),
    ],
)
def test_threshold_filters_are_pushed_down_to_parquet_scan(
    spark, rough_data, job, pushed
):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    assert (
        pushed
        in get_physical_plan(job(spark, rough_data)).partition("PushedFilters")[2]
    )
