import pytest
from haulcast.plans import trip_conditions, trip_joins
from haulcast.plans.trip_conditions import average_distinct_traffic
from haulcast.schemas import TABLE_COLUMNS, WEATHER_MEASURES, to_ddl
from tests.support import parse_timestamp, rows

TRIPS_SCHEMA = to_ddl(TABLE_COLUMNS["truck_schedule"])
TRAFFIC_SCHEMA = (
    "route_id string, datetime timestamp_ntz, no_of_vehicles double, accident int"
)


def test_traffic_average_deduplicates_vehicle_counts_within_trip(table):
    counts = [
        ("00:00", 10),
        ("00:30", 10),
        ("01:00", 10),
        ("01:00", 40),
        ("01:30", 40),
        ("02:00", 99),
    ]
    traffic = table(
        [("r", parse_timestamp(time), count, 0) for time, count in counts],
        TRAFFIC_SCHEMA,
    )
    means = average_distinct_traffic(
        table(
            [(1, 7, "r", parse_timestamp("00:00"), parse_timestamp("02:00"), 0)],
            TRIPS_SCHEMA,
        ),
        traffic,
    )
    assert rows(means.select("no_of_vehicles")) == [(25.0,)]


def test_join_row_count_is_independent_of_sensor_count(table, monkeypatch):
    join_row_counts = []
    original_join = trip_conditions.interval_join

    def join_spy(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(trip_conditions, "interval_join", join_spy)
    trips = table(
        [
            (
                hour,
                7,
                "r",
                parse_timestamp(f"{hour:02}:00"),
                parse_timestamp("23:00"),
                0,
            )
            for hour in range(10)
        ],
        TRIPS_SCHEMA,
    )
    for num_sensors in (3, 30):
        traffic_rows = [
            ("r", parse_timestamp(f"{hour:02}:00"), (n + 1) * hour**2 % 97, 0)
            for hour in range(24)
            for n in range(num_sensors)
        ]
        average_distinct_traffic(trips, table(traffic_rows, TRAFFIC_SCHEMA))
    assert join_row_counts == [sum(22 - hour for hour in range(10))] * 2


@pytest.fixture(scope="module")
def small_carrier(table):
    """Return synthetic cleaned tables with an on-time day trip, a delayed night trip and a trip with an unknown truck ID."""
    measures_ddl = to_ddl(
        {name: TABLE_COLUMNS["city_weather"][name] for name in WEATHER_MEASURES}
    )
    midnight = parse_timestamp("2019-01-02 00:00")
    one_am = parse_timestamp("2019-01-02 01:00")

    def make_weather_df(location_col: str, time_col: str, readings: list[tuple]):
        data = [
            (row_id, location_id, timestamp, temp, 1, description, 0, 50, 9, 1000)
            for row_id, (location_id, timestamp, temp, description) in enumerate(
                readings
            )
        ]
        return table(
            data,
            f"row_id long, {location_col} string, {time_col} timestamp_ntz, {measures_ddl}",
        )

    rows_by_table = {
        "truck_schedule": [
            (0, 1, "r", parse_timestamp("05:00"), parse_timestamp("07:20"), 0),
            (1, 2, "s", parse_timestamp("22:00"), one_am, 1),
            (2, 9, "r", parse_timestamp("05:00"), parse_timestamp("07:00"), 1),
        ],
        "trucks": [
            (0, 1, 4, 1000, 20, "gas"),
            (1, 2, 6, 3000, 15, "diesel"),
            (2, 1, 4, 1000, 99, "gas"),
        ],
        "drivers": [
            (vehicle, f"d{vehicle}", "A", "female", 40, 9, "proactive", 7, vehicle, 55)
            for vehicle in (1, 2)
        ],
        "routes": [(0, "r", "x", "y", 100, 2), (1, "s", "y", "x", 300, 3)],
        "weather_categories": [("Sun", "Good"), ("Fog", "Bad")],
    }
    route_weather_rows = [
        ("r", parse_timestamp("00:00"), 10, "Fog"),
        ("r", parse_timestamp("06:00"), 20, "Sun"),
        ("r", parse_timestamp("12:00"), 60, "Sun"),
    ]
    route_weather_rows += [
        ("s", parse_timestamp("18:00"), 30, "Sun"),
        ("s", midnight, 50, "Fog"),
    ]
    city_weather_rows = [
        ("x", parse_timestamp("05:00"), 1, "Sun"),
        ("y", parse_timestamp("07:00"), 2, "Sun"),
    ]
    city_weather_rows += [
        ("y", parse_timestamp("22:00"), 3, "Fog"),
        ("x", one_am, 4, "Fog"),
    ]
    traffic_rows = [
        ("r", parse_timestamp("05:00"), 10, 0),
        ("r", parse_timestamp("06:00"), 20, 0),
        ("r", parse_timestamp("06:00"), 60, 0),
    ]
    traffic_rows += [
        ("r", parse_timestamp("09:00"), 999, 1),
        ("s", parse_timestamp("23:00"), 500, 1),
    ]
    return {
        name: table(data, to_ddl(TABLE_COLUMNS[name]))
        for name, data in rows_by_table.items()
    } | {
        "routes_weather": make_weather_df("route_id", "date", route_weather_rows),
        "city_weather": make_weather_df("city_id", "datetime", city_weather_rows),
        "traffic": table(traffic_rows, TRAFFIC_SCHEMA),
    }


def test_trip_conditions_match_hand_computed_values(small_carrier):
    columns = (
        "truck_id",
        "traffic_class",
        "traffic_class_code",
        "weather_category",
        "weather_category_code",
        "distance",
    )
    assert rows(
        trip_conditions.build_trip_conditions(small_carrier).select(
            *columns, "load_capacity_pounds"
        )
    ) == [
        (1, "Low", 1, "Good", 1, -1.0, pytest.approx(-(0.5**0.5))),
        (2, "High", 0, "Bad", 0, 1.0, pytest.approx(2**0.5)),
    ]


def test_departure_day_conditions_match_hand_computed_values(small_carrier):
    conditions_df = trip_joins.build_departure_day_conditions(small_carrier)
    expected = [
        ("d1", temp, *traffic)
        for temp in (10.0, 20.0, 60.0)
        for traffic in ((1, 10.0), (2, 80.0))
    ]
    assert (
        rows(conditions_df["driver_id", "temp", "n_readings", "total_vehicles"])
        == expected
    )
