"""Jobs that join trips to vehicle, route, weather and traffic data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from haulcast.functions.timestamps import DAY, HOUR
from haulcast.operators import time_joins
from haulcast.operators.joins import complete_case_join, equi_join
from haulcast.plans.recipes import (
    TRIP_SPAN,
    WEATHER_STEP,
    load_cleaned_tables,
    deduplicate_by_natural_key,
    aggregate_traffic,
    with_reading_time,
)
from haulcast.plans.trip_features import add_endpoint_weather
from haulcast.schemas import ROW_ID, WEATHER_MEASURES
from haulcast.sources.tables import read_table


def trips_with_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join trips to their vehicle details, dropping trips with no matching vehicle."""
    return equi_join(
        _read_trips(spark, data_dir),
        _read_lookup(spark, data_dir, "trucks"),
        ["truck_id"],
    )


def trips_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join trips to each driver assigned to their vehicle. Driver columns are null if there is no match."""
    drivers = deduplicate_by_natural_key(
        read_table(spark, data_dir, "drivers"), "drivers"
    )
    return equi_join(
        _read_trips(spark, data_dir),
        drivers,
        {"truck_id": "vehicle_no"},
        "left",
        suffix="_driver",
    )


def complete_trips_with_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to their routes, keeping only rows with no missing values on either side."""
    return complete_case_join(
        _read_trips(spark, data_dir),
        _read_lookup(spark, data_dir, "routes"),
        ["route_id"],
    )


def endpoint_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add origin weather at departure and destination weather at arrival, null if the hour has no complete reading."""
    trips_with_routes = equi_join(
        _read_trips(spark, data_dir),
        _read_lookup(spark, data_dir, "routes"),
        ["route_id"],
    )
    return add_endpoint_weather(
        trips_with_routes,
        with_reading_time(read_table(spark, data_dir, "city_weather")),
        "left",
    )


def departure_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to the route weather readings from its departure day."""
    return time_joins.same_day_join(
        _read_trips(spark, data_dir),
        _read_route_weather(spark, data_dir),
        ["route_id"],
        "departure_date",
        "date",
    )


def weather_at_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route weather at each 6-hour boundary from a trip's departure (rounded down) to arrival (rounded up)."""
    joined = time_joins.snapped_grid_join(
        _read_trips(spark, data_dir),
        _read_route_weather(spark, data_dir),
        ["route_id"],
        TRIP_SPAN,
        "date",
        WEATHER_STEP,
    )
    return joined.select(ROW_ID, "route_id", time_joins.SLOT_COL, *WEATHER_MEASURES)


def weather_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to the route weather readings between its departure and arrival, inclusive."""
    trips = _read_trips(spark, data_dir)
    readings = _read_route_weather(spark, data_dir)
    return time_joins.interval_join(
        trips, readings, ["route_id"], TRIP_SPAN, "date", closed=True, bucket=DAY
    )


def hourly_trip_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic on each trip's route at one-hour intervals from its departure until its arrival."""
    joined = time_joins.anchored_grid_join(
        _read_trips(spark, data_dir),
        _read_aggregated_traffic(spark, data_dir),
        ["route_id"],
        TRIP_SPAN,
        "datetime",
        HOUR,
    )
    return joined.select(
        ROW_ID,
        "route_id",
        time_joins.SLOT_COL,
        "n_readings",
        "total_vehicles",
        "accident",
    )


def traffic_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the traffic readings strictly between each trip's departure and arrival."""
    joined = time_joins.interval_join(
        _read_trips(spark, data_dir),
        _read_aggregated_traffic(spark, data_dir),
        ["route_id"],
        TRIP_SPAN,
        "datetime",
        closed=False,
    )
    return joined.groupBy(ROW_ID).agg(
        expr("sum(n_readings) AS n_readings"),
        expr("try_divide(sum(total_vehicles), sum(n_readings)) AS avg_no_of_vehicles"),
        expr("max(accident) AS accident"),
    )


def departure_day_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to the traffic on its departure day, between its departure and arrival times of day."""
    return time_joins.time_of_day_join(
        _read_trips(spark, data_dir),
        _read_aggregated_traffic(spark, data_dir),
        ["route_id"],
        TRIP_SPAN,
        "datetime",
    )


def build_departure_day_conditions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join cleaned trips to their route, vehicle and drivers, and to the weather and traffic on their departure day.

    A trip has a row for each combination of a weather ``date`` on that day and a traffic ``datetime`` between its
    departure and arrival times of day. Traffic readings with the same timestamp are aggregated into one row.
    """
    trips = joined = tables["truck_schedule"]
    for table, join_keys in (
        ("routes", ["route_id"]),
        ("trucks", ["truck_id"]),
        ("drivers", {"truck_id": "vehicle_no"}),
    ):
        joined = equi_join(
            joined,
            deduplicate_by_natural_key(tables[table], table).drop(ROW_ID),
            join_keys,
            skew_probe=trips,
        )
    weather = deduplicate_by_natural_key(
        tables["routes_weather"], "routes_weather"
    ).drop(ROW_ID)
    joined = time_joins.same_day_join(
        joined, weather, ["route_id"], "departure_date", "date", skew_probe=trips
    )
    traffic = aggregate_traffic(tables["traffic"])
    return time_joins.time_of_day_join(
        joined, traffic, ["route_id"], TRIP_SPAN, "datetime", skew_probe=trips
    )


def departure_day_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalised view of each trip and its departure-day conditions from the cleaned tables."""
    table_names = (
        "truck_schedule",
        "routes",
        "trucks",
        "drivers",
        "routes_weather",
        "traffic",
    )
    return build_departure_day_conditions(
        load_cleaned_tables(spark, data_dir, table_names)
    )


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "truck_schedule")


def _read_lookup(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return deduplicate_by_natural_key(read_table(spark, data_dir, table), table).drop(
        ROW_ID
    )


def _read_route_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_lookup(spark, data_dir, "routes_weather").select(
        "route_id", "date", *WEATHER_MEASURES
    )


def _read_aggregated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_traffic(with_reading_time(read_table(spark, data_dir, "traffic")))
