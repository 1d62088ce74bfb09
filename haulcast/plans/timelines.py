"""Jobs that parse, round and extract fields from the timestamps of trips and readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from haulcast.functions import timestamps as times
from haulcast.operators.time_joins import SLOT_COL, explode_time_grid
from haulcast.plans.recipes import TRIP_SPAN, WEATHER_STEP, with_reading_time
from haulcast.schemas import ROW_ID
from haulcast.sources.tables import read_table

_ENDPOINT_COLUMNS = dict(zip(("departure", "arrival"), TRIP_SPAN))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize schedule insert times to whole-second wall-clock timestamps and strings, and count invalid values."""
    parsed_df = _read_insert_times(spark, data_dir).withColumns(
        _convert_endpoints("ts", times.parse_timestamp)
    )
    invalid_count_expr = " + ".join(
        f"int({column} IS NOT NULL AND {endpoint}_ts IS NULL)"
        for endpoint, column in _ENDPOINT_COLUMNS.items()
    )
    formatted_columns = {
        f"{endpoint}_text": times.format_timestamp(f"{endpoint}_ts")
        for endpoint in _ENDPOINT_COLUMNS
    }
    return parsed_df.withColumns(
        {**formatted_columns, "n_invalid": expr(invalid_count_expr)}
    ).drop(*TRIP_SPAN)


def parsed_insert_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse schedule insert times as timestamps, preserving fractional seconds. Invalid strings become null."""
    parsed_columns = _convert_endpoints(
        "ts", lambda column: times.parse_timestamp(column, keep_fraction=True)
    )
    return (
        _read_insert_times(spark, data_dir).withColumns(parsed_columns).drop(*TRIP_SPAN)
    )


def wall_clock_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip UTC offsets from schedule insert time strings, for systems that cannot parse offsets."""
    stripped_columns = _convert_endpoints(
        "text", lambda column: times.strip_offset(column, keep_fraction=True)
    )
    return (
        _read_insert_times(spark, data_dir)
        .withColumns(stripped_columns)
        .drop(*TRIP_SPAN)
    )


def formatted_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each trip's departure and arrival as strings with second precision."""
    return _read_trip_times(spark, data_dir).withColumns(
        _convert_endpoints("text", times.format_timestamp)
    )


def trip_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trip's departure and arrival to microseconds since midnight."""
    return _read_trip_times(spark, data_dir).withColumns(
        _convert_endpoints("clock_micros", times.time_of_day)
    )


def trip_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round departures down and arrivals up to the 6-hour boundaries at which route weather is reported."""
    departure, arrival = TRIP_SPAN
    window_start = times.floor_time(departure, WEATHER_STEP)
    window_end = times.ceil_time(arrival, WEATHER_STEP)
    return _read_trip_times(spark, data_dir).withColumns(
        {"first_mark": window_start, "last_mark": window_end}
    )


def trip_nearest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each trip's departure and arrival to the nearest hour, for city weather lookups."""
    return _read_trip_times(spark, data_dir).withColumns(
        _convert_endpoints("hour", times.round_time)
    )


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's planned duration in hours. The value is negative if arrival precedes departure."""
    return _read_trip_times(spark, data_dir).withColumn(
        "duration_hours", times.duration_hours(*TRIP_SPAN)
    )


def overnight_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``is_midnight`` flag that is 1 if a trip's departure and arrival dates differ."""
    return _read_trip_times(spark, data_dir).withColumn(
        "is_midnight", times.crosses_midnight(*TRIP_SPAN)
    )


def trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each trip into one row per hourly slot. A trip with no slots yields one row with a null slot."""
    return explode_time_grid(
        _read_trip_times(spark, data_dir), TRIP_SPAN, times.HOUR, keep_empty=True
    ).select(ROW_ID, SLOT_COL)


def city_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each city weather reading, or null if its date or hour is missing or invalid."""
    return with_reading_time(read_table(spark, data_dir, "city_weather")).select(
        ROW_ID, "city_id", "datetime"
    )


def departure_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day, hour, weekday and month of each trip's departure."""
    return (
        _read_trip_times(spark, data_dir)
        .withColumns(times.calendar_parts("departure_date"))
        .drop(*TRIP_SPAN)
    )


def _convert_endpoints(
    suffix: str, convert: Callable[[str], Column]
) -> dict[str, Column]:
    return {
        f"{endpoint}_{suffix}": convert(column)
        for endpoint, column in _ENDPOINT_COLUMNS.items()
    }


def _read_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "truck_schedule").select(ROW_ID, *TRIP_SPAN)


def _read_insert_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per insert. Redelivered inserts are exact duplicates, so ``distinct`` removes them."""
    return (
        read_table(spark, data_dir, "schedule_inserts")
        .select("insert_id", *TRIP_SPAN)
        .distinct()
    )
