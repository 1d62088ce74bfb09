"""DuckDB reference queries for the jobs in ``timelines``."""

from haulcast.plans import recipes_sql as tables

_TRIP_TIME_COLUMNS = "row_id, departure_date, estimated_arrival"


def _strip_utc_offset(expr: str) -> str:
    is_valid = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?([+-]\d\d:\d\d)?')"
    return rf"if({is_valid}, regexp_replace({expr}, '[+-]\d\d:\d\d$', ''), NULL)"


def parse_timestamp_seconds(expr: str) -> str:
    """Return SQL that parses a timestamp string, dropping fractional seconds and the UTC offset. Invalid strings become null."""
    return f"try_strptime(left({_strip_utc_offset(expr)}, 19), '%Y-%m-%d %H:%M:%S')"


NORMALIZE_TIMESTAMPS = f"""
SELECT DISTINCT insert_id,
    {parse_timestamp_seconds("departure_date")} AS departure_ts,
    {parse_timestamp_seconds("estimated_arrival")} AS arrival_ts,
    strftime(departure_ts, '%Y-%m-%d %H:%M:%S') AS departure_text,
    strftime(arrival_ts, '%Y-%m-%d %H:%M:%S') AS arrival_text,
    (departure_date IS NOT NULL AND departure_ts IS NULL)::INTEGER
        + (estimated_arrival IS NOT NULL AND arrival_ts IS NULL)::INTEGER AS n_invalid
FROM schedule_inserts
"""

PARSED_INSERT_TIMES = f"""
SELECT DISTINCT insert_id,
    try_cast({_strip_utc_offset("departure_date")} AS TIMESTAMP) AS departure_ts,
    try_cast({_strip_utc_offset("estimated_arrival")} AS TIMESTAMP) AS arrival_ts
FROM schedule_inserts
"""

WALL_CLOCK_STRINGS = f"""
SELECT DISTINCT insert_id,
    {_strip_utc_offset("departure_date")} AS departure_text, {_strip_utc_offset("estimated_arrival")} AS arrival_text
FROM schedule_inserts
"""

FORMATTED_TRIP_TIMES = f"""
SELECT {_TRIP_TIME_COLUMNS},
    strftime(departure_date, '%Y-%m-%d %H:%M:%S') AS departure_text,
    strftime(estimated_arrival, '%Y-%m-%d %H:%M:%S') AS arrival_text
FROM truck_schedule
"""

TRIP_CLOCK_TIMES = f"""
SELECT {_TRIP_TIME_COLUMNS},
    epoch_us(departure_date::TIME) AS departure_clock_micros, epoch_us(estimated_arrival::TIME) AS arrival_clock_micros
FROM truck_schedule
"""

TRIP_WEATHER_WINDOWS = f"""
SELECT {_TRIP_TIME_COLUMNS},
    {tables.floor_to_six_hours("departure_date")} AS first_mark, {tables.ceil_to_six_hours("estimated_arrival")} AS last_mark
FROM truck_schedule
"""

TRIP_NEAREST_HOURS = f"""
SELECT {_TRIP_TIME_COLUMNS},
    {tables.round_to_hour("departure_date")} AS departure_hour,
    {tables.round_to_hour("estimated_arrival")} AS arrival_hour
FROM truck_schedule
"""

TRIP_DURATIONS = f"""
SELECT {_TRIP_TIME_COLUMNS}, (epoch_us(estimated_arrival) - epoch_us(departure_date)) / 3600000000 AS duration_hours
FROM truck_schedule
"""

OVERNIGHT_TRIPS = f"""
SELECT {_TRIP_TIME_COLUMNS}, (departure_date::DATE != estimated_arrival::DATE)::INTEGER AS is_midnight FROM truck_schedule
"""

TRIP_HOURS = """
SELECT row_id, slot FROM truck_schedule LEFT JOIN (
    SELECT row_id, unnest(generate_series(departure_date, estimated_arrival, INTERVAL 1 HOUR)) AS slot
    FROM truck_schedule
) USING (row_id)
"""

CITY_READING_TIMES = (
    f"SELECT row_id, city_id, datetime FROM {tables.TIMESTAMPED_CITY_WEATHER}"
)

DEPARTURE_CALENDAR = """
SELECT row_id, departure_date::DATE AS day, hour(departure_date)::INTEGER AS hour,
    dayname(departure_date) AS weekday, month(departure_date)::INTEGER AS month
FROM truck_schedule
"""
