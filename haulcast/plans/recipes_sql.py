"""DuckDB SQL fragments for the raw and cleaned tables, shared by the other ``_sql`` modules."""

from __future__ import annotations

from collections.abc import Sequence

from haulcast.schemas import (
    NATURAL_KEYS,
    SENSOR_MEASURES,
    TABLE_COLUMNS,
    WEATHER_MEASURES,
)


def number(expr: str) -> str:
    """Return SQL that casts ``expr`` to double and converts NaN to null."""
    return f"if(isnan({expr}::DOUBLE), NULL, {expr}::DOUBLE)"


def raw(table: str) -> str:
    """Return SQL that reads ``table`` with NaN converted to null."""
    replacements = [
        f"{number(column)} AS {column}"
        for column, data_type in TABLE_COLUMNS[table].items()
        if data_type == "double"
    ]
    return (
        f"(SELECT * REPLACE ({', '.join(replacements)}) FROM {table})"
        if replacements
        else table
    )


def remove_outliers(relation: str, columns: Sequence[str]) -> str:
    """Return SQL that keeps the rows within the 1.5 * IQR bounds, filtering on each column sequentially."""
    for column in columns:
        relation = f"""(
            SELECT * EXCLUDE (q) FROM (SELECT *, quantile_cont({column}::DOUBLE, [0.25, 0.75]) OVER () AS q FROM {relation})
            WHERE {column} BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
        )"""
    return relation


def deduplicate_by_natural_key(relation: str, table: str) -> str:
    """Return SQL that deduplicates on the table's natural key, keeping the first row in load order."""
    return f"(FROM {relation} QUALIFY row_id = min(row_id) OVER (PARTITION BY {', '.join(NATURAL_KEYS[table])}))"


def drop_nulls(relation: str) -> str:
    """Return SQL that drops rows with a null in any column."""
    return f"(FROM {relation} WHERE COLUMNS(*) IS NOT NULL)"


def mode(relation: str, column: str) -> str:
    """Return SQL for a column's most frequent non-null value, breaking ties by the smallest value."""
    return f"(SELECT {column} FROM {relation} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def floor_to_six_hours(timestamp: str) -> str:
    """Return SQL that rounds a timestamp down to a 6-hour boundary."""
    return f"time_bucket(INTERVAL 6 HOUR, {timestamp})"


def ceil_to_six_hours(timestamp: str) -> str:
    """Return SQL that rounds a timestamp up to a 6-hour boundary."""
    return floor_to_six_hours(f"{timestamp} + INTERVAL 6 HOUR - INTERVAL 1 MICROSECOND")


def round_to_hour(timestamp: str) -> str:
    """Return SQL that rounds a timestamp to the nearest hour, using half-even rounding."""
    return f"make_timestamp(round_even(epoch_us({timestamp}) / 3600000000, 0)::BIGINT * 3600000000)"


MEASURES = ", ".join(WEATHER_MEASURES)
READING_TIME = """CASE WHEN hour BETWEEN 0 AND 2359 AND hour % 100 < 60
    THEN date::TIMESTAMP + to_minutes(hour // 100 * 60 + hour % 100) END"""

VEHICLES = raw("trucks")
DRIVERS = raw("drivers")
ROUTES = raw("routes")
TRAFFIC = raw("traffic")
ROUTES_WEATHER = (
    f"(SELECT row_id, route_id, date, {MEASURES} FROM {raw('routes_weather')})"
)
TIMESTAMPED_CITY_WEATHER = f"(SELECT row_id, city_id, {READING_TIME} AS datetime, {MEASURES} FROM {raw('city_weather')})"
TIMESTAMPED_TRAFFIC = f"(SELECT row_id, route_id, {READING_TIME} AS datetime, no_of_vehicles, accident FROM {TRAFFIC})"
EXPERIENCE_IMPUTED_DRIVERS = f"""(
    SELECT * REPLACE (
        if(experience < 0, (SELECT avg(experience) FROM {DRIVERS} WHERE experience >= 0), experience) AS experience
    ) FROM {DRIVERS}
)"""
_MODE_IMPUTED_DRIVERS = f"""(
    SELECT * REPLACE (
        coalesce(gender, {mode("drivers", "gender")}) AS gender,
        coalesce(driving_style, {mode("drivers", "driving_style")}) AS driving_style
    ) FROM {EXPERIENCE_IMPUTED_DRIVERS}
)"""

CLEANED_CITY_WEATHER = remove_outliers(TIMESTAMPED_CITY_WEATHER, SENSOR_MEASURES)
CLEANED_ROUTES_WEATHER = remove_outliers(ROUTES_WEATHER, SENSOR_MEASURES)
CLEANED_ROUTES = remove_outliers(ROUTES, ["distance", "average_hours"])
CLEANED_VEHICLES = remove_outliers(
    f"(FROM {VEHICLES} WHERE load_capacity_pounds IS NOT NULL AND fuel_type IS NOT NULL)",
    ["truck_age"],
)
CLEANED_DRIVERS = f"""(
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM {remove_outliers(_MODE_IMPUTED_DRIVERS, ["experience"])} GROUP BY ALL
)"""
CLEANED_TRAFFIC = f"""(
    SELECT * REPLACE (coalesce(no_of_vehicles, {mode(TRAFFIC, "no_of_vehicles")}) AS no_of_vehicles)
    FROM {TIMESTAMPED_TRAFFIC}
)"""
CLEANED_TABLES = {
    "truck_schedule": "truck_schedule",
    "trucks": CLEANED_VEHICLES,
    "drivers": CLEANED_DRIVERS,
    "routes": CLEANED_ROUTES,
    "traffic": CLEANED_TRAFFIC,
    "routes_weather": CLEANED_ROUTES_WEATHER,
    "city_weather": CLEANED_CITY_WEATHER,
}

SPLIT_TRIPS = f"""(
    SELECT *, CASE
        WHEN estimated_arrival <= TIMESTAMP '2019-01-30' THEN 'train'
        WHEN estimated_arrival <= TIMESTAMP '2019-02-07' THEN 'validation'
        ELSE 'test'
    END AS split
    FROM {raw("training_trips")} WHERE estimated_arrival IS NOT NULL
)"""
LABELLED_TRIPS = f"(FROM {drop_nulls(SPLIT_TRIPS)} WHERE delay IN (0, 1))"
