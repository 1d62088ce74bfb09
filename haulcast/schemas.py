"""Schemas and natural keys of the carrier's tables, and the model's feature groups."""

from __future__ import annotations

from collections.abc import Mapping

# A raw row's unique position in load order. "First" always means the lowest row_id.
ROW_ID = "row_id"

WEATHER_MEASURES = (
    "temp",
    "wind_speed",
    "description",
    "precip",
    "humidity",
    "visibility",
    "pressure",
)
NUMERIC_WEATHER_MEASURES = tuple(
    name for name in WEATHER_MEASURES if name != "description"
)
WEATHER_PROBABILITY_COLUMNS = (
    "chanceofrain",
    "chanceoffog",
    "chanceofsnow",
    "chanceofthunder",
)
# Measures prone to sensor spikes, in the order in which outlier removal is applied.
SENSOR_MEASURES = ("temp", "wind_speed", "humidity", "pressure")

_WEATHER_COLUMNS = {
    **{
        name: "string" if name == "description" else "double"
        for name in WEATHER_MEASURES
    },
    **dict.fromkeys(WEATHER_PROBABILITY_COLUMNS, "int"),
}

# Source schemas of the seven raw tables, excluding row_id.
RAW_COLUMNS = {
    "truck_schedule": {
        "truck_id": "bigint",
        "route_id": "string",
        "departure_date": "timestamp_ntz",
        "estimated_arrival": "timestamp_ntz",
        "delay": "int",
    },
    "trucks": {
        "truck_id": "bigint",
        "truck_age": "bigint",
        "load_capacity_pounds": "double",
        "mileage_mpg": "bigint",
        "fuel_type": "string",
    },
    "drivers": {
        "driver_id": "string",
        "name": "string",
        "gender": "string",
        "age": "bigint",
        "experience": "double",
        "driving_style": "string",
        "ratings": "bigint",
        "vehicle_no": "bigint",
        "average_speed_mph": "double",
    },
    "routes": {
        "route_id": "string",
        "origin_id": "string",
        "destination_id": "string",
        "distance": "double",
        "average_hours": "double",
    },
    "traffic": {
        "route_id": "string",
        "date": "date",
        "hour": "int",
        "no_of_vehicles": "double",
        "accident": "int",
    },
    "routes_weather": {
        "route_id": "string",
        "date": "timestamp_ntz",
        **_WEATHER_COLUMNS,
    },
    "city_weather": {
        "city_id": "string",
        "date": "date",
        "hour": "int",
        **_WEATHER_COLUMNS,
    },
}

# Expected unique key of each cleaned table. Routes with several traffic counters have duplicate keys.
NATURAL_KEYS = {
    "truck_schedule": ("truck_id", "route_id", "departure_date"),
    "trucks": ("truck_id",),
    "drivers": ("driver_id",),
    "routes": ("route_id", "origin_id", "destination_id"),
    "traffic": ("route_id", "datetime"),
    "routes_weather": ("route_id", "date"),
    "city_weather": ("city_id", "datetime"),
}

COLUMN_DESCRIPTIONS = {
    "row_index": "Primary key: the row's place in the published table, from 0",
    "event_date": "Day on which the row was published",
    "row_id": "The raw row's place in load order",
    "truck_id": "Identifies a vehicle",
    "route_id": "Identifies a route",
    "departure_date": "Wall-clock time at which the trip starts",
    "estimated_arrival": "Wall-clock time at which the trip is planned to end",
    "delay": "1 if the trip ended late, 0 if on time",
    "truck_age": "Years in service",
    "load_capacity_pounds": "Heaviest permitted load, in pounds",
    "mileage_mpg": "Miles covered on a gallon of fuel",
    "fuel_type": "Diesel or gas",
    "driver_id": "Identifies a member of the driving staff",
    "name": "Full name",
    "gender": "Gender as recorded",
    "age": "Age in years",
    "experience": "Years of driving vehicles",
    "driving_style": "Proactive or conservative",
    "ratings": "Rating from 1 to 9",
    "vehicle_no": "The truck_id of the assigned vehicle",
    "average_speed_mph": "Usual speed, in miles per hour",
    "origin_id": "City in which the route starts",
    "destination_id": "City in which the route ends",
    "distance": "Length of the route, in miles",
    "average_hours": "Usual hours from origin to destination",
    "city_id": "Identifies a city",
    "date": "When the reading was taken",
    "datetime": "When the reading was taken",
    "no_of_vehicles": "Vehicles counted",
    "accident": "1 if the counter reported an accident",
    "temp": "Temperature, in degrees Fahrenheit",
    "wind_speed": "Wind, in miles per hour",
    "description": "The weather in words",
    "precip": "Precipitation",
    "humidity": "Relative humidity, in percent",
    "visibility": "Visibility",
    "pressure": "Air pressure, in hectopascals",
}

TRIP_ID = "unique_id"
LABEL = "delay"

# The model's 36 features: continuous ones are standardised, categorical ones one-hot encoded, the rest passed through.
CONTINUOUS_FEATURES = (
    *(
        f"{prefix}_{name}"
        for prefix in ("route_avg", "origin", "dest")
        for name in NUMERIC_WEATHER_MEASURES
    ),
    "distance",
    "average_hours",
    "avg_no_of_vehicles",
    "truck_age",
    "load_capacity_pounds",
    "mileage_mpg",
    "age",
    "experience",
    "average_speed_mph",
)
CATEGORICAL_FEATURES = (
    "route_description",
    "origin_description",
    "dest_description",
    "fuel_type",
    "gender",
    "driving_style",
)
PASSTHROUGH_FEATURES = ("accident", "ratings", "is_midnight")
# Features sourced from the trucks table.
FLEET_FEATURES = ("truck_age", "load_capacity_pounds", "mileage_mpg", "fuel_type")
FEATURE_TYPES = {
    **dict.fromkeys(CONTINUOUS_FEATURES, "double"),
    **dict.fromkeys(CATEGORICAL_FEATURES, "string"),
    "accident": "int",
    "ratings": "bigint",
    "is_midnight": "int",
}

TABLE_COLUMNS = {
    **{table: {ROW_ID: "bigint", **columns} for table, columns in RAW_COLUMNS.items()},
    "weather_categories": {"description": "string", "category": "string"},
    "training_trips": {
        TRIP_ID: "bigint",
        "event_date": "date",
        "estimated_arrival": "timestamp_ntz",
        **FEATURE_TYPES,
        LABEL: "int",
    },
    "schedule_inserts": {
        "insert_id": "bigint",
        "batch_no": "int",
        "row_index": "bigint",
        "event_date": "date",
        "truck_id": "bigint",
        "route_id": "string",
        "departure_date": "string",
        "estimated_arrival": "string",
        "delay": "int",
    },
    "model_runs": {
        "run_id": "string",
        "session_id": "bigint",
        "model_name": "string",
        "status": "string",
        "start_time": "bigint",
        "end_time": "bigint",
        "params": "array<struct<param: string, setting: string>>",
        "training_report": "string",
        "validation_report": "string",
        "test_report": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
