"""DuckDB reference queries for the jobs in ``extracts``."""

from haulcast.plans import recipes_sql as tables
from haulcast.schemas import CATEGORICAL_FEATURES, WEATHER_MEASURES

ROUTE_WEATHER_MEASURES = f"SELECT * FROM {tables.ROUTES_WEATHER}"

NUMERIC_TRIP_COLUMNS = f"""
SELECT * EXCLUDE (event_date, estimated_arrival, {", ".join(CATEGORICAL_FEATURES)}) FROM {tables.raw("training_trips")}
"""

ORIGIN_WEATHER = f"""
SELECT row_id, city_id, datetime, {", ".join(f"{name} AS origin_{name}" for name in WEATHER_MEASURES)}
FROM {tables.TIMESTAMPED_CITY_WEATHER}
"""

ACCIDENTS_IN_HEAVY_TRAFFIC = (
    f"SELECT * FROM {tables.TRAFFIC} WHERE accident = 1 AND no_of_vehicles >= 2000"
)

USABLE_ROUTE_WEATHER = f"""
SELECT * FROM {tables.ROUTES_WEATHER} WHERE COLUMNS('^(temp|wind_speed|humidity|pressure|description)$') IS NOT NULL
"""

DISTINCT_TRAFFIC = f"SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM {tables.TRAFFIC} GROUP BY ALL"

DEDUPLICATED_TRIPS = f"SELECT * FROM {tables.deduplicate_by_natural_key('truck_schedule', 'truck_schedule')}"

IMPUTED_VEHICLES = f"""
SELECT * REPLACE (
    coalesce(load_capacity_pounds, {tables.mode(tables.VEHICLES, "load_capacity_pounds")}) AS load_capacity_pounds,
    coalesce(fuel_type, {tables.mode("trucks", "fuel_type")}) AS fuel_type
) FROM {tables.VEHICLES}
"""

IMPUTED_EXPERIENCE = f"SELECT * FROM {tables.EXPERIENCE_IMPUTED_DRIVERS}"

TRAFFIC_WITHOUT_OUTLIERS = (
    f"SELECT * FROM {tables.remove_outliers(tables.TRAFFIC, ['no_of_vehicles'])}"
)

DRIVERS_CSV_EXPORT = f"""
SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_index, * EXCLUDE (row_id) REPLACE (
    nullif(driver_id, '') AS driver_id,
    nullif(name, '') AS name,
    nullif(gender, '') AS gender,
    nullif(driving_style, '') AS driving_style
) FROM {tables.DRIVERS}
"""

SCHEDULE_CSV_EXPORT = "SELECT * FROM truck_schedule"
