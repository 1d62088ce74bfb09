"""DuckDB reference SQL for the jobs in ``trip_joins``."""

from haulcast.plans import recipes_sql as tables
from haulcast.schemas import WEATHER_MEASURES


def _lookup_sql(relation: str, table: str) -> str:
    return f"(SELECT * EXCLUDE (row_id) FROM {tables.deduplicate_by_natural_key(relation, table)})"


_ROUTES = _lookup_sql(tables.ROUTES, "routes")
_WEATHER = _lookup_sql(tables.ROUTES_WEATHER, "routes_weather")
_ACCIDENT_FLAG = "max(if(accident = 1, 1, 0)) AS accident"
_TRAFFIC_AGGREGATES = f"count(no_of_vehicles) AS n_readings, sum(no_of_vehicles) AS total_vehicles, {_ACCIDENT_FLAG}"
_DEPARTURE_DAY_TIME_FILTER = """datetime::DATE = departure_date::DATE
    AND datetime::TIME BETWEEN departure_date::TIME AND estimated_arrival::TIME"""

TRIPS_WITH_VEHICLES = f"SELECT * FROM truck_schedule JOIN {_lookup_sql(tables.VEHICLES, 'trucks')} USING (truck_id)"

TRIPS_WITH_DRIVERS = f"""
SELECT t.*, d.row_id AS row_id_driver, d.* EXCLUDE (row_id, vehicle_no)
FROM truck_schedule t LEFT JOIN {tables.deduplicate_by_natural_key(tables.DRIVERS, "drivers")} d ON d.vehicle_no = t.truck_id
"""

COMPLETE_TRIPS_WITH_ROUTES = f"""
SELECT * FROM {tables.drop_nulls(f"(FROM truck_schedule LEFT JOIN {_ROUTES} USING (route_id))")}
"""

ENDPOINT_WEATHER = f"""
WITH city AS {tables.drop_nulls(_lookup_sql(tables.TIMESTAMPED_CITY_WEATHER, "city_weather"))}
SELECT t.*, r.* EXCLUDE (route_id),
    {tables.round_to_hour("departure_date")} AS departure_date_nearest_hour,
    {", ".join(f"origin.{name} AS origin_{name}" for name in WEATHER_MEASURES)},
    {tables.round_to_hour("estimated_arrival")} AS estimated_arrival_nearest_hour,
    {", ".join(f"dest.{name} AS dest_{name}" for name in WEATHER_MEASURES)}
FROM truck_schedule t JOIN {_ROUTES} r USING (route_id)
LEFT JOIN city origin ON origin.city_id = origin_id AND origin.datetime = {tables.round_to_hour("departure_date")}
LEFT JOIN city dest ON dest.city_id = destination_id AND dest.datetime = {tables.round_to_hour("estimated_arrival")}
"""

DEPARTURE_DAY_WEATHER = f"""
SELECT * FROM truck_schedule JOIN {_WEATHER} USING (route_id) WHERE date::DATE = departure_date::DATE
"""

WEATHER_AT_MARKS = f"""
SELECT row_id, route_id, date AS slot, {tables.MEASURES} FROM truck_schedule JOIN {_WEATHER} USING (route_id)
WHERE date BETWEEN {tables.floor_to_six_hours("departure_date")} AND {tables.ceil_to_six_hours("estimated_arrival")}
    AND date = {tables.floor_to_six_hours("date")}
"""

WEATHER_UNDER_WAY = f"""
SELECT * FROM truck_schedule JOIN {_WEATHER} USING (route_id) WHERE date BETWEEN departure_date AND estimated_arrival
"""

HOURLY_TRIP_TRAFFIC = f"""
SELECT t.row_id, route_id, datetime AS slot, {_TRAFFIC_AGGREGATES}
FROM truck_schedule t JOIN {tables.TIMESTAMPED_TRAFFIC} USING (route_id)
WHERE datetime BETWEEN departure_date AND estimated_arrival
    AND (epoch_us(datetime) - epoch_us(departure_date)) % 3600000000 = 0
GROUP BY ALL
"""

TRAFFIC_UNDER_WAY = f"""
SELECT t.row_id, count(no_of_vehicles) AS n_readings, avg(no_of_vehicles) AS avg_no_of_vehicles, {_ACCIDENT_FLAG}
FROM truck_schedule t JOIN {tables.TIMESTAMPED_TRAFFIC} USING (route_id)
WHERE datetime > departure_date AND datetime < estimated_arrival
GROUP BY ALL
"""

DEPARTURE_DAY_TRAFFIC = f"""
SELECT t.*, datetime, {_TRAFFIC_AGGREGATES}
FROM truck_schedule t JOIN {tables.TIMESTAMPED_TRAFFIC} USING (route_id) WHERE {_DEPARTURE_DAY_TIME_FILTER} GROUP BY ALL
"""

DEPARTURE_DAY_CONDITIONS = f"""
SELECT t.*, r.* EXCLUDE (route_id), k.* EXCLUDE (truck_id), d.* EXCLUDE (vehicle_no), w.* EXCLUDE (route_id),
    datetime, {_TRAFFIC_AGGREGATES}
FROM truck_schedule t
JOIN {_lookup_sql(tables.CLEANED_ROUTES, "routes")} r ON r.route_id = t.route_id
JOIN {_lookup_sql(tables.CLEANED_VEHICLES, "trucks")} k ON k.truck_id = t.truck_id
JOIN {_lookup_sql(tables.CLEANED_DRIVERS, "drivers")} d ON d.vehicle_no = t.truck_id
JOIN {_lookup_sql(tables.CLEANED_ROUTES_WEATHER, "routes_weather")} w
    ON w.route_id = t.route_id AND w.date::DATE = departure_date::DATE
JOIN {tables.CLEANED_TRAFFIC} c ON c.route_id = t.route_id AND {_DEPARTURE_DAY_TIME_FILTER}
GROUP BY ALL
"""
