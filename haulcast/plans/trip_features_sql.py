"""DuckDB reference SQL for the jobs in ``trip_features``.

These queries range-join trips to individual readings, whereas the Spark jobs use time slots and pre-aggregation.
"""

from haulcast.plans import recipes_sql as tables
from haulcast.schemas import WEATHER_MEASURES, NUMERIC_WEATHER_MEASURES

_TRIPS = f"""(
    SELECT * REPLACE (date_trunc('second', estimated_arrival) AS estimated_arrival)
    FROM {tables.deduplicate_by_natural_key("truck_schedule", "truck_schedule")}
)"""


def _route_weather_sql(grain: str) -> str:
    return f"""
    WITH met AS (
        SELECT t.*, w.* EXCLUDE (row_id, route_id)
        FROM (
            SELECT DISTINCT {grain}, route_id AS route, delay,
                {tables.floor_to_six_hours("departure_date")} AS first_mark,
                {tables.ceil_to_six_hours("estimated_arrival")} AS last_mark
            FROM {_TRIPS} WHERE truck_id IS NOT NULL
        ) t
        JOIN {tables.deduplicate_by_natural_key(tables.CLEANED_ROUTES_WEATHER, "routes_weather")} w
            ON w.route_id = t.route AND w.date BETWEEN first_mark AND last_mark
        WHERE w.date = {tables.floor_to_six_hours("w.date")} AND description IS NOT NULL
    )
    SELECT {grain}, {", ".join(f"avg({name}) AS route_avg_{name}" for name in NUMERIC_WEATHER_MEASURES)},
        first(description ORDER BY sightings DESC, description) AS route_description
    FROM (SELECT *, count(*) OVER (PARTITION BY {grain}, description) AS sightings FROM met)
    GROUP BY ALL
    """


def _route_traffic_sql(grain: str, start: str, end: str) -> str:
    return f"""
    SELECT {grain}, avg(no_of_vehicles) AS avg_no_of_vehicles, max((accident = 1)::INTEGER) AS accident
    FROM {tables.drop_nulls(_TRIPS)}
    JOIN (SELECT DISTINCT * EXCLUDE (row_id) FROM {tables.drop_nulls(tables.CLEANED_TRAFFIC)}) USING (route_id)
    WHERE datetime BETWEEN {start} AND {end} AND (epoch_us(datetime) - epoch_us({start})) % 3600000000 = 0
    GROUP BY ALL
    """


def _lookup_sql(table: str) -> str:
    return tables.drop_nulls(
        tables.deduplicate_by_natural_key(tables.CLEANED_TABLES[table], table)
    )


def _features_sql(grain: str, start: str, end: str) -> str:
    # Join trips to routes first. Otherwise DuckDB may join each route to every hourly reading of both its cities.
    return f"""
    WITH city AS MATERIALIZED {_lookup_sql("city_weather")},
    legs AS MATERIALIZED (
        SELECT t.*, r.row_id AS routes_row, origin_id, destination_id, distance, average_hours,
            {tables.round_to_hour("departure_date")} AS departure_date_nearest_hour,
            {tables.round_to_hour("estimated_arrival")} AS estimated_arrival_nearest_hour
        FROM {tables.drop_nulls(_TRIPS)} t JOIN {_lookup_sql("routes")} r USING (route_id)
    )
    SELECT t.truck_id, t.route_id, departure_date, estimated_arrival, delay, w.* EXCLUDE ({grain}),
        estimated_arrival_nearest_hour, departure_date_nearest_hour, origin_id, destination_id, distance, average_hours,
        {", ".join(f"{endpoint}.{name} AS {endpoint}_{name}" for endpoint in ("origin", "dest") for name in WEATHER_MEASURES)},
        avg_no_of_vehicles, accident, k.* EXCLUDE (row_id, truck_id), d.* EXCLUDE (row_id),
        (departure_date::DATE != estimated_arrival::DATE)::INTEGER AS is_midnight,
        row_number() OVER (ORDER BY t.row_id, routes_row, d.row_id) - 1 AS unique_id
    FROM legs t
    JOIN {tables.drop_nulls(f"({_route_weather_sql(grain)})")} w USING ({grain})
    JOIN ({_route_traffic_sql(grain, start, end)}) USING ({grain})
    JOIN {_lookup_sql("trucks")} k ON k.truck_id = t.truck_id
    JOIN {_lookup_sql("drivers")} d ON d.vehicle_no = t.truck_id
    JOIN city origin ON origin.city_id = origin_id AND origin.datetime = departure_date_nearest_hour
    JOIN city dest ON dest.city_id = destination_id AND dest.datetime = estimated_arrival_nearest_hour
    """


ROUTE_WEATHER_SUMMARY = _route_weather_sql("truck_id, route_id")
ROUTE_TRAFFIC_SUMMARY = _route_traffic_sql(
    "truck_id, route_id", "departure_date", "estimated_arrival"
)
TRIP_FEATURES = _features_sql(
    "truck_id, route_id", "departure_date", "estimated_arrival"
)
SINGLE_TRIP_FEATURES = _features_sql(
    "row_id",
    tables.round_to_hour("departure_date"),
    tables.round_to_hour("estimated_arrival"),
)
