"""DuckDB reference SQL for the jobs in ``trip_conditions``."""

from haulcast.plans import recipes_sql as tables

_TRIPS = (
    f"(SELECT DISTINCT * EXCLUDE (row_id) FROM {tables.drop_nulls('truck_schedule')})"
)
_IN_TRANSIT_WEATHER_JOIN = f"""
JOIN (FROM {tables.CLEANED_ROUTES_WEATHER} JOIN weather_categories USING (description)) w
    ON w.route_id = t.route_id AND w.date BETWEEN departure_date AND estimated_arrival
"""


def _conditions_by_reading_sql(trips: str) -> str:
    return f"""
    SELECT t.* EXCLUDE (vehicles), w.date, round(avg(vehicles), 6) AS no_of_vehicles, min(category) AS weather_category
    FROM (
        SELECT DISTINCT t.*, accident, no_of_vehicles AS vehicles
        FROM {trips} t JOIN {tables.drop_nulls(tables.CLEANED_TRAFFIC)} c
            ON c.route_id = t.route_id AND datetime > departure_date AND datetime < estimated_arrival
    ) t {_IN_TRANSIT_WEATHER_JOIN}
    GROUP BY ALL
    """


def _priority_weather_sql(relation: str) -> str:
    severity = "list_position(['Good', 'Average', 'Bad'], weather_category)"
    return f"""
    SELECT DISTINCT * REPLACE (
        if(
            first(delay) OVER (same_times ORDER BY truck_id, route_id, delay) = 1,
            arg_max(weather_category, {severity}) OVER same_times,
            arg_min(weather_category, {severity}) OVER same_times
        ) AS weather_category
    ) FROM {relation} WINDOW same_times AS (PARTITION BY departure_date, estimated_arrival)
    """


def _standardize_sql(column: str) -> str:
    return f"({column} - avg({column}) OVER ()) / coalesce(nullif(stddev_pop({column}) OVER (), 0), 1) AS {column}"


TRIP_TRAFFIC_AND_WEATHER = _conditions_by_reading_sql(_TRIPS)

DECISIVE_WEATHER = _priority_weather_sql(
    f"(SELECT t.*, category AS weather_category FROM {_TRIPS} t {_IN_TRANSIT_WEATHER_JOIN})"
)

TRIP_CONDITIONS = f"""
WITH loads AS (SELECT DISTINCT truck_id, {_standardize_sql("load_capacity_pounds")} FROM {tables.CLEANED_VEHICLES}),
readings AS ({_conditions_by_reading_sql(f"(FROM {_TRIPS} JOIN loads USING (truck_id))")}),
classed AS (
    SELECT * EXCLUDE (date, no_of_vehicles), CASE
        WHEN no_of_vehicles <= round(quantile_cont(no_of_vehicles, 0.33) OVER (), 9) THEN 'Low'
        WHEN no_of_vehicles <= round(quantile_cont(no_of_vehicles, 0.66) OVER (), 9) THEN 'Medium'
        ELSE 'High'
    END AS traffic_class
    FROM readings
),
routed AS (
    SELECT * EXCLUDE (route_id, accident, average_hours) REPLACE ({_standardize_sql("distance")})
    FROM ({_priority_weather_sql("classed")}) JOIN (SELECT DISTINCT * EXCLUDE (row_id) FROM {tables.CLEANED_ROUTES}) USING (route_id)
)
SELECT DISTINCT routed.*, gender,
    (dense_rank() OVER (ORDER BY traffic_class) - 1)::INTEGER AS traffic_class_code,
    (dense_rank() OVER (ORDER BY weather_category) - 1)::INTEGER AS weather_category_code
FROM routed JOIN {tables.CLEANED_DRIVERS} ON vehicle_no = truck_id
"""
