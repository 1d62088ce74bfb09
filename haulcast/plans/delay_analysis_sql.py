"""DuckDB reference queries for the jobs in ``delay_analysis``."""

from haulcast.plans import recipes_sql as tables
from haulcast.plans import timelines_sql, trip_joins_sql

_EFFICIENCY_CATEGORY_EXPR = """CASE
    WHEN mileage_mpg > 20 THEN 'High Efficiency' WHEN mileage_mpg >= 15 THEN 'Medium Efficiency' ELSE 'Low Efficiency'
END"""
_OUTCOME_COUNTS = (
    "count(*) FILTER (delay = 0) AS on_time, count(*) FILTER (delay = 1) AS late"
)

VEHICLE_EFFICIENCY = f"SELECT *, {_EFFICIENCY_CATEGORY_EXPR} AS efficiency_category FROM {tables.VEHICLES}"

LOW_EFFICIENCY_BY_FUEL = """
SELECT fuel_type, count(truck_id) AS n FROM trucks
WHERE coalesce(mileage_mpg, 0) < 15 AND fuel_type IS NOT NULL GROUP BY ALL
"""

MILEAGE_BY_FUEL = """
SELECT fuel_type, count(*) AS n, avg(mileage_mpg) AS mean_mileage_mpg FROM trucks
WHERE fuel_type IS NOT NULL GROUP BY ALL
"""

EFFICIENCY_BY_AGE = """
SELECT truck_age, count(*) FILTER (coalesce(mileage_mpg, 0) < 15) AS low,
    count(*) FILTER (mileage_mpg BETWEEN 15 AND 20) AS medium, count(*) FILTER (mileage_mpg > 20) AS high
FROM trucks WHERE truck_age IS NOT NULL GROUP BY ALL
"""

ROUTE_LENGTH_BY_OUTCOME = f"""
SELECT delay, count(*) AS n, avg(distance) AS mean_distance, avg(average_hours) AS mean_average_hours
FROM truck_schedule JOIN {tables.ROUTES} AS r USING (route_id) WHERE delay IS NOT NULL GROUP BY ALL
"""

DELAY_RATE_BY_VEHICLE_TRAIT = " UNION ALL ".join(
    f"""SELECT '{trait}' AS trait, {trait}::VARCHAR AS value, count(*) AS n, avg(delay) AS mean_delay
    FROM (SELECT *, {_EFFICIENCY_CATEGORY_EXPR} AS efficiency_category FROM ({trip_joins_sql.TRIPS_WITH_VEHICLES}))
    WHERE {trait} IS NOT NULL GROUP BY ALL"""
    for trait in (
        "load_capacity_pounds",
        "fuel_type",
        "truck_age",
        "efficiency_category",
    )
)

DELAYS_PER_VEHICLE = """
SELECT truck_id, coalesce(sum(delay), 0)::BIGINT AS total, coalesce(sum(delay), 0) > 0 AS above_threshold
FROM truck_schedule WHERE truck_id IS NOT NULL GROUP BY truck_id
"""

MAJORITY_OUTCOME_BY_ROUTE = f"""
SELECT *, if(late > on_time, 'late', 'on_time') AS majority
FROM (SELECT route_id, {_OUTCOME_COUNTS} FROM truck_schedule WHERE route_id IS NOT NULL GROUP BY ALL) WHERE late != on_time
"""

OUTCOMES_BY_DAY = f"""
SELECT departure_date::DATE AS day, {_OUTCOME_COUNTS} FROM truck_schedule
WHERE departure_date IS NOT NULL AND delay IN (0, 1) GROUP BY ALL
"""

DELAY_RATE_BY_WEEKDAY = """
SELECT isodow(departure_date)::INTEGER AS position, dayname(departure_date) AS weekday,
    count(*) AS n, avg(delay) AS mean_delay
FROM truck_schedule WHERE departure_date IS NOT NULL GROUP BY ALL
"""

OUTCOME_SHARES_BY_WEATHER = f"""
SELECT description, 100 * sum(1 - delay) / count(*) AS on_time, 100 * sum(delay) / count(*) AS late
FROM ({trip_joins_sql.WEATHER_UNDER_WAY}) WHERE description IS NOT NULL AND delay IN (0, 1) GROUP BY ALL
"""

WEATHER_RISK = f"""
SELECT description, late AS late_percent,
    CASE WHEN late < 40 THEN 'Good' WHEN late <= 60 THEN 'Average' ELSE 'Bad' END || ' Weather' AS weather_category
FROM ({OUTCOME_SHARES_BY_WEATHER})
"""

CATEGORIZED_WEATHER = """
SELECT row_id, route_id, date, description, category
FROM routes_weather LEFT JOIN weather_categories USING (description)
"""

MOST_COMMON_ROUTE_WEATHER = """
SELECT route_id, description FROM routes_weather WHERE route_id IS NOT NULL AND description IS NOT NULL
GROUP BY route_id, description QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY count(*) DESC, description) = 1
"""

ACCIDENT_DAYS = """
SELECT route_id, date, max(if(accident = 1, 1, 0)) AS accident FROM traffic
WHERE route_id IS NOT NULL AND date IS NOT NULL GROUP BY route_id, date
"""

TRAFFIC_CLASSES = f"""
SELECT row_id, no_of_vehicles, CASE
    WHEN no_of_vehicles <= round(quantile_cont(no_of_vehicles, 0.33) OVER (), 9) THEN 'Low'
    WHEN no_of_vehicles <= round(quantile_cont(no_of_vehicles, 0.66) OVER (), 9) THEN 'Medium'
    ELSE 'High'
END AS traffic_class
FROM {tables.TRAFFIC}
"""

HIGH_TRAFFIC_READINGS = f"""
SELECT row_id, route_id, datetime, no_of_vehicles, quantile_cont(no_of_vehicles, 0.75) OVER () AS threshold
FROM {tables.TIMESTAMPED_TRAFFIC} QUALIFY no_of_vehicles > threshold
"""

LONGEST_TRIPS = f"""
SELECT *, quantile_cont(duration_hours, 0.75) OVER () AS threshold
FROM ({timelines_sql.TRIP_DURATIONS}) QUALIFY duration_hours > threshold
"""
