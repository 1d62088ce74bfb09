"""DuckDB reference queries for the jobs in ``cleaning``."""

from haulcast.plans import recipes_sql as tables
from haulcast.schemas import SENSOR_MEASURES

CLEAN_CITY_WEATHER = f"SELECT * FROM {tables.CLEANED_CITY_WEATHER}"
CLEAN_TRAFFIC = f"SELECT * FROM {tables.CLEANED_TRAFFIC}"
CLEAN_DRIVERS = f"SELECT * FROM {tables.CLEANED_DRIVERS}"
CLEAN_ROUTES = f"SELECT * FROM {tables.CLEANED_ROUTES}"
CLEAN_VEHICLES = f"SELECT * FROM {tables.CLEANED_VEHICLES}"

_REMOVED_BY_CASES = " ".join(
    f"WHEN row_id NOT IN (SELECT row_id FROM {tables.remove_outliers(tables.ROUTES_WEATHER, SENSOR_MEASURES[:step])})"
    f" THEN '{column}'"
    for step, column in enumerate(SENSOR_MEASURES, start=1)
)
CLEAN_ROUTES_WEATHER = (
    f"SELECT *, CASE {_REMOVED_BY_CASES} END AS removed_by FROM {tables.ROUTES_WEATHER}"
)

ROUTE_WEATHER_FENCES = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{column}' AS column_name, count(*) AS rows_in,
        quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
        (SELECT count(*) FROM {tables.remove_outliers(tables.ROUTES_WEATHER, SENSOR_MEASURES[:step])}) AS rows_out
    FROM {tables.remove_outliers(tables.ROUTES_WEATHER, SENSOR_MEASURES[: step - 1])}"""
    for step, column in enumerate(SENSOR_MEASURES, start=1)
)

_NULL_COUNT_TEMPLATE = "(SELECT list_sum(list_value(*COLUMNS(*)))::BIGINT FROM (SELECT count(*) - count(COLUMNS(*)) FROM {}))"
CLEAN_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, *, rows_in - rows_out AS rows_removed,
        {_NULL_COUNT_TEMPLATE.format(tables.raw(table))} AS missing_in, {_NULL_COUNT_TEMPLATE.format(cleaned_sql)} AS missing_out
    FROM (SELECT (SELECT count(*) FROM {table}) AS rows_in, (SELECT count(*) FROM {cleaned_sql}) AS rows_out)"""
    for table, cleaned_sql in tables.CLEANED_TABLES.items()
)

DUPLICATE_FLAG = f"""
SELECT row_id, first_row_id, row_id != first_row_id AS is_repeat
FROM (
    SELECT unnest(ids) AS row_id, list_min(ids) AS first_row_id
    FROM (SELECT list(row_id) AS ids, * EXCLUDE (row_id) FROM {tables.raw("city_weather")} GROUP BY ALL)
)
"""

DENSE_ROW_ID = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS unique_id FROM {tables.drop_nulls(tables.TRAFFIC)}
"""
