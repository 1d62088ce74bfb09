"""DuckDB reference queries for the jobs in ``profiles`` that have exact, deterministic results."""

from collections.abc import Mapping, Sequence

from haulcast.plans import profiles
from haulcast.plans import recipes_sql as tables
from haulcast.schemas import NATURAL_KEYS, RAW_COLUMNS, SENSOR_MEASURES, TABLE_COLUMNS

_DURATION_HOURS_EXPR = (
    "(epoch_us(estimated_arrival) - epoch_us(departure_date)) / 3600000000"
)


def _unpivot_sql(measures: Mapping[str, Sequence[str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {tables.number(column)} AS x FROM {table}"
        for table, columns in measures.items()
        for column in columns
    )


def _histogram_sql(values_query: str) -> str:
    return f"""
    WITH vals AS (FROM ({values_query}) WHERE x IS NOT NULL),
    ranges AS (
        SELECT table_name, column_name, k,
            min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM vals GROUP BY ALL
    ),
    counts AS (
        SELECT table_name, column_name, least(floor(k * (x - lo) / (hi - lo)), k - 1) AS bin, count(*) AS n
        FROM vals JOIN ranges USING (table_name, column_name, k) GROUP BY ALL
    )
    SELECT table_name, column_name, bin::INTEGER AS bin,
        lo + bin * (hi - lo) / k AS bin_start, lo + (bin + 1) * (hi - lo) / k AS bin_end, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(k)) AS bin FROM ranges) LEFT JOIN counts USING (table_name, column_name, bin)
    """


def _box_stats_sql(relation: str, keys: str) -> str:
    return f"""
    SELECT {keys}, count(*) AS n, q[1] AS q1, q[2] AS median, q[3] AS q3,
        min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
        count(*) FILTER (NOT inside) AS n_outliers
    FROM (
        SELECT *, x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
        FROM (SELECT *, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY {keys}) AS q FROM {relation})
    )
    GROUP BY ALL
    """


def _key_check_sql(table: str, relation: str) -> str:
    key_columns = NATURAL_KEYS[table]
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
        count(DISTINCT row({", ".join(key_columns)})) FILTER ({has_key}) AS n_keys,
        count(*) FILTER (NOT ({has_key})) AS rows_without_key,
        n_rows - n_keys - rows_without_key AS repeated_rows, n_rows = n_keys AS is_key
    FROM {relation}
    """


FIRST_ROWS = f"""
SELECT row_number() OVER (ORDER BY row_id)::INTEGER AS position, * FROM {tables.TRAFFIC} ORDER BY row_id LIMIT 5
"""

FIRST_TRAINING_TRIPS = f"""
SELECT row_number() OVER (ORDER BY unique_id)::INTEGER AS position, *
FROM {tables.raw("training_trips")} ORDER BY unique_id LIMIT 10
"""

MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
        count(*) - count({column}) AS n_missing, count({column}) AS n_present, n_missing > 0 AS has_missing
    FROM {tables.raw(table)}"""
    for table in RAW_COLUMNS
    for column, data_type in TABLE_COLUMNS[table].items()
)

_TIMESTAMPED_TABLES = {
    "traffic": tables.TIMESTAMPED_TRAFFIC,
    "city_weather": tables.TIMESTAMPED_CITY_WEATHER,
}
NATURAL_KEY_CHECKS = " UNION ALL ".join(
    _key_check_sql(table, _TIMESTAMPED_TABLES.get(table, table))
    for table in NATURAL_KEYS
)

MISSING_ID_RANGES = """
SELECT previous + 1 AS first_missing, unique_id - 1 AS last_missing, unique_id - 1 - previous AS n_missing
FROM (
    SELECT unique_id, lag(unique_id, 1, -1) OVER (ORDER BY unique_id) AS previous
    FROM training_trips WHERE unique_id >= 0
)
WHERE unique_id - 1 > previous
"""

DISTINCT_VALUES = " UNION ".join(
    (
        f"SELECT '{column}' AS column_name, {column}::VARCHAR AS text_value, NULL::DOUBLE AS number_value FROM city_weather"
        if data_type in ("string", "date")
        else f"SELECT '{column}', NULL, {tables.number(column)} FROM city_weather"
    )
    for column, data_type in RAW_COLUMNS["city_weather"].items()
)

SCHEDULE_DISTINCT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count({column}) AS n_distinct, count(*) AS n_distinct_with_null
    FROM (SELECT DISTINCT {column} FROM truck_schedule)"""
    for column in RAW_COLUMNS["truck_schedule"]
)

SCHEDULE_SUMMARY = f"""
SELECT count(*) AS n_trips, avg(delay) AS late_share, avg({_DURATION_HOURS_EXPR}) AS mean_hours,
    max(estimated_arrival) AS last_arrival
FROM truck_schedule
"""

FLEET_SUMMARY_STATS = f"""
SELECT table_name, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM ({_unpivot_sql(profiles.FLEET_MEASURES)}) GROUP BY ALL
"""

READING_QUANTILES = f"""
SELECT table_name, column_name, unnest([25, 33, 50, 66, 75]) AS percent, count(x) AS n,
    unnest(coalesce(quantile_cont(x, [0.25, 0.33, 0.5, 0.66, 0.75]), [])) AS value
FROM ({_unpivot_sql(profiles.READING_MEASURES)}) GROUP BY table_name, column_name
"""

CITY_WEATHER_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{x}' AS column_name, '{y}' AS other_column, count({x} + {y}) AS n,
        nullif(corr({x}, {y}), 'NaN') AS correlation
    FROM {tables.raw("city_weather")}"""
    for x in SENSOR_MEASURES
    for y in SENSOR_MEASURES
)

WEATHER_FREQUENCIES = "SELECT description, count(*) AS n FROM city_weather WHERE description IS NOT NULL GROUP BY ALL"

HISTOGRAMS = _histogram_sql(
    " UNION ALL ".join(
        f"SELECT *, {bins} AS k FROM ({_unpivot_sql({table: columns})})"
        for table, (bins, columns) in profiles.HISTOGRAM_SPECS.items()
    )
)

TRIP_LENGTH_HISTOGRAM = _histogram_sql(f"""
SELECT 'truck_schedule' AS table_name, 'duration_hours' AS column_name, {_DURATION_HOURS_EXPR} AS x, (
    SELECT ceil(greatest(
        log2(count(h)) + 1, (max(h) - min(h)) * cbrt(count(h)) / (2 * (quantile_cont(h, 0.75) - quantile_cont(h, 0.25)))
    ))::INTEGER
    FROM (SELECT {_DURATION_HOURS_EXPR} AS h FROM truck_schedule)
) AS k
FROM truck_schedule
""")

SPEED_BY_EXPERIENCE = f"""
WITH points AS (
    SELECT *, min(x) OVER () AS x0, max(x) OVER () - x0 AS dx, min(y) OVER () AS y0, max(y) OVER () - y0 AS dy
    FROM (SELECT driving_style, experience AS x, average_speed_mph AS y FROM {tables.DRIVERS})
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT driving_style, x_bin, y_bin, x0 + x_bin * dx / 20 AS x_start, x0 + (x_bin + 1) * dx / 20 AS x_end,
    y0 + y_bin * dy / 20 AS y_start, y0 + (y_bin + 1) * dy / 20 AS y_end, count(*) AS n
FROM (
    SELECT *, least(floor(20 * (x - x0) / dx), 19)::INTEGER AS x_bin,
        least(floor(20 * (y - y0) / dy), 19)::INTEGER AS y_bin
    FROM points
)
GROUP BY ALL
"""

MEASURE_BOX_STATS = _box_stats_sql(
    tables.drop_nulls(
        f"({_unpivot_sql(profiles.FLEET_MEASURES | profiles.READING_MEASURES)})"
    ),
    "table_name, column_name",
)

TRIP_LENGTH_BOX_STATS = _box_stats_sql(
    tables.drop_nulls(
        f"(SELECT delay, {_DURATION_HOURS_EXPR} AS x FROM truck_schedule)"
    ),
    "delay",
)

TRAFFIC_BOX_STATS = _box_stats_sql(
    f"""(
        SELECT unnest(['all', 'weekday', 'hour']) AS dimension,
            unnest(['all', dayname(datetime), hour(datetime)::VARCHAR]) AS group_name, no_of_vehicles AS x
        FROM {tables.TIMESTAMPED_TRAFFIC} WHERE datetime IS NOT NULL AND no_of_vehicles IS NOT NULL
    )""",
    "dimension, group_name",
)

CALENDAR_PROFILE = f"""
SELECT *, count(*) AS n_readings FROM (
    SELECT unnest(['hour', 'weekday', 'month']) AS dimension,
        unnest([hour(datetime), isodow(datetime), month(datetime)])::INTEGER AS position,
        unnest([hour(datetime)::VARCHAR, dayname(datetime), month(datetime)::VARCHAR]) AS label
    FROM {tables.TIMESTAMPED_TRAFFIC} WHERE datetime IS NOT NULL
) GROUP BY ALL
"""
