"""DuckDB reference queries for the jobs in ``feature_tables``."""

from haulcast.plans import recipes_sql as tables
from haulcast.plans.timelines_sql import parse_timestamp_seconds
from haulcast.plans.trip_joins_sql import WEATHER_UNDER_WAY
from haulcast.schemas import COLUMN_DESCRIPTIONS, CONTINUOUS_FEATURES, TABLE_COLUMNS

PUBLISH_FEATURE_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}_features' AS feature_table, count(*) AS n_rows, count(*) - 1 AS last_key,
        DATE '2019-02-16' AS last_event_date
    FROM {cleaned_sql} HAVING count(*) > 0"""
    for table, cleaned_sql in tables.CLEANED_TABLES.items()
)

STORED_ROUTE_WEATHER = f"SELECT * FROM {tables.CLEANED_ROUTES_WEATHER}"

STAMPED_SCHEDULE = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_index, DATE '2019-02-16' AS event_date, * FROM truck_schedule
"""

SCHEDULE_DICTIONARY = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{data_type}' AS data_type, count(*) - count({column}) AS n_missing,
        count({column}) AS n_present, n_missing > 0 AS has_missing, $${COLUMN_DESCRIPTIONS[column]}$$ AS description
    FROM ({STAMPED_SCHEDULE})"""
    for column, data_type in {
        "row_index": "bigint",
        "event_date": "date",
        **TABLE_COLUMNS["truck_schedule"],
    }.items()
)

CURRENT_SCHEDULE = f"""
SELECT row_index, event_date, truck_id, route_id, {parse_timestamp_seconds("departure_date")} AS departure_date,
    {parse_timestamp_seconds("estimated_arrival")} AS estimated_arrival, delay
FROM schedule_inserts WHERE row_index IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY row_index ORDER BY event_date DESC NULLS LAST, batch_no DESC, insert_id DESC
) = 1
"""

_EARLIER_BATCHES = "(FROM schedule_inserts QUALIFY batch_no < max(batch_no) OVER ())"
MERGED_SCHEDULE = f"""
SELECT later.*,
    CASE WHEN earlier.row_index IS NULL THEN 'inserted' WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'none'
    END AS change
FROM ({CURRENT_SCHEDULE}) later
LEFT JOIN ({CURRENT_SCHEDULE.replace("schedule_inserts", _EARLIER_BATCHES)}) earlier
    ON earlier.row_index = later.row_index
"""

PERIOD_TRIP_WEATHER = f"FROM ({WEATHER_UNDER_WAY}) WHERE departure_date::DATE BETWEEN '2019-02-09' AND '2019-02-15'"

FEATURE_TABLE_STATS = f"""
WITH cells AS (
    SELECT unique_id, unnest({list(CONTINUOUS_FEATURES)}) AS column_name, unnest([{", ".join(CONTINUOUS_FEATURES)}]) AS x
    FROM {tables.raw("training_trips")}
),
binned AS (
    SELECT column_name, if(lo = hi, 5, least(floor(10 * (x - lo) / (hi - lo)), 9)) AS bin
    FROM (SELECT *, min(x) OVER own AS lo, max(x) OVER own AS hi FROM cells WINDOW own AS (PARTITION BY column_name))
    WHERE x IS NOT NULL
)
SELECT column_name, 'summary' AS statistic, unnest(['count', 'mean', 'std', 'min', 'max']) AS detail,
    unnest([count(x)::DOUBLE, avg(x), stddev_samp(x), min(x), max(x)]) AS value
FROM cells GROUP BY column_name
UNION ALL
SELECT column_name, 'histogram', unnest(range(10))::VARCHAR,
    unnest([{", ".join(f"count(*) FILTER (bin = {bin_index})" for bin_index in range(10))}])
FROM binned GROUP BY column_name
UNION ALL
SELECT a.column_name, 'correlation', b.column_name, nullif(corr(a.x, b.x), 'NaN')
FROM cells a JOIN cells b ON a.unique_id = b.unique_id AND a.column_name != b.column_name
GROUP BY a.column_name, b.column_name
"""
