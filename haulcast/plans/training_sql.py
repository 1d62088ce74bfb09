"""DuckDB reference SQL for the only job in ``training`` that does not fit a model."""

from haulcast.plans import recipes_sql as tables

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT split, class,
        coalesce(avg((delay = class)::INTEGER) FILTER (guess = class), 0) AS p,
        coalesce(avg((guess = class)::INTEGER) FILTER (delay = class), 0) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f,
        count(*) FILTER (delay = class) AS n, avg((delay = guess)::INTEGER) AS accuracy
    FROM (
        SELECT split, delay, (average_hours > 24)::INTEGER AS guess, unnest([0, 1]) AS class
        FROM {tables.LABELLED_TRIPS}
    )
    GROUP BY split, class
)
SELECT split, class::VARCHAR AS scope, p AS precision_score, r AS recall_score, f AS f1_score, n AS support, accuracy
FROM classes
UNION ALL
SELECT split, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT, min(accuracy) FROM classes GROUP BY split
UNION ALL
SELECT split, 'weighted avg', wavg(p, n), wavg(r, n), wavg(f, n), sum(n)::BIGINT, min(accuracy)
FROM classes GROUP BY split
"""
