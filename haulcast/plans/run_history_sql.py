"""DuckDB reference queries for the jobs in ``run_history``."""


def _try_parse_json(expr: str) -> str:
    return f"if(json_valid({expr}), {expr}, NULL)"


def _extract_json_number(json_expr: str, key: str) -> str:
    return f"try_cast(json_extract({json_expr}, '/{key}')::VARCHAR AS DOUBLE)"


RUN_METRICS = f"""
WITH reports AS (
    SELECT run_id, model_name, split, {_try_parse_json("text")} AS report
    FROM (
        SELECT *, unnest(['training', 'validation', 'test']) AS split,
            unnest([training_report, validation_report, test_report]) AS text
        FROM model_runs
    )
),
scopes AS (
    SELECT *, json_extract(report, '$."' || scope || '"') AS figures
    FROM (SELECT *, unnest(['0', '1', 'macro avg', 'weighted avg']) AS scope FROM reports)
)
SELECT run_id, model_name, split, scope,
    {_extract_json_number("figures", "precision")} AS precision_score, {_extract_json_number("figures", "recall")} AS recall_score,
    {_extract_json_number("figures", "f1-score")} AS f1_score, {_extract_json_number("figures", "support")}::BIGINT AS support,
    {_extract_json_number("report", "accuracy")} AS accuracy
FROM scopes WHERE figures IS NOT NULL
"""

RUN_COMPARISON = f"""
SELECT run_id, model_name, status, (end_time - start_time) / 1000 AS seconds,
    coalesce((
        SELECT string_agg(p.param || '=' || p.setting, ';' ORDER BY p.param, p.setting) FROM unnest(params) AS t(p)
    ), '') AS settings,
    {_extract_json_number(_try_parse_json("training_report"), "accuracy")} AS training_accuracy,
    {_extract_json_number(_try_parse_json("validation_report"), "accuracy")} AS validation_accuracy,
    {_extract_json_number(_try_parse_json("test_report"), "accuracy")} AS test_accuracy
FROM model_runs
"""

BEST_MODEL = f"""
SELECT session_id, run_id, model_name, validation_accuracy, count(*) OVER (PARTITION BY session_id) AS n_candidates
FROM (SELECT *, {_extract_json_number(_try_parse_json("validation_report"), "accuracy")} AS validation_accuracy FROM model_runs)
WHERE session_id IS NOT NULL AND status = 'FINISHED' AND validation_accuracy > 0
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY validation_accuracy DESC, start_time, run_id) = 1
"""
