"""DuckDB reference queries for the jobs in ``model_inputs`` that have a fixed schema and a deterministic result."""

from haulcast.plans import recipes_sql as tables
from haulcast.plans.model_inputs import CATEGORY_INPUTS
from haulcast.schemas import (
    CONTINUOUS_FEATURES,
    FEATURE_TYPES,
    PASSTHROUGH_FEATURES,
    CATEGORICAL_FEATURES,
)

_UNPIVOT_TEXT_INPUTS = f"unnest({list(CATEGORICAL_FEATURES)}) AS column_name, unnest([{', '.join(CATEGORICAL_FEATURES)}]) AS value"
_TRAIN_SPLIT = f"(FROM {tables.LABELLED_TRIPS} WHERE split = 'train')"


def _standardize_expr(column: str) -> str:
    over_train = "FILTER (split = 'train') OVER ()"
    stddev = f"if(min({column}) {over_train} = max({column}) {over_train}, 1, stddev_pop({column}) {over_train})"
    return f"({column} - avg({column}) {over_train}) / {stddev}"


def _train_categories_expr(column: str) -> str:
    return f"(SELECT list_sort(list(DISTINCT {column})) FROM {_TRAIN_SPLIT}) AS {column}_values"


def _indicators(column: str) -> str:
    return f"list_transform({column}_values, lambda value: (value = {column})::DOUBLE)"


def _name_if_missing(column: str) -> str:
    is_present = (
        f"{column} IS NOT NULL"
        if column in CATEGORICAL_FEATURES
        else f"isfinite({column}::DOUBLE)"
    )
    return f"if({is_present}, NULL, '{column}')"


def _code(column: str) -> str:
    rank = f"dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1"
    return f"if({column} IS NULL, NULL, {rank})::INTEGER AS {column}_code"


TIME_SPLIT = f"""
SELECT unique_id, estimated_arrival, delay, split,
    row_number() OVER (PARTITION BY split ORDER BY unique_id) - 1 AS split_index
FROM {tables.SPLIT_TRIPS}
"""

CATEGORY_DISTINCT_COUNTS = f"""
SELECT split, column_name, count(DISTINCT value) AS n_distinct,
    count(DISTINCT value) + max((value IS NULL)::INTEGER) AS n_distinct_with_null,
    count(DISTINCT value) FILTER (NOT seen) AS unseen_values, count(value) FILTER (NOT seen) AS unseen_rows
FROM (
    SELECT *, bool_or(split = 'train') OVER (PARTITION BY column_name, value) AS seen
    FROM (SELECT split, {_UNPIVOT_TEXT_INPUTS} FROM {tables.SPLIT_TRIPS})
)
GROUP BY ALL
"""

LABEL_ENCODE = f"SELECT unique_id, {', '.join(map(_code, CATEGORICAL_FEATURES))} FROM training_trips"

ONE_HOT_ENCODE = f"""
WITH cells AS (SELECT unique_id, split, {_UNPIVOT_TEXT_INPUTS} FROM {tables.LABELLED_TRIPS}),
known AS (SELECT column_name, list_sort(list(DISTINCT value)) AS listed FROM cells WHERE split = 'train' GROUP BY ALL)
SELECT unique_id, split, column_name, coalesce(len(listed), 0)::INTEGER AS width,
    (list_position(listed, value) - 1)::INTEGER AS position,
    if(list_contains(listed, value), column_name || '_' || value, NULL) AS indicator
FROM cells LEFT JOIN known USING (column_name)
"""

STANDARDIZED_INPUTS = f"""
SELECT unique_id, split, {", ".join(f"{_standardize_expr(column)} AS {column}" for column in CONTINUOUS_FEATURES)}
FROM {tables.LABELLED_TRIPS}
"""

ASSEMBLE_FEATURES = f"""
SELECT unique_id, split, delay, len(features)::INTEGER AS n_features, features
FROM (
    SELECT unique_id, split, delay,
        [{", ".join([*map(_standardize_expr, CONTINUOUS_FEATURES), *PASSTHROUGH_FEATURES])}]
            || {" || ".join(map(_indicators, CATEGORICAL_FEATURES))} AS features
    FROM (SELECT *, {", ".join(map(_train_categories_expr, CATEGORICAL_FEATURES))} FROM {tables.LABELLED_TRIPS})
)
"""

CLASS_WEIGHTS = f"""
SELECT unique_id, delay,
    count(*) OVER () / (count(DISTINCT delay) OVER () * count(*) OVER (PARTITION BY delay)) AS balanced_weight,
    (1 + delay)::DOUBLE AS mapped_weight
FROM {_TRAIN_SPLIT}
"""

STRATIFIED_FOLDS = f"""
SELECT unique_id, delay, class_rank,
    (3 * class_rank // size)::INTEGER AS fold_of_3, (5 * class_rank // size)::INTEGER AS fold_of_5
FROM (
    SELECT *, row_number() OVER (PARTITION BY delay ORDER BY unique_id) - 1 AS class_rank,
        count(*) OVER (PARTITION BY delay) AS size
    FROM {_TRAIN_SPLIT}
)
"""

SCORING_INPUT_CHECK = f"""
SELECT unique_id, len(names)::INTEGER AS n_missing, coalesce(array_to_string(names, ','), '') AS missing_inputs,
    len(names) = 0 AS can_score
FROM (
    SELECT unique_id, list_sort(list_distinct(
        [{", ".join(map(_name_if_missing, FEATURE_TYPES))}]
    )) AS names
    FROM training_trips
)
"""

SCORABLE_INPUTS = f"""
SELECT unique_id, {", ".join(FEATURE_TYPES)}
FROM training_trips JOIN ({SCORING_INPUT_CHECK}) USING (unique_id) WHERE can_score
"""

_TRAIN_CATEGORIES = ", ".join(
    f"list(DISTINCT {name} ORDER BY {name}) AS known_{name}" for name in CATEGORY_INPUTS
)
_UNSEEN_COLUMN_EXPRS = ", ".join(
    f"if(list_contains(known_{name}, {name}), NULL, '{name}')"
    for name in CATEGORY_INPUTS
)
_CONTRAST_EXPRS = ", ".join(
    f"[(known = {name})::INTEGER FOR known IN known_{name}[2:]]"
    for name in CATEGORY_INPUTS
)
STRICT_ENCODE_TRIPS = f"""
SELECT unique_id, unseen_columns = '' AS accepted, unseen_columns, if(accepted, indicators, NULL) AS indicators
FROM (
    SELECT unique_id, concat_ws(',', {_UNSEEN_COLUMN_EXPRS}) AS unseen_columns, flatten([{_CONTRAST_EXPRS}]) AS indicators
    FROM training_trips, (SELECT {_TRAIN_CATEGORIES} FROM {tables.LABELLED_TRIPS} WHERE split = 'train')
)
"""
