"""Time-based train/validation/test splits, stratified folds and class weights."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from haulcast.functions.values import as_column, quoted
from haulcast.operators.aggregates import group_by_non_null_keys
from haulcast.operators.numbering import add_row_number
from haulcast.runtime import collect_bounded

SPLIT_COL = "split"
TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
MAX_CLASSES = 1000


def split_by_time(
    df: DataFrame, time_col: str, train_until: datetime, validation_until: datetime
) -> DataFrame:
    """Add a ``split`` column assigning rows to train, validation or test using inclusive wall-clock cutoffs.

    Rows with a null timestamp are dropped.
    """
    if validation_until < train_until:
        raise ValueError("the validation cutoff lies before the train cutoff")
    quoted_col = quoted(time_col)
    split_sql = f"""CASE
        WHEN {quoted_col} <= TIMESTAMP_NTZ '{train_until}' THEN '{TRAIN}'
        WHEN {quoted_col} <= TIMESTAMP_NTZ '{validation_until}' THEN '{VALIDATION}'
        ELSE '{TEST}'
    END"""
    return df.filter(f"{quoted_col} IS NOT NULL").withColumn(SPLIT_COL, expr(split_sql))


def class_sizes(df: DataFrame, label_col: str) -> dict[int, int]:
    """Return the row count of each class present in ``df``."""
    counts = collect_bounded(
        group_by_non_null_keys(df, [label_col]).count(), MAX_CLASSES, "classes"
    )
    return dict(sorted(zip(*(column.to_pylist() for column in counts.columns))))


def balanced_class_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return weights that give every class the same total weight and sum to the row count over all rows."""
    return {
        label: sum(class_counts.values()) / (len(class_counts) * count)
        for label, count in class_counts.items()
    }


def class_weight(label_col: str, weights: Mapping[int, float]) -> Column:
    """Return each row's class weight, defaulting to 1 for classes not in ``weights``."""
    weight_exprs = (
        when(as_column(label_col) == label, float(weight))
        for label, weight in weights.items()
    )
    return coalesce(*weight_exprs, lit(1.0))


def rank_in_class(df: DataFrame, label_col: str, order_by: str) -> DataFrame:
    """Add a zero-based ``class_rank`` within each class, and ``class_size``. ``order_by`` must be unique and numeric."""
    return add_row_number(
        df, [order_by], "class_rank", within=[label_col], size_name="class_size"
    )


def stratified_fold(num_folds: int) -> Column:
    """Return the fold index for rows from ``rank_in_class``. Each fold takes a contiguous range of every class."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return expr(f"int({int(num_folds)} * class_rank DIV class_size)")
