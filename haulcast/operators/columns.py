"""Choosing and renaming columns, and dropping incomplete rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from haulcast.functions.values import quoted

Transform = Callable[[DataFrame], DataFrame]

_FLOAT_TYPES = ("float", "double")


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise an error that names the columns which ``df`` lacks."""
    present = set(df.columns)
    absent = [name for name in columns if name not in present]
    if absent:
        raise ValueError(f"absent columns: {', '.join(absent)}")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, a misspelt name is an error."""
    require_columns(df, columns)
    return df.drop(*columns)


def get_numeric_columns(df: DataFrame) -> list[str]:
    """The names of the numeric columns, in table order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def prefix_columns(df: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    """Mark columns with the role that they play in a join, such as ``origin_``."""
    require_columns(df, columns)
    return df.withColumnsRenamed({name: prefix + name for name in columns})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Give missing numbers one spelling, so that they compare equal and aggregates skip them."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if kind in _FLOAT_TYPES
                else quoted(name)
            )
            for name, kind in df.dtypes
        )
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``, or in any column at all.

    Unlike ``DataFrame.dropna``, this is written as separate null tests, which reach the file scan.
    """
    kinds = dict(df.dtypes)
    columns = df.columns if columns is None else columns
    require_columns(df, columns)
    tests = [f"{quoted(name)} IS NOT NULL" for name in columns]
    tests += [
        f"NOT isnan({quoted(name)})" for name in columns if kinds[name] in _FLOAT_TYPES
    ]
    return df.filter(" AND ".join(tests)) if tests else df
