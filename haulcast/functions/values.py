"""Column helpers for missing values, identifier quoting and literal lookups."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, lit, nanvl, try_element_at, when


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing existing expressions through unchanged."""
    return expr(quoted(column)) if isinstance(column, str) else column


def measure(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null so that aggregates skip it."""
    return expr(f"nanvl(double({quoted(name)}), NULL)")


def constant(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dictionary, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def map_category(column: Column | str, categories: Mapping[str, str]) -> Column:
    """Map strings through a small lookup dictionary. Unmapped values return null."""
    return try_element_at(
        constant(dict(categories), "map<string, string>"), as_column(column)
    )


def any_flag(column: Column | str) -> Column:
    """Aggregate to 1 if any value in the group is 1, else 0."""
    return F.max(when(as_column(column) == 1, 1).otherwise(0))


def bucketize_three_way(
    column: Column | str, low: float, high: float, labels: tuple[str, str, str]
) -> Column:
    """Label values as below ``low``, between ``low`` and ``high`` inclusive, or above ``high``.

    Null and NaN get the first label.
    """
    value = nanvl(as_column(column), lit(None))
    return (
        when(value > high, labels[2]).when(value >= low, labels[1]).otherwise(labels[0])
    )
