"""Helpers shared by the tests."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from haulcast.session import build_session


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local session in a time zone with daylight saving, to expose any dependence on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.driver.memory": "3g",
        "spark.checkpoint.dir": str(checkpoint_dir),
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp. The date defaults to 2019-01-01 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2019-01-01 {text}")


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL over a directory of Parquet tables. Spilling is disabled so a query cannot fill the disk."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for path in Path(input_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order. Doubles use a small tolerance."""
    actual = df.toArrow()
    expected = run_sql(sql, input_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, dtype in df.dtypes:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} has nulls in other rows"
        if dtype == "array<double>":
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"{name} has other lengths"
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if "double" in dtype:
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                rtol=5e-10,
                atol=5e-10,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total shuffle records written for a DataFrame that has already been collected."""
    total = 0
    nodes = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = [node.children().apply(i) for i in range(node.children().size())]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return total


def _sort_key(row: tuple) -> list:
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 5) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all non-array columns. Sort keys are rounded so floating-point noise does not affect the order."""
    keys = {
        name: pc.round(column, 5) if pa.types.is_floating(column.type) else column
        for name, column in zip(table.column_names, table.columns)
        if not pa.types.is_list(column.type)
    }
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )
