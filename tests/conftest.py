from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from haulcast.runtime import small_table
from haulcast.schemas import RAW_COLUMNS, TABLE_COLUMNS
from tests.support import data_dir, get_physical_plan, start_session

settings.register_profile(
    "spark", deadline=None, max_examples=12, derandomize=True, database=None
)
settings.load_profile("spark")

NON_NULLABLE_COLUMNS = {
    "row_id",
    "unique_id",
    "event_date",
    "run_id",
    "start_time",
    "status",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a DDL schema string."""
    return partial(small_table, spark)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins, so that Spark plans joins as it would for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def stored_plans(monkeypatch, spark) -> list[str]:
    """Capture the physical plan of every write and checkpoint in a test, since the result's plan omits them."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: original_write(record_plan(df)))
    )
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    return plans


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory) -> str:
    """Write a dirty copy of the test tables: shuffled, with extra duplicates, nulls, NaN and a large ID gap."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in TABLE_COLUMNS:
        rows = pq.read_table(f"{data_dir('sf0.01')}/{name}.parquet")
        num_rows = rows.num_rows
        if name in RAW_COLUMNS:
            with_duplicates = rows.take(
                np.where(
                    rng.random(num_rows) < 0.03,
                    rng.integers(20, size=num_rows),
                    np.arange(num_rows),
                )
            )
            rows = with_duplicates.set_column(0, "row_id", rows["row_id"])
        for column_index, field in enumerate(rows.schema):
            values = rows[column_index]
            if field.name in ("row_id", "unique_id"):
                values = pc.if_else(
                    pc.greater(values, num_rows // 2), pc.add(values, 2**60), values
                )
            if field.name not in NON_NULLABLE_COLUMNS and name not in (
                "weather_categories",
                "schedule_inserts",
            ):
                values = values.take(
                    pa.array(np.arange(num_rows), mask=rng.random(num_rows) < 0.005)
                )
                if field.type == pa.float64():
                    values = pc.if_else(
                        rng.random(num_rows) < 0.002, float("nan"), values
                    )
            rows = rows.set_column(column_index, field.name, values)
        pq.write_table(
            rows.take(rng.permutation(num_rows)), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
