"""These tests use the in-memory Derby engine inside Spark's own JVM, which needs no server or port."""

import pytest
from pyspark.errors import AnalysisException

from haulcast.sources.jdbc import Database
from haulcast.sources.tables import read_table
from tests.support import data_dir, get_physical_plan, rows


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    return Database("jdbc:derby:memory:freight;create=true", connections=3)


def test_table_round_trips_with_partitioned_read(spark, database):
    trips_df = read_table(spark, data_dir("sf0.001"), "truck_schedule")
    database.write(trips_df, "trips")
    loaded_df = database.read(spark, "trips", split_on="row_id")
    assert loaded_df.rdd.getNumPartitions() == 3
    assert loaded_df.dtypes == trips_df.dtypes
    assert rows(loaded_df) == rows(trips_df)
    assert "EqualTo(delay,1)" in get_physical_plan(loaded_df.filter("delay = 1"))


def test_read_includes_null_partition_keys_and_write_does_not_overwrite(
    spark, table, database
):
    database.write(table([(None, float("nan"))], "id int, x double"), "sparse")
    assert rows(database.read(spark, "sparse", split_on="id")) == [(None, None)]
    new_rows_df = table([(1, 1.0), (90, 2.0)], "id int, x double")
    with pytest.raises(AnalysisException):
        database.write(new_rows_df, "sparse")
    database.write(new_rows_df, "sparse", append=True)
    assert rows(database.read(spark, "sparse", split_on="id")) == [
        (None, None),
        (1, 1.0),
        (90, 2.0),
    ]


def test_repr_omits_credentials():
    # The URL and password are dummy values.
    assert "secret" not in repr(
        Database("jdbc:example://host?password=secret", {"password": "secret"})
    )
