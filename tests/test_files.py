import math
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from haulcast.plans.extracts import drivers_csv_export
from haulcast.sources.csv_files import export_csv, read_csv
from haulcast.sources.versions import VersionedFolder, publish_table, read_published
from tests.support import parse_timestamp, data_dir, rows

# Synthetic strings that commonly break CSV quoting, escaping or parsing.
EDGE_CASE_STRINGS = [
    'a,"b"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "\n",
    " padded ",
    "#hash",
    "é 🚚",
    "NaN",
]


def test_edge_case_values_round_trip_through_csv(table, tmp_path):
    numbers = [0.1 + 0.2, 1e-300, -1.7976931348623157e308, math.inf]
    temporal_values = parse_timestamp("2019-03-10 02:30:00.000001"), date(2019, 1, 2)
    data = [
        (i, text, numbers[i % 4], *temporal_values)
        for i, text in enumerate([*EDGE_CASE_STRINGS, "x" * 50_000])
    ]
    df = table(data, "id bigint, t string, x double, time timestamp_ntz, day date")
    assert rows(export_csv(df, str(tmp_path), "out")) == data


@given(
    texts=st.lists(
        st.text('a ,"\\\n\r\t#﻿', min_size=1, max_size=6), min_size=1, max_size=20
    )
)
def test_arbitrary_strings_round_trip_in_first_and_last_columns(
    table, tmp_path_factory, texts
):
    df = table(
        [(text, i, text) for i, text in enumerate(texts)],
        "first string, id int, last string",
    ).coalesce(1)
    assert rows(export_csv(df, str(tmp_path_factory.mktemp("csv")), "out")) == rows(df)


def test_missing_values_and_empty_strings_are_read_back_as_null(table, tmp_path):
    df = table([(30, "", math.nan), (10, None, None)], "id int, t string, x double")
    exported_df = export_csv(df, str(tmp_path), "out", index_by=["id"])
    assert (exported_df.columns, rows(exported_df)) == (
        ["row_index", "t", "x"],
        [(0, None, None), (1, None, None)],
    )
    lines = {
        line
        for path in tmp_path.glob("*/*.csv")
        for line in path.read_text().splitlines()
    }
    assert lines == {"row_index,t,x", "0,,", "1,,"}


def test_rerun_replaces_previous_export(spark, tmp_path):
    drivers_csv_export(spark, data_dir("sf0.01"), str(tmp_path))
    latest_df = drivers_csv_export(
        spark, data_dir("sf0.001"), str(tmp_path), row_index=False
    )
    assert latest_df.columns[0] == "driver_id"
    reader = spark.read.options(header=True, multiLine=True, escape='"').schema(
        latest_df.schema
    )
    assert rows(reader.csv(f"{tmp_path}/drivers_export")) == rows(latest_df)
    assert rows(reader.csv(str(tmp_path), recursiveFileLookup=True)) == rows(latest_df)
    assert list(tmp_path.glob("_replaced/drivers_export-*/*.csv"))


def test_export_does_not_overwrite_unrelated_directory(table, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out/notes.csv").write_text("mine")
    with pytest.raises(FileExistsError, match="not an export"):
        export_csv(table([(1,)], "x int"), str(tmp_path), "out")
    assert (tmp_path / "out/notes.csv").read_text() == "mine"


def test_read_csv_infers_schema_and_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,x,t\n1,2.5,a\n2,NaN,\n")
    assert rows(read_csv(spark, str(tmp_path))) == [(1, 2.5, "a"), (2, None, None)]
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, str(tmp_path), "x double, id double, t string").collect()


def test_failed_write_preserves_last_published_version(spark, table, tmp_path):
    publish_table(table([(1,)], "x int"), str(tmp_path))
    with pytest.raises(RuntimeError), VersionedFolder(
        spark, str(tmp_path)
    ).new_version() as path:
        table([(2,)], "x int").write.parquet(path)
        raise RuntimeError("stopped before the end")
    assert rows(read_published(spark, str(tmp_path))) == [(1,)]
    publish_table(table([(3,)], "x int"), str(tmp_path))
    assert rows(read_published(spark, str(tmp_path))) == [(3,)]


def test_read_published_raises_when_no_version_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        read_published(spark, f"{tmp_path}/absent")
