import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from haulcast.operators.running_stats import QUARTILES, RunningStatistics
from haulcast.schemas import NUMERIC_WEATHER_MEASURES
from haulcast.sources import files
from haulcast.sources.growing_table import IncrementalTable
from haulcast.sources.tables import scan_table
from haulcast.streaming.statistics import start_append_stream, get_city_weather_table
from tests.support import rows

SCHEMA = "a double, b double, c int"


def assert_matches_recomputed_stats(stats_df, values: pd.DataFrame) -> None:
    actual = stats_df.toArrow().to_pandas().set_index("column_name")
    finite = values.where(np.isfinite(values))
    actual = actual.loc[values.columns]
    centred = finite - finite.median()
    expected = {
        "n": finite.count(),
        "n_missing": finite.isna().sum(),
        "mean": finite.mean(),
        "std": centred.std(),
    }
    expected |= {
        "min_value": finite.min(),
        "max_value": finite.max(),
        **centred.corr().add_prefix("corr_"),
    }
    for name, expected_values in expected.items():
        np.testing.assert_allclose(
            actual[name], expected_values, rtol=1e-7, atol=1e-7, err_msg=name
        )
    for name, fraction in QUARTILES.items():
        assert (
            (finite < actual[name]).sum() <= (fraction + 0.001) * actual["n"] + 1
        ).all()
        assert (
            (finite <= actual[name]).sum() >= (fraction - 0.001) * actual["n"] - 1
        ).all()
        assert (finite == actual[name]).any().all()


@pytest.fixture
def growing(spark, tmp_path):
    return IncrementalTable(
        spark, str(tmp_path), "readings", StructType.fromDDL(SCHEMA), ["a", "b", "c"]
    )


def test_merged_summaries_match_full_recompute_with_large_offset_and_above_sketch_size(
    spark,
):
    df = spark.range(400_000).selectExpr(
        "id", "1e7 + randn(1) AS far", "exp(randn(2)) + id / 1e5 AS skewed"
    )
    stats = RunningStatistics(df.columns)
    summaries = [
        stats.summarize(df.where(predicate))
        for predicate in ("id < 3", "id >= 1000", "id BETWEEN 3 AND 999")
    ]
    assert_matches_recomputed_stats(
        stats.report(stats.merge(stats.merge(*summaries[:2]), summaries[2])),
        df.toPandas(),
    )


def test_undefined_stats_are_null_and_constant_column_has_zero_variance(table, growing):
    empty_stats = (0, 0, *[None] * 10)
    assert rows(growing.statistics()) == [(name, *empty_stats) for name in "abc"]
    for batch in (
        [(0.1, math.inf, 7), (0.1, math.nan, None), (0.1, None, None)],
        [],
        [(0.1, -math.inf, None)] * 4,
    ):
        growing.append(table(batch, SCHEMA))
    assert rows(growing.statistics()) == [
        ("a", 7, 0, 0.1, 0.0, *[0.1] * 5, None, None, None),
        ("b", 0, 7, *empty_stats[2:]),
        ("c", 1, 6, 7.0, None, *[7.0] * 5, None, None, None),
    ]
    assert rows(growing.statistics(piece=0)["column_name", "n"]) == [
        ("a", 3),
        ("b", 0),
        ("c", 1),
    ]


def test_append_is_idempotent_and_does_not_reread_earlier_batches(
    spark, table, growing, tmp_path
):
    batches = [[(1.0, 5.0, 1), (1.0, 5.0, 1)], [(2.0, 3.0, 4), (2.0, None, 9)]]
    growing.append(table(batches[0], SCHEMA))
    # Corrupt the first batch's files so that any attempt to reread them fails.
    for path in tmp_path.glob("**/pieces/*/part-*"):
        path.write_bytes(b"x" * path.stat().st_size)
    for _ in range(2):
        growing.append(table(batches[1], SCHEMA), 5)
    assert_matches_recomputed_stats(
        growing.statistics(), pd.DataFrame(sum(batches, []), columns=list("abc"))
    )
    with pytest.raises(ValueError, match="cannot follow"):
        growing.append(table([], SCHEMA), 3)
    with pytest.raises(ValueError, match="new version"):
        IncrementalTable(
            spark, str(tmp_path), "readings", growing.schema, ["a"]
        ).append(table([], SCHEMA), 5)


def test_stream_is_exactly_once_after_failure_at_any_write_step(
    spark, rough_data, tmp_path, monkeypatch
):
    readings = scan_table(spark, rough_data, "city_weather")
    landing_dir = f"{tmp_path}/landing"
    readings.repartition(3, "row_id").write.parquet(landing_dir)
    failure_points = [
        "pieces/v0000000001",
        "summaries/v0000000001",
        "statistics/v0000000002",
    ]
    write_text = files.write_text

    def write_or_fail(session, location, text):
        if failure_points and failure_points[0] in location:
            raise OSError(f"stopped at {failure_points.pop(0)}")
        write_text(session, location, text)

    monkeypatch.setattr(files, "write_text", write_or_fail)
    sink = get_city_weather_table(spark, f"{tmp_path}/store")
    while failure_points:
        with pytest.raises(StreamingQueryException, match="stopped at"):
            start_append_stream(landing_dir, sink, files_per_batch=1).awaitTermination()
    start_append_stream(landing_dir, sink, files_per_batch=1).awaitTermination()
    assert rows(sink.read().select("row_id")) == rows(readings.select("row_id"))
    assert_matches_recomputed_stats(
        sink.statistics(), readings.select(*NUMERIC_WEATHER_MEASURES).toPandas()
    )
