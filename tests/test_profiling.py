import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from haulcast.operators import distributions, profiling
from haulcast.operators.series import StackedSeries
from haulcast.plans import profiles
from tests.support import rows


@pytest.fixture(scope="module")
def series(table):
    """Return a factory that builds a StackedSeries with one table per list of values."""
    return lambda **columns: StackedSeries(
        {name: table([(v,) for v in vs], "x double") for name, vs in columns.items()}
    )


def exact_kde(values: np.ndarray, xs: np.ndarray) -> np.ndarray:
    h = values.std(ddof=1) * len(values) ** -0.2
    return np.array([np.exp(-0.5 * np.square((x - values) / h)).mean() for x in xs]) / (
        h * math.sqrt(2 * math.pi)
    )


def test_first_rows_handles_short_and_empty_tables(table):
    df = table([(9, "b"), (-2, "a")], "id bigint, t string")
    assert rows(profiling.first_rows(df, "id")) == [(1, -2, "a"), (2, 9, "b")]
    assert rows(profiling.first_rows(df.where("id > 9"), "id")) == []


def test_distinct_values_treat_nan_as_null(table):
    df = table(
        [(math.nan, "", date(2019, 1, 2)), (None, None, None), (-0.0, "", None)],
        "x double, t string, d date",
    )
    assert rows(profiling.get_distinct_values(df)) == [
        ("d", None, None),
        ("d", "2019-01-02", None),
        ("t", None, None),
        ("t", "", None),
        ("x", None, None),
        ("x", None, 0.0),
    ]


def test_approx_distinct_counts_are_within_tolerance(spark):
    df = spark.range(20_000).selectExpr(
        "id", "string(id % 7) AS few", "if(id > 0, double('NaN'), NULL) AS missing"
    )
    exact = {name: n for name, n, _ in profiling.count_distinct(df).collect()}
    assert exact == {"id": 20_000, "few": 7, "missing": 0}
    assert dict(profiling.estimate_distinct(df).collect()) == pytest.approx(
        exact, rel=0.06
    )


def test_key_uniqueness_check_distinguishes_duplicate_and_null_keys(table):
    df = table([(1, 1), (1, 1), (1, 2), (None, 2), (None, 2)], "a int, b int")
    assert rows(profiling.check_key_uniqueness(df, ["a", "b"])) == [(5, 2, 2, 1, False)]
    assert rows(profiling.check_key_uniqueness(df.limit(0), ["a"])) == [
        (0, 0, 0, 0, True)
    ]


def test_describe_keeps_all_null_columns(series):
    summary = rows(
        profiling.describe(series(empty=[None], one=[4.0])).drop("column_name")
    )
    assert summary == [("empty", 0, *[None] * 7), ("one", 1, 4.0, None, *[4.0] * 5)]


def test_histogram_edges(series):
    bins = distributions.histogram(
        series(constant=[3.0, 3.0], empty=[math.nan], spread=[0.0, 5.0, 10.0]), 2
    )
    assert rows(bins.drop("column_name")) == [
        ("constant", 0, 2.5, 3.0, 0),
        ("constant", 1, 3.0, 3.5, 2),
        ("spread", 0, 0.0, 5.0, 1),
        ("spread", 1, 5.0, 10.0, 2),
    ]


def test_auto_bin_counts_match_numpy(series):
    rng = np.random.default_rng(1)
    samples = {"many": rng.normal(size=3000), "few": rng.random(12)}
    expected = [
        len(np.histogram_bin_edges(values, "auto")) - 1 for values in samples.values()
    ]
    assert distributions.auto_bin_counts(
        series(**samples, constant=[1.0], empty=[])
    ) == [*expected, 1, 1]


def test_box_plot_whiskers_are_observed_values_within_iqr_fences(table):
    df = table([(v,) for v in (1, 2, 3, 10, None)], "x int")
    assert rows(distributions.compute_box_stats(df, "x")) == [
        (4, 1.75, 2.5, 4.75, 1.0, 3.0, 1)
    ]
    assert rows(distributions.compute_box_stats(df.where("x IS NULL"), "x")) == []


def test_density_estimate_matches_exact_kde_with_outliers(series):
    rng = np.random.default_rng(2)
    samples = {
        "two_peaks": np.concatenate([rng.normal(0, 1, 3000), rng.normal(9, 0.1, 500)]),
        "outliers": np.concatenate([rng.normal(size=20_000), [-700.0, 5000.0]]),
        "pair": np.array([1.0, 2.0]),
    }
    curves = (
        distributions.estimate_density(
            series(**samples, constant=[1.0, 1.0], empty=[None])
        )
        .toArrow()
        .to_pandas()
    )
    assert set(curves["table_name"]) == set(samples)
    for name, values in samples.items():
        curve = curves[curves["table_name"] == name].sort_values("point")
        assert curve["x"].to_numpy() == pytest.approx(
            np.linspace(values.min(), values.max(), 200)
        )
        expected = exact_kde(values, curve["x"])
        assert np.abs(curve["density"] - expected).max() <= 0.001 * expected.max()


def test_density_curve_job_matches_exact_kde(spark, rough_data):
    curves = profiles.density_curve(spark, rough_data).toArrow().to_pandas()
    assert len(curves) == 600
    for (name, column), curve in curves.groupby(["table_name", "column_name"]):
        expected = exact_kde(
            pd.read_parquet(f"{rough_data}/{name}.parquet")[column].dropna().to_numpy(),
            curve["x"],
        )
        assert np.abs(curve["density"] - expected).max() <= 0.001 * expected.max()


def test_auto_bin_count_follows_freedman_diaconis_without_cap(table):
    values = np.append(np.arange(1001) / 1000, 2500.3)
    series = StackedSeries({"t": table([(value,) for value in values], "x double")})
    [n_bins] = distributions.auto_bin_counts(series)
    assert n_bins == len(np.histogram_bin_edges(values, "fd")) - 1 > 20_000
    actual = distributions.histogram(series, n_bins).toArrow().sort_by("bin")
    assert actual["n"].to_pylist() == np.histogram(values, n_bins)[0].tolist()
