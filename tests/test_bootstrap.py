import math

import numpy as np
import pandas as pd
import pytest

from haulcast.operators.bootstrap import bootstrap_mean
from haulcast.plans.delay_analysis import delay_rate_intervals
from haulcast.plans.profiles import group_mean_interval
from tests.support import rows

RNG = np.random.default_rng(4)
GROUPS = {
    "single": np.array([7.0]),
    "constant": np.full(900, 0.1),
    "pair": np.array([1.0, 3.0]),
    "whole": RNG.integers(0, 90, 300).astype(float),
    "many values": RNG.integers(0, 10**6, 5000).astype(float),
    "many copies": RNG.integers(0, 3, 5000).astype(float),
}


@pytest.fixture(scope="module")
def values(table):
    incomplete_rows = [
        (None, 1.0),
        ("single", None),
        ("single", math.nan),
        ("no values", None),
    ]
    return table(
        [(name, v) for name, group in GROUPS.items() for v in group] + incomplete_rows,
        "g string, x double",
    )


def test_confidence_intervals_for_small_unsharded_and_sharded_groups(values):
    actual = {
        row.g: row
        for row in bootstrap_mean(values, ["g"], "x", shard_values=500).collect()
    }
    assert {name: row.n for name, row in actual.items()} == {
        name: len(group) for name, group in GROUPS.items()
    }
    for name, bounds in {
        "single": (7, 7),
        "constant": (0.1, 0.1),
        "pair": (1, 3),
    }.items():
        assert (actual[name].ci_low, actual[name].ci_high) == bounds
    for name in ("whole", "many values", "many copies"):
        mean = GROUPS[name].mean()
        std_error = GROUPS[name].std() / math.sqrt(len(GROUPS[name]))
        assert actual[name].mean == pytest.approx(mean)
        assert actual[name].ci_low == pytest.approx(
            mean - 1.96 * std_error, abs=0.3 * std_error
        )
        assert actual[name].ci_high == pytest.approx(
            mean + 1.96 * std_error, abs=0.3 * std_error
        )


def test_resampling_depends_on_seed_but_not_partitioning(values):
    def collect_intervals(df, seed):
        return rows(
            bootstrap_mean(df, ["g"], "x", seed=seed, shard_values=500).drop("mean")
        )

    assert (
        collect_intervals(values, 1)
        == collect_intervals(values.repartition(3), 1)
        != collect_intervals(values, 2)
    )


def test_route_intervals_match_normal_approximation(spark, rough_data):
    actual = (
        group_mean_interval(spark, rough_data)
        .toArrow()
        .to_pandas()
        .set_index("route_id")
        .sort_index()
    )
    by_route = (
        pd.read_parquet(f"{rough_data}/traffic.parquet")
        .dropna(subset="no_of_vehicles")
        .groupby("route_id")
    )
    counts = by_route["no_of_vehicles"]
    assert actual["n"].to_dict() == counts.count().to_dict()
    assert np.allclose(actual["mean_vehicles"], counts.mean())
    assert (
        actual["ci_low"].between(counts.min(), actual["ci_high"])
        & (actual["ci_high"] <= counts.max())
    ).all()
    std_error = counts.std(ddof=0) / np.sqrt(counts.count())
    for bound, sign in (("ci_low", -1), ("ci_high", 1)):
        assert (
            (actual[bound] - counts.mean() - sign * 1.96 * std_error).abs()
            <= 0.5 * std_error
        )[actual["n"] >= 100].all()


def test_vehicle_intervals_match_binomial_percentiles(spark, rough_data):
    trips = pd.read_parquet(f"{rough_data}/truck_schedule.parquet").dropna(
        subset=["truck_id", "delay"]
    )
    actual = delay_rate_intervals(spark, rough_data).collect()
    expected_rates = trips.groupby("truck_id")["delay"].mean().to_dict()
    assert {row.truck_id: row.late_share for row in actual} == pytest.approx(
        expected_rates
    )
    for row in actual:
        samples = (
            np.random.default_rng(0).binomial(row.n, row.late_share, 20_000) / row.n
        )
        bounds = np.quantile(samples, [0.005, 0.07, 0.93, 0.995])
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )


def test_identical_groups_are_resampled_independently(table):
    df = table(
        [(group, float(value)) for group in range(60) for value in range(120)],
        "g int, x double",
    )
    intervals = np.array(
        rows(bootstrap_mean(df, ["g"], "x", shard_values=128)["ci_low", "ci_high"])
    )
    assert len(np.unique(intervals, axis=0)) == 60
    std_error = np.arange(120).std() / math.sqrt(120)
    assert intervals.mean(axis=0) == pytest.approx(
        [59.5 - 1.96 * std_error, 59.5 + 1.96 * std_error], abs=0.05 * std_error
    )
