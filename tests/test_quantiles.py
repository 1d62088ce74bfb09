import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulcast.operators.quantiles import exact_quantiles, grouped_quantiles
from haulcast.plans.profiles import approx_quantiles

FRACTIONS = (0, 0.25, 0.33, 0.5, 0.75, 1)


@given(
    values=st.lists(
        st.floats(-1e12, 1e12) | st.integers(-3, 3).map(float), min_size=1, max_size=60
    )
)
def test_exact_quantiles_match_numpy(table, values):
    result = exact_quantiles(
        table([(v,) for v in [*values, None, math.nan]], "x double"), "x", FRACTIONS
    )
    assert result.n == len(values)
    assert result.values == pytest.approx(np.quantile(values, FRACTIONS), rel=1e-9)


def test_grouped_quantiles_are_exact_for_tightly_clustered_values(table):
    rng = np.random.default_rng(0)
    groups = {
        "offset": 1.5e15 + rng.integers(0, 5000, 3001),
        "nested": np.concatenate(
            [1 + rng.random(2000) * 1e-12, 1 + rng.random(1001) * 1e-5]
        ),
        "tied": np.concatenate([np.full(1000, 7.0), 7 + rng.normal(size=2001) * 1e-6]),
        "tiny": rng.normal(size=3001) * 1e-30,
    }
    data = [(name, float(v)) for name, values in groups.items() for v in values] + [
        (None, 1.0)
    ]
    result = grouped_quantiles(
        table(data, "g string, x double"), "x", (0.25, 0.5, 0.75), by=["g"]
    )
    expected = {
        (name,): tuple(np.sort(values)[[750, 1500, 2250]])
        for name, values in groups.items()
    }
    assert {group: quantiles.values for group, quantiles in result.items()} == expected


def test_infinities_are_treated_as_min_and_max(table):
    df = table([(v,) for v in (-math.inf, 1.0, 2.0, 1.7e308, math.inf)], "x double")
    assert exact_quantiles(df, "x", (0, 0.5, 0.75, 1)).values == (
        -math.inf,
        2.0,
        1.7e308,
        math.inf,
    )


def test_all_null_column_has_null_quantiles(table):
    result = exact_quantiles(table([(None,)], "x double"), "x", (0.5,))
    assert (result.n, result.values) == (0, (None,))


def test_rejects_out_of_range_fractions(table):
    with pytest.raises(ValueError, match="fractions"):
        exact_quantiles(table([(1.0,)], "x double"), "x", (50,))


def test_approx_quantiles_are_within_rank_error_bound(spark, rough_data):
    estimates = approx_quantiles(spark, rough_data).toArrow().to_pandas()
    assert len(estimates) == 45
    for (name, column), group in estimates.groupby(["table_name", "column_name"]):
        values = (
            pd.read_parquet(f"{rough_data}/{name}.parquet")[column].dropna().to_numpy()
        )
        assert group.sort_values("percent")["estimate"].is_monotonic_increasing
        for row in group.itertuples():
            assert row.n == len(values) and row.estimate in values
            assert (values < row.estimate).sum() <= (
                row.percent / 100 + 0.001
            ) * row.n + 1
            assert (values <= row.estimate).sum() >= (
                row.percent / 100 - 0.001
            ) * row.n - 1
