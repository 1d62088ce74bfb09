import math

import pandas as pd
import pytest

from haulcast.operators.columns import (
    drop_columns,
    drop_incomplete,
    nan_to_null,
    prefix_columns,
)
from haulcast.operators.dedupe import distinct_rows, flag_duplicates, keep_first
from haulcast.operators.imputation import impute_mode, impute_negative_values
from haulcast.operators.outliers import (
    apply_fences,
    build_fence_report,
    first_failed_fence,
    fit_fences,
    remove_outliers,
)
from haulcast.plans import cleaning, extracts
from haulcast.sources.csv_files import read_csv
from haulcast.sources.versions import read_published
from tests.support import data_dir, get_physical_plan, rows


def test_impute_mode_breaks_ties_by_smallest_value(table):
    texts = ["b", "a", "c", "b", "a", "c", None]
    df = table(
        zip(range(7), texts, [2.0, 2.0, 1.0, 1.0, math.nan, math.nan, math.nan]),
        "id int, t string, x double",
    )
    assert rows(impute_mode(df, ["t", "x"]))[-1] == (6, "a", 1.0)


def test_impute_mode_leaves_all_missing_column_null(table):
    assert rows(impute_mode(table([(None,), (math.nan,)], "x double"), ["x"])) == [
        (None,),
        (None,),
    ]


def test_negative_values_are_imputed_with_non_negative_mean(table):
    df = table(enumerate([-1, 2, 5, None]), "id int, x int")
    assert rows(impute_negative_values(df, "x")) == [
        (0, 3.5),
        (1, 2.0),
        (2, 5.0),
        (3, None),
    ]


def test_fences_use_interpolated_quartiles(table):
    df = table([(v,) for v in (1.0, 2.0, 3.0, 10.0, None, math.nan)], "x double")
    [fence] = fit_fences(df, ["x"])
    assert (fence.q1, fence.q3, fence.low, fence.high) == (1.75, 4.75, -2.75, 9.25)
    assert rows(remove_outliers(df, ["x"])) == [(1.0,), (2.0,), (3.0,)]


def test_fences_are_fit_sequentially_on_remaining_rows(table):
    df = table([(1, 1), (1, 2), (1, 3), (1, 10), (99, 10), (None, 10)], "a int, b int")
    fences = fit_fences(df, ["a", "b"])
    assert [row[0] for row in df.select(first_failed_fence(fences)).collect()] == [
        None,
        None,
        None,
        "b",
        "a",
        "a",
    ]
    assert rows(
        build_fence_report(df, fences).select("step", "rows_in", "rows_out")
    ) == [(1, 6, 4), (2, 4, 3)]
    assert apply_fences(df, fit_fences(df, ["a", "b"], in_turn=False)).count() == 4


@pytest.mark.parametrize("rank_error", [None, 0.01])
def test_fence_on_all_null_column_rejects_all_rows(table, rank_error):
    df = table([(None, 1.0)], "a double, b double")
    report_df = build_fence_report(df, fit_fences(df, ["a", "b"], rank_error))
    assert rows(report_df) == [
        (1, "a", 1, None, None, None, None, 0),
        (2, "b", 0, None, None, None, None, 0),
    ]


def test_approx_outlier_filter_reports_exact_counts_and_writes_inliers(
    spark, rough_data, tmp_path
):
    inliers = pd.read_parquet(f"{rough_data}/city_weather.parquet")
    for step in (
        cleaning.approx_outlier_filter(spark, rough_data, str(tmp_path))
        .orderBy("step")
        .collect()
    ):
        values = inliers[step.column_name].dropna()
        for fraction, quartile in ((0.25, step.q1), (0.75, step.q3)):
            assert (values < quartile).sum() <= (fraction + 0.001) * len(values) + 1
            assert (values <= quartile).sum() >= (fraction - 0.001) * len(values) - 1
        assert step.rows_in == len(inliers)
        inliers = inliers[
            inliers[step.column_name].between(step.low_fence, step.high_fence)
        ]
        assert step.rows_out == len(inliers)
    published_df = read_published(spark, f"{tmp_path}/city_weather_survivors")
    assert rows(published_df.select("row_id")) == [
        (row_id,) for row_id in sorted(inliers["row_id"])
    ]


def test_keep_first_is_independent_of_partitioning(table):
    data = [(7, "k", "late"), (3, "k", "first"), (9, None, "late"), (8, None, "first")]
    df = table(data, "id int, k string, v string")
    for num_partitions in (1, 3):
        assert rows(keep_first(df.repartition(num_partitions), ["k"], ["id"])) == [
            (3, "k", "first"),
            (8, None, "first"),
        ]


def test_duplicate_keys_are_dropped_before_shuffle(spark):
    plan = get_physical_plan(extracts.deduplicated_trips(spark, data_dir("sf0.001")))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_deduplication_treats_nulls_as_equal_but_distinct_from_empty_strings(table):
    data = [(5, None, 0.0), (2, None, 0.0), (3, "", 0.0), (4, "", None), (6, None, 0.0)]
    df = table(data, "id int, t string, x double")
    flagged_df = flag_duplicates(df, "id").select("id", "first_id", "is_repeat")
    assert rows(flagged_df) == [
        (2, 2, False),
        (3, 3, False),
        (4, 4, False),
        (5, 2, True),
        (6, 2, True),
    ]
    assert rows(distinct_rows(df, "id")) == [
        (2, None, 0.0),
        (3, "", 0.0),
        (4, "", None),
    ]


def test_special_characters_in_column_names_are_treated_literally(table):
    df = table(
        [(1.0, "a"), (math.nan, "b"), (2.0, None)], "`a.b` double, `c `` d` string"
    )
    assert rows(drop_incomplete(df)) == [(1.0, "a")]
    assert rows(nan_to_null(df))[0] == (None, "b")
    assert prefix_columns(df, "x_", ["a.b"]).columns == ["x_a.b", "c ` d"]


def test_drop_columns_raises_on_unknown_column(table):
    with pytest.raises(ValueError, match="absent columns: y"):
        drop_columns(table([(1,)], "x int"), ["y"])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_physical_plan(
        extracts.accidents_in_heavy_traffic(spark, data_dir("sf0.001")).select("row_id")
    )
    assert "EqualTo(accident,1)" in plan
    assert (
        "ReadSchema: struct<row_id:bigint,no_of_vehicles:double,accident:int>" in plan
    )


@pytest.mark.parametrize(
    ("job", "folder"),
    [(cleaning.clean_traffic, "traffic"), (cleaning.clean_drivers, "drivers")],
)
def test_csv_export_matches_cleaned_table(spark, tmp_path, job, folder):
    cleaned_df = job(spark, data_dir("sf0.001"), str(tmp_path))
    exported_df = read_csv(
        spark, f"{tmp_path}/{folder}_csv", cleaned_df.schema, multiline=True
    )
    assert rows(exported_df) == rows(cleaned_df.replace("", None))
