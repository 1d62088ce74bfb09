"""Jobs that clean the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulcast.operators.columns import drop_columns, drop_incomplete
from haulcast.operators.dedupe import flag_duplicates
from haulcast.operators.numbering import add_row_number
from haulcast.operators.outliers import (
    apply_fences,
    build_fence_report,
    first_failed_fence,
    fit_fences,
)
from haulcast.operators.tally import TableCounts, CountObserver
from haulcast.plans import recipes
from haulcast.runtime import (
    map_concurrently,
    resolve_output_dir,
    small_table,
    ensure_parallelism,
)
from haulcast.schemas import ROW_ID, SENSOR_MEASURES, WEATHER_PROBABILITY_COLUMNS
from haulcast.sources.csv_files import export_csv
from haulcast.sources.tables import read_table, scan_table
from haulcast.sources.versions import publish_table


def clean_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all seven raw tables, publish each under its name, and report row and null counts before and after.

    Counts are collected during the write. Per-column null counts are published as ``missing_values``,
    where a count is null if the column is absent from the raw or cleaned table.
    """
    output_root = resolve_output_dir(spark, output_dir)

    def clean_and_publish(table: str) -> tuple[TableCounts, TableCounts]:
        raw_observer = CountObserver(read_table(spark, data_dir, table))
        cleaned_observer = CountObserver(
            recipes.CLEANING_PIPELINES[table].fit(scan_table(spark, data_dir, table))(
                raw_observer.watched
            )
        )
        publish_table(cleaned_observer.watched, f"{output_root}/{table}")
        return raw_observer.counts(), cleaned_observer.counts()

    table_stats, column_stats = [], []
    for table, (raw, cleaned) in zip(
        recipes.CLEANING_PIPELINES,
        map_concurrently(spark, clean_and_publish, recipes.CLEANING_PIPELINES),
    ):
        null_totals = (sum(counts.nulls.values()) for counts in (raw, cleaned))
        table_stats.append(
            (table, raw.rows, cleaned.rows, raw.rows - cleaned.rows, *null_totals)
        )
        column_stats += [
            (table, name, raw.nulls.get(name), cleaned.nulls.get(name))
            for name in raw.nulls | cleaned.nulls
        ]
    row_count_ddl = "rows_in bigint, rows_out bigint, rows_removed bigint"
    null_count_ddl = "missing_in bigint, missing_out bigint"
    column_stats_df = small_table(
        spark, column_stats, f"table_name string, column_name string, {null_count_ddl}"
    )
    publish_table(column_stats_df.coalesce(1), f"{output_root}/missing_values")
    return small_table(
        spark, table_stats, f"table_name string, {row_count_ddl}, {null_count_ddl}"
    )


def clean_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly city weather with a single timestamp column, dropping sensor outliers and unused columns."""
    return recipes.city_weather_pipeline(scan_table(spark, data_dir, "city_weather"))


def clean_routes_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all route weather readings with ``removed_by``: the first measure to fail its outlier check, or null."""
    readings = drop_columns(
        read_table(spark, data_dir, "routes_weather"), WEATHER_PROBABILITY_COLUMNS
    )
    return readings.withColumn(
        "removed_by", first_failed_fence(fit_fences(readings, SENSOR_MEASURES))
    )


def clean_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return traffic with missing values imputed and a single timestamp column, and export it as CSV."""
    cleaned_df = recipes.traffic_pipeline(scan_table(spark, data_dir, "traffic"))
    export_csv(
        ensure_parallelism(cleaned_df, ROW_ID),
        resolve_output_dir(spark, output_dir),
        "traffic_csv",
    )
    return cleaned_df


def clean_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return drivers with missing values imputed and outliers and duplicates removed, and export them as CSV."""
    cleaned_df = recipes.drivers_pipeline(scan_table(spark, data_dir, "drivers"))
    export_csv(cleaned_df, resolve_output_dir(spark, output_dir), "drivers_csv")
    return cleaned_df


def clean_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with distance and travel time outliers removed."""
    return recipes.routes_pipeline(scan_table(spark, data_dir, "routes"))


def clean_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles with non-null load and fuel values and a plausible age."""
    return recipes.vehicles_pipeline(scan_table(spark, data_dir, "trucks"))


def route_weather_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact IQR fences used to clean route weather and how many readings each removes."""
    readings = read_table(spark, data_dir, "routes_weather")
    return build_fence_report(readings, fit_fences(readings, SENSOR_MEASURES))


def approx_outlier_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank_error: float = 0.001,
) -> DataFrame:
    """Publish city weather filtered by approximate IQR fences, and report how many rows each fence removes."""
    readings = read_table(spark, data_dir, "city_weather")
    fences = fit_fences(readings, SENSOR_MEASURES, rank_error)
    publish_table(
        apply_fences(readings, fences),
        f"{resolve_output_dir(spark, output_dir)}/city_weather_survivors",
    )
    return build_fence_report(readings, fences)


def duplicate_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate city weather readings and return the row ID of each reading's first occurrence."""
    flagged_df = flag_duplicates(read_table(spark, data_dir, "city_weather"), ROW_ID)
    return flagged_df.select(ROW_ID, "first_row_id", "is_repeat")


def dense_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based IDs, in load order, to the traffic rows that have no missing values."""
    complete_df = drop_incomplete(read_table(spark, data_dir, "traffic"))
    return add_row_number(complete_df.select(ROW_ID), [ROW_ID], "unique_id")
