"""Jobs that apply a single cleaning step to one table, for standalone use or to inspect the step's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulcast.operators.columns import (
    drop_columns,
    drop_incomplete,
    get_numeric_columns,
    prefix_columns,
)
from haulcast.operators.dedupe import distinct_rows
from haulcast.operators.imputation import impute_mode, impute_negative_values
from haulcast.operators.outliers import remove_outliers
from haulcast.plans.recipes import deduplicate_by_natural_key, with_reading_time
from haulcast.runtime import resolve_output_dir
from haulcast.schemas import (
    ROW_ID,
    SENSOR_MEASURES,
    WEATHER_PROBABILITY_COLUMNS,
    WEATHER_MEASURES,
)
from haulcast.sources.csv_files import export_csv
from haulcast.sources.tables import read_table, scan_table


def route_weather_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route weather without the forecast probability columns."""
    return drop_columns(
        read_table(spark, data_dir, "routes_weather"), WEATHER_PROBABILITY_COLUMNS
    )


def numeric_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the training table for plotting and correlation analysis."""
    trips = read_table(spark, data_dir, "training_trips")
    return trips.selectExpr(*get_numeric_columns(trips))


def origin_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city weather with measures prefixed by ``origin_`` to avoid name collisions in joins with other weather."""
    readings = with_reading_time(
        drop_columns(
            read_table(spark, data_dir, "city_weather"), WEATHER_PROBABILITY_COLUMNS
        )
    )
    return prefix_columns(readings, "origin_", WEATHER_MEASURES)


def accidents_in_heavy_traffic(
    spark: SparkSession, data_dir: str, min_vehicles: float = 2000
) -> DataFrame:
    """Return the traffic readings with an accident and at least ``min_vehicles`` vehicles."""
    valid_readings = drop_incomplete(
        scan_table(spark, data_dir, "traffic"), ["no_of_vehicles"]
    )
    return valid_readings.filter("accident = 1").filter(
        col("no_of_vehicles") >= min_vehicles
    )


def usable_route_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route weather readings that have a description and all sensor measures."""
    return drop_incomplete(
        route_weather_measures(spark, data_dir), [*SENSOR_MEASURES, "description"]
    )


def distinct_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate traffic readings that were loaded more than once."""
    return distinct_rows(read_table(spark, data_dir, "traffic"), ROW_ID)


def deduplicated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the schedule by vehicle, route and departure, keeping the first-loaded row over later revisions."""
    return deduplicate_by_natural_key(
        read_table(spark, data_dir, "truck_schedule"), "truck_schedule"
    )


def imputed_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vehicles, imputing missing load capacity and fuel type with the fleet-wide mode."""
    return impute_mode(
        read_table(spark, data_dir, "trucks"), ["load_capacity_pounds", "fuel_type"]
    )


def imputed_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all drivers, replacing negative experience with the mean of the non-negative values."""
    return impute_negative_values(read_table(spark, data_dir, "drivers"), "experience")


def traffic_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic readings whose vehicle count is within the IQR outlier bounds."""
    return remove_outliers(scan_table(spark, data_dir, "traffic"), ["no_of_vehicles"])


def drivers_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_index: bool = True,
) -> DataFrame:
    """Export all drivers as CSV, overwriting the previous export, and return the rows read back from the files."""
    drivers = read_table(spark, data_dir, "drivers")
    export_df, index_by = (
        (drivers, [ROW_ID]) if row_index else (drivers.drop(ROW_ID), [])
    )
    return export_csv(
        export_df, resolve_output_dir(spark, output_dir), "drivers_export", index_by
    )


def schedule_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the schedule as CSV with microsecond-precision timestamps, and return the rows read back from the files."""
    schedule = read_table(spark, data_dir, "truck_schedule")
    return export_csv(
        schedule, resolve_output_dir(spark, output_dir), "schedule_export"
    )
