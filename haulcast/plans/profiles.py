"""Data profiling jobs: null counts, key checks, summary statistics and distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get

from haulcast.functions.timestamps import WEEKDAYS, duration_hours, is_hhmm
from haulcast.functions.values import constant
from haulcast.operators import distributions, profiling
from haulcast.operators.bootstrap import bootstrap_mean
from haulcast.operators.correlation import correlations
from haulcast.operators.numbering import find_missing_ranges
from haulcast.operators.series import StackedSeries
from haulcast.plans.recipes import TRIP_SPAN, parse_trip_inserts, with_reading_time
from haulcast.runtime import union_all
from haulcast.schemas import (
    LABEL,
    NATURAL_KEYS,
    RAW_COLUMNS,
    ROW_ID,
    SENSOR_MEASURES,
    TRIP_ID,
)
from haulcast.sources.tables import read_table

PERCENTILES = (25, 33, 50, 66, 75)
READING_MEASURES = {
    "traffic": ("no_of_vehicles",),
    "routes_weather": SENSOR_MEASURES,
    "city_weather": SENSOR_MEASURES,
}
FLEET_MEASURES = {
    "trucks": ("truck_age", "load_capacity_pounds", "mileage_mpg"),
    "drivers": ("age", "experience", "ratings", "average_speed_mph"),
    "routes": ("distance", "average_hours"),
}
# Table name -> (number of bins, columns to bin).
HISTOGRAM_SPECS = {
    "traffic": (20, ("no_of_vehicles",)),
    "routes": (20, FLEET_MEASURES["routes"]),
    "routes_weather": (10, SENSOR_MEASURES),
    "drivers": (10, FLEET_MEASURES["drivers"]),
    "city_weather": (30, ("temp", "wind_speed")),
}


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of the traffic table in load order."""
    return profiling.first_rows(read_table(spark, data_dir, "traffic"), ROW_ID, n)


def first_training_trips(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` training trips with the lowest IDs."""
    return profiling.first_rows(
        read_table(spark, data_dir, "training_trips"), TRIP_ID, n
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing value count of every column in the raw tables."""
    tables = {table: read_table(spark, data_dir, table) for table in RAW_COLUMNS}
    return union_all(
        _with_table_name(table, profiling.profile_nulls(df))
        for table, df in tables.items()
    )


def natural_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a null or duplicate natural key in each raw table."""
    tables = {table: read_table(spark, data_dir, table) for table in NATURAL_KEYS}
    tables |= {
        table: with_reading_time(tables[table]) for table in ("traffic", "city_weather")
    }
    return union_all(
        _with_table_name(table, profiling.check_key_uniqueness(df, NATURAL_KEYS[table]))
        for table, df in tables.items()
    )


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ID ranges missing from the training table, between 0 and its maximum ID."""
    return find_missing_ranges(read_table(spark, data_dir, "training_trips"), TRIP_ID)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each city weather column to help spot misspellings and invalid codes."""
    return profiling.get_distinct_values(
        read_table(spark, data_dir, "city_weather").drop(ROW_ID)
    )


def schedule_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct vehicles, routes, timestamps and labels in the schedule."""
    return profiling.count_distinct(
        read_table(spark, data_dir, "truck_schedule").drop(ROW_ID)
    )


def schedule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the schedule in one row: trip count, delay rate, mean trip duration and latest arrival."""
    return _read_trips_with_duration(spark, data_dir).selectExpr(
        "count(*) AS n_trips",
        f"avg({LABEL}) AS late_share",
        "avg(duration_hours) AS mean_hours",
        "max(estimated_arrival) AS last_arrival",
    )


def fleet_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles of the vehicle, driver and route measures."""
    return profiling.describe(_read_series(spark, data_dir, FLEET_MEASURES))


def large_table_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for raw traffic, schedule inserts and route weather."""
    inserts_df = parse_trip_inserts(read_table(spark, data_dir, "schedule_inserts"))
    tables = {
        "traffic": read_table(spark, data_dir, "traffic").select(
            "no_of_vehicles", "accident"
        ),
        "schedule_inserts": inserts_df.select(
            LABEL, duration_hours(*TRIP_SPAN).alias("trip_duration")
        ),
        "routes_weather": read_table(spark, data_dir, "routes_weather").select(
            *SENSOR_MEASURES
        ),
    }
    return profiling.describe(StackedSeries(tables)).withColumnsRenamed(
        {"min": "min_value", "max": "max_value"}
    )


def reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of the traffic and weather measures."""
    return profiling.compute_percentiles(
        _read_series(spark, data_dir, READING_MEASURES), PERCENTILES
    )


def approx_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate quantiles of the traffic and weather measures in one pass, to a relative rank error of ``rank_error``."""
    estimates_df = profiling.compute_percentiles(
        _read_series(spark, data_dir, READING_MEASURES), PERCENTILES, rank_error
    )
    return estimates_df.withColumnRenamed("value", "estimate")


def city_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the four city weather sensor measures."""
    return correlations(read_table(spark, data_dir, "city_weather"), SENSOR_MEASURES)


def vehicle_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between vehicle age, load capacity and mileage."""
    return correlations(read_table(spark, data_dir, "trucks"), FLEET_MEASURES["trucks"])


def weather_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each city weather description, most frequent first."""
    return profiling.value_counts(
        read_table(spark, data_dir, "city_weather"), "description"
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of the traffic, weather, route and driver measures."""
    series = _read_series(
        spark,
        data_dir,
        {table: columns for table, (_, columns) in HISTOGRAM_SPECS.items()},
    )
    return distributions.histogram(
        series, [HISTOGRAM_SPECS[table][0] for table, _ in series.labels]
    )


def trip_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of planned trip durations, choosing the bin count from the sample size and spread."""
    series = StackedSeries(
        {
            "truck_schedule": _read_trips_with_duration(spark, data_dir).select(
                "duration_hours"
            )
        }
    )
    return distributions.histogram(series, distributions.auto_bin_counts(series))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for vehicle counts, route distances and driving speeds."""
    measures = {
        "traffic": ["no_of_vehicles"],
        "routes": ["distance"],
        "drivers": ["average_speed_mph"],
    }
    return distributions.estimate_density(_read_series(spark, data_dir, measures))


def speed_by_experience(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram of driver experience and average speed for each driving style."""
    drivers_df = read_table(spark, data_dir, "drivers")
    return distributions.compute_joint_histogram(
        drivers_df, "experience", "average_speed_mph", bins, by=["driving_style"]
    )


def measure_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the fleet, traffic and weather measures to show which need outlier removal."""
    series = _read_series(spark, data_dir, {**FLEET_MEASURES, **READING_MEASURES})
    return series.labelled(
        distributions.compute_box_stats(series.values, "value", by=["series"])
    )


def trip_length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of planned duration for on-time and delayed trips."""
    return distributions.compute_box_stats(
        _read_trips_with_duration(spark, data_dir), "duration_hours", by=[LABEL]
    )


def traffic_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of vehicle counts overall, by weekday and by hour of day."""
    groups = [
        ("all", "all"),
        *(("weekday", day) for day in WEEKDAYS),
        *(("hour", str(hour)) for hour in range(24)),
    ]
    group_index_expr = f"explode(array(0, 1 + weekday(date), {1 + len(WEEKDAYS)} + hour_of_day)) AS box"
    readings_df = _read_traffic_with_hour(spark, data_dir).selectExpr(
        group_index_expr, "no_of_vehicles"
    )
    stats_df = distributions.compute_box_stats(
        readings_df, "no_of_vehicles", by=["box"]
    )
    group = get(constant(groups, "array<array<string>>"), "box")
    return stats_df.select(
        group[0].alias("dimension"), group[1].alias("group_name"), "*"
    ).drop("box")


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic readings by hour of day, by weekday and by month."""
    counts_df = profiling.count_by_calendar_unit(
        _read_traffic_with_hour(spark, data_dir), "date", "hour_of_day"
    )
    return counts_df.withColumnRenamed("n", "n_readings")


def group_mean_interval(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute the mean vehicle count per route with a 95% bootstrap confidence interval."""
    intervals_df = bootstrap_mean(
        read_table(spark, data_dir, "traffic"),
        ["route_id"],
        "no_of_vehicles",
        seed=seed,
    )
    return intervals_df.withColumnRenamed("mean", "mean_vehicles")


def _read_series(
    spark: SparkSession, data_dir: str, measures: Mapping[str, Sequence[str]]
) -> StackedSeries:
    return StackedSeries(
        {
            table: read_table(spark, data_dir, table).selectExpr(*columns)
            for table, columns in measures.items()
        }
    )


def _with_table_name(table: str, profile_df: DataFrame) -> DataFrame:
    return profile_df.selectExpr(f"'{table}' AS table_name", "*")


def _read_trips_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "truck_schedule").withColumn(
        "duration_hours", duration_hours(*TRIP_SPAN)
    )


def _read_traffic_with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the traffic rows that have a date and a valid HHMM hour, and add ``hour_of_day``."""
    valid_df = (
        read_table(spark, data_dir, "traffic")
        .filter("date IS NOT NULL")
        .filter(is_hhmm("hour"))
    )
    return valid_df.withColumn("hour_of_day", expr("int(hour DIV 100)"))
