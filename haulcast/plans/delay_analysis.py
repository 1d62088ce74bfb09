"""Jobs that analyse how trip delays relate to vehicle, route, weather and traffic factors."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, to_date

from haulcast.functions.timestamps import WEEKDAYS, epoch_micros, weekday_name
from haulcast.functions.values import bucketize_three_way
from haulcast.ml.encoding import Vocabulary
from haulcast.operators import aggregates
from haulcast.operators.bootstrap import bootstrap_mean
from haulcast.operators.categories import sort_by_category_order, bucketize_by_quantile
from haulcast.operators.correlation import correlations
from haulcast.operators.joins import equi_join
from haulcast.operators.outliers import filter_above_quantile
from haulcast.plans.recipes import TRIP_SPAN, get_latest_trips, with_reading_time
from haulcast.plans.timelines import trip_durations
from haulcast.plans.trip_conditions import (
    TRAFFIC_CLASSES,
    TRAFFIC_CUTS,
    join_in_transit_timestamps,
    get_distinct_traffic_readings,
)
from haulcast.plans.trip_joins import trips_with_vehicles, weather_under_way
from haulcast.runtime import materialize
from haulcast.schemas import LABEL, ROW_ID
from haulcast.sources.tables import read_table, scan_table

OUTCOMES = ("on_time", "late")
# (lower, upper, labels), where the middle bucket includes both bounds. Units: miles per gallon and percent late.
EFFICIENCY_BANDS = (15, 20, ("Low Efficiency", "Medium Efficiency", "High Efficiency"))
WEATHER_RISK_BANDS = (40, 60, ("Good Weather", "Average Weather", "Bad Weather"))


def vehicle_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle with its ``efficiency_category``. Missing mileage is classified as low efficiency."""
    return _with_efficiency_category(read_table(spark, data_dir, "trucks"))


def low_efficiency_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low-efficiency vehicles by fuel type."""
    low_efficiency_vehicles = vehicle_efficiency(spark, data_dir).filter(
        "efficiency_category = 'Low Efficiency'"
    )
    return aggregates.group_count(low_efficiency_vehicles, ["fuel_type"], "truck_id")


def mileage_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vehicle count and mean mileage by fuel type."""
    return aggregates.group_mean(
        read_table(spark, data_dir, "trucks"), ["fuel_type"], ["mileage_mpg"]
    )


def efficiency_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low-, medium- and high-efficiency vehicles by vehicle age."""
    pivot_columns = dict(zip(EFFICIENCY_BANDS[2], ("low", "medium", "high")))
    return aggregates.crosstab(
        vehicle_efficiency(spark, data_dir),
        "truck_age",
        "efficiency_category",
        pivot_columns,
    )


def route_length_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean route ``distance`` and ``average_hours`` for on-time and late trips."""
    trips = read_table(spark, data_dir, "truck_schedule").select("route_id", LABEL)
    routes = read_table(spark, data_dir, "routes").select(
        "route_id", "distance", "average_hours"
    )
    return aggregates.group_mean(
        equi_join(trips, routes, ["route_id"]), [LABEL], ["distance", "average_hours"]
    )


def delay_rate_intervals(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute each vehicle's delay rate with a 95% bootstrap interval, to separate systematic delays from noise."""
    intervals = bootstrap_mean(
        read_table(spark, data_dir, "truck_schedule"), ["truck_id"], LABEL, seed=seed
    )
    return intervals.withColumnRenamed("mean", "late_share")


def delay_rate_by_vehicle_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and delay rate by vehicle load capacity, fuel type, age and efficiency category."""
    traits = ["load_capacity_pounds", "fuel_type", "truck_age", "efficiency_category"]
    trips = _with_efficiency_category(trips_with_vehicles(spark, data_dir))
    as_strings = trips.selectExpr(
        LABEL, *(f"string({trait}) AS {trait}" for trait in traits)
    )
    return aggregates.group_mean(
        as_strings.unpivot(LABEL, traits, "trait", "value"), ["trait", "value"], [LABEL]
    )


def delay_by_driver_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate by the driving style, rating and floored average speed of each vehicle's drivers.

    A trip is counted once per distinct driver record of its vehicle, in each dimension that is non-null for the record.
    """
    trip_counts = _count_ingested_trips(spark, data_dir, "truck_id")
    drivers = read_table(spark, data_dir, "drivers").drop(ROW_ID).distinct()
    speed = expr("if(abs(average_speed_mph) < double('inf'), average_speed_mph, NULL)")
    speed_bucket = "CASE WHEN abs(speed) < 1e18 THEN string(floor(speed)) WHEN speed != 0 THEN printf('%.0f', speed) END"
    traits = f"map('driving_style', driving_style, 'ratings', string(ratings), 'speed', {speed_bucket})"
    agg_exprs = (
        "sum(n) AS n_pairs",
        "sum(n_late) AS n_late",
        "sum(n_late) / sum(n) AS late_share",
        "sum(n * speed) / sum(n) FILTER (WHERE speed IS NOT NULL) AS mean_speed_mph",
    )
    return (
        equi_join(
            drivers.withColumn("speed", speed), trip_counts, {"vehicle_no": "truck_id"}
        )
        .selectExpr(
            f"explode({traits}) AS (dimension, group_name)", "n", "n_late", "speed"
        )
        .filter("group_name IS NOT NULL")
        .groupBy("dimension", "group_name")
        .agg(*map(expr, agg_exprs))
    )


def delay_by_vehicle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each traffic vehicle count, compute the number of in-transit observations and how many are on late trips.

    Each distinct (vehicle count, accident) pair is counted once per trip. To avoid joining trips to individual
    readings, each reading counts the in-transit trips that departed since the same pair was last reported.
    """
    trips = materialize(_count_ingested_trips(spark, data_dir, "route_id", *TRIP_SPAN))
    readings = materialize(
        get_distinct_traffic_readings(
            with_reading_time(read_table(spark, data_dir, "traffic"))
        )
    )
    join_keys = ["route_id", "datetime"]

    def micros_since(time_col: str) -> Column:
        return coalesce(
            epoch_micros("datetime") - epoch_micros(time_col), lit(sys.maxsize)
        ).alias("ago")

    joined = join_in_transit_timestamps(trips, readings.select(*join_keys))
    in_transit = joined.groupBy(*join_keys, micros_since("departure_date")).agg(
        *(F.sum(c).alias(c) for c in ("n", "n_late"))
    )
    return (
        aggregates.cumulative_sums_as_of(
            readings.select("*", micros_since("previous")), in_transit, join_keys, "ago"
        )
        .filter("n IS NOT NULL")
        .groupBy("no_of_vehicles")
        .agg(
            *map(
                expr,
                (
                    "sum(n) AS n_sightings",
                    "sum(n_late) AS n_late",
                    "sum(n_late) / sum(n) AS late_share",
                ),
            )
        )
    )


def delay_factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate delay, load capacity, distance, traffic class and weather category over the training trips.

    Traffic class and weather category are label-encoded in alphabetical order.
    """
    categorical_cols = ["traffic_class", "weather_category"]
    numeric_cols = ["load_capacity_pounds", LABEL, "distance"]
    trips = read_table(spark, data_dir, "training_trips").select(
        *numeric_cols, "avg_no_of_vehicles", "route_description"
    )
    bucketized = bucketize_by_quantile(
        trips, "avg_no_of_vehicles", "band", TRAFFIC_CUTS, TRAFFIC_CLASSES
    )
    weather_lookup = read_table(spark, data_dir, "weather_categories")
    factors = equi_join(
        bucketized, weather_lookup, {"route_description": "description"}, "left"
    ).selectExpr(
        *numeric_cols,
        "if(avg_no_of_vehicles IS NULL, NULL, band) AS traffic_class",
        "category AS weather_category",
    )
    encoded = (
        Vocabulary.fit(factors, categorical_cols)
        .label_encode(factors)
        .drop(*categorical_cols)
        .toDF(*factors.columns)
    )
    return correlations(encoded, encoded.columns).toDF(
        "column_a", "column_b", "n", "correlation"
    )


def delays_per_vehicle(
    spark: SparkSession, data_dir: str, threshold: int = 0
) -> DataFrame:
    """Count late trips per vehicle and flag counts above ``threshold``."""
    return aggregates.group_sum_threshold(
        read_table(spark, data_dir, "truck_schedule"), ["truck_id"], LABEL, threshold
    )


def majority_outcome_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority outcome (on time or late) for each route, excluding ties."""
    return aggregates.majority_label(
        read_table(spark, data_dir, "truck_schedule"), "route_id", LABEL, OUTCOMES
    )


def outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late trips by departure date."""
    trips = read_table(spark, data_dir, "truck_schedule").withColumn(
        "day", to_date("departure_date")
    )
    return aggregates.crosstab(trips, "day", LABEL, dict(enumerate(OUTCOMES)))


def delay_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and delay rate by departure weekday, sorted from Monday to Sunday."""
    trips = read_table(spark, data_dir, "truck_schedule").withColumn(
        "weekday", weekday_name("departure_date")
    )
    return sort_by_category_order(
        aggregates.group_mean(trips, ["weekday"], [LABEL]), "weekday", WEEKDAYS
    )


def outcome_shares_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each weather description, compute the percentage of in-transit observations on on-time and late trips."""
    observations = weather_under_way(spark, data_dir)
    return aggregates.crosstab_percent(
        observations, "description", LABEL, dict(enumerate(OUTCOMES))
    )


def weather_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each weather description by the delay rate of the trips that encounter it."""
    delay_rates = outcome_shares_by_weather(spark, data_dir).selectExpr(
        "description", "late AS late_percent"
    )
    return delay_rates.withColumn(
        "weather_category", bucketize_three_way("late_percent", *WEATHER_RISK_BANDS)
    )


def categorized_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each route weather reading Good, Average or Bad, or null if its description is not in the lookup table."""
    readings = read_table(spark, data_dir, "routes_weather").select(
        ROW_ID, "route_id", "date", "description"
    )
    return equi_join(
        readings,
        read_table(spark, data_dir, "weather_categories"),
        ["description"],
        "left",
    )


def most_common_route_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent weather description for each route."""
    return aggregates.group_mode(
        read_table(spark, data_dir, "routes_weather"), ["route_id"], "description"
    )


def accident_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each route and day with traffic readings, return 1 if any reading reports an accident, otherwise 0."""
    return aggregates.group_any(
        read_table(spark, data_dir, "traffic"), ["route_id", "date"], "accident"
    )


def traffic_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each traffic reading as Low, Medium or High by vehicle count tertile."""
    readings = read_table(spark, data_dir, "traffic").select(ROW_ID, "no_of_vehicles")
    return bucketize_by_quantile(
        readings, "no_of_vehicles", "traffic_class", TRAFFIC_CUTS, TRAFFIC_CLASSES
    )


def high_traffic_readings(
    spark: SparkSession, data_dir: str, fraction: float = 0.75
) -> DataFrame:
    """Return the traffic readings whose vehicle count is above the exact quantile at ``fraction``."""
    readings = with_reading_time(scan_table(spark, data_dir, "traffic")).drop(
        "accident"
    )
    return filter_above_quantile(readings, "no_of_vehicles", fraction)


def longest_trips(
    spark: SparkSession, data_dir: str, fraction: float = 0.75
) -> DataFrame:
    """Return the trips whose planned duration is above the exact quantile at ``fraction``."""
    return filter_above_quantile(
        trip_durations(spark, data_dir), "duration_hours", fraction
    )


def _with_efficiency_category(vehicles: DataFrame) -> DataFrame:
    return vehicles.withColumn(
        "efficiency_category", bucketize_three_way("mileage_mpg", *EFFICIENCY_BANDS)
    )


def _count_ingested_trips(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    trips = get_latest_trips(read_table(spark, data_dir, "schedule_inserts"))
    return trips.groupBy(*group_cols).agg(
        count("*").alias("n"), F.sum(LABEL).alias("n_late")
    )
