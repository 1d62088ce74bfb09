"""Cleaning pipelines for the raw tables, and transformations shared by several jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, expr

from haulcast.functions.timestamps import HOUR, combine_date_hhmm, parse_timestamp
from haulcast.functions.values import any_flag
from haulcast.operators.aggregates import group_by_non_null_keys
from haulcast.operators.columns import Transform, drop_columns, drop_incomplete
from haulcast.operators.dedupe import distinct_rows, keep_first
from haulcast.operators.imputation import fit_modes, fit_repair
from haulcast.operators.outliers import fit_outlier_filter
from haulcast.runtime import map_concurrently
from haulcast.schemas import (
    LABEL,
    NATURAL_KEYS,
    ROW_ID,
    SENSOR_MEASURES,
    WEATHER_PROBABILITY_COLUMNS,
)
from haulcast.sources.tables import scan_table

TRIP_SPAN = ("departure_date", "estimated_arrival")
# Route weather is reported at 00:00, 06:00, 12:00 and 18:00.
WEATHER_STEP = 6 * HOUR
# Sort keys that put schedule inserts in ingestion order.
INGESTION_ORDER = ("batch_no", "insert_id")


def with_reading_time(readings: DataFrame) -> DataFrame:
    """Replace ``date`` and the HHMM ``hour`` with a ``datetime`` column, null if either is missing or invalid."""
    timestamp = combine_date_hhmm("date", "hour")
    return (
        readings.withColumn("date", timestamp)
        .withColumnRenamed("date", "datetime")
        .drop("hour")
    )


class CleaningPipeline:
    """A sequence of cleaning steps. Each step is fitted on the previous step's output and returns a transform."""

    def __init__(self, *steps: Callable[[DataFrame], Transform]):
        self._steps = steps

    def fit(self, df: DataFrame) -> Transform:
        """Fit all modes, means and outlier bounds on ``df``. Applying the returned transform triggers no Spark job."""
        transforms = []
        for step in self._steps:
            transforms.append(step(df))
            df = transforms[-1](df)
        return lambda input_df: reduce(
            lambda acc, transform: transform(acc), transforms, input_df
        )

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.fit(df)(df)


def _stateless_step(
    transform: Callable[..., DataFrame], **options
) -> Callable[[DataFrame], Transform]:
    """Wrap a transform that needs no fitting as a pipeline step."""
    return lambda _: partial(transform, **options)


# For both weather tables, remove sensor outliers and drop the unused forecast probability columns.
_WEATHER_STEPS = partial(fit_outlier_filter, columns=SENSOR_MEASURES), _stateless_step(
    drop_columns, columns=WEATHER_PROBABILITY_COLUMNS
)

city_weather_pipeline = CleaningPipeline(
    *_WEATHER_STEPS, _stateless_step(with_reading_time)
)
routes_weather_pipeline = CleaningPipeline(*_WEATHER_STEPS)
traffic_pipeline = CleaningPipeline(
    partial(fit_modes, columns=["no_of_vehicles"]), _stateless_step(with_reading_time)
)
routes_pipeline = CleaningPipeline(
    partial(fit_outlier_filter, columns=["distance", "average_hours"])
)
drivers_pipeline = CleaningPipeline(
    partial(fit_modes, columns=["gender", "driving_style"]),
    partial(fit_repair, column="experience"),
    partial(fit_outlier_filter, columns=["experience"]),
    _stateless_step(distinct_rows, id_column=ROW_ID),
)
vehicles_pipeline = CleaningPipeline(
    _stateless_step(drop_incomplete, columns=["load_capacity_pounds", "fuel_type"]),
    partial(fit_outlier_filter, columns=["truck_age"]),
)

# Each pipeline accepts NaN or null for missing numeric values and outputs them as null.
CLEANING_PIPELINES = {
    "truck_schedule": CleaningPipeline(),
    "trucks": vehicles_pipeline,
    "drivers": drivers_pipeline,
    "routes": routes_pipeline,
    "traffic": traffic_pipeline,
    "routes_weather": routes_weather_pipeline,
    "city_weather": city_weather_pipeline,
}


def load_cleaned_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = CLEANING_PIPELINES
) -> dict[str, DataFrame]:
    """Read and clean raw tables. The pipelines are fitted concurrently; everything else is evaluated lazily."""
    return dict(
        map_concurrently(
            spark,
            lambda table: (
                table,
                CLEANING_PIPELINES[table](scan_table(spark, data_dir, table)),
            ),
            tables,
        )
    )


def parse_trip_inserts(inserts_df: DataFrame) -> DataFrame:
    """Parse the departure and arrival strings of schedule inserts as timestamps. Invalid strings become null."""
    return inserts_df.withColumns(
        {column: parse_timestamp(column) for column in TRIP_SPAN}
    )


def get_latest_trips(inserts_df: DataFrame) -> DataFrame:
    """Return the latest version of each inserted trip, dropping trips whose latest version has no valid label."""
    latest_first = [
        desc_nulls_last(column) for column in ("event_date", *INGESTION_ORDER)
    ]
    keyed_df = parse_trip_inserts(inserts_df).filter("row_index IS NOT NULL")
    return keep_first(keyed_df, ["row_index"], latest_first).filter(
        f"{LABEL} IN (0, 1)"
    )


def deduplicate_by_natural_key(df: DataFrame, table: str) -> DataFrame:
    """Deduplicate on the table's natural key, keeping the first row in load order."""
    return keep_first(df, NATURAL_KEYS[table], [ROW_ID])


def aggregate_traffic(readings: DataFrame) -> DataFrame:
    """Aggregate traffic readings to one row per route and ``datetime``.

    ``n_readings`` counts the non-null vehicle counts, ``total_vehicles`` sums them, and ``accident``
    flags whether any reading reported one.

    A busy route has both many trips and many traffic counters. Pre-aggregating avoids a many-to-many
    join between them, and keeping the sum and count means that downstream averages stay exact.
    """
    return group_by_non_null_keys(readings, ["route_id", "datetime"]).agg(
        expr("count(no_of_vehicles) AS n_readings"),
        expr("sum(no_of_vehicles) AS total_vehicles"),
        any_flag("accident").alias("accident"),
    )
