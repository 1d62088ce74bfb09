"""Jobs that assign each trip a traffic class and a weather category for exploratory analysis.

The weather category depends on the label (target leakage), so this table must not be used for training.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from haulcast.functions.timestamps import DAY, HOUR, floor_time
from haulcast.ml.encoding import Vocabulary
from haulcast.ml.scaling import fit_scales, standardize
from haulcast.operators.aggregates import mean_then_mode, cumulative_sums_as_of
from haulcast.operators.categories import (
    assign_priority_category,
    bucketize_by_quantile,
)
from haulcast.operators.columns import drop_incomplete
from haulcast.operators.imputation import impute_mode
from haulcast.operators.joins import equi_join
from haulcast.operators.time_joins import interval_join
from haulcast.plans.recipes import TRIP_SPAN, load_cleaned_tables
from haulcast.runtime import repartition_by_size, materialize
from haulcast.schemas import LABEL, RAW_COLUMNS, ROW_ID
from haulcast.sources.tables import read_table

TRAFFIC_CUTS = (0.33, 0.66)
TRAFFIC_CLASSES = ("Low", "Medium", "High")
WEATHER_WORST_FIRST = ("Bad", "Average", "Good")

_TRIP = tuple(RAW_COLUMNS["truck_schedule"])
_ROUTE_SHIFT = ("route_id", "_shift")
_PARTS_PER_ROUTE = 64


def get_distinct_traffic_readings(traffic: DataFrame) -> DataFrame:
    """Deduplicate traffic readings and add ``previous``, the last time the route reported the same values.

    A reading is the first with its values during a trip if and only if ``previous`` is not after the departure.
    """
    readings = traffic.select("route_id", "accident", "no_of_vehicles", "datetime")
    valid_readings = drop_incomplete(
        readings, ["route_id", "no_of_vehicles", "datetime"]
    )
    # Salt each route into a few buckets to reduce skew while keeping similar rows together, so they compress well.
    salted = valid_readings.withColumn(
        "_part", pmod(F.hash("no_of_vehicles"), _PARTS_PER_ROUTE)
    )
    window_spec = (
        "PARTITION BY route_id, _part, accident, no_of_vehicles ORDER BY datetime"
    )
    return (
        repartition_by_size(salted, "route_id", "_part")
        .selectExpr(
            *readings.columns, f"lag(datetime) OVER ({window_spec}) AS previous"
        )
        .filter("previous IS DISTINCT FROM datetime")
    )


def join_in_transit_timestamps(trips: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Join trips by route to distinct ``timestamps`` rows with ``datetime`` strictly between departure and arrival."""
    deduplicated = repartition_by_size(
        _with_time_offset(timestamps), *_ROUTE_SHIFT
    ).distinct()
    return interval_join(
        trips, deduplicated, ["route_id"], TRIP_SPAN, "datetime", closed=False
    ).drop("_shift")


def average_distinct_traffic(trips: DataFrame, traffic: DataFrame) -> DataFrame:
    """Average the distinct vehicle counts strictly between departure and arrival, per trip and ``accident`` value.

    A trip is joined to each timestamp once, regardless of how many sensors report at that time. It then looks up
    the cumulative sum, as of its departure, of that timestamp's readings ordered by ``previous``.
    """
    key_cols = ["route_id", "accident", "datetime"]
    readings = drop_incomplete(traffic.select(*key_cols, "no_of_vehicles"))
    value_exprs = "no_of_vehicles AS total", "1L AS n"
    increments = get_distinct_traffic_readings(readings).selectExpr(
        *key_cols, "previous AS departure_date", *value_exprs
    )
    joined = join_in_transit_timestamps(trips, readings.select(*key_cols))
    return (
        cumulative_sums_as_of(
            _with_time_offset(joined),
            _with_time_offset(increments),
            [*key_cols, "_shift"],
            "departure_date",
            _ROUTE_SHIFT,
        )
        .filter("n IS NOT NULL")
        .groupBy(*trips.columns, "accident")
        .agg(expr("sum(total) / sum(n) AS no_of_vehicles"))
    )


def join_weather_categories(
    trips: DataFrame, weather: DataFrame, categories: DataFrame
) -> DataFrame:
    """Join trips by route to each distinct ``date`` and ``weather_category`` from departure to arrival, inclusive."""
    categorized = equi_join(
        weather.select("route_id", "date", "description"), categories, ["description"]
    )
    readings = categorized.selectExpr(
        "route_id", "date", "category AS weather_category"
    ).distinct()
    return interval_join(
        trips, readings, ["route_id"], TRIP_SPAN, "date", closed=True, bucket=DAY
    )


def aggregate_conditions_by_reading(
    trips: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the mean traffic and modal weather category per distinct trip, accident value and weather timestamp."""
    traffic = materialize(average_distinct_traffic(trips, tables["traffic"]))
    joined = join_weather_categories(
        traffic, tables["routes_weather"], tables["weather_categories"]
    )
    return mean_then_mode(
        joined,
        [*trips.columns, "accident", "date"],
        "no_of_vehicles",
        "weather_category",
    )


def build_trip_conditions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return trips with standardised load capacity and distance, and label-encoded traffic class and weather category.

    A trip has multiple rows if its traffic class differs with and without accidents, or if its route
    or vehicle has multiple records.
    """
    load_col = "load_capacity_pounds"
    vehicles = standardize(
        tables["trucks"].select("truck_id", load_col),
        fit_scales(tables["trucks"], [load_col]),
    )
    trips = impute_mode(
        equi_join(_get_distinct_trips(tables), vehicles.distinct(), ["truck_id"]),
        [load_col],
    )

    readings = materialize(aggregate_conditions_by_reading(trips, tables))
    bucketized = bucketize_by_quantile(
        readings, "no_of_vehicles", "traffic_class", TRAFFIC_CUTS, TRAFFIC_CLASSES
    )
    conditions = (
        _select_priority_weather(bucketized).drop("date", "no_of_vehicles").distinct()
    )

    routes = tables["routes"].drop(ROW_ID).distinct()
    with_routes = materialize(
        equi_join(conditions, routes, ["route_id"], skew_probe=readings)
    )
    genders = tables["drivers"].select("vehicle_no", "gender").distinct()
    enriched = equi_join(
        standardize(with_routes, fit_scales(with_routes, ["distance"])),
        genders,
        {"truck_id": "vehicle_no"},
    )
    encoded = Vocabulary.fit(
        enriched, ["traffic_class", "weather_category"]
    ).label_encode(enriched)
    return encoded.drop("route_id", "accident", "average_hours").distinct()


def trip_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's traffic class and weather category from the cleaned tables."""
    return build_trip_conditions(
        _load_tables(spark, data_dir, "traffic", "trucks", "routes", "drivers")
    )


def trip_traffic_and_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's mean traffic, with and without accidents, and the weather category at each reading."""
    tables = _load_tables(spark, data_dir, "traffic")
    return aggregate_conditions_by_reading(_get_distinct_trips(tables), tables)


def decisive_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one weather category to trips with the same times: the worst if the first trip was late, else the best."""
    tables = _load_tables(spark, data_dir)
    joined = join_weather_categories(
        _get_distinct_trips(tables),
        tables["routes_weather"],
        tables["weather_categories"],
    )
    return _select_priority_weather(joined.drop("date").distinct()).distinct()


def _with_time_offset(rows: DataFrame) -> DataFrame:
    """Add ``_shift``, a 12-hour bucket. Shuffling by route and bucket aids compression and partial aggregation."""
    return rows.withColumn("_shift", floor_time("datetime", 12 * HOUR))


def _select_priority_weather(rows: DataFrame) -> DataFrame:
    order_cols = ["truck_id", "route_id", LABEL, "weather_category"]
    return assign_priority_category(
        rows, TRIP_SPAN, "weather_category", LABEL, WEATHER_WORST_FIRST, order_cols
    )


def _get_distinct_trips(tables: Mapping[str, DataFrame]) -> DataFrame:
    return drop_incomplete(tables["truck_schedule"].select(*_TRIP)).distinct()


def _load_tables(
    spark: SparkSession, data_dir: str, *others: str
) -> dict[str, DataFrame]:
    tables = load_cleaned_tables(
        spark, data_dir, ["truck_schedule", "routes_weather", *others]
    )
    return {
        **tables,
        "weather_categories": read_table(spark, data_dir, "weather_categories"),
    }
