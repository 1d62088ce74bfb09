"""Joins between time spans and readings.

Each join turns the time condition into part of an equi-join key, so a span is compared only with nearby
readings instead of its key's full history, and a hot key is partitioned by hour or day.
``skew_probe`` has the same meaning as in ``equi_join``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, to_date, when

from haulcast.functions.timestamps import (
    HOUR,
    add_micros,
    ceil_time,
    epoch_micros,
    floor_time,
    round_time,
    step_to_micros,
    time_of_day,
)
from haulcast.functions.values import as_column
from haulcast.operators.joins import JoinKeys, equi_join, normalize_join_keys
from haulcast.operators.numbering import explode_range
from haulcast.operators.screening import screen_readings

# The names of a table's start and end columns.
Span = tuple[str, str]

SLOT_COL = "slot"
LONG_SPAN_STEPS = 20_000


def explode_time_grid(
    spans: DataFrame, span: Span, step: timedelta, keep_empty: bool = False
) -> DataFrame:
    """Explode each span into one row per ``slot``, ``step`` apart, from its start through its end.

    A span that is reversed or has a null bound has no slots. ``keep_empty`` retains it as one row with a null slot.
    """
    return _explode_slots(
        spans, span[0], tuple(map(epoch_micros, span)), step, keep_empty
    )


def snap_spans_to_grid(spans: DataFrame, span: Span, step: timedelta) -> DataFrame:
    """Round each span's start down and its end up to a multiple of ``step``."""
    start, end = span
    return spans.withColumns(
        {start: floor_time(start, step), end: ceil_time(end, step)}
    )


def prefilter_by_grid(
    readings: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    span: Span,
    time: str,
    step: timedelta,
) -> DataFrame:
    """Filter readings, without shuffling them, to all ``anchored_grid_join`` matches plus a few false positives."""
    slots_df = _explode_slots(
        spans, span[0], _get_search_bounds(spans, readings, span, time, step), step
    )
    return screen_readings(
        readings,
        slots_df.select(*map(as_column, keys), col(SLOT_COL).alias(time)),
        keys,
        time,
        step,
    )


def anchored_grid_join(
    spans: DataFrame,
    readings: DataFrame,
    on: JoinKeys,
    span: Span,
    time: str,
    step: timedelta,
    *,
    skew_probe: DataFrame | None = None,
) -> DataFrame:
    """Join each span to the readings taken a whole number of steps after its start, up to and including its end."""
    bounds = _get_search_bounds(
        spans if skew_probe is None else skew_probe, readings, span, time, step
    )
    join_keys = {**normalize_join_keys(on), SLOT_COL: time}
    return _join_with_time_key(
        lambda df: _explode_slots(df, span[0], bounds, step),
        spans,
        readings,
        join_keys,
        skew_probe,
        unfolded=True,
    )


def snapped_grid_join(
    spans: DataFrame,
    readings: DataFrame,
    on: JoinKeys,
    span: Span,
    time: str,
    step: timedelta,
) -> DataFrame:
    """Widen each span to multiples of ``step`` and join it to the readings taken at those grid points.

    Span rows that are identical after widening are deduplicated.
    """
    snapped_df = snap_spans_to_grid(spans, span, step)
    return anchored_grid_join(
        snapped_df.distinct(), readings, on, span, time, step, skew_probe=snapped_df
    )


def nearest_hour_join(
    events: DataFrame,
    readings: DataFrame,
    on: JoinKeys,
    event_time: str,
    time: str,
    how: str = "inner",
    *,
    skew_probe: DataFrame | None = None,
) -> DataFrame:
    """Add ``<event_time>_nearest_hour`` and join the readings at exactly that hour, with no fallback to other hours."""
    hour_col = f"{event_time}_nearest_hour"
    nearest_hour = round_time(event_time, HOUR)
    join_keys = {**normalize_join_keys(on), hour_col: time}
    return _join_with_time_key(
        lambda df: df.withColumn(hour_col, nearest_hour),
        events,
        readings,
        join_keys,
        skew_probe,
        how=how,
    )


def same_day_join(
    events: DataFrame,
    readings: DataFrame,
    on: JoinKeys,
    event_time: str,
    time: str,
    *,
    skew_probe: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the readings taken on the same calendar day as ``event_time``."""
    event_date = to_date(as_column(event_time))
    join_keys = {**normalize_join_keys(on), "_day": "_day"}
    readings_with_date = readings.withColumn("_day", to_date(as_column(time)))
    return _join_with_time_key(
        lambda df: df.withColumn("_day", event_date),
        events,
        readings_with_date,
        join_keys,
        skew_probe,
    ).drop("_day")


def time_of_day_join(
    spans: DataFrame,
    readings: DataFrame,
    on: JoinKeys,
    span: Span,
    time: str,
    *,
    skew_probe: DataFrame | None = None,
) -> DataFrame:
    """Join each span to the readings on its start date whose time of day is between its start and end times.

    The end date is ignored, so a span from 22:00 to 03:00 matches nothing. Use ``interval_join``
    for spans that cross midnight.
    """
    start, end = span
    spans_with_time = spans.withColumns(
        {"_from": time_of_day(start), "_until": time_of_day(end)}
    )
    readings_with_time = readings.withColumn("_clock", time_of_day(time))
    same_day_df = same_day_join(
        spans_with_time, readings_with_time, on, start, time, skew_probe=skew_probe
    )
    return same_day_df.filter("_clock BETWEEN _from AND _until").drop(
        "_from", "_until", "_clock"
    )


def interval_join(
    spans: DataFrame,
    readings: DataFrame,
    on: JoinKeys,
    span: Span,
    time: str,
    *,
    closed: bool,
    bucket: timedelta = 6 * HOUR,
    skew_probe: DataFrame | None = None,
) -> DataFrame:
    """Join each span to the readings taken during it. ``closed`` makes both endpoints inclusive.

    Each reading falls in one time bucket and each span is replicated to every bucket it overlaps, so every
    match is produced exactly once. ``bucket`` only affects performance; about half a typical span works well.
    """
    bounds = _get_search_bounds(
        spans if skew_probe is None else skew_probe, readings, span, time, bucket
    )
    first_bucket, last_bucket, reading_bucket = (
        floor(micros / step_to_micros(bucket))
        for micros in (*bounds, epoch_micros(time))
    )
    bucketed_readings = readings.withColumns(
        {"_bucket": reading_bucket, "_time": as_column(time)}
    )
    join_keys = {**normalize_join_keys(on), "_bucket": "_bucket"}
    candidates_df = _join_with_time_key(
        lambda df: explode_range(df, first_bucket, last_bucket, "_bucket"),
        spans,
        bucketed_readings,
        join_keys,
        skew_probe,
        unfolded=True,
    )
    start, end, reading_time = map(as_column, (*span, "_time"))
    is_within_span = (
        reading_time.between(start, end)
        if closed
        else (reading_time > start) & (reading_time < end)
    )
    return candidates_df.filter(is_within_span).drop("_bucket", "_time")


def _get_search_bounds(
    spans: DataFrame, readings: DataFrame, span: Span, time: str, step: timedelta
) -> tuple[Column, Column]:
    """Return the start and end of the range to search for each span's readings, in epoch microseconds.

    An end date in the year 9999 would explode into millions of steps that match nothing. If any span is
    very long, spans are therefore clamped to the time range of the readings, which drops no matches.
    """
    start, end = map(epoch_micros, span)
    if spans.filter(end - start > LONG_SPAN_STEPS * step_to_micros(step)).isEmpty():
        return start, end
    earliest, latest = readings.agg(
        *(epoch_micros(agg_fn(as_column(time))) for agg_fn in (F.min, F.max))
    ).first()
    earliest, latest = earliest or 0, latest or 0
    return when(start < earliest, earliest).otherwise(start), when(
        end > latest, latest
    ).otherwise(end)


def _explode_slots(
    spans: DataFrame,
    start_col: str,
    bounds: tuple[Column, Column],
    step: timedelta,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode each span into the slots within ``bounds`` that are a whole number of steps after ``start_col``."""
    step_micros = step_to_micros(step)
    start_micros = epoch_micros(start_col)
    first_step, last_step = ((micros - start_micros) / step_micros for micros in bounds)
    steps_df = explode_range(
        spans, ceil(first_step), floor(last_step), "_step", keep_empty
    )
    return steps_df.withColumn(
        SLOT_COL, add_micros(start_col, col("_step") * step_micros)
    ).drop("_step")


def _join_with_time_key(
    add_time_key: Callable[[DataFrame], DataFrame],
    left: DataFrame,
    readings: DataFrame,
    on: JoinKeys,
    skew_probe: DataFrame | None,
    **join_options,
) -> DataFrame:
    probe_df = None if skew_probe is None else add_time_key(skew_probe)
    return equi_join(
        add_time_key(left), readings, on, skew_probe=probe_df, **join_options
    )
