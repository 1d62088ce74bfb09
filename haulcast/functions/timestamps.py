"""Column expressions for wall-clock (timezone-naive) timestamps.

All operations stay in ``timestamp_ntz``. Spark's ``date_trunc`` and ``date_format`` are avoided because they
convert through the session time zone and shift times that fall into a daylight-saving gap.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    floor,
    get,
    hour,
    lit,
    month,
    nullif,
    pmod,
    raise_error,
    regexp_extract,
    rint,
    substring_index,
    to_date,
    weekday,
    when,
)

from haulcast.functions.values import as_column, constant

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
# Group 1 captures the wall-clock time with fractional seconds, and group 2 without them.
_TIME_PATTERN = rf"\A(({DATE_PATTERN} \d\d:\d\d:\d\d)(?:\.\d+)?)(?:[+-]\d\d:\d\d)?\z"


def strip_offset(text: Column | str, keep_fraction: bool = False) -> Column:
    """Strip the UTC offset, and by default the fractional seconds, from a ``yyyy-MM-dd HH:mm:ss`` string.

    The offset is dropped, not applied. Strings in any other format return null.
    """
    return nullif(
        regexp_extract(as_column(text), _TIME_PATTERN, 1 if keep_fraction else 2),
        lit(""),
    )


def parse_timestamp(
    text: Column | str, keep_fraction: bool = False, strict: bool = False
) -> Column:
    """Parse a string as a wall-clock timestamp. Malformed input returns null, or fails the job if ``strict``."""
    text = as_column(text)
    parsed = regexp_extract(text, _TIME_PATTERN, 1 if keep_fraction else 2).try_cast(
        "timestamp_ntz"
    )
    if not strict:
        return parsed
    return coalesce(
        parsed,
        when(text.isNotNull(), raise_error(concat(lit("not a timestamp: "), text))),
    )


def format_timestamp(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(as_column(time).cast("string"), ".", 1)


def is_hhmm(hhmm: Column | str) -> Column:
    """Check whether an integer is a valid HHMM time, such as 700 or 2330."""
    hhmm = as_column(hhmm)
    return hhmm.between(0, 2359) & (hhmm % 100 < 60)


def hhmm_to_micros(hhmm: Column | str) -> Column:
    """Convert an HHMM integer to microseconds since midnight, or null if it is invalid."""
    hhmm = as_column(hhmm)
    return when(is_hhmm(hhmm), (floor(hhmm / 100) * 60 + hhmm % 100) * 60_000_000)


def combine_date_hhmm(date: Column | str, hhmm: Column | str) -> Column:
    """Combine a date and an HHMM integer into a timestamp, or null if either is missing or invalid."""
    return add_micros(as_column(date).cast("timestamp_ntz"), hhmm_to_micros(hhmm))


def step_to_micros(step: timedelta) -> int:
    """Convert a time step, which must be positive, to microseconds."""
    if step < MICROSECOND:
        raise ValueError(f"a time step must be positive, not {step}")
    return step // MICROSECOND


def add_micros(time: Column | str, micros: Column) -> Column:
    """Add a number of microseconds to a timestamp."""
    return as_column(time) + expr("INTERVAL 1 MICROSECOND") * micros


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock microseconds from ``start`` to ``end``."""
    return call_function(
        "div", as_column(end) - as_column(start), expr("INTERVAL 1 MICROSECOND")
    )


def epoch_micros(time: Column | str) -> Column:
    """Return the wall-clock microseconds since 1970-01-01."""
    return micros_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), time)


def time_of_day(time: Column | str) -> Column:
    """Return the microseconds since midnight."""
    return pmod(epoch_micros(time), step_to_micros(DAY))


def floor_time(time: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step``."""
    return add_micros(time, -pmod(epoch_micros(time), step_to_micros(step)))


def ceil_time(time: Column | str, step: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``step``."""
    return add_micros(time, pmod(-epoch_micros(time), step_to_micros(step)))


def round_time(time: Column | str, step: timedelta = HOUR) -> Column:
    """Round to the nearest multiple of ``step``, half to even: 00:30 to 00:00, 01:30 to 02:00."""
    step_micros = step_to_micros(step)
    remainder = pmod(epoch_micros(time), 2 * step_micros)
    return add_micros(
        time, rint(remainder / step_micros).cast("bigint") * step_micros - remainder
    )


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return micros_between(start, end) / step_to_micros(HOUR)


def crosses_midnight(start: Column | str, end: Column | str) -> Column:
    """Return 1 if two timestamps fall on different dates, else 0."""
    return (to_date(as_column(start)) != to_date(as_column(end))).cast("int")


def weekday_name(time: Column | str) -> Column:
    """Return the full English weekday name of a date or timestamp."""
    return get(constant(list(WEEKDAYS), "array<string>"), weekday(as_column(time)))


def calendar_parts(time: Column | str) -> dict[str, Column]:
    """Return the date, hour, weekday name and month of a timestamp as a mapping for ``withColumns``."""
    time = as_column(time)
    return {
        "day": to_date(time),
        "hour": hour(time),
        "weekday": weekday_name(time),
        "month": month(time),
    }
