"""Wall-clock time arithmetic that is independent of the session time zone.

Readings use ``timestamp_ntz`` values. ``date_trunc``, ``date_format`` and ``timestampdiff`` convert
these via the session time zone, giving wrong results for the hour skipped by daylight saving time.
The library therefore uses integer microseconds, in columns with the ``_us`` suffix.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

POLL_MINUTES = 5
POLL_INTERVAL = POLL_MINUTES * MINUTE

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SLOTS_PER_WEEK = 7 * 24

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    return F.call_function(
        "div", _to_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds to ``timestamp_ntz``; the inverse of :func:`to_micros`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * _to_column(micros)


def floor_to(micros: Column | str, interval_us: int) -> Column:
    """Round a microsecond timestamp down to a multiple of ``interval_us``."""
    return _to_column(micros) - F.pmod(_to_column(micros), F.lit(interval_us))


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Divide a non-negative ``dividend`` by ``divisor``, rounding down."""
    return F.call_function("div", _to_column(dividend), F.lit(divisor))


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a wall-clock timestamp."""
    return _to_column(timestamp).cast("date")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def slot_index(timestamp: Column | str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(date_of(timestamp)) * 24 + F.hour(timestamp)


def weekday_name(weekday: Column | str) -> Column:
    """Return the English name for a weekday index, where Monday is 0."""
    return F.get(F.lit(list(WEEKDAYS)), _to_column(weekday).cast("int"))


def slot_label(index: Column | str) -> Column:
    """Format a slot index, e.g. ``Monday_6``. It is cheaper to group by index before formatting."""
    hour = (_to_column(index) % 24).cast("string")
    return F.concat(weekday_name(floor_div(index, 24)), F.lit("_"), hour)
