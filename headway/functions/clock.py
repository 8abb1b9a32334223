"""Service-day clocks.

GTFS clocks are ``HH:MM:SS`` text counted from the start of the service day,
so a trip that runs after midnight has clocks such as ``25:10:00``.  They are
never parsed as timestamps.  A clock is valid only when it is exactly one or
two hour digits, two minute digits and two second digits with minutes and
seconds in 00-59; anything else (empty text, ``08:15``, ``--:--:--``,
``25:61:00``, a leading space) is treated as missing.  Seconds are dropped
before any arithmetic.

Two conventions exist on top of that:

* frequency counts *wrap* a clock once: 24 is subtracted from hours of 24 or
  more, so ``26:45`` falls in hour 2 and ``49:00`` in hour 25;
* running times are *never* wrapped, so a trip crossing midnight keeps a
  positive duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact clock text: 1-2 hour digits, then minutes and seconds 00-59.
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z"
MINUTES_PER_DAY = 1440


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _valid(c: Column) -> Column:
    return c.rlike(CLOCK_PATTERN)


def clock_raw_hour(clock) -> Column:
    """Hour digits of a valid clock as an int, else null (no wrap)."""
    c = _col(clock)
    return F.when(_valid(c), F.substring_index(c, ":", 1).cast("int"))


def clock_minute_of_hour(clock) -> Column:
    """Minute digits of a valid clock (the two characters before ``:SS``)."""
    c = _col(clock)
    return F.when(_valid(c), F.substring(c, -5, 2).cast("int"))


def service_minute(clock) -> Column:
    """Minutes since the start of the service day, never wrapped.

    One pattern test per clock; hour and minute are then cut by position,
    which the pattern has already validated.
    """
    c = _col(clock)
    return F.when(_valid(c), F.substring_index(c, ":", 1).cast("int") * 60
                  + F.substring(c, -5, 2).cast("int"))


def wrap_minute(minute) -> Column:
    """Subtract a day once from a service minute of hour 24 or later."""
    m = _col(minute)
    return F.when(m >= MINUTES_PER_DAY, m - MINUTES_PER_DAY).otherwise(m)


def wrapped_minute(clock) -> Column:
    """Minute of the day, with 1440 subtracted once when the hour is 24 or more."""
    return wrap_minute(service_minute(clock))


def clock_hour(clock) -> Column:
    """Hour of a clock, less 24 once when it is 24 or more (49 gives 25)."""
    h = clock_raw_hour(clock)
    return F.when(h >= 24, h - 24).otherwise(h)


def wrapped_hours(clock) -> Column:
    """Decimal hours of the wrapped minute: ``26:45:00`` gives 2.75."""
    return wrapped_minute(clock) / F.lit(60.0)


def service_hours(clock) -> Column:
    """Decimal service-day hours, never wrapped: ``26:45:00`` gives 26.75."""
    return service_minute(clock) / F.lit(60.0)


def hour_label(hour) -> Column:
    """``6`` gives ``6:00``; null stays null."""
    return F.concat(_col(hour).cast("string"), F.lit(":00"))


def window_label(start_minute) -> Column:
    """A window's start minute as ``H:MM`` (unpadded hour): 375 gives ``6:15``."""
    m = _col(start_minute)
    return F.when(m.isNotNull(), F.format_string("%d:%02d", F.floor(m / 60), m % 60))
