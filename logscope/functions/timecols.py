"""Time arithmetic on wall-clock ``TIMESTAMP_NTZ`` columns.

Access-log times are local wall-clock values; the zone offset is kept as text
and never applied. Every conversion here goes through an NTZ epoch literal, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as written in the common log format, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Time label used inside log lines and the hours report: 04/Jul/2024:14:05:09.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

SECONDS_PER_DAY = 86_400


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 to a wall-clock timestamp, rounded down."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", epoch_ntz(), ts)


def from_epoch_seconds(t: Column | str) -> Column:
    """Inverse of :func:`epoch_seconds`: a ``TIMESTAMP_NTZ`` for a second count."""
    t = F.col(t) if isinstance(t, str) else t
    return F.timestamp_add("SECOND", t, epoch_ntz())


def floor_to(t: Column | str, width: int) -> Column:
    """Start (in epoch seconds) of the ``width``-second bucket holding ``t``."""
    t = F.col(t) if isinstance(t, str) else t
    return t - F.pmod(t, F.lit(width))


def hour_start(t: Column | str) -> Column:
    """First instant of the clock hour holding epoch second ``t``."""
    return from_epoch_seconds(floor_to(t, 3600))


def day_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.cast("date")


def log_time_label(ts: Column | str) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss`` with an English month, as in log lines."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, LOG_TIME_FORMAT)


def month_number(abbrev: Column) -> Column:
    """1-12 for an exact English month abbreviation, 0 for anything else."""
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.array_position(months, abbrev).cast("int")
