"""Calendar arithmetic on zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, built from text so no time zone touches it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def whole_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down (23 hours is 0)."""
    return F.timestamp_diff("DAY", start, end)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    return F.trunc(ts.cast("date"), "month")


def minus_days(ts: Column, days: int) -> Column:
    """``ts`` minus ``days`` times 24 hours, exactly."""
    return ts - F.make_dt_interval(F.lit(days))


EPOCH = dt.datetime(1970, 1, 1)


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less ``ts`` (no zone applied)."""
    return F.timestamp_diff("MICROSECOND", ntz(EPOCH), ts)


def from_epoch_micros(micros: Column) -> Column:
    """The zone-less timestamp ``micros`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, ntz(EPOCH))
