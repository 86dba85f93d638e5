"""Wall-clock time arithmetic on ``timestamp_ntz`` columns.

All times in the charging tables are local wall-clock timestamps without a zone. Bucketing is done
on whole seconds since a fixed wall-clock epoch, so results never depend on the session time zone
and never pass through a zoned ``timestamp`` (``date_trunc`` would return one).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime.datetime(1970, 1, 1)


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit(EPOCH).cast("timestamp_ntz")


def epoch_seconds(ts) -> Column:
    """Whole seconds from the wall-clock epoch to ``ts`` (bigint)."""
    return F.timestamp_diff("SECOND", _epoch(), as_column(ts))


def from_epoch(seconds) -> Column:
    """Inverse of :func:`epoch_seconds`; fractional seconds keep microsecond precision."""
    seconds = as_column(seconds)
    whole = F.floor(seconds)
    micros = F.round((seconds - whole) * 1_000_000).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.timestamp_add("SECOND", whole.cast("long"), _epoch()))


def add_seconds(ts, seconds) -> Column:
    return F.timestamp_add("SECOND", as_column(seconds).cast("long"), as_column(ts))


def floor_to(ts, step_seconds: int) -> Column:
    """Start of the ``step_seconds`` bucket that holds ``ts`` (buckets aligned to the epoch)."""
    s = epoch_seconds(ts)
    return F.timestamp_add("SECOND", s - F.pmod(s, F.lit(step_seconds)), _epoch())


def date_start(d) -> Column:
    """Midnight of a date as ``timestamp_ntz``."""
    return as_column(d).cast("timestamp_ntz")


def monday_weekday(d) -> Column:
    """Weekday with Monday = 0 .. Sunday = 6."""
    return F.weekday(as_column(d))


def hhmm_to_minutes(text) -> Column:
    """'HH:mm' text to minute of day; '24:00' is 1440; malformed text gives NULL."""
    t = F.trim(as_column(text))
    hh = F.regexp_extract(t, r"^(\d{1,2}):(\d{2})$", 1).try_cast("int")
    mm = F.regexp_extract(t, r"^(\d{1,2}):(\d{2})$", 2).try_cast("int")
    minutes = (hh * 60 + mm).cast("int")
    return F.when((mm < 60) & (minutes <= 1440), minutes)


def minutes_to_hhmm(minutes) -> Column:
    m = as_column(minutes)
    return F.format_string("%02d:%02d", F.floor(m / 60).cast("int"), F.pmod(m, F.lit(60)).cast("int"))


def safe_ratio(num, den) -> Column:
    """num / den, NULL when the denominator is 0 or NULL."""
    return F.try_divide(as_column(num), F.when(as_column(den) != 0, as_column(den)))
