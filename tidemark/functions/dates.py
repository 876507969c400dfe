"""Calendar expressions that stay independent of the session time zone.

Source timestamps carry no zone (``TIMESTAMP_NTZ``); every helper here works on them directly,
so results do not move when a cluster runs with another ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(F.col(ts) if isinstance(ts, str) else ts), "month")


def month_index(month: Column | str, origin_year: int = 2021, origin_month: int = 1) -> Column:
    """Whole months from ``origin_year-origin_month`` (0 at the origin)."""
    m = F.col(month) if isinstance(month, str) else month
    return (F.year(m) - origin_year) * 12 + (F.month(m) - origin_month)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def ts_literal(value: str) -> Column:
    """A zone-free timestamp literal, e.g. ``ts_literal('2024-01-01')``."""
    parsed = _dt.datetime.fromisoformat(value)
    return F.lit(parsed.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: str) -> Column:
    return F.lit(_dt.date.fromisoformat(value))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_clock_as_instant(ts: Column | str) -> Column:
    """A zone-free timestamp as the TIMESTAMP instant with the same UTC wall clock.

    Watermarks need TIMESTAMP event times; converting this way (instead of a cast, which applies
    the session time zone) keeps windows aligned to the wall clock on every cluster.
    """
    micros = micros_between(F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros)


def instant_utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP instant, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def instant_wall_clock(ts: Column | str) -> Column:
    """The zone-free UTC wall clock of a TIMESTAMP instant; the reverse of :func:`wall_clock_as_instant`."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
