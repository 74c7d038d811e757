"""Time expressions that do not depend on the Spark session time zone.

Instants are ``TIMESTAMP`` values; wall-clock views are ``TIMESTAMP_NTZ``. The
UTC wall clock of an instant is rebuilt from its epoch microseconds, so
``hour``, ``to_date`` and friends applied to the local view give the same answer
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.functions.numeric import col_of

DEFAULT_TZ = "Europe/Amsterdam"
HOUR_SECONDS = 3600


def utc_wall_clock(ts: str | Column) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(ts)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_wall_clock(ts: str | Column, tz: str | Column = DEFAULT_TZ) -> Column:
    """The wall-clock time of an instant in zone ``tz`` (a name or a column of names)."""
    zone = F.lit(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall_clock(ts))


def local_date(ts: str | Column, tz: str | Column = DEFAULT_TZ) -> Column:
    return F.to_date(local_wall_clock(ts, tz))


def hour_index(ts: str | Column) -> Column:
    """Whole hours since the epoch (floor), a BIGINT grid coordinate."""
    return F.floor(F.unix_seconds(col_of(ts)) / HOUR_SECONDS).cast("bigint")


def from_hour_index(h: str | Column) -> Column:
    """The instant at the start of a grid hour."""
    return F.timestamp_seconds(col_of(h).cast("bigint") * HOUR_SECONDS)


def shift(ts: str | Column, hours: int | Column = 0, days: int | Column = 0) -> Column:
    """The instant that many hours and 24-hour days later, whatever the session zone's clock changes."""
    seconds = (F.lit(hours) + F.lit(days) * 24).cast("bigint") * HOUR_SECONDS
    return F.timestamp_micros(F.unix_micros(col_of(ts)) + seconds * 1_000_000)


def truncate_to_hour(ts: str | Column) -> Column:
    """The instant truncated to its UTC hour."""
    return from_hour_index(hour_index(ts))


def local_midnight_instant(d: Column, tz: str | Column) -> Column:
    """The instant of local midnight that starts local date ``d`` in zone ``tz``."""
    zone = F.lit(tz) if isinstance(tz, str) else tz
    utc = F.convert_timezone(zone, F.lit("UTC"), d.cast("timestamp_ntz"))
    return F.timestamp_micros(ntz_utc_to_micros(utc))


def ntz_utc_to_micros(ntz_utc: Column) -> Column:
    """Epoch microseconds of a UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz_utc)
