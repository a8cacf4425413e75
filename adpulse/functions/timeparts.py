"""Calendar parts and batch numbers as JVM-side column expressions.

Everything is computed from epoch values with integer arithmetic, so results do
not depend on the session time zone and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.schema import BATCH_SECONDS

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division (also for negative values), with no floating point."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def epoch_millis(ts: str | Column) -> Column:
    """Milliseconds since 1970-01-01 00:00 UTC of a timestamp."""
    return F.unix_millis(_col(ts))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(epoch_millis(ts), MS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    return F.call_function("div", F.pmod(epoch_millis(ts), F.lit(MS_PER_DAY)), F.lit(MS_PER_HOUR)).cast("int")


def utc_minute(ts: str | Column) -> Column:
    return F.call_function("div", F.pmod(epoch_millis(ts), F.lit(MS_PER_HOUR)), F.lit(MS_PER_MINUTE)).cast("int")


def minute_index(ts: str | Column) -> Column:
    """Minutes since the epoch: the key of one point on the trend line."""
    return floor_div(epoch_millis(ts), MS_PER_MINUTE)


def minute_parts(index: str | Column) -> tuple[Column, Column, Column]:
    """(day, hour, minute) of a minute index."""
    idx = _col(index)
    day = F.date_from_unix_date(floor_div(idx, 1440).cast("int"))
    minute_of_day = F.pmod(idx, F.lit(1440))
    hour = F.call_function("div", minute_of_day, F.lit(60)).cast("int")
    return day, hour, F.pmod(minute_of_day, F.lit(60)).cast("int")


def wall_clock_parts(ts: str | Column, tz: str = "UTC") -> tuple[Column, Column, Column]:
    """(day, hour, minute) of a timestamp as a wall clock in ``tz`` shows it.

    ``from_utc_timestamp`` applies the zone's offset at that instant, daylight
    saving included; the shifted value is then split with UTC arithmetic.
    """
    shifted = _col(ts) if tz.upper() in ("UTC", "Z", "GMT") else F.from_utc_timestamp(_col(ts), tz)
    return utc_day(shifted), utc_hour(shifted), utc_minute(shifted)


def batch_of(ts: str | Column, seconds: int = BATCH_SECONDS) -> Column:
    """Logical micro-batch of an arrival time: floor(epoch seconds / seconds)."""
    return floor_div(F.unix_micros(_col(ts)), seconds * 1_000_000)
