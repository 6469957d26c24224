"""Time arithmetic on epoch microseconds, unaffected by the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from footfall.functions.numbers import floor_div, trunc_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(time: Column, kind: DataType) -> Column:
    """Microseconds since 1970 of a timestamp with or without a zone."""
    if isinstance(kind, TimestampType):
        return F.unix_micros(time)
    if isinstance(kind, TimestampNTZType):
        return trunc_div(time - F.expr(_EPOCH_NTZ), F.expr(_MICROSECOND))
    raise TypeError(
        f"expected a timestamp or timestamp_ntz column, got {kind.simpleString()}"
    )


def from_micros(micros: Column, kind: DataType) -> Column:
    """The inverse of :func:`to_micros`."""
    if isinstance(kind, TimestampNTZType):
        return F.expr(_EPOCH_NTZ) + micros * F.expr(_MICROSECOND)
    return F.timestamp_micros(micros)


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """Microseconds from one instant to another."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def add_seconds(time: Column | str, seconds: int) -> Column:
    """The instant ``seconds`` later, or earlier if they are negative."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def period_index(time: Column | str, seconds: int) -> Column:
    """Which period of ``seconds``, counted from 1970, an instant falls in."""
    return floor_div(F.unix_micros(time), seconds * MICROS_PER_SECOND)


def period_start(time: Column | str, seconds: int) -> Column:
    """The start of the UTC minute, hour or other period that an instant falls in."""
    return F.timestamp_seconds(period_index(time, seconds) * seconds)


def utc_date(time: Column | str) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(period_index(time, SECONDS_PER_DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """The UTC hour of day of an instant, from 0 to 23."""
    return F.pmod(period_index(time, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def utc_midnight(day: dt.date) -> dt.datetime:
    """The instant at which a UTC date begins."""
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)
