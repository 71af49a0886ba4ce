"""Incremental-load helpers: the high-water mark and the change set.

Marks travel as integer microseconds since the epoch (UTC), never as Python
datetimes, so no session or process time zone can shift them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = dt.timezone.utc
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
# The mark of an empty table: 1900-01-01 00:00:00 UTC.
FLOOR_TS = dt.datetime(1900, 1, 1, tzinfo=UTC)
FLOOR_DATE = dt.date(1900, 1, 1)


def to_micros(value: dt.datetime | int) -> int:
    """Microseconds since the epoch; naive datetimes are taken as UTC."""
    if isinstance(value, int):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return (value - _EPOCH) // dt.timedelta(microseconds=1)


def from_micros(micros: int) -> dt.datetime:
    return _EPOCH + dt.timedelta(microseconds=micros)


FLOOR_MICROS = to_micros(FLOOR_TS)


def ts_lit(value: dt.datetime | int) -> Column:
    """A timestamp literal, exact to the microsecond."""
    return F.timestamp_micros(F.lit(to_micros(value)).cast("bigint"))


def high_water_mark(df: DataFrame, column: str = "modified_ts") -> int:
    """Greatest non-null load time in microseconds, or the floor when there is none."""
    value = df.agg(F.max(F.unix_micros(F.col(column)))).first()[0]
    return FLOOR_MICROS if value is None else int(value)


def changed_since(df: DataFrame, mark: dt.datetime | int, column: str = "modified_ts") -> DataFrame:
    """Rows strictly newer than ``mark``; a null time never qualifies."""
    return df.where(F.col(column) > ts_lit(mark))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
