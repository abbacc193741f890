"""Time helpers for ``TIMESTAMP_NTZ`` columns that never consult the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch() -> Column:
    """1970-01-01 00:00:00 as an NTZ literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of an NTZ timestamp, read as wall-clock time."""
    return F.timestamp_diff("MICROSECOND", epoch(), ts)


def whole_second(ts: Column) -> Column:
    """Cut a timestamp to the whole second (toward the past), staying NTZ."""
    return F.timestamp_add("MICROSECOND", -F.pmod(epoch_micros(ts), F.lit(1_000_000)), ts)


def moment(ts: datetime.datetime) -> Column:
    """A wall-clock time as an NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ'{ts.isoformat(sep=' ')}'")


def day_start(d: datetime.date | str) -> Column:
    """Midnight at the start of a date, as an NTZ literal."""
    if isinstance(d, str):
        d = datetime.date.fromisoformat(d)
    return F.expr(f"TIMESTAMP_NTZ'{d.isoformat()} 00:00:00'")


def trailing_start(days: int, as_of: datetime.date | str | None) -> Column:
    """Midnight ``days`` days before ``as_of`` (today when None)."""
    if as_of is None:
        return F.date_sub(F.current_date(), days).cast("timestamp_ntz")
    if isinstance(as_of, str):
        as_of = datetime.date.fromisoformat(as_of)
    return day_start(as_of - datetime.timedelta(days=days))
