"""Time expressions: calendar buckets of epoch milliseconds and of text."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _local_wall_clock(ts_ms: Column, tz: str) -> Column:
    """Wall-clock TIMESTAMP_NTZ of epoch milliseconds in zone ``tz``.

    Built without the session time zone, so results do not depend on it.
    """
    utc_ntz = F.timestamp_add("MILLISECOND", ts_ms, F.expr(_EPOCH_NTZ))
    if tz.upper() in ("UTC", "Z", "GMT"):
        return utc_ntz
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)


def local_date_hour(ts_ms: Column, tz: str = "UTC") -> tuple[Column, Column]:
    """(``yyyy-MM-dd``, ``HH``) text of epoch milliseconds in ``tz``."""
    wall = _local_wall_clock(ts_ms, tz)
    return F.date_format(wall, "yyyy-MM-dd"), F.date_format(wall, "HH")


def day_bounds_ms(day: str, tz: str = "UTC") -> tuple[int, int]:
    """Epoch-millisecond range ``[start, end)`` of calendar day ``day`` in ``tz``.

    Used to turn a date predicate into a range on the raw receive time,
    which the Parquet reader can check against row-group statistics.
    """
    d = dt.date.fromisoformat(day)
    zone = ZoneInfo(tz)
    start = dt.datetime.combine(d, dt.time(), tzinfo=zone)
    end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), tzinfo=zone)
    return int(start.timestamp() * 1000), int(end.timestamp() * 1000)


def text_date(t: Column) -> Column:
    """Text before the first space of a ``yyyy-MM-dd HH:mm:ss`` value."""
    return F.substring_index(t, " ", 1)


def _after_first_space(t: Column) -> Column:
    pos = F.instr(t, " ")
    return F.when(pos > 0, F.substr(t, pos + 1))


def text_hour(t: Column) -> Column:
    """Text between the first space and the next ``:``."""
    return F.substring_index(_after_first_space(t), ":", 1)


def has_date_and_hour(t: Column) -> Column:
    """True when ``t`` holds a space followed by text containing ``:``."""
    return F.coalesce(F.instr(_after_first_space(t), ":") > 0, F.lit(False))
