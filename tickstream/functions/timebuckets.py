"""UTC and local-time buckets computed from epoch milliseconds.

The arithmetic works on the epoch value itself, so results never depend on
the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# America/Bogota keeps UTC-5 all year (no daylight saving since 1993).
BOGOTA_OFFSET_MS = -5 * HOUR_MS


def floor_ms(ms: Column, width_ms: int) -> Column:
    """Largest multiple of ``width_ms`` not above ``ms`` (also for negative values)."""
    return ms - F.pmod(ms, F.lit(width_ms))


def floor_ts(ms: Column, width_ms: int) -> Column:
    return F.timestamp_millis(floor_ms(ms, width_ms))


def utc_day(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def local_folder_parts(ms: Column, width_ms: int = 5 * MINUTE_MS, offset_ms: int = BOGOTA_OFFSET_MS) -> dict[str, Column]:
    """Zero-padded year, month, day, hour and minute of the local window holding ``ms``."""
    local = floor_ms(ms + F.lit(offset_ms), width_ms)
    day = F.date_from_unix_date(F.floor(local / F.lit(DAY_MS)).cast("int"))
    in_day = F.pmod(local, F.lit(DAY_MS))
    return {
        "year": F.lpad(F.year(day).cast("string"), 4, "0"),
        "month": F.lpad(F.month(day).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
        "hour": F.lpad((in_day / F.lit(HOUR_MS)).cast("int").cast("string"), 2, "0"),
        "minute": F.lpad((F.pmod(in_day, F.lit(HOUR_MS)) / F.lit(MINUTE_MS)).cast("int").cast("string"), 2, "0"),
    }


def local_folder(ms: Column, width_ms: int = 5 * MINUTE_MS, offset_ms: int = BOGOTA_OFFSET_MS) -> Column:
    """``YYYY/MM/dd/HH/mm`` of the local window holding ``ms``."""
    p = local_folder_parts(ms, width_ms, offset_ms)
    return F.concat_ws("/", p["year"], p["month"], p["day"], p["hour"], p["minute"])
