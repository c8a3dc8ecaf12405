"""Time expressions over epoch milliseconds.

UTC values are computed with integer arithmetic, so they do not depend on the session
time zone. Other zones go through ``from_utc_timestamp`` and assume the session clock
is UTC, which :func:`visitlens.session.build_session` sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Short weekday names, Monday first, as used in feature column names.
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_utc(tz: str) -> bool:
    return tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00")


def in_range(ms: Column | str) -> Column:
    """Epoch milliseconds of the years 1 to 9999; null for any other time."""
    return F.when(_col(ms).between(-62_135_596_800_000, 253_402_300_799_999), _col(ms))


def event_time(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_millis(in_range(ms))


def day_key(ms: Column | str, tz: str = "UTC") -> Column:
    """Calendar day of an epoch-ms instant as ``yyyyMMdd`` text."""
    if _is_utc(tz):
        day = F.date_from_unix_date(F.floor(in_range(ms) / MS_PER_DAY).cast("int"))
        return F.date_format(day, "yyyyMMdd")
    return F.date_format(F.from_utc_timestamp(event_time(ms), tz), "yyyyMMdd")


def hour_of_day(ms: Column | str, tz: str = "UTC") -> Column:
    """Hour 0-23 of an epoch-ms instant."""
    if _is_utc(tz):
        return F.pmod(F.floor(_col(ms) / MS_PER_HOUR), F.lit(24)).cast("int")
    return F.hour(F.from_utc_timestamp(event_time(ms), tz))


def iso_weekday(ms: Column | str, tz: str = "UTC") -> Column:
    """Weekday 1 (Monday) to 7 (Sunday) of an epoch-ms instant."""
    if _is_utc(tz):
        # 1970-01-01 was a Thursday (ISO weekday 4).
        return (F.pmod(F.floor(_col(ms) / MS_PER_DAY) + 3, F.lit(7)) + 1).cast("int")
    return (F.weekday(F.from_utc_timestamp(event_time(ms), tz)) + 1).cast("int")


def epoch_seconds(ts: Column | str) -> Column:
    """Timestamp to whole epoch seconds."""
    return F.unix_seconds(_col(ts))
