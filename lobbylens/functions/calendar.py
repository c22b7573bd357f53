"""Calendar expressions that do not depend on the session time zone.

Instants are split with epoch arithmetic (``unix_seconds``) rather than
``date_format``, which renders in the session zone, so a job gives the same
dates on a cluster configured for any zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def day(ts: Column) -> Column:
    """Calendar date of a wall-clock (TIMESTAMP_NTZ) time, with no zone shift."""
    return F.to_date(ts)


def weekday(date: Column) -> Column:
    """Monday = 0 through Sunday = 6."""
    return F.weekday(date)


def is_weekend(date: Column) -> Column:
    return F.weekday(date).isin(5, 6).cast("int")


def date_text(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM-dd")


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant (TIMESTAMP)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int"))


def utc_weekday_name(instant: Column) -> Column:
    """Full English day name of the instant's UTC date, e.g. ``Friday``."""
    return F.date_format(utc_date(instant), "EEEE")


def clock_in_zone(instant: Column, zone: str) -> Column:
    """``HH:mm`` wall-clock time of an instant in ``zone``."""
    shifted = F.unix_seconds(F.from_utc_timestamp(instant, zone))
    seconds_of_day = F.pmod(shifted, F.lit(SECONDS_PER_DAY))
    hhmm = F.format_string("%02d:%02d", (seconds_of_day / 3600).cast("int"), ((seconds_of_day % 3600) / 60).cast("int"))
    return F.when(instant.isNotNull(), hhmm)


def utc_instant(wall: Column) -> Column:
    """Read a TIMESTAMP_NTZ wall time as a UTC instant (TIMESTAMP)."""
    return F.make_timestamp(
        F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall), F.minute(wall),
        F.date_part(F.lit("SECOND"), wall), F.lit("UTC"),
    )


def parse_instant(text: Column) -> Column:
    """Parse timestamp text honouring its offset (``Z`` meaning UTC); text without an offset is UTC.

    Unreadable text gives NULL.
    """
    has_zone = text.rlike(r"(Z|:\d{2}\S*\s?[+-]\d{2}(:?\d{2})?)$")
    date_only = text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}$")
    zoned = F.when(has_zone, text).when(date_only, F.concat(text, F.lit("T00:00:00Z"))).otherwise(F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(zoned)


def clock_to_seconds(clock: Column) -> Column:
    """Seconds after midnight of a 12-hour ``h:mma`` clock (``12:00am`` is midnight); NULL if invalid."""
    pattern = r"^(\d{1,2}):(\d{2})\s*([AaPp][Mm])$"
    hour12 = (F.regexp_extract(clock, pattern, 1)).try_cast("int")
    minute = (F.regexp_extract(clock, pattern, 2)).try_cast("int")
    pm = F.upper(F.regexp_extract(clock, pattern, 3)) == "PM"
    hour24 = F.pmod(hour12, F.lit(12)) + F.when(pm, 12).otherwise(0)
    valid = clock.rlike(pattern) & hour12.between(1, 12) & minute.between(0, 59)
    return F.when(valid, hour24 * 3600 + minute * 60)


def wall_time(year: Column, month: Column, day_of_month: Column, seconds: Column) -> Column:
    """TIMESTAMP_NTZ from date parts and seconds after midnight; NULL if any part is missing or invalid."""
    return F.try_make_timestamp_ntz(
        years=year,
        months=month,
        days=day_of_month,
        hours=(seconds / 3600).cast("int"),
        mins=((seconds % 3600) / 60).cast("int"),
        secs=(seconds % 60).cast("decimal(8,6)"),
    )


def months_touched(as_of: str, days: int) -> Column:
    """Array of the first days of every month that holds a day of ``[as_of - (days - 1), as_of]``."""
    end = F.to_date(F.lit(as_of))
    start = F.date_sub(end, days - 1)
    return F.sequence(F.trunc(start, "MM"), F.trunc(end, "MM"), F.expr("INTERVAL 1 MONTH"))


def wall_seconds(wall: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, fraction included, independent of any zone."""
    return (
        F.unix_date(F.to_date(wall)).cast("decimal(20,6)") * SECONDS_PER_DAY
        + F.hour(wall) * 3600
        + F.minute(wall) * 60
        + F.date_part(F.lit("SECOND"), wall)
    )


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (TIMESTAMP_NTZ), rounded down; NULL if either is NULL."""
    return F.floor(wall_seconds(end) - wall_seconds(start)).cast("bigint")


def hour_number(wall: Column) -> Column:
    """Hours since 1970-01-01 00:00 of a TIMESTAMP_NTZ: a monotone hourly bucket."""
    return F.unix_date(F.to_date(wall)).cast("bigint") * 24 + F.hour(wall)
