"""Epoch and calendar expressions.

Event times are epoch milliseconds.  Calendar parts are computed from the
UTC date and the millisecond of the day by integer arithmetic, so no result
depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(ms).cast("long"))


def epoch_ms_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp of whole seconds (fraction dropped)."""
    m = _col(ms).cast("long")
    return F.timestamp_seconds(((m - m % 1000) / 1000).cast("long"))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    m = _col(ms).cast("long")
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(MS_PER_DAY))) / MS_PER_DAY).cast("int"))


def ms_of_day(ms: Column | str) -> Column:
    return F.pmod(_col(ms).cast("long"), F.lit(MS_PER_DAY))


def hour_of_day(ms: Column | str) -> Column:
    """UTC hour 0-23."""
    return F.floor(ms_of_day(ms) / 3_600_000).cast("int")


def time_of_day(ms: Column | str, millis: bool = True) -> Column:
    """UTC time of day as text, ``HH:mm:ss.SSS`` (or ``HH:mm:ss``)."""
    r = ms_of_day(ms)
    h = F.floor(r / 3_600_000)
    m = F.pmod(F.floor(r / 60_000), F.lit(60))
    s = F.pmod(F.floor(r / 1000), F.lit(60))
    if millis:
        return F.format_string("%02d:%02d:%02d.%03d", h, m, s, F.pmod(r, F.lit(1000)))
    return F.format_string("%02d:%02d:%02d", h, m, s)


def utc_text(ms: Column | str) -> Column:
    """UTC timestamp text ``yyyy-MM-dd HH:mm:ss`` of epoch milliseconds."""
    return F.concat(utc_date(ms).cast("string"), F.lit(" "), time_of_day(ms, millis=False))


def iso_week(d: Column) -> Column:
    """ISO 8601 week number of a date; 2018-12-31 is week 1."""
    return F.weekofyear(d)


def iso_week_year(d: Column) -> Column:
    """ISO 8601 week-numbering year: the year of the week's Thursday."""
    return F.year(F.date_add(d, F.lit(3) - F.weekday(d)))


def weekday_monday0(d: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(d)


def weekday_sunday0(d: Column) -> Column:
    """Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(d) - 1


def weekday_iso(d: Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return F.weekday(d) + 1


def weekday_name(d: Column) -> Column:
    """Full English day name, such as ``Monday``."""
    return F.date_format(d, "EEEE")


def week_start(d: Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(d, F.weekday(d))


def calendar_parts(ms: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO week, month and year of epoch milliseconds (UTC)."""
    d = utc_date(ms)
    return {
        "hour": hour_of_day(ms),
        "day": F.dayofmonth(d),
        "week": iso_week(d),
        "month": F.month(d),
        "year": F.year(d),
    }
