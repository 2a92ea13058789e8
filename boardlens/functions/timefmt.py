"""Local-time expressions over epoch seconds.

Every builder here works on integer epoch seconds and gives the same answer
whatever ``spark.sql.session.timeZone`` is: the zone offset is taken from
``from_utc_timestamp`` and all calendar parts are computed from the shifted
integer, never by formatting a session-zoned timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_S = 86400
HOUR_S = 3600


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def local_seconds(s: Column | str, zone: str) -> Column:
    """Wall-clock seconds since 1970-01-01 00:00 in ``zone`` for instant ``s``."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(_c(s)), zone))


def offset_seconds(s: Column | str, zone: str) -> Column:
    """UTC offset of ``zone`` at instant ``s``, in seconds."""
    return local_seconds(s, zone) - _c(s)


def local_hour(s: Column | str, zone: str) -> Column:
    return (F.pmod(local_seconds(s, zone), F.lit(DAY_S)) / HOUR_S).cast("int")


def local_date(s: Column | str, zone: str) -> Column:
    """Local calendar date of instant ``s`` as a DATE."""
    ls = local_seconds(s, zone)
    return F.date_from_unix_date(((ls - F.pmod(ls, F.lit(DAY_S))) / DAY_S).cast("int"))


def date_text(d: Column) -> Column:
    """``yyyy-MM-dd`` of a DATE, independent of the session zone."""
    return F.format_string("%04d-%02d-%02d", F.year(d), F.month(d), F.dayofmonth(d))


def day_key(d: Column) -> Column:
    """``yyyyMMdd`` of a DATE."""
    return F.format_string("%04d%02d%02d", F.year(d), F.month(d), F.dayofmonth(d))


def local_day_text(s: Column | str, zone: str) -> Column:
    return date_text(local_date(s, zone))


def local_iso(s: Column | str, zone: str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS+hh:mm`` local text of instant ``s``; null stays null."""
    s = _c(s)
    ls = local_seconds(s, zone)
    tod = F.pmod(ls, F.lit(DAY_S))
    off = ls - s
    aoff = F.abs(off)
    return F.when(s.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.000%s%02d:%02d",
        date_text(local_date(s, zone)),
        (tod / HOUR_S).cast("int"),
        (F.pmod(tod, F.lit(HOUR_S)) / 60).cast("int"),
        F.pmod(tod, F.lit(60)).cast("int"),
        F.when(off < 0, F.lit("-")).otherwise(F.lit("+")),
        (aoff / HOUR_S).cast("int"),
        (F.pmod(aoff, F.lit(HOUR_S)) / 60).cast("int"),
    ))


def local_iso_or_empty(s: Column | str, zone: str) -> Column:
    """As :func:`local_iso`, with ``""`` for an absent time."""
    return F.coalesce(local_iso(s, zone), F.lit(""))


def hour_slot(s: Column | str, zone: str) -> Column:
    """``HH -> HH+1`` of the local hour of ``s``; the last slot is ``23 -> 24``."""
    h = local_hour(s, zone)
    return F.format_string("%02d -> %02d", h, h + 1)


def wall_to_instant(wall_s: Column, zone: str) -> Column:
    """Instant of a local wall-clock time given as seconds since 1970 (wall)."""
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(wall_s), zone))


def _parsed_date(text8: Column) -> Column:
    return F.try_to_date(text8, "yyyyMMdd")


def hour_period(text: Column | str, zone: str) -> tuple[Column, Column, Column]:
    """Parse ``yyyyMMdd_HH`` (local).  Returns (valid, start_s, end_s).

    Valid means exactly 8 digits, '_', 2 digits, a real date, hour 00..23 and
    a local time that exists (not inside a spring-forward gap).
    """
    t = _c(text)
    shape = F.coalesce(t.rlike(r"\A[0-9]{8}_[0-9]{2}\z"), F.lit(False))
    d = F.when(shape, _parsed_date(F.substring(t, 1, 8)))
    h = F.when(shape, F.substring(t, 10, 2).cast("int"))
    wall = F.unix_date(d).cast("long") * DAY_S + h.cast("long") * HOUR_S
    start = wall_to_instant(wall, zone)
    ok = shape & d.isNotNull() & (h <= 23) & (local_seconds(start, zone) == wall)
    ok = F.coalesce(ok, F.lit(False))
    return ok, F.when(ok, start), F.when(ok, start + HOUR_S)


def day_period(text: Column | str, zone: str) -> tuple[Column, Column, Column]:
    """Parse ``yyyyMMdd`` (local).  Returns (valid, start_s, end_s); the day may
    last 23 or 25 hours around a clock change."""
    t = _c(text)
    shape = F.coalesce(t.rlike(r"\A[0-9]{8}\z"), F.lit(False))
    d = F.when(shape, _parsed_date(t))
    wall = F.unix_date(d).cast("long") * DAY_S
    start = wall_to_instant(wall, zone)
    end = wall_to_instant(wall + DAY_S, zone)
    ok = F.coalesce(shape & d.isNotNull() & (local_seconds(start, zone) == wall), F.lit(False))
    return ok, F.when(ok, start), F.when(ok, end)


def hour_period_name(s: Column | str, zone: str) -> Column:
    """``yyyyMMdd_HH`` of the local hour containing instant ``s``."""
    return F.format_string("%s_%02d", day_key(local_date(s, zone)), local_hour(s, zone))
