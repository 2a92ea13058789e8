"""Report arithmetic and labels over signed second counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_minutes(s: Column | str) -> Column:
    """Whole minutes of ``s`` truncated toward zero, plus one only when ``s`` is
    non-negative and its remainder is over 30 s (90 -> 1, 91 -> 2, -119 -> -1)."""
    s = _c(s)
    bump = F.when((s >= 0) & (s % 60 > 30), F.lit(1)).otherwise(F.lit(0))
    return (_div60(s) + bump).cast("long")


def _div60(s: Column) -> Column:
    # integral division truncating toward zero, like ``s div 60``
    return (s - s % 60) / 60


def format_duration(s: Column | str) -> Column:
    """``[-]HH:mm:ss`` with hours that do not wrap (360000 -> ``100:00:00``)."""
    s = _c(s)
    a = F.abs(s)
    body = F.format_string(
        "%02d:%02d:%02d",
        ((a - a % 3600) / 3600).cast("long"),
        ((a % 3600 - a % 60) / 60).cast("long"),
        (a % 60).cast("long"),
    )
    return F.when(s.isNotNull(), F.concat(F.when(s < 0, F.lit("-")).otherwise(F.lit("")), body))


def format_duration_or_empty(s: Column | str) -> Column:
    """As :func:`format_duration`, but ``""`` for zero."""
    s = _c(s)
    return F.when(s == 0, F.lit("")).otherwise(format_duration(s))


def lead_label(s: Column | str) -> Column:
    """``H-n`` when shown ``n`` minutes before, ``H+n`` otherwise (0 gives ``H+0``)."""
    s = _c(s)
    return F.when(s > 0, F.concat(F.lit("H-"), round_minutes(s).cast("string"))).when(
        s.isNotNull(), F.concat(F.lit("H+"), round_minutes(F.abs(s)).cast("string"))
    )


def notice_label(s: Column | str) -> Column:
    """As :func:`lead_label` but ``""`` for zero or absent."""
    s = _c(s)
    return (
        F.when(s.isNull() | (s == 0), F.lit(""))
        .when(s < 0, F.concat(F.lit("H+"), round_minutes(F.abs(s)).cast("string")))
        .otherwise(F.concat(F.lit("H-"), round_minutes(s).cast("string")))
    )


def notice_minutes(s: Column | str) -> Column:
    """Unsigned rounded minutes of a notice, 0 when absent."""
    s = _c(s)
    return F.coalesce(round_minutes(F.abs(s)), F.lit(0)).cast("int")


def signed_minutes_text(s: Column | str) -> Column:
    """Signed rounded minutes as text, ``""`` when zero or absent."""
    s = _c(s)
    return F.when(s.isNull() | (s == 0), F.lit("")).otherwise(round_minutes(s).cast("string"))


# Lead-time classes of the report: (inclusive upper bound in minutes, label),
# in the first spelling and in the second spelling used for the delayed lead.
LEAD_BUCKETS = [
    (5, "[0-5]"), (10, "[5-10]"), (20, "[10-20]"), (30, "[20-30]"), (40, "[30-40]"),
    (50, "[40-50]"), (60, "[50-60]"), (120, "[60-120]"),
]
LEAD_BUCKETS_2 = [
    (5, "[0-5]"), (10, "[05-10]"), (20, "[10-20]"), (30, "[20-30]"), (40, "[30-40]"),
    (50, "[40-50]"), (60, "[50-60]"), (120, "[60-120]"),
]
# Labels below zero minutes and above the last bound.
LEAD_BUCKET_LATE = "Voie affichée après ARR/DEP"
LEAD_BUCKET_OVER = "Plus de 120 mn"


def lead_bucket(minutes: Column | str, second_spelling: bool = False) -> Column:
    """Class of a rounded lead in minutes; null stays null."""
    m = _c(minutes)
    expr = F.when(m < 0, F.lit(LEAD_BUCKET_LATE))
    for upper, label in (LEAD_BUCKETS_2 if second_spelling else LEAD_BUCKETS):
        expr = expr.when(m <= upper, F.lit(label))
    return expr.when(m.isNotNull(), F.lit(LEAD_BUCKET_OVER))


# Display targets in minutes; one minute of grace is allowed.
DISPLAY_TARGETS = (15, 20, 30, 45)


def display_target(minutes: Column | str, target: int) -> Column:
    """1 if the rounded lead reaches ``target - 1`` minutes, else 0 (null gives 0)."""
    m = _c(minutes)
    return F.coalesce((m >= target - 1).cast("int"), F.lit(0))


def delay_minutes(delay_s: Column | str) -> Column:
    d = _c(delay_s)
    return ((d - d % 60) / 60).cast("int")
