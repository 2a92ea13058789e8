"""Typing, field validation, rejects, repairs and de-duplication of board lines.

Input of every function here is a DataFrame of raw board lines with columns
``landing_file, board`` and the 12 text fields (see
:func:`boardlens.sources.tables.raw_board_lines`).  All rules are plain
column expressions, so they stay in whole-stage codegen and filters can be
pushed to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.functions.timefmt import local_hour
from boardlens.operators.cycles import by_cycle, distinct_events
from boardlens.schemas import CLEAN_EVENT_COLUMNS, EVENT_FIELDS, TIME_FIELDS
from boardlens.settings import DEFAULT, Settings

DAY_S = 86400


def epoch_seconds(text: Column | str) -> Column:
    """bigint of an optional '-' and ASCII digits, nothing else; null otherwise
    (also on 64-bit overflow)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(r"\A-?[0-9]+\z"), t.try_cast("bigint"))


# Field rules, in reporting order: name -> predicate on the text field that is
# true when the line passes.  All patterns are whole-string, case-sensitive.
def field_rules() -> list[tuple[str, Column]]:
    return [
        ("updated_s", epoch_seconds("updated_s").isNotNull()),
        ("scheduled_s", epoch_seconds("scheduled_s").isNotNull()),
        ("station", F.col("station").rlike(r"\A[A-Z]{3}\z")),
        ("slot", F.col("slot").rlike(r"\A[0-2]?[0-9]\z")),
        ("train_type", F.col("train_type").rlike(r"\A[A-Z]*\z")),
        ("platform_attr", F.col("platform_attr").isin("", "I")),
        ("status", F.col("status").isin("", "IND", "SUP", "ARR", " ")),
        ("delay_text", F.col("delay_text").rlike(r"\A([0-9]{2}|[0-9]{4}| )?\z")),
    ]


# Rule names in reporting order.
RULE_NAMES = ["updated_s", "scheduled_s", "station", "slot", "train_type", "platform_attr", "status", "delay_text"]


def _passes_all() -> Column:
    cond = F.lit(True)
    for _, rule in field_rules():
        cond = cond & rule
    return cond


def _typed(df: DataFrame) -> DataFrame:
    return df.select(
        *[epoch_seconds(c).alias(c) if c in TIME_FIELDS else F.col(c)
          for c in df.columns]
    )


def cast_event_times(lines: DataFrame) -> DataFrame:
    """Types ``updated_s`` and ``scheduled_s`` as bigint and drops lines where
    either does not convert."""
    return _typed(lines).where(
        F.col("updated_s").isNotNull() & F.col("scheduled_s").isNotNull()
    )


def validate_fields(lines: DataFrame) -> DataFrame:
    """Lines that pass every field rule, with typed times.  The exact
    complement of :func:`field_rejects`."""
    return _typed(lines.where(_passes_all()))


def failed_rules() -> Column:
    """Array of the names of the rules a line fails, in rule order."""
    return F.array_compact(F.array(*[F.when(~rule, F.lit(name)) for name, rule in field_rules()]))


def field_rejects(lines: DataFrame) -> DataFrame:
    """Lines that fail at least one rule, as read, with ``failed`` listing every
    failed rule."""
    return lines.where(~_passes_all()).withColumn("failed", failed_rules())


def split_fields(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed lines, rejected lines) in one pass over the input."""
    return validate_fields(lines), field_rejects(lines)


def overnight_filter(valid: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Drops evening refreshes of morning trains: keeps a line when its local
    update hour is before 18 or its local scheduled hour is after 12."""
    z = settings.zone
    return valid.where((local_hour("updated_s", z) < 18) | (local_hour("scheduled_s", z) > 12))


def overnight_shift(valid: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Moves misdated evening refreshes of morning trains back one day: local
    update hour 19..23 with local scheduled hour before 12.  ``shifted`` tells
    which lines moved."""
    z = settings.zone
    cond = (local_hour("updated_s", z) > 18) & (local_hour("scheduled_s", z) < 12)
    cols = [F.when(cond, F.col(c) - DAY_S).otherwise(F.col(c)).alias(c) if c == "updated_s"
            else F.col(c) for c in valid.columns]
    return valid.select(*cols, cond.alias("shifted"))


def apply_overnight(valid: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Applies the configured overnight treatment (``keep`` is the identity)."""
    if settings.overnight == "drop":
        return overnight_filter(valid, settings)
    if settings.overnight == "shift":
        return overnight_shift(valid, settings).drop("shifted")
    return valid


def dedup_events(valid: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct events: board and the 12 typed fields, landing file dropped.

    The lines are hash-partitioned on the cycle key first.  That partitioning
    satisfies the distinct and every later per-cycle window and aggregate, so
    the whole per-cycle plan needs this one exchange.
    """
    cols = [*extra_keys, *CLEAN_EVENT_COLUMNS]
    return distinct_events(by_cycle(valid.select(*cols)), extra_keys)


def lines_by_cycle(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Valid lines dealt out by cycle, repeated lines included: enough for
    everything that doesn't count events."""
    valid = apply_overnight(validate_fields(lines), settings)
    return by_cycle(valid.select(*CLEAN_EVENT_COLUMNS))


def clean_events(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Raw lines -> validated, repaired (per settings), de-duplicated events."""
    return dedup_events(apply_overnight(validate_fields(lines), settings))


__all__ = [
    "EVENT_FIELDS", "RULE_NAMES", "apply_overnight", "cast_event_times", "clean_events",
    "dedup_events", "epoch_seconds", "failed_rules", "field_rejects", "field_rules", "lines_by_cycle",
    "overnight_filter", "overnight_shift", "split_fields", "validate_fields",
]
