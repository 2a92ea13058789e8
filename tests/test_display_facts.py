"""Status and platform displays of small hand-written cycles.  Trains are made up for the tests."""

from pyspark.sql import functions as F

from boardlens.functions import timefmt
from boardlens.operators import indicators, report
from timelines import H0, events_df, parse

COLUMNS = ["train_status", "status_first_shown_s", "status_notice_s", "last_platform", "last_shown_s"]
#: Timeline; status, first status display, last platform and its last display.  Times are offsets.
CYCLES = {
    "no status, no platform": ("-900 _; -60 _", (None, None, None, None)),
    "platform hidden and later gone": ("-900 4; -300 6*; -60 _", (None, None, "6", -300)),
    "two platforms at one time": ("-900 B; -900 A", (None, None, "B", -900)),
    "arrived": ("-900 4; 30 4 ARR", (None, None, "4", 30)),
    "cancelled": ("-900 4; -500 4 SUP; -60 4", ("SUP", -500, "4", None)),
    "suspended, then cancelled": ("-900 4 IND; -500 _ SUP", ("IND", -900, "4", -900)),
    "cancelled without a platform": ("-500 _ SUP", ("SUP", -500, None, None)),
}


def test_display_facts(spark):
    rows = [row for name, (timeline, _) in CYCLES.items() for row in parse(timeline, train_no=name)]
    events = events_df(spark, rows + rows[:5])  # some lines twice
    found = {r["train_no"]: tuple(r[c] for c in COLUMNS) for r in indicators.display_facts(events).collect()}
    at = lambda offset: None if offset is None else H0 + offset
    assert found == {name: (status, at(first), None if first is None else -first, platform, at(last))
                     for name, (_, (status, first, platform, last)) in CYCLES.items()}
    same = indicators.cycle_facts(events.distinct()).select("train_no", *COLUMNS)
    assert same.exceptAll(indicators.display_facts(events).select("train_no", *COLUMNS)).isEmpty()


def test_dates_of_a_train_after_midnight(spark):
    """Scheduled on the night in which clocks change: 00:30 UTC is 01:30 local, 01:30 UTC is 03:30."""
    night = 1711845000  # 2024-03-31 00:30 UTC
    rows = [*parse("-7200 5; -6000 _", h=night, train_no="early"), *parse("-60 _ SUP", h=night + 3600, train_no="late"),
            *parse("-60 _", h=night + 86400 - 7200, train_no="never shown")]
    facts = indicators.display_facts(events_df(spark, rows))
    calendar = report.calendar_columns()
    found = facts.select("train_no", report.extract_date().alias("day"), timefmt.hour_slot(F.col("scheduled_s"), "Europe/Paris").alias("slot"),
                         *[column.alias(name) for name, column in calendar.items()]).collect()
    assert {tuple(r) for r in found} == {
        ("early", "2024-03-30", "01 -> 02", "2024", "Mar", 1, "Sun"),
        ("late", "2024-03-31", "03 -> 04", "2024", "Mar", 1, "Sun"),
        ("never shown", "", "00 -> 01", "2024", "Apr", 2, "Mon")}
