"""Through trains, announced delays, the scorecard, live alerts and the files of
requests, on small tables with results worked out by hand.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from boardlens.operators import indicators, service
from boardlens.operators.stations import clean_stations
from boardlens.schemas import EVENT_FIELDS, STATION_FIELDS
from timelines import H0, events_df, parse


def test_through_trains(spark):
    calls = [("TGA", 0, "4"), ("TGD", 0, "4"), ("TGA", 1000, "11"), ("TGD", 1300, "11B"), ("TGD", 4600, "_"), ("TGD", 4601, "4")]
    rows = [row for board, at, platform in calls for row in parse(f"-600 {platform}; -60 {platform} +5", h=H0 + at, board=board)]
    rows += parse("-600 4", h=H0 + 1200, board="TGA", train_no="2")
    got = service.through_train_boards(indicators.cycle_facts(events_df(spark, rows))).collect()
    assert sorted((r.departure_s - H0, r.arrival_s - H0, r.same_platform, r.same_delay) for r in got) == [
        (0, 0, True, True), (1300, 1000, False, True), (4600, 1000, None, True)]


def test_announced_delays(spark):
    timelines = ["-2700 4; -1800 4 +10; -1200 4 +20; -900 4 +15; 0 4 +15",  # exactly at each moment
                 "-1000 4 +5; 0 4 +5", "-3000 4 +5; -2000 4", "-3000 _"]
    rows = [row for i, t in enumerate(timelines) for row in parse(t, train_no=str(i), delay_width=2 + i % 2 * 2)]
    got = service.delay_announcement_accuracy(events_df(spark, rows)).orderBy(F.desc("minutes_before")).collect()
    assert [tuple(r)[2:] for r in got] == [(45, 2, 0, 1, 1, 600.0), (30, 2, 1, 1, 0, 150.0), (20, 2, 1, 0, 1, 150.0), (15, 3, 3, 0, 0, 0.0)]


def test_scorecard_counts_a_train_once_in_each_total(spark):
    rows = [("AAA", "North", "a"), ("AAA", "North", "A"), ("AAA", "South", "a"), ("BBB", "North", "a"), ("AAA", "North", "a")]
    stations = clean_stations(spark.createDataFrame(
        [{c: str(i) for c in STATION_FIELDS} | {"tvs": t, "agency": a, "segment": s} for i, (t, a, s) in enumerate(rows)],
        ", ".join(f"{c} string" for c in STATION_FIELDS)))
    events = (parse("-1200 4; -60 4", station="AAA") + parse("-600 4 +5; 0 4 +5", station="BBB") + parse("-90 _ SUP", station="BBB", train_no="2")
              + parse("-600 4", station="CCC"))
    got = service.network_scorecard(indicators.cycle_facts(events_df(spark, events)), stations).collect()
    assert {(r.level, r.agence, r.segmentation): (r.n_trains, r.n_target, r.n_delayed, r.n_cancelled) for r in got} == {
        ("segment", "North", "a"): (3, 1, 1, 1), ("segment", "North", "A"): (1, 1, 0, 0), ("segment", "South", "a"): (1, 1, 0, 0),
        ("agency", "North", None): (3, 1, 1, 1), ("agency", "South", None): (1, 1, 0, 0), ("network", None, None): (3, 1, 1, 1)}
    assert {(r.annee, r.mois) for r in got} == {("2024", "Mar")}


def land(spark, folder, timelines):
    rows = [("20240330/TGD-20240330_12.csv", *map(str, row[1:])) for train, t in timelines.items() for row in parse(t, train_no=train)]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["landing_file", *EVENT_FIELDS])).write.mode("append").parquet(folder)
