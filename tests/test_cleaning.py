"""Field rules, rejects and repairs on lines built here (all values made up)."""

from pyspark.sql import functions as F

from boardlens.operators import cleaning
from boardlens.sources.tables import raw_board_lines
from timelines import raw_lines_df

GOOD = ("20240330/TGA-20240330_08.csv", "ABC", "1711782000", "3", "LES BRÉY, HALTE", "1042", "LOCAL", "40",
        "I", "11B", "1711783800", "", "05")


def line(**change):
    names = ["landing_file", "station", "updated_s", "slot", "endpoint", "train_no", "train_type", "pictogram",
             "platform_attr", "platform", "scheduled_s", "status", "delay_text"]
    row = dict(zip(names, GOOD))
    row.update(change)
    return tuple(row[n] for n in names)


CASES = [
    (line(), []),
    (line(updated_s="1711782000x"), ["updated_s"]),
    (line(updated_s=" 1711782000"), ["updated_s"]),
    (line(scheduled_s=""), ["scheduled_s"]),
    (line(scheduled_s="99999999999999999999"), ["scheduled_s"]),
    (line(station="abc"), ["station"]),
    (line(station=" ABC"), ["station"]),
    (line(slot="A1"), ["slot"]),
    (line(slot="30"), ["slot"]),
    (line(slot="29"), []),
    (line(train_type="local"), ["train_type"]),
    (line(train_type=""), []),
    (line(platform_attr="!"), ["platform_attr"]),
    (line(status=" "), []),
    (line(status="XYZ"), ["status"]),
    (line(delay_text="5"), ["delay_text"]),
    (line(delay_text=" "), []),
    (line(delay_text="0000"), []),
    (line(delay_text="05\n"), ["delay_text"]),
    (line(station="", slot="A1", status="ARRIVED"), ["station", "slot", "status"]),
    (line(platform=None, status=None, delay_text=None), []),
]


def test_rules_and_complement(spark):
    lines = raw_board_lines(raw_lines_df(spark, [c for c, _ in CASES]))
    valid = cleaning.validate_fields(lines)
    rejects = cleaning.field_rejects(lines)
    assert valid.count() + rejects.count() == len(CASES)
    got = sorted(tuple(r.failed) for r in rejects.collect())
    want = sorted(tuple(f) for _, f in CASES if f)
    assert got == want
    typed = valid.where(F.col("endpoint") == "LES BRÉY, HALTE").select("updated_s").collect()
    assert all(isinstance(r.updated_s, int) for r in typed)
    short = valid.where(F.col("platform") == "").collect()
    assert short and short[0].status == "" and short[0].delay_text == ""


def test_dedup_is_a_set(spark):
    rows = [line(), line(), line(landing_file="20240330/TGA-20240330_09.csv"), line(slot="4")]
    ev = cleaning.dedup_events(cleaning.validate_fields(raw_board_lines(raw_lines_df(spark, rows))))
    assert ev.count() == 2
    assert "landing_file" not in ev.columns


def test_overnight(spark):
    # a refresh at local 21:00 on 2024-03-29 of a train at local 07:00 the next day, and a normal line
    evening = line(updated_s="1711742400", scheduled_s="1711778400")
    rows = [evening, line()]
    valid = cleaning.validate_fields(raw_board_lines(raw_lines_df(spark, rows)))
    assert cleaning.overnight_filter(valid).count() == 1
    shifted = {r.shifted: r.updated_s for r in cleaning.overnight_shift(valid).collect()}
    assert shifted[True] == int(evening[2]) - 86400
    assert shifted[False] == 1711782000
