"""Report arithmetic and labels at their edges."""

import pytest
from pyspark.sql import functions as F

from boardlens.functions import durations as du
from boardlens.functions import timefmt as tf


@pytest.fixture(scope="module")
def seconds(spark):
    values = [0, 30, 31, -30, -31, 90, 91, -90, -91, -119, 425, 360000, -360000, 1190, -50, None]
    return spark.createDataFrame([(v,) for v in values], "s bigint")


def rows(df, *cols):
    return {r[0]: tuple(r[1:]) for r in df.select("s", *cols).collect()}


def test_round_minutes(seconds):
    got = rows(seconds, du.round_minutes("s"))
    assert got[90] == (1,) and got[91] == (2,) and got[-119] == (-1,) and got[-91] == (-1,)
    assert got[30] == (0,) and got[31] == (1,) and got[425] == (7,) and got[None] == (None,)


def test_format_duration(seconds):
    got = rows(seconds, du.format_duration("s"), du.format_duration_or_empty("s"))
    assert got[0] == ("00:00:00", "")
    assert got[360000] == ("100:00:00", "100:00:00")
    assert got[-91] == ("-00:01:31", "-00:01:31")
    assert got[None] == (None, None)


def test_labels(seconds):
    got = rows(seconds, du.lead_label("s"), du.notice_label("s"), du.notice_minutes("s"),
               du.signed_minutes_text("s"))
    assert got[0] == ("H+0", "", 0, "")
    assert got[91] == ("H-2", "H-2", 2, "2")
    assert got[-91] == ("H+2", "H+2", 2, "-1")
    assert got[None] == (None, "", 0, "")


def test_buckets_and_targets(spark):
    mins = [-1, 0, 5, 6, 10, 11, 20, 21, 30, 31, 40, 41, 50, 51, 60, 61, 120, 121, None]
    df = spark.createDataFrame([(m,) for m in mins], "m bigint")
    got = {r.m: (r.b, r.b2, r.t20) for r in df.select(
        "m", du.lead_bucket("m").alias("b"), du.lead_bucket("m", True).alias("b2"),
        du.display_target("m", 20).alias("t20")).collect()}
    assert got[-1][0] == "Voie affichée après ARR/DEP"
    assert got[5][0] == "[0-5]" and got[6][0] == "[5-10]" and got[6][1] == "[05-10]"
    assert got[120][0] == "[60-120]" and got[121][0] == "Plus de 120 mn"
    assert got[None] == (None, None, 0)
    assert got[20][2] == 1 and got[11][2] == 0


def test_local_time_around_clock_change(spark):
    df = spark.createDataFrame([(1711846799,), (1711846800,), (1711927800,), (None,)], "s bigint")
    got = {r.s: (r.iso, r.slot, r.day) for r in df.select(
        "s", tf.local_iso_or_empty("s", "Europe/Paris").alias("iso"),
        tf.hour_slot("s", "Europe/Paris").alias("slot"),
        tf.local_day_text("s", "Europe/Paris").alias("day")).collect()}
    assert got[1711846799][0] == "2024-03-31T01:59:59.000+01:00"
    assert got[1711846800][0] == "2024-03-31T03:00:00.000+02:00"
    assert got[1711927800] == ("2024-04-01T01:30:00.000+02:00", "01 -> 02", "2024-04-01")
    assert got[None][0] == ""


def test_local_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(1711846800,)], "s bigint")
    expr = tf.local_iso("s", "Europe/Paris").alias("iso")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = df.select(expr).collect()[0].iso
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert other == "2024-03-31T03:00:00.000+02:00"


def test_periods(spark):
    names = ["20240330_08", "20240331_02", "20240330_24", "20240332_01", "2024-03-30_05", "20240330_5", None]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    ok, s, e = tf.hour_period(F.col("p"), "Europe/Paris")
    got = {r.p: (r.ok, r.s, r.e) for r in df.select("p", ok.alias("ok"), s.alias("s"), e.alias("e")).collect()}
    assert got["20240330_08"] == (True, 1711782000, 1711785600)
    for bad in names[1:]:
        assert got[bad] == (False, None, None), bad
    dv, ds, de = tf.day_period(F.lit("20240331"), "Europe/Paris")
    r = spark.range(1).select(dv.alias("v"), (de - ds).alias("len")).collect()[0]
    assert (r.v, r.len) == (True, 23 * 3600)
