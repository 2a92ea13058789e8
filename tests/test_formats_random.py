"""Format and period functions against plain-Python versions on many values."""

import random
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from boardlens.functions import durations as du
from boardlens.functions import timefmt as tf

PARIS = ZoneInfo("Europe/Paris")


def py_minutes(s):
    m = int(s / 60)  # truncation toward zero
    return m + (1 if s >= 0 and s % 60 > 30 else 0)


def py_duration(s):
    a = abs(s)
    return ("-" if s < 0 else "") + f"{a // 3600:02d}:{a % 3600 // 60:02d}:{a % 60:02d}"


def py_iso(s):
    t = datetime.fromtimestamp(s, tz=timezone.utc).astimezone(PARIS)
    off = int(t.utcoffset().total_seconds())
    sign = "-" if off < 0 else "+"
    return t.strftime("%Y-%m-%dT%H:%M:%S") + f".000{sign}{abs(off) // 3600:02d}:{abs(off) % 3600 // 60:02d}"


def test_durations_and_labels(spark):
    rnd = random.Random(3)
    values = [rnd.randint(-400000, 400000) for _ in range(3000)] + list(range(-200, 201))
    df = spark.createDataFrame([(v,) for v in values], "s bigint")
    got = df.select("s", du.round_minutes("s").alias("m"), du.format_duration("s").alias("d"),
                    du.lead_label("s").alias("l"), du.notice_label("s").alias("n")).collect()
    for r in got:
        s = r.s
        assert r.m == py_minutes(s), s
        assert r.d == py_duration(s), s
        assert r.l == (f"H-{py_minutes(s)}" if s > 0 else f"H+{py_minutes(abs(s))}"), s
        assert r.n == ("" if s == 0 else (f"H+{py_minutes(abs(s))}" if s < 0 else f"H-{py_minutes(s)}")), s


def test_local_texts(spark):
    rnd = random.Random(4)
    base = 1711000000
    values = [base + rnd.randint(0, 60 * 86400) for _ in range(3000)]
    values += [1711846800 + k for k in range(-3, 4)] + [1729990800 + k for k in range(-3, 4)]
    df = spark.createDataFrame([(v,) for v in values], "s bigint")
    got = df.select("s", tf.local_iso("s", "Europe/Paris").alias("iso"),
                    tf.local_day_text("s", "Europe/Paris").alias("day"),
                    tf.hour_period_name("s", "Europe/Paris").alias("hour")).collect()
    for r in got:
        t = datetime.fromtimestamp(r.s, tz=timezone.utc).astimezone(PARIS)
        assert r.iso == py_iso(r.s), r.s
        assert r.day == t.strftime("%Y-%m-%d"), r.s
        assert r.hour == t.strftime("%Y%m%d_%H"), r.s


def test_hour_periods(spark):
    names = []
    start = datetime(2024, 3, 1)
    for h in range(0, 24 * 70, 1):
        names.append((start + timedelta(hours=h)).strftime("%Y%m%d_%H"))
    names += ["20241027_02", "20240331_02", "20240229_10", "20230229_10", "20240431_01", "20240330_24"]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    ok, s, e = tf.hour_period(F.col("p"), "Europe/Paris")
    got = {r.p: (r.ok, r.s) for r in df.select("p", ok.alias("ok"), s.alias("s")).collect()}
    for n in names:
        try:
            naive = datetime.strptime(n, "%Y%m%d_%H")
        except ValueError:
            assert got[n] == (False, None), n
            continue
        local = naive.replace(tzinfo=PARIS)
        back = local.astimezone(timezone.utc).astimezone(PARIS).replace(tzinfo=None)
        if back != naive:
            assert got[n] == (False, None), n
        else:
            assert got[n][0] is True, n
            # an hour repeated at the autumn change maps to one of its two instants
            assert int(local.timestamp()) - got[n][1] in (0, 3600, -3600), n
