"""Approximate aggregates against exact values, and sink round trips."""

import math
import tempfile

from pyspark.sql import functions as F

from boardlens.plans import queries
from datasets import data_dir


def test_delay_quantiles_within_rank_tolerance(spark):
    root = data_dir("sf0.01")
    got = {(r.station, r.board): r for r in queries.delay_quantiles_approx(spark, root).collect()}
    facts = queries.cycle_kpis(spark, root).where(F.col("is_valid") & (F.col("delay_s") > 0))
    groups = {}
    for r in facts.select("station", "board", "delay_s").collect():
        groups.setdefault((r.station, r.board), []).append(r.delay_s)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        tol = max(1, math.floor(0.01 * n))
        g = got[key]
        assert g.n == n
        for q, v in ((0.5, g.p50_s), (0.9, g.p90_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rk - target) <= tol for rk in ranks), (key, q, v)


def test_distinct_trains_within_tolerance(spark):
    root = data_dir("sf0.01")
    got = {(r.station, r.day): r.trains for r in queries.distinct_trains_approx(spark, root).collect()}
    from boardlens.functions.timefmt import local_day_text
    from boardlens.operators import cleaning
    from boardlens.sources.tables import read_board_lines

    ev = cleaning.clean_events(read_board_lines(spark, root))
    exact = ev.groupBy("station", local_day_text("scheduled_s", "Europe/Paris").alias("day")).agg(
        F.count_distinct("train_no").alias("n"))
    want = {(r.station, r.day): r.n for r in exact.collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= max(2, 0.05 * n), (k, got[k], n)
