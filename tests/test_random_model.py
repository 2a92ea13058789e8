"""Seeded random cycles (made-up values): the Spark plan against the plain-Python model."""

import random

from boardlens.operators import indicators
from model import model
from timelines import events_df

FIELDS = ("board", "station", "updated_s", "slot", "endpoint", "train_no", "train_type", "pictogram",
          "platform_attr", "platform", "scheduled_s", "status", "delay_text")
COMPARED = ["delay_s", "first_shown_s", "delay_first_shown_s", "train_status", "status_first_shown_s",
            "last_platform", "last_shown_s", "change_1", "change_2", "change_3", "change_4", "n_runs",
            "is_valid", "reason", "endpoint"]


def random_rows(seed: int, n_cycles: int = 400) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for c in range(n_cycles):
        h = 1711800000 + 60 * rnd.randint(0, 2000)
        n = rnd.randint(1, 14)
        start = rnd.choice([-3000, -1200, -300, 200, 700])
        for _ in range(n):
            t = h + start + rnd.choice([0, 0, 60, 120, 300, 600, 900]) * rnd.randint(0, 6)
            rows.append((
                rnd.choice(["TGA", "TGD"]), "STA", t, rnd.choice(["1", "2"]), rnd.choice(["X", "Y, Z"]),
                str(1000 + c), "LOCAL", "40",
                rnd.choice(["", "", "I"]), rnd.choice(["", "A", "B", "11", "11B"]),
                h, rnd.choice(["", "", "", "ARR", "SUP", "IND", " "]),
                rnd.choice(["", "", "", "05", "0005", "10", "00", "0000", "0130", " "]),
            ))
        if rnd.random() < 0.1:
            rows.append(rows[-1])  # an exact repeat
    return rows


def test_matches_model(spark):
    rows = random_rows(7)
    df = indicators.cycle_facts(events_df(spark, rows).dropDuplicates())
    got = {(r.station, r.board, r.train_no, r.scheduled_s): r.asDict() for r in df.collect()}
    want = model([dict(zip(FIELDS, r)) for r in rows])
    assert set(got) == set(want)
    bad = [(k, c, got[k][c], want[k][c]) for k in want for c in COMPARED if got[k][c] != want[k][c]]
    assert not bad, bad[:10]


def test_independent_of_partitioning_and_order(spark):
    rows = random_rows(11, 200)
    base = events_df(spark, rows).dropDuplicates()
    a = indicators.cycle_kpis(base).collect()
    shuffled = events_df(spark, list(reversed(rows))).repartition(13).dropDuplicates()
    b = indicators.cycle_kpis(shuffled).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_valid_plus_rejected_is_all_cycles(spark):
    rows = random_rows(5, 150)
    facts = indicators.cycle_facts(events_df(spark, rows).dropDuplicates())
    n = facts.count()
    rejected = indicators.cycle_rejects(facts).count()
    valid = facts.where("is_valid").count()
    assert valid + rejected == n
    keys = {(r[0], r[1], r[5], r[10]) for r in rows}
    assert n == len(keys)
