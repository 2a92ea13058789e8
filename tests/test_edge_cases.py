"""Edge cases of the per-cycle rules, on timelines built here."""

import pytest

from boardlens.operators import indicators
from timelines import H0, events_df, parse

CASES = {
    # six alternating platform runs: exact run-length encoding, first four changes reported
    "alternating": "-900 B; -800 A; -700 B; -600 A; -500 B; -400 A",
    # an empty platform breaks the final-platform run: the fourth event starts it
    "empty_breaks": "-500 A; -400 A; -300 _; -200 A; -100 A",
    # an empty platform does not break a change-counting run
    "empty_skipped": "-500 2; -400 _; -300 2",
    # delay runs: 05 10 05 -> third event; 05 _ 05 -> first
    "delay_back": "-500 A +5; -400 A +10; -300 A +5",
    "delay_gap": "-500 A +5; -400 A; -300 A +5",
    "ind_then_sup": "-500 A IND; -400 A SUP",
    "one_event": "-300 A",
    "starts_after_h": "100..200 A",
    "at_h": "-600 A; 0 B +5",
    "at_h_plus_m": "-600 _; 600 A",
}


@pytest.fixture(scope="module")
def facts(spark):
    rows = []
    for name, tl in CASES.items():
        rows += parse(tl, train_no=name)
    # special delay texts, as 2 or 4 digits
    rows += parse("-500 A +0; 0 A +0", train_no="zero2")
    rows += parse("-500 A +0; 0 A +0", train_no="zero4", delay_width=4)
    rows += parse("-500 A +130; 0 A +130", train_no="long4", delay_width=4)
    rows += parse("-500 A +5; -400 A +5", train_no="two_vs_four")
    rows += parse("-300 A +5", train_no="two_vs_four", delay_width=4)
    df = indicators.cycle_facts(events_df(spark, rows))
    return {r.train_no: r for r in df.collect()}


def off(v):
    return None if v is None else v - H0


def test_alternating_runs(facts):
    f = facts["alternating"]
    assert f.n_runs == 6
    assert [f[f"change_{n}"] for n in range(1, 5)] == ["B-A-Affiche", "A-B-Affiche", "B-A-Affiche", "A-B-Affiche"]


def test_run_examples(facts):
    assert off(facts["empty_breaks"].first_shown_s) == -200
    assert facts["empty_skipped"].n_runs == 1 and facts["empty_skipped"].change_1 is None
    assert off(facts["delay_back"].delay_first_shown_s) == -300
    assert off(facts["delay_gap"].delay_first_shown_s) == -500


def test_status_and_small_cycles(facts):
    assert facts["ind_then_sup"].train_status == "IND"
    one = facts["one_event"]
    assert (one.is_valid, one.reason, off(one.first_shown_s)) == (True, "ValidCycle", -300)
    late = facts["starts_after_h"]
    assert late.gate_open is False and late.delay_s == 0
    assert (late.is_valid, late.reason) == (True, "ValidCycle")  # 100 and 200 are within H + 600


def test_bounds_are_inclusive_where_stated(facts):
    # an event exactly at H opens the gate; the cutoff is exclusive for displays
    at_h = facts["at_h"]
    assert at_h.gate_open is True and at_h.delay_s == 300
    assert off(at_h.first_shown_s) == 0
    # an event exactly at H + M counts for the platform at departure
    assert facts["at_h_plus_m"].reason == "ValidCycle"


def test_delay_texts(facts):
    assert (facts["zero2"].gate_open, facts["zero2"].delay_s) == (True, 0)
    assert (facts["zero4"].gate_open, facts["zero4"].delay_s) == (True, 0)
    assert facts["long4"].delay_s == 130 * 60
    # '05' and '0005' are different texts: the last run starts at the 4-digit line
    assert off(facts["two_vs_four"].delay_first_shown_s) == -300
