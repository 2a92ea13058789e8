"""One rule per timeline, at the limits where it changes.  Times are offsets
from the scheduled time; trains and platforms are made up for the tests."""

import pytest

from boardlens.operators import indicators
from timelines import H0, events_df, parse

VALID, SUP, IND = "ValidCycle", "train avec état SUP", "train avec état IND"

#: Timeline and what it must give; names that end in ``_s`` are offsets, but for durations.
RULES = {
    "delay withdrawn a second before the scheduled time": ("-2400 3 +20; -1 3", {"gate_open": False, "delay_s": 0}),
    "delay withdrawn a second after it": ("-2400 3 +20; 1 3", {"gate_open": True, "delay_s": 1200}),
    "the latest delay counts, not the largest": ("-3000 3 +40; -2000 3 +25; 500 3 +10", {"delay_s": 600}),
    "a delay that sinks again has its own start": ("-2700 3 +10; -2100 3 +15; -1800 3 +10; -1500 3 +10", {"delay_first_shown_s": -1800}),
    "no delay display without a delay at the scheduled time": ("-2700 3 +10; -60 3", {"delay_first_shown_s": None}),
    "display ends ten minutes after the scheduled time": ("-2700 12; 599 14; 600 15", {"first_shown_s": 599, "last_platform": "15"}),
    "a delay moves that end": ("-2700 12 +10; 1199 14 +10; 1200 15 +10", {"first_shown_s": 1199}),
    "a platform taken away starts a display of none": ("-2700 12; -900 _; -600 _", {"first_shown_s": -900}),
    "hidden lines belong to the display": ("-2700 12*; -900 12", {"first_shown_s": -2700}),
    "a change is shown if one of its lines is": ("-4000 E; -3000 F*; -2900 F*; -2000 G*; -1900 G",
                                                 {"change_1": "E-F-Non_Affiche", "change_2": "F-G-Affiche", "change_3": None}),
    "the fifth change is left out": ("-3000 1; -2500 2; -2000 3; -1500 4; -1000 5; -500 6", {"n_runs": 6, "change_4": "4-5-Affiche"}),
    "only the margin's last line decides on the platform": ("-2000 8; 600 _", {"reason": "PasDeVoieAuMomentDepart"}),
    "a later line does not": ("-2000 8; 601 _", {"reason": VALID}),
    "a train that first appears after the cutoff": ("601 8", {"reason": "EventApresDepart", "first_shown_s": None}),
    "never a platform": ("-5 _; 5 _", {"reason": "VoieManquante", "last_platform": None}),
    "a cancelled train needs no platform": ("-1800 _; -300 _ SUP", {"reason": SUP, "status_first_shown_s": -300, "last_shown_s": None}),
    "cancelled when nothing is displayed any more": ("700 _ SUP", {"reason": "pasPremierAffichage"}),
    "a suspended train without platform": ("-1800 _ IND; -60 _", {"reason": IND, "train_status": "IND"}),
    "a suspended train with a platform is judged like any": ("-1800 8 IND; -60 8", {"reason": VALID, "last_shown_s": -60}),
    "arrival is no status to announce": ("-600 8; 30 8 ARR", {"status_first_shown_s": None, "train_status": None}),
    "at equal times the platform comes last": ("-800 _; -800 9", {"first_shown_s": -800, "last_platform": "9", "reason": VALID}),
}
DURATIONS = ("delay_s",)


@pytest.fixture(scope="module")
def facts(spark):
    rows = [row for rule, (timeline, _) in RULES.items() for row in parse(timeline, train_no=rule)]
    return {r["train_no"]: r for r in indicators.cycle_facts(events_df(spark, rows)).collect()}


@pytest.mark.parametrize("rule", RULES)
def test_rule(facts, rule):
    expected = {name: value + H0 if name.endswith("_s") and name not in DURATIONS and value is not None else value
                for name, value in RULES[rule][1].items()}
    assert {name: facts[rule][name] for name in expected} == expected
    assert facts[rule]["is_valid"] == (facts[rule]["reason"] in (VALID, SUP, IND))
