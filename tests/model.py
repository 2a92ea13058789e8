"""A plain-Python model of the per-cycle rules, written from their definitions
and deliberately naive (explicit loops over one sorted list per cycle)."""

from __future__ import annotations

from collections import defaultdict

ORDER = ("updated_s", "platform", "delay_text", "status", "platform_attr", "slot", "endpoint",
         "train_type", "pictogram")
M = 600


def delayed(e):
    return e["delay_text"] not in ("", "0", " ")


def runs_of(values):
    """List of (value, [items]) maximal runs of equal keys."""
    out = []
    for key, item in values:
        if out and out[-1][0] == key:
            out[-1][1].append(item)
        else:
            out.append((key, [item]))
    return out


def cycle(evs: list[dict]) -> dict:
    evs = sorted({tuple(e[k] for k in ORDER): e for e in evs}.values(), key=lambda e: tuple(e[k] for k in ORDER))
    H = evs[0]["scheduled_s"]
    upto_h = [e for e in evs if e["updated_s"] <= H]
    gate = bool(upto_h) and delayed(upto_h[-1])
    dl = [e for e in evs if delayed(e)]
    D = 60 * int(dl[-1]["delay_text"]) if gate else 0
    C = H + D + M
    before = [e for e in evs if e["updated_s"] < C]
    r3 = runs_of([(e["platform"], e) for e in before])
    first_shown = r3[-1][1][0]["updated_s"] if r3 else None
    shown_runs = runs_of([(e["platform"], e) for e in before if e["platform"] != ""])
    rd = runs_of([(e["delay_text"], e) for e in dl])
    delay_first = rd[-1][1][0]["updated_s"] if (gate and rd) else None
    statuses = {e["status"] for e in evs}
    status = "IND" if "IND" in statuses else ("SUP" if "SUP" in statuses else None)
    s_first = [e["updated_s"] for e in evs if e["status"] not in ("", "ARR")]
    plats = [e for e in evs if e["platform"] != ""]
    last_platform = plats[-1]["platform"] if plats else None
    last_shown = None if status == "SUP" or not plats else max(e["updated_s"] for e in plats)
    changes = []
    for n in range(min(4, len(shown_runs) - 1)):
        frm, to = shown_runs[n][0], shown_runs[n + 1][0]
        vis = any(e["platform_attr"] != "I" for e in shown_runs[n + 1][1])
        changes.append(f"{frm}-{to}-{'Affiche' if vis else 'Non_Affiche'}")
    normal = bool(plats) and any(e["updated_s"] <= C for e in evs) and status != "SUP"
    dep = [e for e in evs if e["updated_s"] <= H + M]
    if normal and (not dep or dep[-1]["platform"] == ""):
        valid, reason = False, "PasDeVoieAuMomentDepart"
    elif normal:
        valid, reason = True, "ValidCycle"
    elif status in ("SUP", "IND"):
        valid, reason = True, f"train avec état {status}"
    elif not plats:
        valid, reason = False, "VoieManquante"
    else:
        valid, reason = False, "EventApresDepart"
    if valid and first_shown is None:
        valid, reason = False, "pasPremierAffichage"
    return {
        "delay_s": D, "first_shown_s": first_shown, "delay_first_shown_s": delay_first,
        "train_status": status, "status_first_shown_s": min(s_first) if s_first else None,
        "last_platform": last_platform, "last_shown_s": last_shown,
        "change_1": changes[0] if len(changes) > 0 else None,
        "change_2": changes[1] if len(changes) > 1 else None,
        "change_3": changes[2] if len(changes) > 2 else None,
        "change_4": changes[3] if len(changes) > 3 else None,
        "n_runs": len(shown_runs) or None,
        "is_valid": valid, "reason": reason,
        "endpoint": evs[0]["endpoint"],
    }


def model(rows: list[dict]) -> dict:
    groups = defaultdict(list)
    for r in rows:
        groups[(r["station"], r["board"], r["train_no"], r["scheduled_s"])].append(r)
    return {k: cycle(v) for k, v in groups.items()}
