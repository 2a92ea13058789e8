"""Per-cycle formats and the 62-column display-quality report.

The report is one ``select`` over the cycle facts joined to the stations:
every label is a column expression, so the projection is fused into the same
codegen stage as the join.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.functions import durations as du
from boardlens.functions import timefmt as tf
from boardlens.operators.indicators import MAX_CHANGES
from boardlens.operators.stations import enrich_stations
from boardlens.schemas import REPORT_COLUMNS
from boardlens.settings import DEFAULT, Settings

CHANGE_SHOWN = "Affiche"
CHANGE_HIDDEN = "Non_Affiche"
CLASS_SHOWN = "Devoiement affiche"
CLASS_HIDDEN = "Devoiement non affiche"


def change_parts(n: int) -> tuple[Column, Column, Column]:
    """(exists, 'from=>to', visibility word) of change ``n`` from cycle facts."""
    frm, to, vis = F.col(f"run_platform_{n}"), F.col(f"run_platform_{n + 1}"), F.col(f"run_visible_{n + 1}")
    exists = to.isNotNull()
    pair = F.when(exists, F.concat(frm, F.lit("=>"), to)).otherwise(F.lit(""))
    word = F.when(~exists, F.lit("")).when(vis > 0, F.lit(CHANGE_SHOWN)).otherwise(F.lit(CHANGE_HIDDEN))
    return exists, pair, word


def change_counts() -> tuple[Column, Column, Column, Column]:
    """(n_changes, n_shown, n_hidden, class) over the first four changes."""
    n = F.lit(0)
    shown = F.lit(0)
    for k in range(1, MAX_CHANGES + 1):
        exists = F.col(f"run_platform_{k + 1}").isNotNull()
        n = n + exists.cast("int")
        shown = shown + (exists & (F.col(f"run_visible_{k + 1}") > 0)).cast("int")
    hidden = n - shown
    cls = F.when(shown > 0, F.lit(CLASS_SHOWN)).when(hidden > 0, F.lit(CLASS_HIDDEN)).otherwise(F.lit(""))
    return n.cast("int"), shown.cast("int"), hidden.cast("int"), cls


def change_labels(facts: DataFrame) -> DataFrame:
    parts = [change_parts(n) for n in range(1, MAX_CHANGES + 1)]
    return facts.select(
        "station", "board", "train_no", "scheduled_s",
        *[p[1].alias(f"platform_change_{i}") for i, p in enumerate(parts, 1)],
        *[p[2].alias(f"change_type_{i}") for i, p in enumerate(parts, 1)],
    )


def change_summary(facts: DataFrame) -> DataFrame:
    n, shown, hidden, cls = change_counts()
    return facts.select("station", "board", "train_no", "scheduled_s",
                        n.alias("n_changes"), shown.alias("n_shown"), hidden.alias("n_hidden"),
                        cls.alias("change_class"))


def extract_date(settings: Settings = DEFAULT) -> Column:
    """Local date of the last platform display; for SUP or IND trains without
    one, the local date of the scheduled time; else ``""``."""
    z = settings.zone
    return (
        F.when(F.col("last_shown_s").isNotNull(), tf.local_day_text("last_shown_s", z))
        .when(F.col("train_status").isin("SUP", "IND"), tf.local_day_text("scheduled_s", z))
        .otherwise(F.lit(""))
    )


def calendar_columns(settings: Settings = DEFAULT) -> dict[str, Column]:
    d = tf.local_date("scheduled_s", settings.zone)
    return {
        "year": F.year(d).cast("string"),
        "month": F.monthname(d),
        "weekday_no": F.dayofweek(d).cast("int"),
        "weekday": F.dayname(d),
    }


@lru_cache
def report_columns(settings: Settings = DEFAULT) -> list[Column]:
    """The 62 report columns over enriched cycle facts, in published order."""
    z = settings.zone
    lead1, lead2 = F.col("lead_scheduled_s"), F.col("lead_actual_s")
    m1, m2 = du.round_minutes(lead1), du.round_minutes(lead2)
    cal = calendar_columns(settings)
    parts = [change_parts(n) for n in range(1, MAX_CHANGES + 1)]
    n_ch, n_sh, n_hid, cls = change_counts()
    delay = F.col("delay_s")
    notice = F.col("delay_notice_s")
    cols = {
        "nom_de_la_gare": F.col("station_name"),
        "agence": F.col("agency"),
        "segmentation": F.col("segment"),
        "uic": F.col("uic_code"),
        "x": F.col("longitude"),
        "y": F.col("latitude"),
        "id_train": F.col("cycle_id"),
        "num_train": F.col("train_no"),
        "type": F.col("train_type"),
        "origine_destination": F.col("endpoint"),
        "type_panneau": F.col("board"),
        "premier_affichage": tf.local_iso_or_empty("first_shown_s", z),
        "date_extract": extract_date(settings),
        "annee": cal["year"],
        "dateheure2": tf.local_iso_or_empty("scheduled_s", z),
        "creneau_horaire": tf.hour_slot("scheduled_s", z),
        "jour_depart_arrivee": cal["weekday_no"],
        "jour_depart_arrivee1": cal["weekday"],
        "affichage_duree1": du.format_duration(lead1),
        "affichage_duree1_minutes": m1.cast("string"),
        "delai_affichage_voie_sans_retard": du.lead_label(lead1),
        "duree_temps_affichage": du.lead_bucket(m1),
        "nb_retard1": (delay != 0).cast("int"),
        "dernier_retard_annonce_min": du.delay_minutes(delay),
        "nb_retard2": (delay != 0).cast("int"),
        "dernier_retard_annonce": du.format_duration(delay),
        "affichage_duree_2minutes": m2.cast("string"),
        "affichage_duree_2": du.format_duration(lead2),
        "delai_affichage_voie_avec_retard": du.lead_label(lead2),
        "duree_temps_affichage2": du.lead_bucket(m2, second_spelling=True),
        "taux_affichage": du.display_target(m1, 20),
        "taux_affichage2": du.display_target(m2, 20),
        "affichage_retard": tf.local_iso_or_empty("delay_first_shown_s", z),
        "affichage_duree_retard": F.coalesce(du.format_duration_or_empty(notice), F.lit("")),
        "etat_train": F.col("train_status"),
        "date_affichage_etat_train": tf.local_iso_or_empty("status_first_shown_s", z),
        "delai_affichage_etat_train_avant_depart_arrive": du.notice_label("status_notice_s"),
        "delai_affichage_etat_train_avant_depart_arrive_min": du.signed_minutes_text("status_notice_s"),
        "quai_devoiement": parts[0][1],
        "quai_devoiement2": parts[1][1],
        "quai_devoiement3": parts[2][1],
        "quai_devoiement4": parts[3][1],
        "dernier_quai_affiche": F.col("last_platform"),
        "devoiement": n_ch,
        "devoiement_affiche": n_sh,
        "devoiement_non_affiche": n_hid,
        "type_devoiement": parts[0][2],
        "type_devoiement2": parts[1][2],
        "type_devoiement3": parts[2][2],
        "type_devoiement4": parts[3][2],
        "carac_devoiement": cls,
        "dernier_affichage": tf.local_iso_or_empty("last_shown_s", z),
        "date_process": tf.local_iso_or_empty("process_s", z),
        "affichage_duree_retard_minutes": du.notice_minutes(notice),
        "delai_affichage_duree_retard": du.notice_label(notice),
        "taux_affichage_30": du.display_target(m1, 30),
        "taux_affichage2_30": du.display_target(m2, 30),
        "taux_affichage_45": du.display_target(m1, 45),
        "taux_affichage2_45": du.display_target(m2, 45),
        "taux_affichage_15": du.display_target(m1, 15),
        "taux_affichage2_15": du.display_target(m2, 15),
        "mois": cal["month"],
    }
    return [cols[c].alias(c) for c in REPORT_COLUMNS]


def quality_report(facts: DataFrame, stations: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Valid cycles joined to cleaned stations and projected to the report.

    Both boards go through the same plan, so the union of the arrival and
    departure reports is simply this one DataFrame.

    Station rows are made distinct on the joined fields and cycles are unique,
    so the join yields no exact duplicates and needs no final distinct.
    """
    valid = facts.where(F.col("is_valid"))
    enriched = enrich_stations(valid, stations)
    return enriched.select(*report_columns(settings))


def union_reports(*reports: DataFrame) -> DataFrame:
    """Bag union of report DataFrames (for instance one per board), by column name."""
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
