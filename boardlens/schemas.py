"""Field names, types and the fixed layouts of inputs and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 positional fields of a board line, in file order.
EVENT_FIELDS = [
    "station", "updated_s", "slot", "endpoint", "train_no", "train_type",
    "pictogram", "platform_attr", "platform", "scheduled_s", "status", "delay_text",
]
TIME_FIELDS = ("updated_s", "scheduled_s")

# A cycle is all events of one train call on one board.
CYCLE_KEY = ["station", "board", "train_no", "scheduled_s"]

# Total order of a cycle's distinct events: time first, then the remaining
# fields so that ties resolve the same way on every run (a non-empty platform
# sorts after an empty one at the same instant).
ORDER_FIELDS = [
    "updated_s", "platform", "delay_text", "status", "platform_attr", "slot",
    "endpoint", "train_type", "pictogram",
]

# Fields of one timeline entry, in file order.
TIMELINE_FIELDS = [
    "updated_s", "slot", "endpoint", "train_type", "pictogram", "platform_attr",
    "platform", "status", "delay_text",
]


def raw_event_schema(with_trailer: bool = True) -> T.StructType:
    """All-string schema of a landing file; the trailing ';' adds a 13th field."""
    fields = [T.StructField(n, T.StringType(), True) for n in EVENT_FIELDS]
    if with_trailer:
        fields.append(T.StructField("_trailer", T.StringType(), True))
    return T.StructType(fields)


RAW_EVENT_COLUMNS = ["landing_file", "board", *EVENT_FIELDS]
TYPED_EVENT_COLUMNS = RAW_EVENT_COLUMNS
CLEAN_EVENT_COLUMNS = ["board", *EVENT_FIELDS]

# The station referential, 18 text columns in file order.
STATION_FIELDS = [
    "station_ref", "station_name", "platform_count", "segment", "uic_code",
    "station_unit", "tvs", "postal_code", "municipality", "municipality_dept",
    "department", "admin_region", "agency", "rail_region", "service_level",
    "longitude", "latitude", "valid_until",
]


def station_schema() -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in STATION_FIELDS])


# The 62 report columns in order; types other than string are listed in
# REPORT_TYPES.  These names and their order are the published layout.
REPORT_COLUMNS = [
    "nom_de_la_gare", "agence", "segmentation", "uic", "x", "y",
    "id_train", "num_train", "type", "origine_destination", "type_panneau",
    "premier_affichage", "date_extract", "annee", "dateheure2", "creneau_horaire",
    "jour_depart_arrivee", "jour_depart_arrivee1",
    "affichage_duree1", "affichage_duree1_minutes", "delai_affichage_voie_sans_retard",
    "duree_temps_affichage",
    "nb_retard1", "dernier_retard_annonce_min", "nb_retard2", "dernier_retard_annonce",
    "affichage_duree_2minutes", "affichage_duree_2", "delai_affichage_voie_avec_retard",
    "duree_temps_affichage2",
    "taux_affichage", "taux_affichage2",
    "affichage_retard", "affichage_duree_retard",
    "etat_train", "date_affichage_etat_train",
    "delai_affichage_etat_train_avant_depart_arrive",
    "delai_affichage_etat_train_avant_depart_arrive_min",
    "quai_devoiement", "quai_devoiement2", "quai_devoiement3", "quai_devoiement4",
    "dernier_quai_affiche",
    "devoiement", "devoiement_affiche", "devoiement_non_affiche",
    "type_devoiement", "type_devoiement2", "type_devoiement3", "type_devoiement4",
    "carac_devoiement", "dernier_affichage", "date_process",
    "affichage_duree_retard_minutes", "delai_affichage_duree_retard",
    "taux_affichage_30", "taux_affichage2_30", "taux_affichage_45", "taux_affichage2_45",
    "taux_affichage_15", "taux_affichage2_15",
    "mois",
]

REPORT_TYPES = {
    "x": "float", "y": "float",
    "jour_depart_arrivee": "int",
    "nb_retard1": "int", "dernier_retard_annonce_min": "int", "nb_retard2": "int",
    "taux_affichage": "int", "taux_affichage2": "int",
    "devoiement": "int", "devoiement_affiche": "int", "devoiement_non_affiche": "int",
    "affichage_duree_retard_minutes": "int",
    "taux_affichage_30": "int", "taux_affichage2_30": "int",
    "taux_affichage_45": "int", "taux_affichage2_45": "int",
    "taux_affichage_15": "int", "taux_affichage2_15": "int",
}


def report_schema() -> T.StructType:
    kinds = {"float": T.FloatType(), "int": T.IntegerType()}
    return T.StructType([
        T.StructField(c, kinds.get(REPORT_TYPES.get(c, ""), T.StringType()), True)
        for c in REPORT_COLUMNS
    ])
