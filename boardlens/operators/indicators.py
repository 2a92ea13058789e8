"""Per-cycle display indicators.

Everything is computed from the distinct events of each cycle in one plan:

1. one window pass over ``partitionBy(cycle key).orderBy(event order)`` that
   attaches the whole-cycle delay facts and the "previous value" of the
   platform and delay texts;
2. a running count of platform runs over the same window (no new sort);
3. one ``groupBy(cycle key)`` aggregate.

All three reuse the hash partitioning on the cycle key made by
:func:`boardlens.operators.cleaning.dedup_events`, so the plan has a single
exchange.  Notation: ``t`` = update time, ``H`` = scheduled time, ``D`` = the
counted delay in seconds, ``M`` = the margin, ``C = H + D + M`` the cutoff.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlens.operators.cycles import cycle_id
from boardlens.schemas import CYCLE_KEY, ORDER_FIELDS
from boardlens.settings import DEFAULT, Settings

# Platform changes kept in the report; one more run is needed to see the last.
MAX_CHANGES = 4

# Verdict reasons, as published in the reject data.
REASON_NO_PLATFORM_AT_DEPARTURE = "PasDeVoieAuMomentDepart"
REASON_VALID = "ValidCycle"
REASON_CANCELLED = "train avec état SUP"
REASON_INDEFINITE = "train avec état IND"
REASON_NO_PLATFORM = "VoieManquante"
REASON_AFTER_DEPARTURE = "EventApresDepart"
REASON_NO_FIRST_DISPLAY = "pasPremierAffichage"

def is_delayed(delay_text: Column | None = None) -> Column:
    """A delay counts as shown when its text is not "", "0" or one space."""
    d = F.col("delay_text") if delay_text is None else delay_text
    return ~d.isin("", "0", " ")


# A column is only a description until it is used, and describing the indicators takes thousands of calls
# into the JVM.  So each set of columns is made once and serves every plan.

@lru_cache
def _flag_columns(margin_s: int, keys: tuple[str, ...]) -> tuple[list[Column], Column, list[Column], Column]:
    """Columns that :func:`event_flags` adds, in the four steps that build on each other."""
    t, H, p = F.col("updated_s"), F.col("scheduled_s"), F.col("platform")
    w = Window.partitionBy(*keys).orderBy(*ORDER_FIELDS)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    delayed = is_delayed()
    minutes = F.when(delayed, F.col("delay_text").try_cast("bigint"))

    # Frames are ordered by the event order, so "the last event that satisfies
    # p" is last(when(p, x), ignorenulls) over the whole frame.
    seen = [
        F.row_number().over(w).alias("rn"),
        F.coalesce(F.last(F.when(t <= H, delayed), ignorenulls=True).over(whole), F.lit(False)).alias("gate_open"),
        F.last(F.when(delayed, minutes), ignorenulls=True).over(whole).alias("_last_delay_min"),
        F.lag("platform").over(w).alias("_prev_platform"),
        F.last(F.when(p != "", p), ignorenulls=True).over(before).alias("_prev_shown"),
        F.last(F.when(delayed, F.col("delay_text")), ignorenulls=True).over(before).alias("_prev_delay"),
    ]
    delay = F.when(F.col("gate_open"), 60 * F.coalesce(F.col("_last_delay_min"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    in_cut = t < F.col("cutoff_s")
    starts = [
        (H + F.col("delay_s") + margin_s).alias("cutoff_s"),
        (in_cut & (F.col("_prev_platform").isNull() | (p != F.col("_prev_platform")))).alias("platform_start"),
        (in_cut & (p != "")).alias("in_run"),
        (in_cut & (p != "") & (F.col("_prev_shown").isNull() | (p != F.col("_prev_shown")))).alias("run_start"),
        (delayed & (F.col("_prev_delay").isNull() | (F.col("delay_text") != F.col("_prev_delay")))).alias("delay_start"),
        delayed.alias("delayed"),
    ]
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return seen, delay, starts, F.sum(F.col("run_start").cast("int")).over(running).cast("int")


def event_flags(events: DataFrame, settings: Settings = DEFAULT, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per event: the cycle's counted delay ``D`` and cutoff ``C``, and the flags
    that mark where a platform run, a shown-platform run and a delay run start.

    ``run_no`` numbers the runs of non-empty platforms before the cutoff; it is
    only meaningful on rows with ``in_run``.  ``extra_keys`` are grouping
    columns placed before the cycle key (for example the run period when
    several periods are computed in one plan).
    """
    seen, delay, (cutoff, *starts), run_no = _flag_columns(settings.margin_s, (*extra_keys, *CYCLE_KEY))
    kept = [*events.columns, "rn", "gate_open", "delay_s", "cutoff_s"]
    return (events.select("*", *seen).withColumn("delay_s", delay).select("*", cutoff)
            .select(*kept, *starts).withColumn("run_no", run_no))


@lru_cache
def _fact_aggregates(margin_s: int) -> list[Column]:
    """What :func:`cycle_facts` keeps of a cycle's flagged events."""
    t, H, p = F.col("updated_s"), F.col("scheduled_s"), F.col("platform")
    # position of the event in the cycle order: an int key for first/last
    ordk = F.col("rn")
    aggs = [
        F.max("delay_s").alias("delay_s"),
        F.max("gate_open").alias("gate_open"),
        F.min_by(F.struct("endpoint", "train_type", "status"), ordk).alias("_first"),
        F.max(F.when(F.col("platform_start"), t)).alias("first_shown_s"),
        F.max(F.when(F.col("delay_start"), t)).alias("_delay_run_start"),
        F.max((F.col("status") == "IND").cast("int")).alias("_has_ind"),
        F.max((F.col("status") == "SUP").cast("int")).alias("_has_sup"),
        F.min(F.when(~F.col("status").isin("", "ARR"), t)).alias("status_first_shown_s"),
        F.max_by(p, F.when(p != "", ordk)).alias("last_platform"),
        F.max(F.when(p != "", t)).alias("_last_platform_t"),
        F.max((p != "").cast("int")).alias("_has_platform"),
        F.max((t <= F.col("cutoff_s")).cast("int")).alias("_any_in_time"),
        F.max_by(p, F.when(t <= H + margin_s, ordk)).alias("_platform_at_departure"),
        F.max(F.when(F.col("in_run"), F.col("run_no"))).alias("n_runs"),
        F.count(F.lit(1)).alias("n_events"),
    ]
    for k in range(1, MAX_CHANGES + 2):
        in_k = F.col("in_run") & (F.col("run_no") == k)
        aggs.append(F.max(F.when(in_k, p)).alias(f"run_platform_{k}"))
        aggs.append(F.max(F.when(in_k, (F.col("platform_attr") != "I").cast("int"))).alias(f"run_visible_{k}"))
    return aggs


@lru_cache
def _fact_columns() -> tuple[Column, Column, list[Column]]:
    """Train status, verdict and the other columns of a cycle, from its aggregates."""
    H = F.col("scheduled_s")
    status = (F.when(F.col("_has_ind") == 1, F.lit("IND"))
              .when(F.col("_has_sup") == 1, F.lit("SUP")))
    not_sup = F.col("train_status").isNull() | (F.col("train_status") != "SUP")
    normal = (F.col("_has_platform") == 1) & (F.col("_any_in_time") == 1) & not_sup
    no_dep_platform = F.col("_platform_at_departure").isNull() | (F.col("_platform_at_departure") == "")

    def judged(valid: bool, reason: str) -> Column:
        return F.struct(F.lit(valid).alias("v"), F.lit(reason).alias("r"))

    verdict = (
        F.when(normal & no_dep_platform, judged(False, REASON_NO_PLATFORM_AT_DEPARTURE))
        .when(normal, judged(True, REASON_VALID))
        .when(F.col("train_status") == "SUP", judged(True, REASON_CANCELLED))
        .when(F.col("train_status") == "IND", judged(True, REASON_INDEFINITE))
        .when(F.col("_has_platform") == 0, judged(False, REASON_NO_PLATFORM))
        .otherwise(judged(False, REASON_AFTER_DEPARTURE))
    )
    no_first = F.col("_verdict.v") & F.col("first_shown_s").isNull()
    is_valid = F.when(no_first, F.lit(False)).otherwise(F.col("_verdict.v"))
    reason = F.when(no_first, F.lit(REASON_NO_FIRST_DISPLAY)).otherwise(F.col("_verdict.r"))

    delay_first = F.when(F.col("gate_open"), F.col("_delay_run_start"))
    changes = []
    for n in range(1, MAX_CHANGES + 1):
        frm, to, vis = F.col(f"run_platform_{n}"), F.col(f"run_platform_{n + 1}"), F.col(f"run_visible_{n + 1}")
        label = F.concat(frm, F.lit("-"), to, F.when(vis > 0, F.lit("-Affiche")).otherwise(F.lit("-Non_Affiche")))
        changes.append(F.when(to.isNotNull(), label).alias(f"change_{n}"))
    return status, verdict, [
        cycle_id().alias("cycle_id"),
        F.col("_first.endpoint").alias("endpoint"),
        F.col("_first.train_type").alias("train_type"),
        F.col("_first.status").alias("first_status"),
        F.col("train_status"),
        F.col("first_shown_s"),
        (H - F.col("first_shown_s")).alias("lead_scheduled_s"),
        F.col("delay_s"),
        F.col("gate_open"),
        (H + F.col("delay_s") - F.col("first_shown_s")).alias("lead_actual_s"),
        delay_first.alias("delay_first_shown_s"),
        (H + F.col("delay_s") - delay_first).alias("delay_notice_s"),
        F.col("status_first_shown_s"),
        (H - F.col("status_first_shown_s")).alias("status_notice_s"),
        F.col("last_platform"),
        *changes,
        F.when(not_sup, F.col("_last_platform_t")).alias("last_shown_s"),
        is_valid.alias("is_valid"),
        reason.alias("reason"),
    ]


def cycle_facts(events: DataFrame, settings: Settings = DEFAULT, process_s: int | Column | None = None,
                extra_keys: tuple[str, ...] = (), also: dict[str, Column] | None = None) -> DataFrame:
    """One row per cycle with every indicator, the verdict and the first
    ``MAX_CHANGES + 1`` platform runs (``run_platform_k``, ``run_visible_k``).

    ``events`` are distinct clean events (see ``dedup_events``).  ``also``
    names further aggregates over the columns of :func:`event_flags`, computed
    in the same pass.
    """
    aggs = _fact_aggregates(settings.margin_s) + [column.alias(name) for name, column in (also or {}).items()]
    if isinstance(process_s, Column):
        aggs.append(F.max(process_s).alias("_process_s"))
        process = F.col("_process_s").cast("bigint")
    else:
        process = F.lit(process_s).cast("bigint")
    status, verdict, columns = _fact_columns()
    g = event_flags(events, settings, extra_keys).groupBy(*extra_keys, *CYCLE_KEY).agg(*aggs)
    return g.withColumn("train_status", status).withColumn("_verdict", verdict).select(
        *extra_keys,
        *CYCLE_KEY,
        *columns,
        process.alias("process_s"),
        "n_runs",
        "n_events",
        *[f"run_platform_{k}" for k in range(1, MAX_CHANGES + 2)],
        *[f"run_visible_{k}" for k in range(1, MAX_CHANGES + 2)],
        *(also or {}),
    )


def display_facts(lines: DataFrame) -> DataFrame:
    """One row per cycle with its train status, first status display and last
    platform display: the columns of :func:`cycle_facts` that no order among
    events decides.

    Each task sums up its own ``lines`` (repeats do no harm) before anything is
    exchanged, so a cycle costs a few rows and not its whole history.  Only the
    columns that a caller selects are computed.
    """
    t, H, p, status = F.col("updated_s"), F.col("scheduled_s"), F.col("platform"), F.col("status")
    # IND outranks SUP
    rank = F.max(F.when(status == "IND", 2).when(status == "SUP", 1))
    shown = lines.groupBy(*CYCLE_KEY).agg(
        rank.alias("_rank"),
        F.min(F.when(~status.isin("", "ARR"), t)).alias("status_first_shown_s"),
        F.max(F.when(p != "", F.struct(t, p))).alias("_last"),
        F.max(F.when(p != "", t)).alias("_last_t"),
    )
    return shown.select(
        *CYCLE_KEY,
        F.when(F.col("_rank") == 2, "IND").when(F.col("_rank") == 1, "SUP").alias("train_status"),
        "status_first_shown_s",
        (H - F.col("status_first_shown_s")).alias("status_notice_s"),
        F.col("_last.platform").alias("last_platform"),
        F.when(F.col("_rank").isNull() | (F.col("_rank") != 1), F.col("_last_t")).alias("last_shown_s"),
    )


KPI_COLUMNS = [
    "station", "board", "train_no", "scheduled_s", "cycle_id", "endpoint", "train_type",
    "train_status", "first_shown_s", "lead_scheduled_s", "delay_s", "lead_actual_s",
    "delay_first_shown_s", "delay_notice_s", "status_first_shown_s", "status_notice_s",
    "last_platform", "change_1", "change_2", "change_3", "change_4", "last_shown_s",
    "is_valid", "reason", "process_s",
]


def cycle_kpis(events: DataFrame, settings: Settings = DEFAULT, process_s: int | None = None) -> DataFrame:
    """The indicator record of every cycle (missing values are null)."""
    return cycle_facts(events, settings, process_s).select(*KPI_COLUMNS)


def platform_runs(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Run-length encoding of each cycle's non-empty platforms before the
    cutoff: one row per run with its event count and visible-event count."""
    flags = event_flags(events, settings).where(F.col("in_run"))
    # a run has one platform, which as a key lets counts be kept per run, without another sort of the events
    return flags.groupBy(*CYCLE_KEY, "run_no", "platform").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum((F.col("platform_attr") != "I").cast("long")).alias("n_visible"),
    )


def platform_changes(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The first four platform changes of each cycle: change n goes from run n
    to run n+1 and is shown when run n+1 has a visible event."""
    runs = platform_runs(events, settings).where(F.col("run_no") <= MAX_CHANGES + 1)
    w = Window.partitionBy(*CYCLE_KEY).orderBy("run_no")
    nxt = runs.select(
        *CYCLE_KEY, "run_no", "platform",
        F.lead("platform").over(w).alias("to_platform"),
        F.lead("n_visible").over(w).alias("to_visible"),
    ).where(F.col("to_platform").isNotNull())
    shown = F.col("to_visible") > 0
    return nxt.select(
        *CYCLE_KEY,
        F.col("run_no").alias("change_no"),
        F.col("platform").alias("from_platform"),
        "to_platform",
        shown.alias("shown"),
        F.concat(F.col("platform"), F.lit("-"), F.col("to_platform"),
                 F.when(shown, F.lit("-Affiche")).otherwise(F.lit("-Non_Affiche"))).alias("label"),
    )


REJECT_TABLE_COLUMNS = [
    "cycleid", "gare", "origine_destination", "num_train", "type_train", "dateheure2", "etat_train", "premieraffichage",
    "affichageduree1", "dernier_retard_annonce", "affichageduree2", "affichage_retard", "affichage_duree_retard",
    "date_affichage_etat_train", "delai_affichage_etat_train_avant_depart_arrive", "dernier_quai_affiche",
    "type_devoiement", "type_devoiement2", "type_devoiement3", "type_devoiement4", "dernier_affichage", "date_process",
]


def reject_table_rows(rejects: DataFrame) -> DataFrame:
    """Rejected cycles as rows of the published reject table: the reason takes
    the place of the last platform, and what a rejected cycle lacks is 0 or empty."""
    known = {"cycleid": "id", "gare": "station", "origine_destination": "endpoint", "num_train": "train_no",
             "type_train": "train_type", "dateheure2": "scheduled_s", "etat_train": "train_status",
             "dernier_quai_affiche": "reason"}
    return rejects.select(*[
        F.col(known[c]).alias(c) if c in known
        else (F.lit("") if c.startswith("type_devoiement") else F.lit(0).cast("long")).alias(c)
        for c in REJECT_TABLE_COLUMNS])


def cycle_rejects(facts: DataFrame) -> DataFrame:
    """Invalid cycles in the reject layout: ``INV_`` id, identity from the first
    event, its raw status and the reason."""
    return facts.where(~F.col("is_valid")).select(
        F.concat(F.lit("INV_"), F.col("cycle_id")).alias("id"),
        "board", "station", "endpoint", "train_no", "train_type", "scheduled_s",
        F.col("first_status").alias("train_status"),
        "reason", "process_s",
    )
