"""Queries over a table root.

Each function takes a SparkSession and the folder holding the feed's Parquet
tables (``board_events``, ``stations``, ``landing_files``, ``run_requests``)
and returns a DataFrame; nothing is collected.  Parameters have the defaults
of a typical operational question (a local hour or day of the feed).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.functions import durations as du
from boardlens.functions import timefmt as tf
from boardlens.operators import analytics, cleaning, cycles, indicators, report, service, stations
from boardlens.settings import DEFAULT, Settings
from boardlens.sources.tables import raw_board_lines, read_board_lines, read_station_rows, read_table, stream_table

# Default process time of the indicator record: local 2024-03-29 00:00.
DEFAULT_PROCESS_S = 1711666800
# Default period of the period test: local 2024-03-30 08:00-09:00.
DEFAULT_PERIOD = (1711782000, 1711785600)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_board_lines(spark, root)


def _events(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return cleaning.clean_events(_lines(spark, root), settings)


def _facts(spark: SparkSession, root: str, settings: Settings = DEFAULT,
           process_s: int = DEFAULT_PROCESS_S) -> DataFrame:
    return indicators.cycle_facts(cleaning.lines_by_cycle(_lines(spark, root), settings), settings, process_s)


def _valid(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Valid lines as they lie in the files, for aggregates that start within each task."""
    return cleaning.apply_overnight(cleaning.validate_fields(_lines(spark, root)), settings)


def _clean_stations(spark: SparkSession, root: str) -> DataFrame:
    return stations.clean_stations(read_station_rows(spark, root))


_ID = ["station", "board", "train_no", "scheduled_s"]


# ---- cleaning -------------------------------------------------------------

def cast_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Board lines with both epoch times typed as bigint; lines where either does not convert are dropped."""
    return cleaning.cast_event_times(_lines(spark, root))


def validate_fields(spark: SparkSession, root: str) -> DataFrame:
    """Board lines that pass every field rule, typed."""
    return cleaning.validate_fields(_lines(spark, root))


def field_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Board lines that fail a field rule, as read, with every failed rule."""
    return cleaning.field_rejects(_lines(spark, root))


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clean events (board and the 12 typed fields)."""
    return cleaning.dedup_events(cleaning.validate_fields(_lines(spark, root)))


def overnight_filter(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Valid lines without the evening refreshes of morning trains."""
    return cleaning.overnight_filter(cleaning.validate_fields(_lines(spark, root)), settings)


def overnight_shift(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Valid lines with misdated evening refreshes of morning trains moved back a day."""
    return cleaning.overnight_shift(cleaning.validate_fields(_lines(spark, root)), settings)


# ---- cycles ---------------------------------------------------------------

def cycle_key(spark: SparkSession, root: str) -> DataFrame:
    """One row per cycle with its identifier."""
    return cycles.cycle_key(_valid(spark, root))


def cycle_index(spark: SparkSession, root: str) -> DataFrame:
    """One row per cycle with the delay text of its last event."""
    return cycles.cycle_index(_valid(spark, root))


def finished_cycles(spark: SparkSession, root: str, start_s: int = DEFAULT_PERIOD[0],
                    end_s: int = DEFAULT_PERIOD[1], settings: Settings = DEFAULT) -> DataFrame:
    """Cycles of a period (default local 2024-03-30 08:00-09:00) by the period test."""
    near = _valid(spark, root, settings).where(cycles.may_finish(start_s, end_s))
    return cycles.finished_cycles(cycles.cycle_index(near), start_s, end_s, settings)


def cycle_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each cycle's events as one ordered list."""
    return cycles.cycle_timeline(_events(spark, root))


# ---- indicators -----------------------------------------------------------

def _per_cycle(spark, root, *cols) -> DataFrame:
    return _facts(spark, root).select(*_ID, *cols)


def _displayed(spark, root, *cols) -> DataFrame:
    return indicators.display_facts(_valid(spark, root)).select(*_ID, *cols)


def cycle_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, whether a delay was showing at the scheduled time and the counted delay."""
    return _per_cycle(spark, root, "gate_open", "delay_s")


def platform_first_shown(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, when the final platform was first shown before the cutoff."""
    return _per_cycle(spark, root, "first_shown_s")


def lead_scheduled(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, seconds between the final platform display and the scheduled time."""
    return _per_cycle(spark, root, F.col("lead_scheduled_s").alias("lead_s"))


def lead_actual(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, seconds between the final platform display and the delayed time."""
    return _per_cycle(spark, root, F.col("lead_actual_s").alias("lead_s"))


def delay_first_shown(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, when the final delay was first shown (gate open only)."""
    return _per_cycle(spark, root, "delay_first_shown_s")


def delay_notice(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, seconds of notice given for the delay."""
    return _per_cycle(spark, root, F.col("delay_notice_s").alias("notice_s"))


def train_status(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, IND if ever shown, else SUP if ever shown."""
    return _displayed(spark, root, "train_status")


def status_first_shown(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, the first time a status other than empty or ARR was shown."""
    return _displayed(spark, root, "status_first_shown_s")


def status_notice(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, seconds between the first status display and the scheduled time."""
    return _displayed(spark, root, F.col("status_notice_s").alias("notice_s"))


def last_platform(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, the last non-empty platform shown."""
    return _displayed(spark, root, "last_platform")


def platform_last_shown(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, the last time a platform was shown, unless cancelled."""
    return _displayed(spark, root, "last_shown_s")


def cycle_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, whether it is accepted and why."""
    return _per_cycle(spark, root, "is_valid", "reason")


def platform_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of one non-empty platform before the cutoff, with visible-event counts."""
    return indicators.platform_runs(_events(spark, root))


def platform_changes(spark: SparkSession, root: str) -> DataFrame:
    """The first four platform changes of each cycle, shown or not."""
    return indicators.platform_changes(_events(spark, root))


def cycle_kpis(spark: SparkSession, root: str, process_s: int = DEFAULT_PROCESS_S) -> DataFrame:
    """The full indicator record of every cycle."""
    return indicators.cycle_kpis(cleaning.lines_by_cycle(_lines(spark, root)), DEFAULT, process_s)


def cycle_rejects(spark: SparkSession, root: str, process_s: int = DEFAULT_PROCESS_S) -> DataFrame:
    """Invalid cycles in the reject layout."""
    return indicators.cycle_rejects(_facts(spark, root, process_s=process_s))


# ---- formats --------------------------------------------------------------

def round_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Report minutes of the scheduled lead of every cycle."""
    s = F.col("lead_scheduled_s")
    return _per_cycle(spark, root, s.alias("s"), du.round_minutes(s).alias("minutes"))


def format_duration(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled lead of every cycle as [-]HH:mm:ss text."""
    s = F.col("lead_scheduled_s")
    return _per_cycle(spark, root, s.alias("s"), du.format_duration(s).alias("duration"),
                      du.format_duration_or_empty(s).alias("duration_or_empty"))


def lead_label(spark: SparkSession, root: str) -> DataFrame:
    """H-n / H+n labels of both leads of every cycle."""
    return _per_cycle(spark, root, du.lead_label("lead_scheduled_s").alias("label_scheduled"),
                      du.lead_label("lead_actual_s").alias("label_actual"))


def notice_label(spark: SparkSession, root: str) -> DataFrame:
    """Labels and minutes of the delay and status notices of every cycle."""
    return _per_cycle(
        spark, root,
        du.notice_label("delay_notice_s").alias("delay_notice_label"),
        du.notice_minutes("delay_notice_s").alias("delay_notice_minutes"),
        du.notice_label("status_notice_s").alias("status_notice_label"),
        du.signed_minutes_text("status_notice_s").alias("status_notice_min"),
    )


def lead_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Lead classes of both leads of every cycle, in the report's two spellings."""
    return _per_cycle(
        spark, root,
        du.lead_bucket(du.round_minutes("lead_scheduled_s")).alias("bucket"),
        du.lead_bucket(du.round_minutes("lead_actual_s"), second_spelling=True).alias("bucket2"),
    )


def display_targets(spark: SparkSession, root: str) -> DataFrame:
    """15/20/30/45-minute display flags of both leads of every cycle."""
    a = du.round_minutes("lead_scheduled_s")
    b = du.round_minutes("lead_actual_s")
    cols = [du.display_target(a, k).alias(f"a_t{k}") for k in du.DISPLAY_TARGETS]
    cols += [du.display_target(b, k).alias(f"b_t{k}") for k in du.DISPLAY_TARGETS]
    return _per_cycle(spark, root, *cols)


def delay_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether a delay counts, and its whole minutes, per cycle."""
    d = F.col("delay_s")
    return _per_cycle(spark, root, (d != 0).cast("int").alias("delayed"), du.delay_minutes(d).alias("delay_minutes"))


def local_timestamp(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Local ISO texts of the first display, scheduled time and last display."""
    z = settings.zone
    return _per_cycle(
        spark, root,
        tf.local_iso_or_empty("first_shown_s", z).alias("first_shown_text"),
        tf.local_iso_or_empty("scheduled_s", z).alias("scheduled_text"),
        tf.local_iso_or_empty("last_shown_s", z).alias("last_shown_text"),
    )


def calendar_parts(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Year, month name and weekday of the local scheduled time."""
    cal = report.calendar_columns(settings)
    return _displayed(spark, root, *[v.alias(k) for k, v in cal.items()])


def hour_slot(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Local hour slot of the scheduled time."""
    return _displayed(spark, root, tf.hour_slot("scheduled_s", settings.zone).alias("slot"))


def extract_date(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The report's extraction date of every cycle."""
    return _displayed(spark, root, report.extract_date(settings).alias("extract_date"))


def change_labels(spark: SparkSession, root: str) -> DataFrame:
    """The first four changes as from=>to texts with their visibility words."""
    return report.change_labels(_facts(spark, root))


def change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of shown and hidden changes and the change class of every cycle."""
    return report.change_summary(_facts(spark, root))


# ---- stations -------------------------------------------------------------

def clean_stations(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned station referential."""
    return _clean_stations(spark, root)


def enrich_stations(spark: SparkSession, root: str) -> DataFrame:
    """Valid cycles joined to their station rows."""
    valid = _facts(spark, root).where(F.col("is_valid")).select(*_ID)
    return stations.enrich_stations(valid, _clean_stations(spark, root))


def unmatched_station_codes(spark: SparkSession, root: str) -> DataFrame:
    """Board station codes with no station row, with their traffic."""
    return stations.unmatched_station_codes(_events(spark, root), _clean_stations(spark, root))


def ambiguous_station_codes(spark: SparkSession, root: str) -> DataFrame:
    """Join codes carried by several differing station rows."""
    return stations.ambiguous_station_codes(_clean_stations(spark, root))


def quality_report(spark: SparkSession, root: str, process_s: int = DEFAULT_PROCESS_S,
                   settings: Settings = DEFAULT) -> DataFrame:
    """The 62-column report over every cycle of the tables."""
    return report.quality_report(_facts(spark, root, settings, process_s), _clean_stations(spark, root), settings)


def union_boards(spark: SparkSession, root: str, process_s: int = DEFAULT_PROCESS_S,
                 settings: Settings = DEFAULT) -> DataFrame:
    """The arrival and departure reports computed separately, then combined by a
    bag union; equal to :func:`quality_report`, which runs both boards in one plan."""
    events = _events(spark, root, settings)
    st = _clean_stations(spark, root)
    parts = [report.quality_report(indicators.cycle_facts(events.where(F.col("board") == b), settings, process_s),
                                   st, settings) for b in ("TGA", "TGD")]
    return report.union_reports(*parts)


# ---- monitoring and analytics ---------------------------------------------

def station_day_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per station, board and local day: display-target share, delays and mean lead."""
    return analytics.station_day_quality(_facts(spark, root))


def slot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Display targets of valid cycles by board, weekday and hour slot."""
    return analytics.slot_profile(_facts(spark, root))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cycles per station, board and verdict reason."""
    return analytics.reject_reason_counts(_facts(spark, root))


def field_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per landing file and failed rule."""
    return analytics.field_reject_counts(cleaning.field_rejects(_lines(spark, root)))


def platform_change_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How often trains moved between two platforms, and how often it was shown."""
    return analytics.platform_change_pairs(indicators.platform_changes(_events(spark, root)))


def flapping_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Cycles with five or more platform runs before the cutoff."""
    return analytics.flapping_cycles(indicators.platform_runs(_events(spark, root)))


def cycle_refresh_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle: distinct lines, display span and first lead."""
    return analytics.cycle_refresh_stats(_events(spark, root))


def top_late_display_stations(spark: SparkSession, root: str) -> DataFrame:
    """The ten stations that most often missed the 20-minute display target."""
    return analytics.top_late_display_stations(_facts(spark, root), _clean_stations(spark, root))


def train_recurrence(spark: SparkSession, root: str) -> DataFrame:
    """Per station, board and train number: days run, delays and cancellations."""
    return analytics.train_recurrence(_facts(spark, root))


def delay_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delays per station and board."""
    return analytics.delay_quantiles_approx(_facts(spark, root))


def distinct_trains_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct train numbers per station and local day."""
    return analytics.distinct_trains_approx(_valid(spark, root))


def through_train_boards(spark: SparkSession, root: str) -> DataFrame:
    """Each through train's arrival and departure at a station, and whether both boards agreed."""
    return service.through_train_boards(_facts(spark, root))


def delay_announcement_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How well the delay shown 45 to 15 minutes ahead matched the final one, per station and board."""
    valid = cleaning.lines_by_cycle(_lines(spark, root))
    return service.delay_announcement_accuracy(valid)


def network_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Monthly display quality by agency and segment, with agency subtotals and the network total."""
    return service.network_scorecard(_facts(spark, root), _clean_stations(spark, root))


# ---- landing log and requests ---------------------------------------------



# ---- sinks: write, then read back what was written ----------------------------

def _out(spark: SparkSession, name: str, out_path: str | None) -> str:
    from boardlens.plans.workspace import fresh_path

    return out_path or fresh_path(spark, name)


def _typed_events_schema():
    from pyspark.sql import types as T

    from boardlens.schemas import CLEAN_EVENT_COLUMNS

    return T.StructType([
        T.StructField(c, T.LongType() if c in ("updated_s", "scheduled_s") else T.StringType(), True)
        for c in CLEAN_EVENT_COLUMNS if c != "board"
    ] + [T.StructField("board", T.StringType(), True)])


def _reject_schema(extra: list[tuple[str, str]]):
    from pyspark.sql import types as T

    kinds = {"string": T.StringType(), "bigint": T.LongType()}
    return T.StructType([T.StructField(n, kinds[k], True) for n, k in extra])


FIELD_REJECT_LAYOUT = [("landing_file", "string")] + [(c, "string") for c in [
    "station", "updated_s", "slot", "endpoint", "train_no", "train_type", "pictogram", "platform_attr",
    "platform", "scheduled_s", "status", "delay_text"]] + [("reason", "string"), ("board", "string")]

CYCLE_REJECT_LAYOUT = [("id", "string"), ("station", "string"), ("endpoint", "string"), ("train_no", "string"),
                       ("train_type", "string"), ("scheduled_s", "bigint"), ("train_status", "string"),
                       ("reason", "string"), ("process_s", "bigint"), ("board", "string")]


def _new_table(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:12]}"
