"""Monitoring and dashboard aggregates over cycles.

All are ``groupBy`` aggregates with map-side partial aggregation, so a hub
station (a large share of all cycles) is pre-aggregated in every task before
its few partial rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlens.functions import durations as du
from boardlens.functions import timefmt as tf
from boardlens.schemas import CYCLE_KEY
from boardlens.settings import DEFAULT, Settings


def _t(target: int, col: str = "lead_scheduled_s") -> F.Column:
    return du.display_target(du.round_minutes(col), target)


def _count_if(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def station_day_quality(facts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per station, board and local day of the scheduled time: cycles, valid
    cycles and, among the valid ones, the 20-minute display count and rate,
    delayed count and mean lead."""
    valid = F.col("is_valid")
    g = facts.groupBy("station", "board", tf.local_day_text("scheduled_s", settings.zone).alias("day")).agg(
        F.count(F.lit(1)).alias("n_cycles"),
        _count_if(valid).alias("n_valid"),
        _count_if(valid & (_t(20) == 1)).alias("n_t20"),
        _count_if(valid & (F.col("delay_s") != 0)).alias("n_delayed"),
        F.avg(F.when(valid, F.col("lead_scheduled_s"))).alias("mean_lead_s"),
    )
    return g.select(
        "station", "board", "day", "n_cycles", "n_valid", "n_t20",
        F.when(F.col("n_valid") > 0, F.col("n_t20") / F.col("n_valid")).alias("rate_t20"),
        "n_delayed", "mean_lead_s",
    )


def slot_profile(facts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Display targets of valid cycles by board, local weekday and hour slot."""
    z = settings.zone
    valid = facts.where(F.col("is_valid"))
    g = valid.groupBy(
        "board",
        F.dayname(tf.local_date("scheduled_s", z)).alias("weekday"),
        tf.hour_slot("scheduled_s", z).alias("slot"),
    ).agg(
        F.count(F.lit(1)).alias("n_valid"),
        *[F.sum(_t(k)).cast("long").alias(f"n_t{k}") for k in du.DISPLAY_TARGETS],
    )
    return g.withColumn("rate_t20", F.col("n_t20") / F.col("n_valid"))


def reject_reason_counts(facts: DataFrame) -> DataFrame:
    """Cycles per station, board and verdict reason."""
    return facts.groupBy("station", "board", "is_valid", "reason").agg(F.count(F.lit(1)).alias("n_cycles"))


def field_reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected lines per landing file and failed rule (a line failing two
    rules counts under both)."""
    return (
        rejects.select("landing_file", F.explode("failed").alias("rule"))
        .groupBy("landing_file", "rule").agg(F.count(F.lit(1)).alias("n_lines"))
    )


def platform_change_pairs(changes: DataFrame) -> DataFrame:
    """How often trains moved between two platforms, and how often it was shown."""
    return changes.groupBy("station", "board", "from_platform", "to_platform").agg(
        F.count(F.lit(1)).alias("n_changes"), _count_if(F.col("shown")).alias("n_shown")
    )


def flapping_cycles(runs: DataFrame, min_runs: int = 5) -> DataFrame:
    """Cycles with at least ``min_runs`` platform runs before the cutoff."""
    g = runs.groupBy(*CYCLE_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_runs"),
        F.size(F.collect_set("platform")).cast("int").alias("n_platforms"),
    )
    return g.where(F.col("n_runs") >= min_runs).withColumn("returns", F.col("n_runs") - F.col("n_platforms"))


def cycle_refresh_stats(events: DataFrame) -> DataFrame:
    """Per cycle: distinct lines, first and last refresh, display span, how long
    before the scheduled time it first appeared and its distinct platforms."""
    g = events.groupBy(*CYCLE_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("updated_s").alias("first_seen_s"),
        F.max("updated_s").alias("last_seen_s"),
        F.size(F.collect_set(F.when(F.col("platform") != "", F.col("platform")))).cast("int").alias("n_platforms"),
    )
    return g.select(
        *CYCLE_KEY, "n_lines", "first_seen_s", "last_seen_s",
        (F.col("last_seen_s") - F.col("first_seen_s")).alias("span_s"),
        (F.col("scheduled_s") - F.col("first_seen_s")).alias("first_lead_s"),
        "n_platforms",
    )


def top_late_display_stations(facts: DataFrame, stations: DataFrame, k: int = 10,
                              min_valid: int = 20) -> DataFrame:
    """The ``k`` stations whose valid cycles most often missed the 20-minute
    display target (stations with at least ``min_valid`` valid cycles)."""
    valid = F.col("is_valid")
    per = facts.groupBy("station").agg(
        _count_if(valid).alias("n_valid"),
        _count_if(valid & (_t(20) == 0)).alias("n_miss"),
    ).where(F.col("n_valid") >= min_valid)
    per = per.withColumn("miss_rate", F.col("n_miss") / F.col("n_valid"))
    top = per.orderBy(F.col("miss_rate").desc(), F.col("station").asc()).limit(k)
    names = stations.groupBy(F.col("tvs").alias("station")).agg(F.min("station_name").alias("station_name"))
    ranked = top.join(names, "station", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("miss_rate").desc(), F.col("station").asc())).cast("int")
    )
    return ranked.select("rank", "station", "station_name", "n_valid", "n_miss", "miss_rate")


def train_recurrence(facts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per station, board and train number: local days run, cycles, delayed and
    cancelled cycles and the largest delay."""
    return facts.groupBy("station", "board", "train_no").agg(
        F.count_distinct(tf.local_date("scheduled_s", settings.zone)).cast("int").alias("n_days"),
        F.count(F.lit(1)).alias("n_cycles"),
        _count_if(F.col("delay_s") != 0).alias("n_delayed"),
        F.max("delay_s").alias("max_delay_s"),
        _count_if(F.col("train_status") == "SUP").alias("n_cancelled"),
    )


def delay_quantiles_approx(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of counted delays of valid
    cycles, per station and board (mergeable sketches, no sort of the group)."""
    delayed = facts.where(F.col("is_valid") & (F.col("delay_s") > 0))
    g = delayed.groupBy("station", "board").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay_s", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("station", "board", "n", F.get("_q", 0).cast("long").alias("p50_s"),
                    F.get("_q", 1).cast("long").alias("p90_s"))


def distinct_trains_approx(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct train numbers per station and local day.

    Each task sends a train once, which is less than a sketch for the few
    trains that most stations have, and the counts are exact.
    """
    trains = events.select("station", tf.local_day_text("scheduled_s", settings.zone).alias("day"), "train_no").distinct()
    return trains.groupBy("station", "day").agg(F.count("train_no").alias("trains"))
