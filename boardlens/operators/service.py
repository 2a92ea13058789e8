"""How well the boards served passengers: across boards, over time and by organisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlens.functions import durations as du
from boardlens.operators import indicators, report
from boardlens.settings import DEFAULT, Settings

#: A train that leaves later than this after its arrival counts as two trains.
LONGEST_STOP_S = 3600


def through_train_boards(facts: DataFrame) -> DataFrame:
    """Each departure with the arrival of the same train at the same station,
    and whether both boards agreed on platform and delay.

    The arrival is the latest one scheduled at most an hour before the
    departure.  Both boards pass through one window in the order of time, so
    no departure is compared with more than its own arrival.
    """
    call = ["scheduled_s", "last_platform", "delay_s"]
    # at equal times the arrival (TGA) sorts before the departure (TGD)
    so_far = (Window.partitionBy("station", "train_no").orderBy("scheduled_s", "board")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    arrival = F.last(F.when(F.col("board") == "TGA", F.struct(*call)), ignorenulls=True).over(so_far)
    calls = facts.select("station", "train_no", "board", *call, arrival.alias("arrival"))
    return calls.where((F.col("board") == "TGD") & (F.col("arrival.scheduled_s") >= F.col("scheduled_s") - LONGEST_STOP_S)).select(
        "station", "train_no",
        F.col("scheduled_s").alias("departure_s"), F.col("arrival.scheduled_s").alias("arrival_s"),
        F.col("arrival.last_platform").alias("arrival_platform"), F.col("last_platform").alias("departure_platform"),
        (F.col("arrival.last_platform") == F.col("last_platform")).alias("same_platform"),
        F.col("arrival.delay_s").alias("arrival_delay_s"), F.col("delay_s").alias("departure_delay_s"),
        (F.col("arrival.delay_s") == F.col("delay_s")).alias("same_delay"))


def delay_announcement_accuracy(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per station, board and display target: valid cycles whose board showed
    the final delay that many minutes before the scheduled time, less or more.

    What a board showed at each moment is taken in the pass that computes the
    cycle's indicators.  Cycles that were not on the board yet don't count.
    """
    shown = F.when(F.col("delayed"), 60 * F.coalesce(F.col("delay_text").try_cast("bigint"), F.lit(0))).otherwise(0)
    moments = sorted(du.DISPLAY_TARGETS, reverse=True)
    at = {f"shown_{n}": F.max_by(shown, F.when(F.col("updated_s") <= F.col("scheduled_s") - 60 * n, F.col("rn"))) for n in moments}
    facts = indicators.cycle_facts(lines, settings, also=at).where("is_valid")
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("minutes_before"), F.col(f"shown_{n}").alias("shown")) for n in moments]))
    states = facts.select("station", "board", "delay_s", each.alias("_at")).select("*", "_at.*").where("shown IS NOT NULL")
    off = F.col("shown") - F.col("delay_s")
    return states.groupBy("station", "board", "minutes_before").agg(
        F.count("*").alias("n_cycles"), F.count_if(off == 0).alias("n_exact"), F.count_if(off < 0).alias("n_under"),
        F.count_if(off > 0).alias("n_over"), F.avg(F.abs(off)).alias("mean_abs_error_s"))


def network_scorecard(facts: DataFrame, stations: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly display quality per station segment of an agency, per agency and
    for the whole network.

    A station code can have several rows, in different segments or agencies.
    Cycles are counted per station code first; a code then adds its counts
    once to each group that it has a row in, so no cycle counts twice there.
    """
    cal = report.calendar_columns(settings)
    _, n_shown, _, _ = report.change_counts()
    on_time = du.display_target(du.round_minutes("lead_scheduled_s"), 20) == 1
    counted: dict[str, Column] = {
        "n_trains": F.lit(True), "n_target": on_time, "n_delayed": F.col("delay_s") != 0, "n_changed": n_shown > 0,
        "n_cancelled": F.col("train_status") == "SUP"}
    per_code = (facts.where("is_valid").groupBy(F.col("station").alias("tvs"), cal["year"].alias("annee"), cal["month"].alias("mois"))
                .agg(*[F.count_if(c).alias(name) for name, c in counted.items()]))
    parts = stations.select("tvs", F.col("agency").alias("agence"), F.col("segment").alias("segmentation")).distinct()
    groups = (parts.withColumn("level", F.lit("segment"))
              .union(parts.select("tvs", "agence", F.lit(None), F.lit("agency")))
              .union(parts.select("tvs", F.lit(None), F.lit(None), F.lit("network"))).distinct())
    totals = per_code.join(groups, "tvs").groupBy("annee", "mois", "level", "agence", "segmentation").agg(
        *[F.sum(name).alias(name) for name in counted])
    return totals.select("annee", "mois", "level", "agence", "segmentation", "n_trains", "n_target",
                         (F.col("n_target") / F.col("n_trains")).alias("rate_target"), "n_delayed", "n_changed", "n_cancelled")
