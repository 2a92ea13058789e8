"""Cycles: the events of one train call on one board.

The cycle key is ``(station, board, train_no, scheduled_s)``.  Events inside a
cycle are ordered by :data:`boardlens.schemas.ORDER_FIELDS`, a total order on
distinct events, so "first" and "last" never depend on shuffle order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlens.schemas import CYCLE_KEY, EVENT_FIELDS, ORDER_FIELDS, TIMELINE_FIELDS
from boardlens.settings import DEFAULT, Settings


def order_key() -> Column:
    """Struct whose natural ordering is the event order of a cycle."""
    return F.struct(*[F.col(c) for c in ORDER_FIELDS])


def cycle_window() -> Window:
    return Window.partitionBy(*CYCLE_KEY).orderBy(*ORDER_FIELDS)


#: Stored size of the lines that one task sorts.  Board lines repeat themselves: sorted, they take some sixty times that in memory.
BYTES_PER_TASK = 4 << 20
#: Spark gives tables of unknown size an enormous one.
MOST_TASKS = 100_000


def n_tasks(stored: DataFrame) -> int:
    """How many tasks should share the lines that ``stored`` reads; 1 if their size is unknown."""
    n = -(-int(stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) // BYTES_PER_TASK)
    return n if 0 < n < MOST_TASKS else 1


def by_cycle(lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``lines`` dealt out so that each cycle lies in one partition.

    Left to itself, Spark puts partitions together by their compressed size,
    which for board lines says little about the memory that a task needs.  So
    the number of partitions follows from the stored size of ``stored``, the
    lines as read (by default ``lines``), and a task's share stays the same
    however many lines there are.  Small tables are left to Spark.
    """
    n = n_tasks(lines if stored is None else stored)
    if n > lines.sparkSession.sparkContext.defaultParallelism:
        return lines.repartition(n, *CYCLE_KEY)
    return lines.repartition(*CYCLE_KEY)


def distinct_events(events: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Each event of a cycle once.  ``events`` have the columns of clean events and ``extra_keys``.

    Repeats follow each other in the event order, which later windows need
    anyway: a task holds its events in one sort, and no table of them besides.
    """
    order = Window.partitionBy(*extra_keys, *CYCLE_KEY).orderBy(*ORDER_FIELDS)
    first = F.col("_row") == F.col("_rank")
    return events.select("*", F.row_number().over(order).alias("_row"), F.rank().over(order).alias("_rank")).where(first).drop("_row", "_rank")


def cycle_id() -> Column:
    """station || board || train_no || scheduled_s, no separator."""
    return F.concat(F.col("station"), F.col("board"), F.col("train_no"),
                    F.col("scheduled_s").cast("string"))


def cycle_key(events: DataFrame) -> DataFrame:
    """One row per cycle with its identifier."""
    return events.select(*CYCLE_KEY).distinct().withColumn("cycle_id", cycle_id())


def cycle_index(events: DataFrame) -> DataFrame:
    """One row per cycle: its identifier and the delay text of its last event
    (``""`` and ``" "`` included)."""
    return (
        events.groupBy(*CYCLE_KEY)
        .agg(F.max_by("delay_text", order_key()).alias("delay_text"))
        .select(*CYCLE_KEY, cycle_id().alias("cycle_id"), "delay_text")
    )


def announced_delay_s(delay_text: Column | str) -> Column:
    """60 x the minutes of a 2- or 4-digit delay text, else 0."""
    t = F.col(delay_text) if isinstance(delay_text, str) else delay_text
    return F.when(t.rlike(r"\A([0-9]{2}|[0-9]{4})\z"), t.cast("bigint") * 60).otherwise(F.lit(0).cast("bigint"))


def period_test(start_s: Column, end_s: Column, bounds: str) -> Column:
    """Whether a cycle with columns ``scheduled_s`` and ``d`` falls in [start, end)."""
    h = F.col("scheduled_s")
    d = F.col("d")
    if bounds == "half_open":
        return (h + d >= start_s) & (h + d < end_s)
    return (h + d > start_s) & (h < end_s)


#: The longest delay that four digits can announce, in seconds.
LONGEST_DELAY_S = 9999 * 60


def may_finish(start_s: int, end_s: int) -> Column:
    """What the period test implies for the scheduled time alone, so that a
    scan can leave out all other lines."""
    return (F.col("scheduled_s") >= start_s - LONGEST_DELAY_S) & (F.col("scheduled_s") < end_s)


def finished_cycles(index: DataFrame, start_s: int, end_s: int,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Cycles of the period [start_s, end_s): by default scheduled time plus
    announced delay after the start and scheduled time before the end."""
    return (
        index.withColumn("d", announced_delay_s("delay_text"))
        .where(period_test(F.lit(start_s), F.lit(end_s), settings.bounds))
    )


def finished_in_place(events: DataFrame, start_s: int, end_s: int, settings: Settings = DEFAULT) -> DataFrame:
    """The events of the cycles of the period [start_s, end_s), when the
    candidates come from the same events (backfills).

    Equivalent to the period test on :func:`cycle_index` followed by
    :func:`cycle_events`, without the join: the last delay text is a
    whole-cycle window over the same partitioning and order as the indicator
    windows, so it adds neither an exchange nor a sort.
    """
    whole = cycle_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last_delay = F.last("delay_text").over(whole)
    return (
        events.where(may_finish(start_s, end_s)).withColumn("d", announced_delay_s(last_delay))
        .where(period_test(F.lit(start_s), F.lit(end_s), settings.bounds))
        .drop("d")
    )


def finished_by_own_lines(lines: DataFrame, own: Column, start_s: int, end_s: int,
                          settings: Settings = DEFAULT) -> DataFrame:
    """History lines of the cycles of the period, where the candidates are the
    cycles seen on the period's own lines (``own`` true) and their delay is the
    last one on those lines.

    Equivalent to indexing the own lines, applying the period test and semi
    joining the history, but in one pass: both facts are whole-cycle windows
    over lines partitioned by the cycle key and sorted by the event order.
    Repeated lines do not change either fact.
    """
    whole = cycle_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    flagged = lines.where(may_finish(start_s, end_s)).withColumn("_own", own)
    last_own_delay = F.last(F.when(F.col("_own"), F.col("delay_text")), ignorenulls=True).over(whole)
    seen = F.max(F.col("_own").cast("int")).over(whole) == 1
    return (
        flagged.withColumn("d", announced_delay_s(last_own_delay)).withColumn("_seen", seen)
        .where(F.col("_seen") & period_test(F.lit(start_s), F.lit(end_s), settings.bounds))
        .drop("d", "_own", "_seen")
    )


def cycle_events(history: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct history events whose cycle is among ``candidates``.

    A left semi join on the cycle key: the candidate side only filters, so the
    history is never multiplied.  Join strategy is left to the optimizer (the
    candidate list is broadcast when its measured size allows it).
    """
    cols = history.columns
    return history.join(candidates.select(*CYCLE_KEY), on=CYCLE_KEY, how="left_semi").select(*cols).dropDuplicates()


def cycle_timeline(events: DataFrame) -> DataFrame:
    """One row per cycle with its events as an ordered array of structs
    (fields in file order)."""
    ordered = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in ORDER_FIELDS])))
    return events.groupBy(*CYCLE_KEY).agg(
        F.transform(ordered, lambda e: F.struct(*[e[c].alias(c) for c in TIMELINE_FIELDS])).alias("events")
    )


def unpack_timeline(packed: DataFrame, text_col: str = "text") -> DataFrame:
    """Packed timelines -> one typed row per event.

    A packed text is the cycle id, then the events, all separated by ','; each
    event is its 12 fields in file order separated by ';'.
    """
    parts = F.split(F.col(text_col), ",", -1)
    exploded = packed.select(
        F.get(parts, 0).alias("cycle_id"),
        F.posexplode(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))).alias("pos", "ev"),
    )
    fields = F.split(F.col("ev"), ";", -1)
    return exploded.select(
        "cycle_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        *[
            (F.get(fields, i).try_cast("bigint") if name in ("updated_s", "scheduled_s") else F.get(fields, i)).alias(name)
            for i, name in enumerate(EVENT_FIELDS)
        ],
    )


def pack_timeline(events: DataFrame) -> DataFrame:
    """Inverse of :func:`unpack_timeline`: one text per cycle."""
    ordered = F.sort_array(F.collect_list(F.struct(
        *[F.col(c) for c in ORDER_FIELDS],
        F.concat_ws(";", *[F.col(c).cast("string") for c in EVENT_FIELDS]).alias("line"),
    )))
    return events.groupBy(*CYCLE_KEY).agg(
        F.concat_ws(",", F.array_prepend(F.transform(ordered, lambda e: e["line"]), F.first(cycle_id()))).alias("text")
    ).select(cycle_id().alias("cycle_id"), "text")
