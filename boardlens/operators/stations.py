"""The station referential: cleaning, enrichment and code checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.schemas import CYCLE_KEY, STATION_FIELDS

_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def coordinate(col: str) -> F.Column:
    """Float of a plain decimal number written with '.'; null otherwise."""
    c = F.col(col)
    return F.when(c.rlike(_DECIMAL), c.try_cast("float"))


def clean_stations(rows: DataFrame) -> DataFrame:
    """Drops rows without a join code (``tvs`` null or ``""``), converts the
    coordinates to float and removes exact duplicates.  Codes with spaces or
    lower case are kept as they are: they simply match no board line."""
    return (
        rows.where(F.col("tvs").isNotNull() & (F.col("tvs") != ""))
        .select(*[coordinate(c).alias(c) if c in ("longitude", "latitude") else F.col(c)
                  for c in STATION_FIELDS])
        .distinct()
    )


STATION_REPORT_FIELDS = ["station_name", "agency", "segment", "uic_code", "longitude", "latitude"]


def enrich_stations(kpis: DataFrame, stations: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Inner join of cycle rows with cleaned stations on ``station = tvs``.

    Unknown stations drop out; a code with several differing rows gives one
    row per station row.  The referential is a bounded dimension (one row per
    station of the network), so the optimizer broadcasts it on its measured
    size; no hint is forced.
    """
    fields = fields or STATION_REPORT_FIELDS
    st = stations.select(F.col("tvs"), *fields).distinct()
    return kpis.join(st, kpis["station"] == st["tvs"], "inner").drop("tvs")


def unmatched_station_codes(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Station codes of the boards with no cleaned station row, with their
    traffic (events and cycles).  Two-level aggregate: per cycle, then per
    code, so a hub station is pre-aggregated before any shuffle on the code."""
    codes = stations.select(F.col("tvs").alias("station")).distinct()
    unmatched = events.join(codes, "station", "left_anti")
    per_cycle = unmatched.groupBy(*CYCLE_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_cycle.groupBy("station").agg(
        F.sum("n").cast("long").alias("n_lines"), F.count(F.lit(1)).alias("n_cycles")
    )


def ambiguous_station_codes(stations: DataFrame) -> DataFrame:
    """Join codes held by two or more differing cleaned rows, with their
    distinct names and agencies (sorted, nulls left out)."""
    return (
        stations.groupBy("tvs")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_rows"),
            F.array_sort(F.collect_set("station_name")).alias("names"),
            F.array_sort(F.collect_set("agency")).alias("agencies"),
        )
        .where(F.col("n_rows") >= 2)
    )
