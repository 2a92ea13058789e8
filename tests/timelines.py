"""Small event tables for tests, written in a compact timeline notation.

``"-900..-600 _; -300 7*; 60 7 +5 SUP"``: stretches separated by ';', each
one or two offsets from the scheduled time (the two end events of the
stretch), a platform (``_`` for none, a trailing ``*`` for hidden), an
optional ``+n`` minute delay and an optional status.

Station codes, train numbers and destinations here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlens.schemas import CLEAN_EVENT_COLUMNS

H0 = 1711800000


def parse(timeline: str, h: int = H0, station: str = "STA", board: str = "TGD", train_no: str = "1042",
          delay_width: int = 2) -> list[tuple]:
    rows = []
    for stretch in timeline.split(";"):
        parts = stretch.split()
        if not parts:
            continue
        offsets = [int(x) for x in parts[0].split("..")]
        plat = parts[1]
        hidden = plat.endswith("*")
        plat = plat.rstrip("*")
        plat = "" if plat == "_" else plat
        delay, status = "", ""
        for tok in parts[2:]:
            if tok.startswith("+"):
                delay = tok[1:].zfill(delay_width)
            else:
                status = tok
        for off in offsets:
            rows.append((board, station, h + off, "3", "DEST 4", train_no, "LOCAL", "40",
                         "I" if hidden else "", plat, h, status, delay))
    return rows


def events_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = ("board string, station string, updated_s bigint, slot string, endpoint string, train_no string, "
              "train_type string, pictogram string, platform_attr string, platform string, scheduled_s bigint, "
              "status string, delay_text string")
    return spark.createDataFrame(rows, schema).select(*CLEAN_EVENT_COLUMNS)


def raw_lines_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw text lines: (landing_file, 12 fields) tuples."""
    schema = ", ".join(f"{c} string" for c in ["landing_file", "station", "updated_s", "slot", "endpoint",
                                                 "train_no", "train_type", "pictogram", "platform_attr",
                                                 "platform", "scheduled_s", "status", "delay_text"])
    return spark.createDataFrame(rows, schema)
