"""Readers of the feed's Parquet tables.

A table root holds ``board_events``, ``stations``, ``landing_files`` and
``run_requests`` as ``<root>/<name>.parquet``.  Readers return the tables as
they are; cleaning is done by :mod:`boardlens.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.schemas import EVENT_FIELDS, STATION_FIELDS

TABLES = ("board_events", "stations", "landing_files", "run_requests")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table's rows as a stream that also sees files added later.

    The path is a pattern because a stream takes a table of one file only from a pattern.
    """
    return spark.readStream.schema(read_table(spark, root, name).schema).parquet(f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet")


def board_of(landing_file) -> F.Column:
    """The three letters after the first '/' of a landing path (``TGA``/``TGD``)."""
    lf = F.col(landing_file) if isinstance(landing_file, str) else landing_file
    return F.substring(lf, F.instr(lf, "/") + 1, 3)


def raw_board_lines(events: DataFrame) -> DataFrame:
    """Board lines as delivered: landing_file, board and the 12 fields as text,
    absent fields as ``""``."""
    return events.select(
        F.col("landing_file"),
        board_of("landing_file").alias("board"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in EVENT_FIELDS],
    )


def read_board_lines(spark: SparkSession, root: str) -> DataFrame:
    return raw_board_lines(read_table(spark, root, "board_events"))


def station_rows(stations: DataFrame) -> DataFrame:
    """Distinct station rows with absent fields as ``""``."""
    return stations.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in STATION_FIELDS]
    ).distinct()


def read_station_rows(spark: SparkSession, root: str) -> DataFrame:
    return station_rows(read_table(spark, root, "stations"))
