"""Readers of the landing zone: headerless ';' board files and the station file.

Landing files are named ``yyyyMMdd/BOARD-yyyyMMdd_HH.csv`` (hourly) or
``yyyyMMdd/BOARD-yyyyMMdd.csv`` (daily, under a separate root), with local
days and hours.  Each line holds 12 positional fields and a trailing ';'.
A landing file may also be a folder of that name with its lines in several
parts, compressed or not, so that large ones are written and read by many tasks.
Readers apply the fixed positional schema (nothing is inferred), keep text
byte for byte (no quoting, no trimming) and return absent fields as ``""``.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.schemas import EVENT_FIELDS, RAW_EVENT_COLUMNS, STATION_FIELDS, raw_event_schema, station_schema
from boardlens.settings import DEFAULT, Settings
from boardlens.sources.tables import board_of

BOARDS = ("TGA", "TGD")


class LandingFileMissing(FileNotFoundError):
    """A landing file needed by a run does not exist."""

    def __init__(self, message: str, file: str | None = None) -> None:
        super().__init__(message)
        self.file = file


def hour_file(board: str, period: str) -> str:
    """Relative path of the hourly file of ``board`` for ``yyyyMMdd_HH``."""
    return f"{period[:8]}/{board}-{period}.csv"


def day_file(board: str, day: str) -> str:
    """Relative path of the daily file of ``board`` for ``yyyyMMdd``."""
    return f"{day}/{board}-{day}.csv"


def parse_hour(period: str, zone: str = DEFAULT.zone) -> datetime:
    """Local start of ``yyyyMMdd_HH``; rejects malformed names and local times
    that do not exist (inside a spring-forward gap)."""
    if len(period) != 11 or period[8] != "_" or not (period[:8] + period[9:]).isdigit():
        raise ValueError(f"not a yyyyMMdd_HH period: {period!r}")
    naive = datetime.strptime(period, "%Y%m%d_%H")
    tz = ZoneInfo(zone)
    local = naive.replace(tzinfo=tz)
    back = local.astimezone(ZoneInfo("UTC")).astimezone(tz)
    if back.replace(tzinfo=None) != naive:
        raise ValueError(f"local hour does not exist: {period!r}")
    return local


def parse_day(day: str, zone: str = DEFAULT.zone) -> datetime:
    if len(day) != 8 or not day.isdigit():
        raise ValueError(f"not a yyyyMMdd day: {day!r}")
    return datetime.strptime(day, "%Y%m%d").replace(tzinfo=ZoneInfo(zone))


def hour_bounds(period: str, zone: str = DEFAULT.zone) -> tuple[int, int]:
    start = int(parse_hour(period, zone).timestamp())
    return start, start + 3600


def day_bounds(day: str, zone: str = DEFAULT.zone) -> tuple[int, int]:
    d = parse_day(day, zone)
    nxt = (d.replace(tzinfo=None) + timedelta(days=1)).replace(tzinfo=d.tzinfo)
    return int(d.timestamp()), int(nxt.timestamp())


def lookback_files(board: str, period: str, settings: Settings = DEFAULT) -> list[str]:
    """Hourly files an hourly run of ``period`` reads for ``board``: that day's
    hours 00 up to the run hour, and with the evening option hours 18..23 of
    the day before."""
    day, hour = period[:8], int(period[9:])
    files = []
    if settings.evening_lookback:
        prev = (datetime.strptime(day, "%Y%m%d") - timedelta(days=1)).strftime("%Y%m%d")
        files += [hour_file(board, f"{prev}_{h:02d}") for h in range(18, 24)]
    files += [hour_file(board, f"{day}_{h:02d}") for h in range(0, hour + 1)]
    return files


def _reader(spark: SparkSession, schema, header: bool):
    return (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", header)
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
    )


def _join(root: str, rel: str) -> str:
    return f"{root.rstrip('/')}/{rel}"


def read_landing_files(spark: SparkSession, root: str, rel_paths: list[str],
                       missing: str = "error") -> DataFrame:
    """Board lines of the given landing files (relative to ``root``).

    ``missing='error'`` fails naming a path that does not exist;
    ``missing='skip'`` reads whichever of the files exist (one glob, so the
    listing is done by Spark in one pass).
    """
    reader = _reader(spark, raw_event_schema(), header=False)
    if not rel_paths:
        return _empty_lines(spark)
    if missing == "skip":
        pattern = _join(root, "{" + ",".join(rel_paths) + "}")
        try:
            df = reader.csv(pattern)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return _empty_lines(spark)
            raise
    else:
        try:
            df = reader.csv([_join(root, p) for p in rel_paths])
        except AnalysisException as exc:
            text = str(exc)
            if "PATH_NOT_FOUND" in text or "does not exist" in text:
                absent = [p for p in rel_paths if p in text]
                name = absent[0] if absent else text
                raise LandingFileMissing(f"landing file missing: {name}", absent[0] if absent else None) from exc
            raise
    return _named(df)


def landing_path(path: Column) -> Column:
    """``yyyyMMdd/NAME.csv`` of the path of a landing file, or of a part in a folder of that name."""
    end = F.substring_index(path, "/", -2)
    return F.when(end.contains(".csv/"), F.substring_index(F.substring_index(path, "/", -3), "/", 2)).otherwise(end)


def _named(df: DataFrame) -> DataFrame:
    rel = landing_path(F.col("_metadata.file_path"))
    return df.select(
        rel.alias("landing_file"),
        board_of(rel).alias("board"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in EVENT_FIELDS],
    )


def _empty_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_EVENT_COLUMNS))


def scan_hour(spark: SparkSession, root: str, board: str, period: str) -> DataFrame:
    """The lines of exactly one hourly file."""
    return read_landing_files(spark, root, [hour_file(board, period)], missing="error")


def scan_day(spark: SparkSession, daily_root: str, board: str, day: str) -> DataFrame:
    """The lines of one board's daily file."""
    return read_landing_files(spark, daily_root, [day_file(board, day)], missing="error")


def scan_lookback(spark: SparkSession, root: str, board: str, period: str,
                  settings: Settings = DEFAULT) -> DataFrame:
    """A board's history for an hourly run, valid lines only (typed).  The
    overnight treatment of the settings is applied before validation."""
    from boardlens.operators.cleaning import apply_overnight, validate_fields

    lines = read_landing_files(spark, root, lookback_files(board, period, settings), settings.missing)
    return apply_overnight(validate_fields(lines), settings)


def read_stations_csv(spark: SparkSession, path: str) -> DataFrame:
    """The station file: UTF-8, ';', one header line, 18 columns by position;
    exact duplicate rows removed and absent fields as ``""``."""
    df = _reader(spark, station_schema(), header=True).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in STATION_FIELDS]).distinct()
