"""From raw documents to encoded training data, in five stages.

Each stage works on what the one before kept.  All but the last return the
columns of the documents table: ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.llm import line_dedup, mixing, near_duplicates, quality_rules, sentence_pieces
from boardlens.llm.queries import default_model
from boardlens.llm.tables import DOCUMENT_COLUMNS, documents, stored
from boardlens.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    measured = stored(quality_rules.measure(docs.select(*DOCUMENT_COLUMNS)), "measured-documents")
    cutoffs = quality_rules.choose_cutoffs(measured, read_table(spark, root, "labels"))
    return quality_rules.judge(measured, cutoffs).where("kept").select(*DOCUMENT_COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that others share."""
    kept = line_dedup.dedup_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id; exact repeats of a row count once."""
    classes = near_duplicates.near_duplicate_classes(docs)
    others = classes.where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them.  Those without words or without an id are left out."""
    times = (mixing.mix_sources(docs).where("taken > 0")
             .groupBy("doc_id").agg(F.max(F.expr("taken div size")).alias("times")))
    return (docs.join(times, "doc_id").withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
            .select(*DOCUMENT_COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document."""
    return sentence_pieces.encode_texts(docs.select("doc_id", "lang", "source", "text"), default_model()).drop("restored")


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
