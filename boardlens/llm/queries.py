"""Queries that apply the operators to whole tables of a table root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.llm import (
    decontamination,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    nearest,
    personal_data,
    quality_rules,
    quality_votes,
    ranked_search,
    sentence_pieces,
    sharding,
    whitening,
)
from boardlens.llm.tables import documents, stored
from boardlens.sources.tables import read_table

SHARDS = 8
GOOD_SCORE = 0.7
#: SentencePiece model in the folder that TOKENIZER_DIR names.
PIECES_FILE = "piece_bpe_32k.model"


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    placed = sharding.assign_shards(documents(spark, root), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix_sources(documents(spark, root))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    counts = quality_rules.measure(documents(spark, root)).drop("text", "source", "n_chars")
    measured = stored(counts, "quality-counts")
    cutoffs = quality_rules.choose_cutoffs(measured, read_table(spark, root, "labels"))
    return quality_rules.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document.  A quarter of all ids is held out: its labels are never used."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, root, "labels").where(~held_out)
    scored = quality_votes.score_quality(documents(spark, root), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and digest of the plain kinds, and all spans."""
    found = documents(spark, root).select("doc_id", personal_data.personal_spans("text").alias("found"))
    plain = F.filter("found", lambda s: s["kind"].isin(*personal_data.PLAIN_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.PLAIN_KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text(plain), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("found")).alias("spans"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products for every fiftieth vector, against all others."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", nearest.scaled(F.col("embedding"), 256).alias("vector"))
    return nearest.top_products(vectors, F.col("vec_id") % 50 == 0, 5)


def line_dedup_results(spark: SparkSession, root: str) -> DataFrame:
    """Every document's line counts and a digest of its text without lines that other documents share."""
    kept = line_dedup.dedup_lines(documents(spark, root))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates_of(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest document id."""
    return near_duplicates.near_duplicate_classes(documents(spark, root))


def encoded_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    encoded = sentence_pieces.encode_texts(documents(spark, root).select("doc_id", "text"), model or default_model())
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every line of a document that states a licence, with the licence family."""
    return licenses.find_licences(documents(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of the benchmark's items each document repeats, and which."""
    found = decontamination.find_leaks(documents(spark, root), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(documents(spark, root), read_table(spark, root, "benchmark"), 10)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their four main components, with unit variance."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", nearest.scaled(F.col("embedding"), 256).alias("vector"))
    return whitening.whiten(vectors, 4)
