"""Removing lines that many documents share, as documents come and go.

An index remembers which document holds which line, as exact references
between line keys and document ids.  Lines held by enough documents are
*shared*: they stay only in the document with the largest id.  Each shard of
the shared keys also has a cuckoo filter, so that a document's other lines,
by far the most, never reach the exact tables.  Deleting a document removes
its references, and keys that stop being shared leave their filter.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardlens.llm.cuckoo import CuckooFilter, FilterFull
from boardlens.llm.tables import stored

#: Shorter lines are never shared; fewer documents don't make a line shared.
MIN_LENGTH, MIN_DOCUMENTS = 20, 3
#: Parts, at least, that a shard's lines are tested in, so that a line held by very many documents is spread over them.
PARTS = 16
#: References that a shard has on average, at most, and lines that a part has.
SHARD_LINES, PART_LINES = 400_000, 100_000
_BLANKS = " \t\n\x0b\x0c\r"

FILTERS = "shard long, filter binary"


def line_key(line: str) -> bytes | None:
    """Digest of a line without outer blanks and with A-Z in lower case; None if it is short."""
    bare = line.strip(_BLANKS)
    return blake2b(bare.encode().lower(), digest_size=16).digest() if len(bare) >= MIN_LENGTH else None


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _held_keys(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: list({k for k in map(line_key, (t or "").split("\n")) if k}))


@F.pandas_udf(T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def _without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    out = []
    for text, keys in zip(texts, dropped, strict=True):
        lines = (text or "").split("\n")
        gone = set(keys) if keys is not None else ()
        kept = [line for line in lines if line_key(line) not in gone] if gone else lines
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])


@dataclass(frozen=True)
class LineIndex:
    """``references``: key, doc_id.  ``shared``: shard, key, last_doc.  ``filters``: one row per shard.

    All three are stored tables; an update leaves the old index usable.
    """

    references: DataFrame
    shared: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, shards: int = 16) -> LineIndex:
        """``shards`` is where it starts; they double as the references grow."""
        return cls(spark.createDataFrame([], "key binary, doc_id long"),
                   spark.createDataFrame([], "shard long, key binary, last_doc long"),
                   spark.createDataFrame([], FILTERS), shards)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Adds documents.  Inserting one again changes nothing unless its text did; delete it first then."""
        return self._with(self.references.union(held_lines(docs)).distinct())

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Removes all documents whose ``doc_id`` is in ``doc_ids``."""
        return self._with(self.references.join(doc_ids.select("doc_id"), "doc_id", "left_anti").select("key", "doc_id"))

    def _with(self, references: DataFrame) -> LineIndex:
        references = stored(references, "line-references")
        count, shards = references.count(), self.shards
        while count > shards * SHARD_LINES:
            shards *= 2
        # Other shards need new filters.
        old = self if shards == self.shards else LineIndex.empty(references.sparkSession, shards)
        shared = stored(references.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("last_doc"))
                        .where(F.col("n") >= MIN_DOCUMENTS)
                        .select(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"), "key", "last_doc"),
                        "shared-lines")
        before, now = (t.select("shard", "key", F.lit(True).alias(name)) for t, name in ((old.shared, "old"), (shared, "new")))
        changes = before.join(now, ["shard", "key"], "full")
        filters = old.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(_update_filter, FILTERS)
        return LineIndex(references, shared, stored(filters, "line-filters"), shards)

    def drop_shared(self, docs: DataFrame, held: DataFrame | None = None) -> DataFrame:
        """``docs`` without shared lines, with ``n_lines`` (before) and ``n_dropped``.

        A null text is one empty line.  Documents without an id keep all lines.
        Columns of the same names are replaced.  ``held`` may give the
        documents' references if they are known already.
        """
        held = stored(held_lines(docs), "held-lines") if held is None else held
        sharded = held.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(self.shards)))
        parts = F.broadcast(sharded.groupBy("shard").agg(
            F.greatest(F.lit(PARTS).cast("long"), F.ceil(F.count("*") / PART_LINES)).alias("parts")))
        parted = sharded.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")).drop("parts")
        copies = (self.filters.join(parts, "shard")
                  .select("shard", "filter", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
        likely = (copies.groupBy("shard", "part").cogroup(parted.groupBy("shard", "part"))
                  .applyInPandas(_pass_filter, "key binary, doc_id long"))
        dropped = (likely.join(self.shared, "key").where("doc_id < last_doc")
                   .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("key").alias("_gone")))
        others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
        return (docs.join(dropped, F.col("doc_id") == F.col("_id"), "left")
                .select(*others, _without("text", "_gone").alias("_kept")).select(*others, "_kept.*"))


def held_lines(docs: DataFrame) -> DataFrame:
    """``key, doc_id`` once for each line key that a document holds."""
    return (docs.where("doc_id IS NOT NULL").select(F.explode(_held_keys("text")).alias("key"), "doc_id"))


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _update_filter(filters: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    shard = (changes if len(changes) else filters)["shard"].iloc[0]
    new, old = changes["new"].notna(), changes["old"].notna()
    try:
        if not len(filters):
            raise FilterFull
        updated = CuckooFilter.from_bytes(filters["filter"].iloc[0])
        updated.remove(_hashes(changes["key"][old & ~new]))
        updated.add(_hashes(changes["key"][new & ~old]))
    except FilterFull:
        room = max(16, 2 * int(new.sum()))
        updated = CuckooFilter.sized(room)
        updated.add(_hashes(changes["key"][new]))
    return pd.DataFrame({"shard": [shard], "filter": [updated.to_bytes()]})


def _pass_filter(filters: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    lines = lines[["key", "doc_id"]]
    if not len(filters) or not len(lines):
        return lines.iloc[:0]
    return lines[CuckooFilter.from_bytes(filters["filter"].iloc[0]).has(_hashes(lines["key"]))]


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Removes the lines that these documents share with each other."""
    index = LineIndex.empty(docs.sparkSession).insert(docs)
    return index.drop_shared(docs, index.references)
