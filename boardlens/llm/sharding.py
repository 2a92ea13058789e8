"""Shards of nearly equal size that never separate equal texts.

Groups of equal texts are ordered by a hash of the text and cut into
contiguous shards.  The cuts come from the smallest capacity under which a
greedy pass needs no more than the wanted number of shards, found by binary
search.  The search sees sums over hash ranges and refines only the ranges in
which a cut can fall, so its input stays small however many texts there are.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.llm.running import CELLS, running_total
from boardlens.llm.tables import stored

#: Hash ranges at first, and how much finer a range gets when it is refined.
FIRST_BITS, FINER_BITS = 12, 8
#: Ranges refined at a time, largest first.
REFINED_AT_ONCE = 64


@dataclass(frozen=True)
class Range:
    """A run of groups by text hash; ``low == high`` if it is a single group."""

    low: int
    high: int
    size: int
    shift: int

    @property
    def whole(self) -> bool:
        return self.low == self.high


def greedy_cuts(ends: list[int], whole: list[bool], capacity: int) -> list[int]:
    """Where shards of at most ``capacity`` end if each takes all it can.

    ``ends`` are running sizes of the parts; parts that are not ``whole`` may
    be cut inside.  A part above the capacity gets a shard of its own.
    """
    cuts, at = [], 0
    while at < ends[-1]:
        part = bisect_right(ends, at + capacity)
        if part == len(ends):
            at = ends[-1]
        elif not whole[part]:
            at += capacity
        else:
            reached = ends[part - 1] if part else 0
            at = reached if reached > at else ends[part]
        cuts.append(at)
    return cuts


def smallest_capacity(ends: list[int], whole: list[bool], shards: int) -> int:
    """The least capacity for which the greedy pass needs at most ``shards``."""
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(ends, whole, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def open_ranges(ranges: list[Range], lower: int, upper: int, shards: int) -> list[Range]:
    """Ranges of several groups in which a cut can fall while the capacity is
    only known to lie between ``lower`` and ``upper``."""
    ends = list(accumulate(r.size for r in ranges))
    found, first, last = set(), 0, 0
    for _ in range(shards - 1):
        part = min(bisect_right(ends, first + lower), len(ends) - 1)
        first, last = (ends[part - 1] if part else 0), last + upper
        found.update(range(part, min(bisect_right(ends, last), len(ends) - 1) + 1))
    several = [ranges[i] for i in found if not ranges[i].whole]
    return sorted(several or [r for r in ranges if not r.whole], key=lambda r: -r.size)[:REFINED_AT_ONCE]


def _sums(rows: DataFrame, refine: list[Range] | None) -> list[Range]:
    """Sizes by hash range: of all rows, or of finer ranges within ``refine``."""
    if refine is None:
        rows = rows.withColumn("shift", F.lit(64 - FIRST_BITS))
    else:
        finer = [F.when(F.col("text_hash").between(r.low, r.high), max(0, r.shift - FINER_BITS)) for r in refine]
        rows = rows.withColumn("shift", F.coalesce(*finer)).where(F.col("shift").isNotNull())
    sums = (rows.groupBy("shift", F.expr("shiftright(text_hash, shift)"))
            .agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"), F.sum("size").alias("size")))
    return [Range(r.low, r.high, r["size"], r["shift"]) for r in sums.collect()]


def shard_starts(rows: DataFrame, shards: int) -> list[int]:
    """Text hashes at which the second and later shards start.

    Whole ranges give a capacity that can be reached, and ranges that may be
    cut anywhere give one that no cut can beat; when both agree, it is the
    smallest there is for whole groups.
    """
    ranges = sorted(_sums(rows, None), key=lambda r: r.low)
    if not ranges:
        return []
    while True:
        ends = list(accumulate(r.size for r in ranges))
        upper = smallest_capacity(ends, [True] * len(ends), shards)
        lower = smallest_capacity(ends, [r.whole for r in ranges], shards)
        if lower == upper or all(r.whole for r in ranges):
            break
        refine = open_ranges(ranges, lower, upper, shards)
        ranges = sorted([*(set(ranges) - set(refine)), *_sums(rows, refine)], key=lambda r: r.low)
    starts = dict(zip(ends, (r.low for r in ranges[1:]), strict=False))
    return [starts[cut] for cut in greedy_cuts(ends, [True] * len(ends), upper)[:-1]]


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 1.  Null texts count as empty
    ones.  All rows with equal texts share a shard, so a text that is copied
    very often can make its shard larger than the rest; with fewer different
    texts than shards, some shards stay empty.  ``slot`` numbers a shard's
    documents from 0 without gaps.  Repeated rows keep a slot each.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
    ), "shard-sizes")
    shard = sum(((F.col("text_hash") >= start).cast("int") for start in shard_starts(rows, shards)), F.lit(0))
    placed = rows.withColumns({"shard": shard, "one": F.lit(1).cast("long")})
    numbered = running_total(placed, ["shard"], F.pmod("row", F.lit(CELLS)), ["row"], "one", "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))
