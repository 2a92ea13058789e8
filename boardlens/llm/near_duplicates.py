"""Near duplicates by BagMinHash signatures, bands and exact comparison.

A text is a bag of five-word shingles, weighted by how often it holds them.
Two texts are near duplicates if the overlap of their bags (smaller counts
over larger counts, summed) is at least 0.8.

Each signature component is the earliest point of a Poisson process over the
bag's shingles and their weights, so two bags agree in a component with
exactly the probability of their overlap.  Points are drawn in the order of
time and only up to the moment when all components have one, which makes the
cost depend on the signature more than on the text.

Texts that agree in a whole band meet in a bucket.  There, all are compared
with one leader only.  That connects most near duplicates; texts that are still
apart from others of their bucket meet again by their rarest shingles, one of
which any two near duplicates share.  So texts that only have a common passage
no longer meet, however many they are.  Again all are compared with a leader,
a few times, and the pairs that no comparison has settled are compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardlens.llm.components import components
from boardlens.llm.shingles import mix, shingles
from boardlens.llm.tables import stored

WIDTH, SIMILAR = 5, 0.8
#: Texts of an overlap of 0.8 miss each other in all bands once in 10,000 times.
BANDS, BAND_ROWS = 30, 6
BLOCK = 512
#: Counters that tell rare shingles from common ones; shingles may share one.
CELLS = 1 << 20
#: Leaders that texts are compared with by their rarest shingles, before single pairs are.
ROUNDS = 2
_COLOUR = np.uint64(0xD6E8FEB86659FD93)


def _weight_steps(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Splits each weight's range into (0, 1], (1, 2], (2, 4], (4, 8]...: index of the shingle, low end and length."""
    index, low, length = [np.arange(len(counts))], [np.zeros(len(counts))], [np.ones(len(counts))]
    start = 1
    while len(own := np.flatnonzero(counts > start)):
        index.append(own)
        low.append(np.full(len(own), float(start)))
        length.append(np.full(len(own), float(start)))
        start *= 2
    return np.concatenate(index), np.concatenate(low), np.concatenate(length)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """A row of ``size`` times per bag; all infinite for an empty bag."""
    out = np.full((len(bags), size), np.inf)
    weights = np.array([counts.sum() for _, counts in bags], float)
    open_bags, horizon = np.flatnonzero(weights), (math.log(size) + 4) / np.maximum(weights, 1)
    while len(open_bags):
        hashes = np.concatenate([bags[i][0] for i in open_bags])
        counts = np.concatenate([bags[i][1] for i in open_bags])
        owner = np.repeat(open_bags, [len(bags[i][0]) for i in open_bags])
        index, low, length = _weight_steps(counts)
        state = mix(hashes[index] + low.astype(np.uint64) * _COLOUR)
        owner, counts, time = owner[index], counts[index], np.zeros(len(index))
        until = horizon[owner]
        while len(state):
            state = mix(state + _COLOUR)
            uniform = ((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
            time = time - np.log(uniform) / (size * length)
            near = time <= until
            state, owner, counts, time, until, low, length = (
                a[near] for a in (state, owner, counts, time, until, low, length))
            drawn = mix(state ^ _COLOUR)
            component = ((drawn >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
            height = low + length * ((drawn & np.uint64(0xFFFFFFFF)).astype(np.float64) / 2.0**32)
            counted = height < counts
            np.minimum.at(out.reshape(-1), owner[counted] * size + component[counted], time[counted])
        open_bags = open_bags[np.isinf(out[open_bags]).any(axis=1)]
        horizon[open_bags] *= 2
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band and text."""
    rows = signature.view(np.uint64).reshape(len(signature), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(BAND_ROWS):
        keys = mix(keys * _COLOUR + rows[:, :, i])
    return keys.astype(np.int64)


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.iloc[at:at + BLOCK]
            bags = [shingles(t, WIDTH) for t in part["text"]]
            sums = [[int((mix(h ^ salt) * c.astype(np.uint64)).sum().astype(np.int64)) for h, c in bags]
                    for salt in (np.uint64(0), _COLOUR)]
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "weight": [int(c.sum()) for _, c in bags],
                                "bag_1": sums[0], "bag_2": sums[1],
                                "bands": list(band_keys(signatures(bags, BANDS * BAND_ROWS)))})


Bag = tuple[np.ndarray, np.ndarray]


def overlap(a: Bag, b: Bag) -> float:
    """Weighted Jaccard similarity of two bags, not both empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(a[1][i], b[1][j]).sum())
    return common / (int(a[1].sum()) + int(b[1].sum()) - common)


@F.pandas_udf(T.DoubleType())
def _overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    out, last, bag = [], None, None
    for x, y in zip(a, b, strict=True):
        if x != last:  # rows come sorted by the first text's document
            last, bag = x, shingles(x, WIDTH)
        out.append(overlap(bag, shingles(y, WIDTH)))
    return pd.Series(out, dtype=float)


def _near(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) that are near duplicates."""
    left, right = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    compared = pairs.join(right, "b").join(left, "a").select("a", "b", _overlap("text_a", "text_b").alias("similarity"))
    return stored(compared, "compared").where(F.col("similarity") >= SIMILAR).select("a", "b")


def _close_weights(a: str, b: str) -> Column:
    """Whether weights allow the wanted overlap."""
    return F.least(a, b) >= SIMILAR * F.greatest(a, b)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` per row of ``docs``; the class is named by its smallest id.

    Documents are in one class if a chain of near duplicates connects them.
    Texts without words are alone in their class.  Rows that repeat an id
    are one document.  A null id has a null class.
    """
    described = stored(docs.select("doc_id", "text").mapInPandas(
        _describe, "doc_id long, weight long, bag_1 long, bag_2 long, bands array<long>"), "signatures")
    bags = described.where("weight > 0 AND doc_id IS NOT NULL")
    firsts = (bags.groupBy("bag_1", "bag_2")
              .agg(F.min(F.struct("doc_id", "weight", "bands")).alias("first")).select("bag_1", "bag_2", "first.*"))
    first_of = firsts.select("bag_1", "bag_2", F.col("doc_id").alias("first_id"))

    entries = stored(firsts.select("doc_id", "weight", F.explode("bands").alias("bucket")), "buckets")
    leaders = (entries.groupBy("bucket").agg(F.min(F.struct("doc_id", "weight")).alias("leader"), F.count("*").alias("n"))
               .where("n > 1").select("bucket", F.col("leader.doc_id").alias("leader"), F.col("leader.weight").alias("leader_weight")))
    met = stored(entries.join(leaders, "bucket"), "met")
    texts = stored(docs.select("doc_id", "text").join(met.select("doc_id").distinct(), "doc_id", "left_semi"), "met-texts")

    with_leader = met.where((F.col("doc_id") != F.col("leader")) & _close_weights("weight", "leader_weight"))
    links = _near(with_leader.select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct(), texts)
    links = links.union(_other_links(texts, met.where("doc_id != leader").select("bucket", "doc_id"), components(links)))
    same_id = bags.join(first_of, ["bag_1", "bag_2"]).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    roots = components(links.union(same_id))
    return (described.select("doc_id").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("root", "doc_id").alias("class_id")))


def _tokens(text: str) -> np.ndarray:
    """One hash per shingle and repetition, so that overlaps of bags are those of sets."""
    hashes, counts = shingles(text, WIDTH)
    starts = np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(hashes, counts) + (np.arange(len(starts)) - starts).astype(np.uint64) * _COLOUR)


def _cell(tokens: np.ndarray) -> np.ndarray:
    return (tokens % np.uint64(CELLS)).astype(np.int64)


def _count_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(CELLS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            np.add.at(total, _cell(_tokens(text)), 1)
    held = np.flatnonzero(total)
    yield pd.DataFrame({"cell": held, "n": total[held]})


def _rarest(common: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Gives each text's rarest tokens: so many that near duplicates share the first of all that they have in common.

    ``rest`` counts the token and all that follow in the order of rarity.
    """
    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                tokens = _tokens(text)
                held, weight = common[_cell(tokens)], len(tokens)
                order = np.lexsort((tokens, held))[:weight - math.ceil(SIMILAR * weight - 1e-9) + 1]
                shared = np.flatnonzero(held[order] > 1)  # nobody else has the others
                yield pd.DataFrame({"bucket": tokens[order[shared]].astype(np.int64), "doc_id": doc_id, "weight": weight, "rest": weight - shared})

    return rarest


def _placed(rows: DataFrame, roots: list[DataFrame]) -> DataFrame:
    """``rows`` with the ``root`` of each document, found through one table of components after the other."""
    rows = rows.withColumn("root", F.col("doc_id"))
    for moved in roots:
        rows = (rows.join(moved.select(F.col("node").alias("root"), F.col("root").alias("_to")), "root", "left")
                .withColumn("root", F.coalesce("_to", "root")).drop("_to"))
    return rows


def _apart(placed: DataFrame) -> DataFrame:
    """Rows of the buckets whose documents are not all connected."""
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("r1"), F.max("root").alias("r2")).where("r1 != r2").select("bucket")
    return placed.join(mixed, "bucket")


def _other_links(texts: DataFrame, met: DataFrame, roots: DataFrame) -> DataFrame:
    """Near duplicates within buckets that are not connected yet, apart from those of a leader."""
    open_texts = stored(texts.join(_apart(_placed(met, [roots])).select("doc_id").distinct(), "doc_id", "left_semi"), "open-texts")
    counts = open_texts.select("text").mapInPandas(_count_tokens, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells, common = counts.where("n > 1").toArrow(), np.ones(CELLS, np.int32)
    common[cells["cell"].to_numpy()] = np.minimum(cells["n"].to_numpy(), 2**31 - 1)
    groups = stored(open_texts.mapInPandas(_rarest(common), "bucket long, doc_id long, weight long, rest long"), "rarest")
    found, known = [], [roots]
    for _ in range(ROUNDS if not groups.isEmpty() else 0):
        placed = _placed(groups, known)
        # the text with the fewest rare shingles of its own is like most others
        own = (F.lit(1) - F.col("rest") / F.col("weight")).alias("own")
        leaders = (placed.groupBy("bucket").agg(F.min(F.struct(own, "weight", "doc_id", "root")).alias("leader"), F.min("weight").alias("lightest"),
                                                F.min("root").alias("r1"), F.max("root").alias("r2")).where("r1 != r2"))
        # what a text has left to share must do for the lightest text at least
        placed = stored(placed.join(leaders, "bucket").where(_enough(F.col("rest"), F.col("weight") + F.col("lightest"))), "led")
        if placed.isEmpty():
            break
        new = _near(placed.where("root != leader.root").select(F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct(), texts)
        ends = [_placed(new.select(F.col(c).alias("doc_id"), "a", "b"), known).select("a", "b", F.col("root").alias(f"root_{c}")) for c in "ab"]
        known.append(components(ends[0].join(ends[1], ["a", "b"]).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))))
        found.append(new)
        groups = placed.where("doc_id != leader.doc_id").select("bucket", "doc_id", "weight", "rest")
    left = stored(_apart(_placed(groups, known)), "unsettled")
    right = left.select("bucket", *[F.col(c).alias(f"{c}_1") for c in ("doc_id", "weight", "rest", "root")])
    pairs = left.join(right, "bucket").where((F.col("doc_id") < F.col("doc_id_1")) & (F.col("root") != F.col("root_1"))
                                             & _enough(F.least("rest", "rest_1"), F.col("weight") + F.col("weight_1")))
    links = _near(pairs.select(F.col("doc_id").alias("a"), F.col("doc_id_1").alias("b")).distinct(), texts)
    for new in found:
        links = links.union(new)
    return links


def _enough(shared: Column, weights: Column) -> Column:
    """Whether so many shared shingles can make two texts of these weights near duplicates."""
    return shared >= SIMILAR / (1 + SIMILAR) * weights - 1e-6
