"""Ranked lexical search over every document, pruned by bit-sliced signatures.

Each document has a Bloom signature of its terms and of how often it holds
them.  The signatures of a block of documents lie in slices: one bitmap over
the documents per signature bit.  The intersection of a term's slices marks
every document that may hold the term, so summing weights over slices bounds
all scores of the block from above.  Documents whose bound cannot reach the
best scores known so far are left out; all others are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardlens.llm.shingles import mix
from boardlens.llm.tables import stored
from boardlens.llm.terms import batches, read_in_blocks, terms_of

#: Bits of a signature, and how many each entry sets.
BITS, PROBES = 2048, 3
#: A term's entries say that it occurs at least so often.
LEVELS = (1, 2, 4, 8)
#: Characters of documents that are read together, and of queries that are searched together.
TEXT_CHARS, QUERY_CHARS = 1 << 22, 1 << 20
#: Cells of the table of bounds of one block (query terms by documents).
BOUND_CELLS = 1 << 22

COUNTED = "n_terms long, terms array<int>, counts array<int>"
FOUND = "query int, doc_id long, score long"


class Queries:
    """Terms of some query texts, numbered, with how often each query holds them."""

    def __init__(self, texts: list[str]) -> None:
        hashes, owner = terms_of(texts)
        self.vocabulary, term = np.unique(hashes, return_inverse=True)
        pairs, repeats = np.unique(owner * max(len(self.vocabulary), 1) + term, return_counts=True)
        owner, term = np.divmod(pairs, max(len(self.vocabulary), 1))
        cuts = np.searchsorted(owner, np.arange(1, len(texts)))
        self.terms, self.repeats = (np.split(a, cuts) if texts else [] for a in (term, repeats))


def count_terms(texts: list[str], vocabulary: np.ndarray) -> pd.DataFrame:
    """Each text's number of terms, and those of the vocabulary with how often it holds them."""
    hashes, owner = terms_of(texts)
    at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
    known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
    pairs, counts = np.unique(owner[known] * max(len(vocabulary), 1) + at[known], return_counts=True)
    holder, term = np.divmod(pairs, max(len(vocabulary), 1))
    cuts = np.searchsorted(holder, np.arange(1, len(texts)))
    return pd.DataFrame({"n_terms": np.bincount(owner, minlength=len(texts)),
                         "terms": np.split(term.astype(np.int32), cuts)[:len(texts)],
                         "counts": np.split(counts.astype(np.int32), cuts)[:len(texts)]})


def weight(n_docs: int, n_holding: int) -> int:
    """What a term adds at most, in thousandths: more the fewer documents hold it."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


def saturated(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Share of a term's weight that ``count`` occurrences earn, in millionths; ``damping`` grows with the document."""
    return 1_000_000_000 * count // (1000 * count + 8 * damping)


class Block:
    """Documents with their term counts and the slices of their signatures."""

    def __init__(self, ids: np.ndarray, damping: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], n_terms: int) -> None:
        self.ids, self.damping, self.n_terms = ids, damping, n_terms
        row, term, count = np.repeat(np.arange(len(ids)), [len(t) for t in terms]), np.concatenate(terms), np.concatenate(counts)
        self.keys, self.counts = row * n_terms + term, count.astype(np.int64)
        bits = np.zeros((BITS, len(ids)), bool)
        for level, least in enumerate(LEVELS):
            enough = count >= least
            for bit in _bits(term[enough], level):
                bits[bit, row[enough]] = True
        self.slices = np.packbits(bits, axis=1)

    def bounds(self) -> np.ndarray:
        """Per query term and document, the most that :func:`saturated` can be."""
        out, may_hold = np.zeros((self.n_terms, len(self.ids))), None
        most = [saturated(np.int64(above - 1), self.damping) for above in LEVELS[1:]] + [np.full(len(self.ids), 1_000_000)]
        before = np.zeros(len(self.ids), np.int64)
        for level, top in enumerate(most):
            first, *others = _bits(np.arange(self.n_terms), level)
            held = self.slices[first]
            for bit in others:
                held &= self.slices[bit]
            may_hold = held if may_hold is None else may_hold & held  # who holds a term often also holds it less often
            out += np.unpackbits(may_hold, axis=1, count=len(self.ids)) * (top - before)
            before = top
        return out

    def scores(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some of the documents."""
        wanted = rows[:, None] * self.n_terms + terms
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        count = np.where(self.keys[at] == wanted, self.counts[at], 0)
        return (weights * saturated(count, self.damping[rows, None])).sum(axis=1)


def _bits(terms: np.ndarray, level: int) -> list[np.ndarray]:
    """Signature bits of terms that occur at least as often as a level says."""
    state, out = mix(terms.astype(np.uint64) * np.uint64(len(LEVELS)) + np.uint64(level + 1)), []
    for _ in range(PROBES):
        out.append((state >> np.uint64(32)).astype(np.int64) % BITS)
        state = mix(state)
    return out


class Best:
    """The ``k`` best documents of each query so far."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.k, self.found = k, [(np.empty(0, np.int64), np.empty(0, np.int64))] * n_queries

    def least(self, query: int) -> int:
        """The score that a document needs."""
        scores = self.found[query][0]
        return max(int(scores[-1]), 1) if len(scores) == self.k else 1

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        own_scores, own_ids = self.found[query]
        scores, ids = np.append(own_scores, scores[scores > 0]), np.append(own_ids, ids[scores > 0])
        order = np.lexsort((ids, -scores))[:self.k]
        self.found[query] = scores[order], ids[order]


def search_block(block: Block, queries: Queries, weights: np.ndarray, best: Best) -> None:
    """Adds the block's documents to each query's best."""
    most = block.bounds()
    for query, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats, strict=True)):
        own = weights[terms] * repeats
        bound = own @ most[terms]
        rows = np.flatnonzero(bound >= best.least(query))
        if len(rows) > best.k:  # the most promising ones first: their scores rule out others
            rows = rows[np.argpartition(-bound[rows], best.k)]
            best.add(query, block.scores(rows[:best.k], terms, own), block.ids[rows[:best.k]])
            rows = rows[best.k:][bound[rows[best.k:]] >= best.least(query)]
        if len(rows):
            best.add(query, block.scores(rows, terms, own), block.ids[rows])


def _counter(vocabulary: np.ndarray):
    @F.pandas_udf(COUNTED)
    def count(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        return pd.concat([count_terms(texts.iloc[part].tolist(), vocabulary) for part in batches(texts, TEXT_CHARS)] or
                         [count_terms([], vocabulary)], ignore_index=True)

    return count


def _searcher(queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    rows = max(64, BOUND_CELLS // max(len(weights), 1))

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(len(queries.terms), k)
        for part in parts:
            for at in range(0, len(part), rows):
                own = part.iloc[at:at + rows]
                damping = 25 + 75 * own["n_terms"].to_numpy() * n_docs // n_terms
                search_block(Block(own["doc_id"].to_numpy(), damping, list(own["terms"]), list(own["counts"]), len(weights)),
                             queries, weights, best)
        for query, (scores, ids) in enumerate(best.found):
            if len(ids):
                yield pd.DataFrame({"query": query, "doc_id": ids, "score": scores})

    return search


def _search(docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """``query, doc_id, score`` of some query texts: the best of every task."""
    queries = Queries(texts)
    counted = stored(docs.select("doc_id", _counter(queries.vocabulary)("text").alias("_")).select("doc_id", "_.*"), "term-counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([weight(n_docs, holding.get(t, 0)) for t in range(len(queries.vocabulary))], np.int64)
    return (counted.where("doc_id IS NOT NULL AND size(terms) > 0")
            .mapInPandas(_searcher(queries, weights, n_docs, max(n_terms, 1), k), FOUND))


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each query (``item_id, text``).

    A term adds its weight, the more the rarer it is, times a share that grows
    with its occurrences and shrinks with the document's length.  A query's
    repeated terms count as often.  Only scores above 0 are returned; equal
    scores go by ascending ``doc_id``.  Null and empty texts match nothing,
    and documents without an id are counted but not returned.  Queries are
    answered in blocks of bounded size, each against every document; rows that
    repeat an id are documents, and queries, of their own.
    """
    spark, results, schema = docs.sparkSession, [], queries.select("item_id").schema
    for rows in read_in_blocks(queries.where("text IS NOT NULL").select("item_id", "text"), QUERY_CHARS):
        found = _search(docs, [r.text for r in rows], k)
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        results.append(ranked.join(_names(spark, rows, schema[0].dataType.simpleString()), "query"))
    out = results[0] if results else spark.createDataFrame([], f"item_id {schema[0].dataType.simpleString()}, {FOUND}, rank int")
    for more in results[1:]:
        out = out.union(more)
    return out.select("item_id", "rank", "doc_id", "score")


def _names(spark: SparkSession, rows: list, kind: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query int, item_id {kind}"))
