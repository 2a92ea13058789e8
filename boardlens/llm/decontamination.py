"""Removes documents that repeat passages of test texts, found through suffix arrays.

The words of a few documents at a time form a shard.  Its suffix array lists
the places in a shard by the words that follow them, so every test suffix finds
all its occurrences by binary search, word after word: after ten words a
passage counts as leaked, and the search goes on to where the match ends.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.llm.terms import batches, read_in_blocks, terms_of

#: Words in a row that make a leak; a shorter test must occur as a whole.
WINDOW = 10
#: Characters of documents in a shard, and of tests that are searched together.
SHARD_CHARS, TEST_CHARS = 1 << 22, 1 << 23

FOUND = ("n_words long, n_hit long, longest int, items array<string>, "
         "passages array<struct<start: int, end: int>>")


class Suffixes:
    """The starts of all windows of some tests, as numbered words."""

    def __init__(self, names: list[str], texts: list[str]) -> None:
        hashes, owner = terms_of(texts)
        self.vocabulary, words = np.unique(hashes, return_inverse=True)
        ends = np.searchsorted(owner, np.arange(len(texts)), side="right")
        lengths = np.diff(ends, prepend=0)
        window = np.minimum(WINDOW, lengths)[owner]
        starts = np.arange(len(words))
        whole = starts + window <= ends[owner]
        self.names, self.words = np.array(names, object), words + 1  # 0 is any other word
        self.starts, self.window, self.ends, self.item = starts[whole], window[whole], ends[owner][whole], owner[whole]
        self.longest, self.shortest = int(lengths.max(initial=0)), int(window.min(initial=WINDOW))

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words by their hashes, 0 for those that no test has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of the words that follow, as far as ``depth`` words matter.

    Ranks by one word become ranks by two, four and so on.  ``words`` must end in ``depth`` zeros.
    """
    rank, known = words, 1
    while known < depth:
        after = np.concatenate((rank[known:], np.zeros(known, rank.dtype)))
        different, rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)
        if len(different) == len(words):
            break
        known *= 2
    return np.argsort(rank, kind="stable")


def _first(values: Callable[[np.ndarray], np.ndarray], low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Binary search in many ranges at once: the first place whose value is at least the wanted one."""
    low, high = low.copy(), high.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        less = values(middle) < wanted[open_]
        low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
    return low


def occurrences(tests: Suffixes, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where tests occur in a shard's numbered words.

    Returns the longest match that begins at each place (0 for none of a
    window's length), and pairs of a place and a test whose window begins there.
    """
    padded = np.concatenate((words, np.zeros(tests.longest + 1, words.dtype)))
    order = suffix_array(padded, tests.longest)
    low, high = np.zeros(len(tests.starts), np.int64), np.full(len(tests.starts), len(order))
    longest, places, items = np.zeros(len(padded), np.int64), [], []
    live = np.arange(len(low))
    for depth in range(tests.longest):
        live = live[tests.starts[live] + depth < tests.ends[live]]
        wanted = tests.words[tests.starts[live] + depth]
        word = lambda at, depth=depth: padded[order[at] + depth]
        begin = _first(word, low[live], high[live], wanted)
        low[live], high[live] = begin, _first(word, begin, high[live], wanted + 1)
        live = live[low[live] < high[live]]
        if not len(live):
            break
        full = live[tests.window[live] <= depth + 1]
        change = np.zeros(len(order) + 1, np.int64)
        np.add.at(change, low[full], 1)
        np.add.at(change, high[full], -1)
        longest[order[np.cumsum(change[:-1]) > 0]] = depth + 1
        # a test that repeats a window finds the same range again
        begun = live[tests.window[live] == depth + 1]
        if not len(begun):
            continue
        found = np.unique(np.stack([tests.item[begun], low[begun], high[begun]]), axis=1)
        sizes = found[2] - found[1]
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        places.append(order[np.repeat(found[1], sizes) + inside])
        items.append(np.repeat(found[0], sizes))
    none = [np.empty(0, np.int64)]
    return longest[:len(words)], np.concatenate(places or none), np.concatenate(items or none)


def search_shard(tests: Suffixes, texts: list[str]) -> pd.DataFrame:
    """What of the tests each text repeats (see :func:`find_leaks`)."""
    hashes, owner = terms_of(texts)
    n_words, numbers = np.bincount(owner, minlength=len(texts)), tests.numbered(hashes)
    # A match lies in a stretch of words that tests have; the rest needs no place in the suffix array.
    edges = np.flatnonzero(np.diff((numbers > 0).astype(np.int8), prepend=0, append=0))
    begins, ends = edges[::2], edges[1::2]
    opening = np.diff(owner, prepend=-1) > 0  # stretches end with their text
    bounds = np.union1d(begins, np.flatnonzero(opening & (numbers > 0)))
    stops = np.minimum(np.append(bounds[1:], len(numbers)), ends[np.searchsorted(begins, bounds, side="right") - 1])
    long = stops - bounds >= tests.shortest
    bounds, sizes = bounds[long], (stops - bounds)[long]
    shift = np.cumsum(sizes + 1) - sizes - 1  # a zero follows each stretch
    source = np.repeat(bounds - shift, sizes + 1) + np.arange((sizes + 1).sum())
    words = numbers[np.minimum(source, max(len(numbers) - 1, 0))] if len(source) else source
    words[shift + sizes] = 0
    longest, places, items = occurrences(tests, words)

    hit = np.flatnonzero(longest)
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, source[hit], 1)
    np.add.at(change, source[hit] + longest[hit], -1)
    covered = np.cumsum(change[:-1]) > 0
    best = np.zeros(len(texts), np.int64)
    np.maximum.at(best, owner[source[hit]], longest[hit])

    first = np.cumsum(n_words) - n_words
    begun = covered & (opening | ~np.concatenate(([False], covered))[:-1])
    opens = np.flatnonzero(begun)
    closes = np.flatnonzero(covered & np.concatenate((begun | ~covered, [True]))[1:]) + 1
    passages = [[] for _ in texts]
    for text, a, b in zip(owner[opens], opens, closes, strict=True):
        passages[text].append({"start": int(a - first[text]), "end": int(b - first[text])})
    named = [[] for _ in texts]
    for text, item in zip(*np.divmod(np.unique(owner[source[places]] * len(tests.names) + items), max(len(tests.names), 1)), strict=True):
        named[text].append(tests.names[item])
    return pd.DataFrame({"n_words": n_words, "n_hit": np.bincount(owner[covered], minlength=len(texts)), "longest": best,
                         "items": [sorted(set(n)) for n in named], "passages": passages})


def _search(tests: Suffixes) -> Callable[[str], Column]:
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        return pd.concat([search_shard(tests, texts.iloc[part].tolist()) for part in batches(texts, SHARD_CHARS)] or
                         [search_shard(tests, [])], ignore_index=True)

    return search


def find_leaks(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """``docs`` with what each text repeats of ``tests`` (``item_id, text``).

    Adds ``n_words``; ``n_hit``, the words in leaked passages; ``longest``, the
    most words that follow each other as in one test; ``items``, the tests
    with a leaked window, sorted as texts; ``passages``, the leaked stretches by their
    first word and the word after their last.  Columns of these names are
    replaced.  A null or empty text has no words, and a test without words
    leaks nothing.  Tests that share an id are one; a null id reads "".
    Tests are searched in blocks of bounded size, against every document.
    """
    added = [part.split()[0] for part in ("n_words", "n_hit", "longest", "items", "passages")]
    columns = [c for c in docs.columns if c not in added]
    usable = tests.where("text IS NOT NULL").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    blocks = [_search(Suffixes([r.item_id for r in rows], [r.text for r in rows]))
              for rows in read_in_blocks(usable, TEST_CHARS)] or [_search(Suffixes([], []))]
    names = [f"_leaks_{i}" for i in range(len(blocks))]
    found = docs.select(*columns, *[search("text").alias(name) for search, name in zip(blocks, names, strict=True)])
    if len(blocks) == 1:
        return found.select(*columns, f"{names[0]}.*")
    together = F.flatten(F.array(*[F.col(n)["passages"] for n in names]))
    return found.select(*columns, F.col(names[0])["n_words"].alias("n_words"), _merged(together).alias("passages"),
                        F.greatest(*[F.col(n)["longest"] for n in names]).alias("longest"),
                        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names])))).alias("items")
                        ).withColumn("n_hit", F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
                                     ).select(*columns, *added)


def _merged(passages: Column) -> Column:
    """Stretches in order, those that overlap or touch as one."""
    none = F.array().cast("array<struct<start: int, end: int>>")

    def add(done: Column, p: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], p["end"]).alias("end"))
        return F.when(last["end"] >= p["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
                      ).otherwise(F.concat(done, F.array(p)))

    return F.aggregate(F.array_sort(passages), none, add)


def remove_leaked(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """``docs`` without those that hold a leaked passage."""
    found = find_leaks(docs.select(F.struct("*").alias("_doc"), "text"), tests)
    return found.where("n_hit = 0").select("_doc.*")
