"""SentencePiece encoding and decoding with an existing model file.

Words of a batch are sorted into the trie they form: every prefix has one
forward state, shared by all words that begin with it, and the states of one
depth follow from those above them.

For a unigram model the state is the best-scoring segmentation of the prefix.
For a BPE model the best score doesn't give the model's ids; there the state
is the last piece of the prefix's own encoding, which is the one piece that
merging leaves apart from the piece before it.  Ids equal those of the
SentencePiece library for both kinds.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardlens.llm.shingles import powers_for

MARK = "▁"
#: Words, up to a length, that a worker remembers before it starts anew: about 20 MB.
MOST_WORDS, LONGEST_WORD = 100_000, 40
#: Texts encoded together.
BLOCK = 300
#: So few choices are made one by one.
FEW = 6
#: Added to the lowest score for a character that has no piece, as the library does.
UNKNOWN_PENALTY = 10.0
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6
_SPREAD = 0x9E3779B97F4A7C15

#: Id and score.
Piece = tuple[int, float]


def read_model(path: str) -> dict:
    """The model as plain values, with room for what workers remember.

    The model must add a leading space, keep all others, and have no piece
    with a space after another character, as usual for models with byte
    fallback.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    model.ParseFromString(Path(path).read_bytes())
    rules = model.normalizer_spec
    pieces = {p.piece.replace(MARK, " "): (i, p.score) for i, p in enumerate(model.pieces) if p.type == _NORMAL}
    if (rules.precompiled_charsmap or not rules.add_dummy_prefix or rules.remove_extra_whitespaces
            or any(" " in p.lstrip(" ") or "\n" in p for p in pieces)):
        raise ValueError(f"{path}: only models that keep texts as they are and words apart are supported")
    codes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
    plain = [bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE else p.piece.replace(MARK, " ").encode()
             if p.type == _NORMAL else b"" for p in model.pieces]
    bpe = model.trainer_spec.model_type == 2
    texts, values = [p.piece.replace(MARK, " ") for p in model.pieces], [p.score for p in model.pieces]
    values.append(min((score for _, score in pieces.values()), default=0.0) - UNKNOWN_PENALTY)
    return {"pieces": pieces, "halves": last_merges(pieces) if bpe else {}, "bytes": codes, "plain": plain, "bpe": bpe,
            "unknown": next(i for i, p in enumerate(model.pieces) if p.type == _UNKNOWN), "words": {},
            "apart": None,
            "hashes": piece_hashes(pieces), "texts": texts, "scores": np.array(values)}


def merged(text: str, pieces: dict[str, Piece]) -> list[str]:
    """BPE as defined: the best-scoring neighbours join, the leftmost of equals, until none can."""
    parts = list(text)
    while True:
        joined = [(-pieces[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in pieces]
        if not joined:
            return parts
        _, i = min(joined)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


def last_merges(pieces: dict[str, Piece]) -> dict[str, tuple[str, str]]:
    """The two parts that pieces are merged from.

    Left out are pieces that merging never gives, and those that score as well as a part of theirs (such as
    long runs of spaces), as scores don't tell the order of their merges.
    """
    halves = {}
    for text in sorted((p for p in pieces if len(p) > 1), key=len):
        own = pieces.pop(text)
        parts = merged(text, pieces)
        pieces[text] = own
        if len(parts) == 2 and all(len(part) == 1 or part in halves and pieces[part][1] > own[1] for part in parts):
            halves[text] = (parts[0], parts[1])
    return halves


def stays_apart(left: str, right: str, pieces: dict[str, Piece], halves: dict[str, tuple[str, str]]) -> bool:
    """Whether merging ``left + right`` gives these two pieces.

    Goes back in time from the finished pieces, undoing the later merge first.  At no time may the parts
    that touch have joined before one of them grew; of equal merges, the one further left comes first.
    """
    grew, on_the_right = -math.inf, False
    while True:
        joined = pieces.get(left + right)
        if joined and (joined[1] > grew or joined[1] == grew and on_the_right):
            return False
        since = [pieces[part][1] if len(part) > 1 else math.inf for part in (left, right)]
        if since[0] < since[1]:
            grew, on_the_right, left = since[0], False, halves[left][1]
        elif len(right) > 1:
            grew, on_the_right, right = since[1], True, halves[right][0]
        else:
            return True


def _prefix_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Sums whose differences are hashes of substrings, and the factors that make them the same at every place."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    powers, inverse = powers_for(len(codes) + 1)
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * powers[:len(codes)]))), inverse[:len(codes) + 1]


def _marks(hashes: np.ndarray) -> np.ndarray:
    """Places of hashes in a table of marks."""
    return (hashes * np.uint64(_SPREAD) >> np.uint64(44)).astype(np.int64)


def piece_hashes(pieces: dict[str, Piece]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Sorted hashes of all pieces, their ids, a table of marks that most other hashes miss, and the longest length."""
    hashes = np.array([int(_prefix_hashes(p)[0][-1]) for p in pieces], np.uint64)
    order, marked = np.argsort(hashes), np.zeros(1 << 20, bool)
    marked[_marks(hashes)] = True
    return hashes[order], np.array([p[0] for p in pieces.values()])[order], marked, max(map(len, pieces), default=0)


class Encoder:
    """Splits words, which start with the space before them, into pieces.

    Sorted words form a trie: equal prefixes are one node with one forward
    state.  All nodes of a depth are decided at once, from those above them.
    """

    def __init__(self, model: dict) -> None:
        if model["apart"] is None:  # pairs of pieces; a new one takes an old one's place
            model["apart"] = np.full(1 << 20, np.iinfo(np.int64).min), np.zeros(1 << 20, bool)
        self.pieces, self.apart, self.model = model["pieces"], model["apart"], model
        self.hashes, self.ids, self.marked, self.longest = model["hashes"]
        self.texts, self.scores = model["texts"], model["scores"]
        self.spelled = len(self.texts)  # larger ids stand for characters without a piece

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and their ids."""
        likely = np.flatnonzero(self.marked[_marks(hashes)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        right = self.hashes[at] == hashes[likely]
        return likely[right], self.ids[at[right]]

    def _text(self, piece: int) -> str:
        return "" if piece < 0 else self.texts[piece] if piece < self.spelled else chr(piece - self.spelled)

    def _stays_apart(self, pair: int) -> bool:
        """Whether merging the texts of two pieces in a row gives these pieces."""
        halves, texts = self.model["halves"], (self._text(pair >> 21), self._text(pair & 0x1FFFFF))
        if all(len(part) <= 1 or part in halves for part in texts):
            return not texts[0] or stays_apart(*texts, self.pieces, halves)
        return merged("".join(texts), self.pieces) == [part for part in texts if part]

    def _apart(self, pairs: np.ndarray) -> np.ndarray:
        """Which pairs of pieces merging leaves as they are."""
        known, values = self.apart
        place = _marks(pairs.astype(np.uint64))
        out = values[place]
        if len(missing := np.flatnonzero(known[place] != pairs)):
            new, which = np.unique(pairs[missing], return_inverse=True)
            found, place = np.array([self._stays_apart(pair) for pair in new.tolist()]), _marks(new.astype(np.uint64))
            known[place], values[place] = new, found
            out[missing] = found[which]
        return out

    def split(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each word, packed."""
        words = sorted(words)
        if not words:
            return {}
        text = "".join(words)
        sums, inverse = _prefix_hashes(text)
        lengths = np.array([len(w) for w in words])
        ends = np.cumsum(lengths)
        begins = np.repeat(ends - lengths, lengths)
        depth = np.arange(len(text)) - begins + 1
        # a prefix is new unless the word before begins with it, too
        prefix = (sums[1:] - sums[begins]) * inverse[begins]
        above = np.arange(len(text)) - np.repeat(np.concatenate(([0], lengths[:-1])), lengths)
        new = (depth > np.repeat(np.concatenate(([0], lengths[:-1])), lengths)) | (prefix[above] != prefix)
        order = np.argsort(depth.astype(np.uint16) if lengths.max() < 1 << 16 else depth, kind="stable")
        node = np.empty(len(text), np.int64)
        node[order] = np.cumsum(new[order])  # by depth; 0 is the root
        first = order[new[order]]

        # every piece that ends at a node, with the node where it begins
        at, start, piece = [np.arange(len(first))], [np.where(depth[first] > 1, node[first - 1], 0)], [
            self.spelled + np.frombuffer(text.encode("utf-32-le"), np.uint32)[first].astype(np.int64)]
        for length in range(1, min(self.longest, int(depth.max())) + 1):
            own = np.arange(np.searchsorted(depth[first], length), len(first))
            low = first[own] + 1 - length
            found, ids = self._find((sums[first[own] + 1] - sums[low]) * inverse[low])
            if length == 1:
                piece[0][own[found]] = ids
            else:
                at.append(own[found])
                start.append(np.where(depth[first[own[found]]] > length, node[low[found] - 1], 0))
                piece.append(ids)
        at, start, piece = np.concatenate(at), np.concatenate(start), np.concatenate(piece)
        order = np.lexsort((start, at))  # longest pieces first
        return dict(zip(words, self._packed(*self._states(at[order] + 1, start[order], piece[order], depth[first]), node[ends - 1]), strict=True))

    def _states(self, at: np.ndarray, start: np.ndarray, piece: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per node, the last piece of the best way to it and the node where that piece begins."""
        last, origin, score = np.full(len(depth) + 1, -1), np.zeros(len(depth) + 1, np.int64), np.zeros(len(depth) + 1)
        edges = np.searchsorted(depth[at - 1], np.arange(1, int(depth[-1]) + 2)).tolist()
        for a, b in zip(edges, edges[1:], strict=False):
            if self.model["bpe"] and b - a <= FEW:  # deep down, only a long word is left
                for node, before, own in zip(at[a:b].tolist(), start[a:b].tolist(), piece[a:b].tolist(), strict=True):
                    if last[node] < 0 and self._is_apart(int(last[before]) << 21 | own):
                        last[node], origin[node] = own, before
            elif self.model["bpe"]:  # one piece is right, the longest being the likeliest
                choice = a + np.flatnonzero(np.diff(at[a:b], prepend=0))
                while len(choice):
                    right = self._apart(last[start[choice]] << 21 | piece[choice])
                    found, choice = choice[right], choice[~right] + 1
                    last[at[found]], origin[at[found]] = piece[found], start[found]
            else:
                sums = score[start[a:b]] + self.scores[np.minimum(piece[a:b], self.spelled)]
                best = np.lexsort((-sums, at[a:b]))[np.flatnonzero(np.diff(at[a:b], prepend=0))]  # the longest of equals
                nodes, chosen = at[a + best], a + best
                last[nodes], origin[nodes], score[nodes] = piece[chosen], start[chosen], sums[best]
        return last, origin

    def _is_apart(self, pair: int) -> bool:
        known, values = self.apart
        place = (pair * _SPREAD & 0xFFFFFFFFFFFFFFFF) >> 44
        if known[place] != pair:
            known[place], values[place] = pair, self._stays_apart(pair)
        return values[place]

    def _packed(self, last: np.ndarray, origin: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Ids on the way to each end."""
        place, word, pieces, words = ends, np.arange(len(ends)), [], []
        while len(place):
            pieces.append(last[place])
            words.append(word)
            place = origin[place]
            word, place = word[place > 0], place[place > 0]
        pieces, words = np.concatenate(pieces[::-1]), np.concatenate(words[::-1])
        order = np.argsort(words, kind="stable")
        pieces, words = pieces[order], words[order]
        if (odd := pieces >= self.spelled).any():
            characters, which = np.unique(pieces[odd], return_inverse=True)
            own = [[self.model["bytes"].get(b, self.model["unknown"]) for b in chr(c - self.spelled).encode()] for c in characters.tolist()]
            widths = np.ones(len(pieces), np.int64)
            widths[odd] = np.array([len(ids) for ids in own])[which]
            pieces, words, odd = (np.repeat(a, widths) for a in (pieces, words, odd))
            pieces[odd] = [i for c in which.tolist() for i in own[c]]
        packed, cuts = pieces.astype(np.int32).tobytes(), (4 * np.searchsorted(words, np.arange(len(ends) + 1))).tolist()
        return (packed[a:b] for a, b in zip(cuts, cuts[1:], strict=False))


_WORD = re.compile(" *[^ \n]+| +|\n")


def encode(texts: Iterable[str | None], model: dict) -> list[np.ndarray | None]:
    """Ids of each text; none for an empty one, null for null."""
    encoder, words = Encoder(model), model["words"]
    parted = [None if t is None else _WORD.findall(f" {t}".replace(MARK, " ")) if t else [] for t in texts]
    if len(words) > MOST_WORDS:
        words.clear()
    new = encoder.split({w for m in parted if m for w in m} - words.keys())
    words.update(new)
    ids = [None if m is None else np.frombuffer(b"".join(map(words.__getitem__, m)), np.int32) for m in parted]
    for word in new:
        if len(word) > LONGEST_WORD:
            del words[word]
    return ids


def decode(ids: Iterable[int], model: dict) -> str:
    """The text of ids; a mark in the original comes back as the space it stands for."""
    return b"".join(map(model["plain"].__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``pieces`` (the ids of its text) and ``restored`` (whether they decode to the text) instead of ``text``.

    The model file is read once, here.  An empty text has no pieces; a null
    text has null ones, and counts as restored.  Texts go through a worker in
    small blocks, so its memory depends on the longest text and not on the
    table; what it learns about words stays beside its copy of the model.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(path))
    columns = [c for c in docs.columns if c not in ("text", "pieces", "restored")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, BLOCK) for at in range(0, len(batch), BLOCK)):
                texts = part.column("text").to_pylist()
                ids = encode(texts, model.value)
                restored = [i is None or decode(i.tolist(), model.value) == t for i, t in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in columns], pa.array(ids, pa.list_(pa.int32())), pa.array(restored)],
                                                 names=[*columns, "pieces", "restored"])

    schema = T.StructType([docs.schema[c] for c in columns]).add("pieces", T.ArrayType(T.IntegerType())).add("restored", T.BooleanType())
    return docs.select(*columns, "text").mapInArrow(encoded, schema)


def decoder(sc: SparkContext, path: str) -> Callable[[Column | str], Column]:
    """A column function that turns ids back into texts."""
    model = sc.broadcast(read_model(path))

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else decode(x.tolist(), model.value))

    return decoded
