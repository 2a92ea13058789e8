"""Terms of many texts at once: runs of letters and digits, with A-Z lower-cased.

Every character beyond ASCII counts as a letter.  Terms are given as 64-bit
hashes, equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from boardlens.llm.shingles import hash_runs

#: Bytes whose terms are hashed together, so that memory doesn't grow with a text.
PIECE = 1 << 20

_FOLDED = np.zeros(256, np.uint8)
_FOLDED[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_FOLDED[ord("a"):ord("z") + 1] = _FOLDED[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLDED[128:] = np.arange(128, 256)


def terms_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and the number of the text that holds each."""
    encoded = [t.encode() for t in texts]
    ends = np.cumsum([len(e) + 1 for e in encoded])
    folded = _FOLDED[np.frombuffer(b"\0".join(encoded), np.uint8)]
    hashes, starts, at = [], [], 0
    while at < len(folded):
        until = at + PIECE
        while until < len(folded) and folded[until]:  # a term is never cut
            gaps = np.flatnonzero(folded[until:until + PIECE] == 0)
            until += int(gaps[0]) if len(gaps) else PIECE
        own, first = hash_runs(folded[at:until], folded[at:until] != 0)
        hashes.append(own)
        starts.append(first + at)
        at = until
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.searchsorted(ends, np.concatenate(starts), side="right")


def batches(texts: pd.Series, most_bytes: int) -> Iterator[slice]:
    """Cuts a series into stretches of about ``most_bytes`` characters, at least one text each."""
    sizes = texts.str.len().fillna(0).to_numpy()
    part = (np.cumsum(sizes) - sizes) // most_bytes
    edges = [*np.flatnonzero(np.diff(part, prepend=-1)), len(texts)]
    return (slice(a, b) for a, b in zip(edges, edges[1:], strict=False))


def read_in_blocks(rows: DataFrame, most_chars: int) -> Iterator[list]:
    """The rows of a table of short texts (``text`` among them), in lists of about ``most_chars`` characters.

    Only one list is in memory at a time.
    """
    block, size = [], 0
    for row in rows.toLocalIterator():
        block.append(row)
        size += len(row.text)
        if size >= most_chars:
            yield block
            block, size = [], 0
    if block:
        yield block
