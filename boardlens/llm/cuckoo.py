"""A cuckoo filter: a set of keys in two bytes each, with deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Moves before the filter counts as full.
MOST_MOVES = 500
_STEP = np.uint64(0x9E3779B97F4A7C15)


class FilterFull(Exception):
    pass


class CuckooFilter:
    """Holds 64-bit key hashes.  ``has`` is never wrong about keys that were added and not removed, and says yes for
    about one in 8,000 others.  Add a key once, and remove only what was added."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(1, int(np.ceil(np.log2(max(keys, 1) / (0.9 * SLOTS)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints, which are never 0, and both buckets of each key."""
        marks = np.maximum(keys >> np.uint64(48), np.uint64(1))
        mask = np.uint64(len(self.table) - 1)
        first = keys & mask
        return marks, first, first ^ self._hop(marks)

    def _hop(self, marks: np.ndarray) -> np.ndarray:
        return ((marks * _STEP) >> np.uint64(20)) & np.uint64(len(self.table) - 1)

    def has(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        wanted = marks.astype(np.uint16)[:, None]
        return (self.table[first] == wanted).any(axis=1) | (self.table[second] == wanted).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Raises ``FilterFull`` when no place is left; the filter is then unusable."""
        hops = self._hop(np.arange(1 << 16, dtype=np.uint64))
        rows = self.table.tolist()
        for mark, first, second in zip(*(a.tolist() for a in self._places(keys)), strict=True):
            at = first if 0 in rows[first] else second
            for move in range(MOST_MOVES):
                if 0 in rows[at]:
                    rows[at][rows[at].index(0)] = mark
                    break
                rows[at][move % SLOTS], mark = mark, rows[at][move % SLOTS]
                at ^= int(hops[mark])
            else:
                raise FilterFull
        self.table = np.array(rows, np.uint16)

    def remove(self, keys: np.ndarray) -> None:
        for mark, *buckets in zip(*(a.tolist() for a in self._places(keys)), strict=True):
            for at in buckets:
                slots = np.flatnonzero(self.table[at] == mark)
                if len(slots):
                    self.table[at, slots[0]] = 0
                    break
