"""A cuckoo filter over 128-bit keys: set membership with deletion in about two bytes per key.

A key is a 16-bit fingerprint that may lie in either of two buckets of four
slots.  Whole arrays of keys are inserted, looked up and deleted at once.
"""

from __future__ import annotations

import numpy as np

BUCKETS = 1 << 17
SLOTS = 4
#: A filter is taken as full here; beyond about 95 % insertion gets slow.
CAPACITY = int(BUCKETS * SLOTS * 0.9)


def _place(key_hi: np.ndarray, key_lo: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint (never 0, which marks a free slot) and both buckets of each key."""
    mark = ((key_lo.view(np.uint64) >> np.uint64(48)) % np.uint64(0xFFFF) + np.uint64(1)).astype(np.uint16)
    first = (key_hi.view(np.uint64) % np.uint64(BUCKETS)).astype(np.int64)
    return mark, first, _other(mark, first)


def _other(mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    return bucket ^ (mark.astype(np.int64) * 0x5BD1E995 % BUCKETS)


def _rank(groups: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each run of equal values, in any order of the input."""
    order = np.argsort(groups, kind="stable")
    ordered = groups[order]
    start = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(groups) else np.zeros(0, int)
    rank = np.empty(len(groups), np.int64)
    rank[order] = np.arange(len(groups)) - np.repeat(start, np.diff(np.r_[start, len(groups)]))
    return rank


class CuckooFilter:
    def __init__(self, slots: bytes | None = None):
        table = np.zeros(BUCKETS * SLOTS, np.uint16) if slots is None else np.frombuffer(slots, np.uint16).copy()
        self.table = table.reshape(BUCKETS, SLOTS)

    def __len__(self) -> int:
        return int(np.count_nonzero(self.table))

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def contains(self, key_hi: np.ndarray, key_lo: np.ndarray) -> np.ndarray:
        mark, first, second = _place(key_hi, key_lo)
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(axis=1)

    def insert(self, key_hi: np.ndarray, key_lo: np.ndarray) -> None:
        """Add distinct keys; the caller keeps the total within CAPACITY."""
        mark, bucket, _ = _place(key_hi, key_lo)
        pick = np.random.default_rng(0)
        for step in range(10_000):
            rank, free = _rank(bucket), self.table[bucket] == 0
            fits = rank < free.sum(axis=1)
            slot = np.argsort(~free, axis=1, kind="stable")[np.arange(len(rank)), np.minimum(rank, SLOTS - 1)]
            self.table[bucket[fits], slot[fits]] = mark[fits]
            mark, bucket = mark[~fits], bucket[~fits]
            if not len(mark):
                return
            if step:  # no room in the second bucket either: one key of each bucket takes a slot and its owner moves on
                takes = np.flatnonzero(_rank(bucket) == 0)
                at = pick.integers(SLOTS, size=len(takes))
                owner = self.table[bucket[takes], at].copy()
                self.table[bucket[takes], at] = mark[takes]
                mark[takes] = owner
            bucket = _other(mark, bucket)
        raise OverflowError("cuckoo filter is over its capacity")

    def delete(self, key_hi: np.ndarray, key_lo: np.ndarray) -> np.ndarray:
        """Take out one fingerprint per key; True where one was found.  Only delete keys that were inserted."""
        mark, first, second = _place(key_hi, key_lo)
        found = np.zeros(len(mark), bool)
        for bucket in (first, second):
            todo = np.flatnonzero(~found)
            while len(todo):
                hit = self.table[bucket[todo]] == mark[todo, None]
                todo, hit = todo[hit.any(axis=1)], hit[hit.any(axis=1)]
                alone = _rank(bucket[todo]) == 0  # one key per bucket at a time, so equal fingerprints go one by one
                self.table[bucket[todo[alone]], hit[alone].argmax(axis=1)] = 0
                found[todo[alone]] = True
                todo = todo[~alone]
        return found


class FilterChain:
    """The filters of one shard.  A further one is added when the last is full.

    All have the same size, so two keys that collide in one collide in all and
    deleting from whichever filter holds a matching fingerprint is safe.
    """

    def __init__(self, parts: list[bytes]):
        self.filters = [CuckooFilter(p) for p in parts]

    def contains(self, key_hi: np.ndarray, key_lo: np.ndarray) -> np.ndarray:
        found = np.zeros(len(key_hi), bool)
        for f in self.filters:
            found |= f.contains(key_hi, key_lo)
        return found

    def insert(self, key_hi: np.ndarray, key_lo: np.ndarray) -> None:
        while len(key_hi):
            room = CAPACITY - len(self.filters[-1]) if self.filters else 0
            if room <= 0:
                self.filters.append(CuckooFilter())
                room = CAPACITY
            self.filters[-1].insert(key_hi[:room], key_lo[:room])
            key_hi, key_lo = key_hi[room:], key_lo[room:]

    def delete(self, key_hi: np.ndarray, key_lo: np.ndarray) -> None:
        for f in self.filters:
            found = f.delete(key_hi, key_lo)
            key_hi, key_lo = key_hi[~found], key_lo[~found]
