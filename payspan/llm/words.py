"""Words as 64-bit codes, so that phrases can be compared with array arithmetic."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash


class Remembered(dict):
    """Word -> what ``make`` gives for it, for words that come again.

    Most different words of a corpus occur once.  A new word first goes into a small table that is
    emptied when full; only one that comes again before that is kept.  Neither table grows past its limit.
    """

    def __init__(self, limit: int = 300_000, recent: int = 100_000):
        super().__init__()
        self.limit, self.most_recent, self.recent = limit, recent, {}

    def make(self, word: str):
        raise NotImplementedError

    def __missing__(self, word: str):
        found = self.recent.pop(word, None)
        if found is not None:
            if len(self) >= self.limit:
                self.clear()
            self[word] = found
            return found
        if len(self.recent) >= self.most_recent:
            self.recent.clear()
        found = self.recent[word] = self.make(word)
        return found


class WordCodes(Remembered):
    """Word -> its 64-bit code."""

    def make(self, word: str) -> int:
        return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@lru_cache(maxsize=1)
def worker_cache(make: Callable, *args):
    """``make(*args)``, kept for the tasks that a Python worker runs one after another.

    Only the last one is kept: a worker that goes on to other work gives up its memory.
    """
    return make(*args)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def phrases(codes: np.ndarray, width: int) -> np.ndarray:
    """A code for each run of ``width`` neighbours; a shorter array is one phrase, an empty one none."""
    if not len(codes):
        return codes
    width = min(width, len(codes))
    total = np.zeros(len(codes) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k : len(codes) - width + 1 + k]
    return mix(total)


def texts_of(column) -> Iterable[str]:
    """The strings of an Arrow column one by one, null as the empty text."""
    for value in column:
        yield value.as_py() or ""


#: Bytes of text that are hashed at once; a longer word is hashed whole.
SLICE = 1 << 16
_FACTOR = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BLANK = np.isin(np.arange(256), [ord(c) for c in " \t\n\x0b\x0c\r"])


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * np.uint64(pow(factor, len(powers), 1 << 64))])
    return powers


def word_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text of an Arrow column the codes of its words, which ASCII blanks separate; A-Z count as a-z.

    All words of a slice are hashed together, straight from Arrow's buffer: a word's hash is the sum of
    its bytes' codes times powers of a factor, the difference of two running sums.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    text = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    bounds = bounds - first
    inside = np.concatenate([[False], ~_BLANK[text], [False]])
    cut = np.zeros(len(text) + 1, bool)
    cut[bounds] = True  # a new text begins a new word
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    codes, at = np.empty(len(starts), np.uint64), 0
    forth = back = np.zeros(0, np.uint64)
    while at < len(starts):
        low = starts[at]
        until = max(at + 1, int(np.searchsorted(ends, low + SLICE, side="right")))
        part = text[low : ends[until - 1]]
        if len(forth) <= len(part):
            forth, back = _powers(_FACTOR, len(part) + 1), _powers(pow(_FACTOR, -1, 1 << 64), len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * forth[: len(part)], out=sums[1:])
        a, b = starts[at:until] - low, ends[at:until] - low
        codes[at:until] = mix((sums[b] - sums[a]) * back[a] + (b - a).astype(np.uint64))
        at = until
    of_text = np.searchsorted(starts, bounds)
    for a, b in zip(of_text[:-1], of_text[1:], strict=True):
        yield codes[a:b]
