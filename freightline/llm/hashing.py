"""Word and n-gram hashes of Arrow text columns, computed with numpy.

Hashes are polynomials over 64-bit integers with an odd base.  A running sum
and the inverse powers of the base give the hash of any stretch in one
subtraction and one product, so a window costs the same at any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_PLAIN = np.ones(256, bool)
_NOT_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
#: Text handled at once; a longer text is handled alone.  Small enough that numpy
#: reuses memory instead of asking the system for new pages at every step.
PIECE_BYTES = 1 << 20


def _grown(n: int) -> int:
    return 1 << max(16, int(n - 1).bit_length())


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for x in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, x, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scrambles 64-bit hashes, differently for each seed."""
    h = h + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) % (1 << 64))
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def stretches(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of values[start:stop] for each pair of places; stop > start."""
    power, inverse = _powers(_grown(len(values)))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[stops] - total[starts]) * inverse[starts])


@dataclass
class Words:
    """Word hashes of some texts in order; text i has words offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def windows(self, n: int) -> np.ndarray:
        """First words of all stretches of ``n`` words that lie in one text."""
        inside = np.ones(len(self.hashes), bool)
        for back in range(1, n):
            last = self.offsets[1:] - back
            inside[last[last >= self.offsets[:-1]]] = False
        return np.flatnonzero(inside)

    def ngrams(self, at: np.ndarray, n: int) -> np.ndarray:
        return stretches(self.hashes, at, at + n)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of the distinct n-word shingles of each text, in order of both.

        A text of fewer words has them all as its one shingle, a text without
        words has none.
        """
        rows, count = self.rows(), np.diff(self.offsets)
        at = self.windows(n)
        short = np.flatnonzero((count > 0) & (count < n))
        row = np.concatenate([rows[at], short])
        h = np.concatenate([self.ngrams(at, n),
                            stretches(self.hashes, self.offsets[short], self.offsets[short + 1])])
        order = np.lexsort((h, row))
        row, h = row[order], h[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
        return row[new], h[new]


def word_hashes(texts: pa.Array, lower: bool = False, plain: bool = False) -> Words:
    """Hashes of all words; NULL texts have none.

    ``lower`` folds A-Z; ``plain`` takes ASCII punctuation for white space.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, bounds, data = texts.buffers()
    rows = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or rows[-1] == rows[0]:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    raw = np.frombuffer(data, np.uint8)[rows[0]:rows[-1]]
    rows = rows - rows[0]
    edge = np.zeros(len(raw) + 1, bool)
    edge[rows] = True
    letter = ~(_NOT_PLAIN if plain else _SPACE)[raw]
    starts = letter.copy()
    starts[1:] &= ~letter[:-1] | edge[1:-1]
    ends = letter.copy()
    ends[:-1] &= ~letter[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(stretches((_LOWER if lower else _BYTES)[raw], starts, ends), np.searchsorted(starts, rows))


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text size."""
    for batch in batches:
        column = batch.column(text).cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def all_word_hashes(piece: pa.RecordBatch, text: str = "text", **settings) -> Words:
    """Word hashes of a large piece, computed in small ones, which takes far less memory."""
    parts = [word_hashes(p.column(text), **settings) for p in pieces([piece], text)]
    ends = np.cumsum([0] + [len(p.hashes) for p in parts])
    return Words(np.concatenate([p.hashes for p in parts]),
                 np.concatenate([[0]] + [p.offsets[1:] + end for p, end in zip(parts, ends)]))
