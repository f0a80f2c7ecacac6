"""Words and word runs of many texts as 64-bit hashes.

Everything works on the UTF-8 bytes of an Arrow column with numpy, so no Python
object is made per word.  A word is a run of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return.

Runs of words are hashed with a polynomial over the word hashes modulo 2**64.
Prefix sums give the hash of any run of any length in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

PIECE = 1 << 18
U = np.uint64

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(0, 2**64, 256, dtype=U)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def powers(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and of its inverse."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, PIECE // 4)
        made = []
        for b in (_BASES[base], pow(_BASES[base], -1, 2**64)):
            p = np.full(size, b, U)
            p[0] = 1
            made.append(np.cumprod(p, dtype=U))
        _powers[base] = (made[0], made[1])
    up, down = _powers[base]
    return up[:n], down[:n]


def prefix_sums(values: np.ndarray, base: int) -> np.ndarray:
    out = np.zeros(len(values) + 1, U)
    np.cumsum(values * powers(len(values), base)[0], out=out[1:])
    return out


@dataclass
class Words:
    """Words of consecutive texts; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray | None = None

    @cached_property
    def hashes(self) -> np.ndarray:
        """One hash per word; bytes are taken in pieces, so a long text needs little memory."""
        out, i = np.empty(len(self.starts), U), 0
        while i < len(out):
            at = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, at + PIECE, "right")))
            sums = prefix_sums(_BYTE[self.data[at:self.ends[j - 1]]], 0)
            a, b = self.starts[i:j] - at, self.ends[i:j] - at
            out[i:j] = (sums[b] - sums[a]) * powers(len(sums), 0)[1][a]
            i = j
        return mix(out)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, start: np.ndarray, length: np.ndarray | int, base: int = 1) -> np.ndarray:
        """Hashes of the runs of ``length`` words that begin at the given words."""
        sums = self._sums(base)
        return mix((sums[start + length] - sums[start]) * powers(len(sums), base)[1][start])

    def _sums(self, base: int) -> np.ndarray:
        kept = self.__dict__.setdefault("_kept", {})
        if base not in kept:
            kept[base] = prefix_sums(self.hashes, base)
        return kept[base]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of every run of ``size`` words; a shorter text is one run, an empty one none."""
        length = np.minimum(self.counts, size)
        per_text = np.where(self.counts > 0, self.counts - length + 1, 0)
        text = np.repeat(np.arange(len(per_text)), per_text)
        start = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        return text, self.runs(start + self.first[text], length[text])


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), ends


def split(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts between consecutive offsets."""
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    word = ~_SPACE[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = word[edges]
    closes[edges - 1] = word[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets), offsets)


def in_blocks(texts: pa.Array, size: int = PIECE, fold: np.ndarray | None = None) -> Iterator[tuple[int, Words]]:
    """The words of a column, some texts at a time: (row of the first text, words).

    A block ends before the text that would take it over ``size`` bytes; a longer text is
    a block of its own.  ``fold`` replaces every byte before the texts are split.
    """
    data, offsets = buffers(texts)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        part, ends = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        yield i, split(part if fold is None else fold[part], ends)
        i = j
