"""Word hashes of whole text batches, computed on Arrow buffers without a Python object per word.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. Each word gets a 64-bit hash that depends only
on its bytes, so hashes agree between tasks, runs and machines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_SAME = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER = _SAME.copy()
_LOWER[65:91] += np.uint64(32)

# Odd multipliers, so that powers have inverses modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SLICE = 1 << 19
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word; one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the base and of its inverse, extended when a longer slice asks for them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = np.full(n, _BASE & _MASK, dtype=np.uint64)
            self.down = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
            self.up[0] = self.down[0] = 1
            np.cumprod(self.up, out=self.up)
            np.cumprod(self.down, out=self.down)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Words:
    """Hashes of all words of a batch; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i] : self.bounds[i + 1]]


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets of each text in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32, count=texts.offset + len(texts) + 1)
    offsets = offsets[texts.offset :].astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    raw = np.frombuffer(data, dtype=np.uint8, count=size, offset=int(offsets[0])) if size else np.zeros(0, dtype=np.uint8)
    return raw, offsets - offsets[0]


def hash_words(texts: pa.Array | pa.ChunkedArray, lower: bool) -> Words:
    """Hash every word of every text; ``lower`` first turns A-Z into a-z.

    The bytes are worked on in slices that end at a word's end, so memory
    beyond the result does not grow with the batch or with one long text.
    """
    raw, offsets = text_buffer(texts)
    table = _LOWER if lower else _SAME
    hashes, starts, ends = [], [], []
    cuts = np.unique(offsets)
    at, size = 0, len(raw)
    while at < size:
        stop = min(size, at + _SLICE)
        if stop < size:
            stop = _word_end(raw, cuts, at, stop)
        part = raw[at:stop]
        solid = ~_IS_SPACE[part]
        before = np.empty_like(solid)
        before[0] = False
        before[1:] = solid[:-1]
        inner = cuts[np.searchsorted(cuts, at) : np.searchsorted(cuts, stop)] - at
        before[inner] = False
        first = np.flatnonzero(solid & ~before)
        after = np.empty_like(solid)
        after[-1] = False
        after[:-1] = solid[1:]
        after[inner[inner > 0] - 1] = False
        last = np.flatnonzero(solid & ~after) + 1
        if len(first):
            up, down = _POWERS.upto(len(part) + 1)
            total = np.empty(len(part) + 1, dtype=np.uint64)
            total[0] = 0
            np.cumsum(table[part] * up[: len(part)], out=total[1:])
            hashes.append(mix((total[last] - total[first]) * down[first]))
            starts.append(first + at)
            ends.append(last + at)
        at = stop
    if hashes:
        h, s, e = np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)
    else:
        h, s, e = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return Words(h, np.searchsorted(s, offsets), s, e)


def _word_end(raw: np.ndarray, cuts: np.ndarray, at: int, stop: int) -> int:
    """The last place in ``(at, stop]`` where no word goes on, or else the first one after ``stop``."""
    for size in (4096, stop - at):
        near = np.flatnonzero(_IS_SPACE[raw[max(at, stop - size) : stop]])
        if len(near):
            return int(max(at, stop - size) + near[-1] + 1)
    cut = cuts[np.searchsorted(cuts, stop) - 1]
    if cut > at:
        return int(cut)
    end = int(cuts[np.searchsorted(cuts, stop)])
    while stop < end:
        near = np.flatnonzero(_IS_SPACE[raw[stop : min(end, stop + _SLICE)]])
        if len(near):
            return int(stop + near[0] + 1)
        stop = min(end, stop + _SLICE)
    return end


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words; none if there are fewer words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total *= _STEP
        total += hashes[k : k + n]
    return mix(total)


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """The sorted distinct runs of ``length`` words; fewer words count as one run; no words, none."""
    if not len(hashes):
        return hashes
    return np.unique(hash_runs(hashes, min(length, len(hashes))))
