"""Vectorised word splitting and hashing of Arrow text columns.

A word is a maximal run of characters other than the space and the ASCII
control characters tab to carriage return. All work is done on the UTF-8 bytes
of many texts at once: no per-word Python object is made. Hashes are 64-bit
polynomial hashes over random byte values, so equal byte runs always hash
equally and different ones collide with probability near 2**-64.

Null texts count as empty. Long texts are handled whole: a block holds as many
texts as fit into ``BLOCK_BYTES``, and at least one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the table grows by doubling."""
    table = _powers[base]
    while len(table) < n:
        step = np.uint64(pow(base, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RunHasher:
    """Hashes of any runs [start, end) of one value sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power_table(_BASE, len(values)), out=self.total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _power_table(_INVERSE, len(self.total))
        return mix((self.total[end] - self.total[start]) * shift[start])


@dataclass
class Block:
    """The words of consecutive texts. ``row`` is the text's index in the block."""

    data: np.ndarray     # UTF-8 bytes of all texts
    offsets: np.ndarray  # byte offset of each text, and the end
    row: np.ndarray      # per word
    start: np.ndarray    # per word: byte offsets
    end: np.ndarray
    first: np.ndarray    # index of each text's first word, and the number of words
    hasher: RunHasher

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def word_hashes(self) -> np.ndarray:
        return self.hasher(self.start, self.end)

    def windows(self, n: int) -> np.ndarray:
        """Indexes of the words that begin ``n`` consecutive words of one text."""
        at = np.arange(len(self.row))
        return at[at + n <= self.first[self.row + 1]]


def blocks(texts: pa.Array, lower: bool = False) -> Iterator[Block]:
    """Split texts into blocks of words; ``lower`` maps A-Z to a-z first."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if not n:
        return
    all_offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    raw = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(all_offsets, all_offsets[lo] + BLOCK_BYTES, "right")) - 1)
        hi = min(hi, n)
        data = raw[all_offsets[lo]:all_offsets[hi]]
        yield _block(_LOWER[data] if lower else data, all_offsets[lo:hi + 1] - all_offsets[lo])
        lo = hi


def _block(data: np.ndarray, offsets: np.ndarray) -> Block:
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Block(data, offsets, row, start, end, first, RunHasher(_BYTE_VALUES[data]))
