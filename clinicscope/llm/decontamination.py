"""Benchmark items that occur in documents, also with small edits.

Texts are compared as word sequences with A-Z lower-cased. An item counts as found
where a part of the text differs from it by at most ``max_edits`` of its words.

An item that may have n edits is cut into n + 1 pieces. Each edit touches one piece
at most, so one piece is unchanged wherever the item occurs: no occurrence is missed.
With a fifth of the words edited, pieces have three to five words. Hashes of all runs
of these lengths in a text find the pieces. Where one is found, enough of the item's
words must be around it, and the exact edit distance between the item and the words
around it decides.

Items are broadcast in slices of ``SLICE_WORDS`` words. Items of fewer than
``MIN_EDITED_WORDS`` words count only where all their words stand unchanged: with an
edit, many common phrases would match them. Null and empty texts contain nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from clinicscope.llm.words import Block, RunHasher, blocks

PIECE_WORDS = 8  # of longer pieces only the beginning is looked up
MIN_EDITED_WORDS = 8
SLICE_WORDS = 1 << 20
HITS = ArrayType(StructType([StructField("item", LongType()), StructField("first_word", IntegerType()),
                             StructField("edits", IntegerType())]))


def pieces(n_words: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``n`` pieces of an item start and end."""
    cuts = np.arange(n + 1) * n_words // n
    return cuts[:-1], np.minimum(cuts[1:], cuts[:-1] + PIECE_WORDS)


def fitting_distance(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Least edit distance between the item and any part of the window, and where that part ends."""
    row = np.zeros(len(window) + 1, np.int64)
    steps = np.arange(len(window) + 1)
    for i, word in enumerate(item, 1):
        best = np.minimum(row[:-1] + (window != word), row[1:] + 1)
        row = np.concatenate([[i], best])
        row = np.minimum.accumulate(row - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


class ItemIndex:
    """Hashed pieces of a slice of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float):
        self.items, keys, where, lengths = [], [], [], set()
        for b_start in range(0, len(items), 1000):
            part = items[b_start:b_start + 1000]
            i = 0
            for b in blocks(pa.array([t for _, t in part], pa.large_string()), lower=True):
                h = b.word_hashes()
                for k in range(b.n_texts):
                    words = h[b.first[k]:b.first[k + 1]]
                    if len(words):
                        most = min(int(max_edits * len(words)), len(words) - 1) if len(words) >= MIN_EDITED_WORDS else 0
                        start, end = pieces(len(words), most + 1)
                        keys.append(RunHasher(words)(start, end))
                        where += [(len(self.items), s) for s in start.tolist()]
                        lengths.update((end - start).tolist())
                        self.items.append((part[i + k][0], words, most))
                i += b.n_texts
        flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.keys, self.where, self.lengths = flat[order], np.array(where, np.int64).reshape(-1, 2)[order], sorted(lengths)
        self.bits = np.zeros(1 << 22, bool)  # most positions are ruled out by one lookup
        self.bits[self.keys >> np.uint64(42)] = True

    def search(self, texts: pa.Array) -> list[list[dict]]:
        found = []
        for b in blocks(texts, lower=True):
            h = b.word_hashes()
            hits: list[dict] = [{} for _ in range(b.n_texts)]
            for row, item, start in self._candidates(b, h):
                first, last = int(b.first[row]), int(b.first[row + 1])
                number, words, most = self.items[item]
                known = hits[row].get(number)
                if known and not known[1]:
                    continue
                low = max(first, start - most)
                window = h[low:min(last, start + len(words) + most)]
                if np.isin(words, window).sum() < len(words) - most:
                    continue
                edits, end = fitting_distance(words, window)
                if edits <= most and (not known or edits < known[1]):
                    hits[row][number] = (max(0, low + end - len(words) - first), edits)
            found += [[{"item": i, "first_word": p, "edits": e} for i, (p, e) in sorted(x.items())] for x in hits]
        return found

    def _candidates(self, b: Block, h: np.ndarray) -> list[tuple[int, int, int]]:
        """Distinct (text, item, word at which the item would start)."""
        out, runs = set(), RunHasher(h)
        for length in self.lengths:
            at = b.windows(length)
            key = runs(at, at + length)
            likely = self.bits[key >> np.uint64(42)]
            at, key = at[likely], key[likely]
            low, high = np.searchsorted(self.keys, key, "left"), np.searchsorted(self.keys, key, "right")
            for p, a, z in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                out.update((int(b.row[p]), item, p - start) for item, start in self.where[a:z].tolist())
        return sorted(out)


def _slices(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str]]]:
    part, size = [], 0
    for r in items.select(F.col(f"`{item_id}`").cast("long"), F.col(f"`{text}`")).where(F.col(f"`{text}`").isNotNull()).toLocalIterator():
        part.append((r[0], r[1]))
        size += len(r[1]) // 6
        if size >= SLICE_WORDS:
            yield part
            part, size = [], 0
    yield part


def _searcher(index: Broadcast):
    @F.arrow_udf(HITS)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(index.value.search(texts), pa.list_(pa.struct(
            [("item", pa.int64()), ("first_word", pa.int32()), ("edits", pa.int32())])))
    return search


def find_items(docs: DataFrame, items: DataFrame, max_edits: float = 0.2, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", output: str = "found_items") -> DataFrame:
    """``docs`` with an array column ``output``: for each benchmark item in the text
    its id, the word where it begins, and the number of edits. A column of that
    name is replaced."""
    found = None
    for part in _slices(items, item_id, item_text):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(part, max_edits))
        hits = _searcher(index)(F.col(f"`{text}`"))
        found = hits if found is None else F.concat(found, hits)
    return docs.withColumn(output, found)
