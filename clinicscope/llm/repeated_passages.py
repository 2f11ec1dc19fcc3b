"""Removal of passages that an earlier document has too.

A window is ``length`` consecutive words of one document. Every word covered by a
window that also occurs in a document with a smaller id is removed. The comparison
is between the documents as they came, so the result doesn't depend on any order
of removal, and the first copy of a passage always stays.

Shuffling all windows would take many times the size of the text. Instead:

1. Each window names one of the word runs inside it, the one with the smallest
   hash, as its anchor. Equal windows name the same anchor, and neighbours mostly
   share theirs, so there are few anchors. Those of a single document are dropped.
2. Only windows whose anchor occurs in several documents are compared, by their
   64-bit hashes. For each the smallest document id is kept, which needs no group
   of copies in one place.
3. Each document gets the list of its windows that came earlier elsewhere.

Null texts, texts below ``length`` words and documents without an id stay as they are.
Ids must be unique.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from clinicscope.llm.words import Block, RunHasher, blocks


def _windows(b: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every window."""
    runs = RunHasher(b.word_hashes())
    at = b.windows(length)
    short = max(1, length // 6)
    first = np.arange(len(b.row) - short + 1) if len(b.row) >= short else np.zeros(0, np.int64)
    least, width, span = runs(first, first + short), 1, length - short + 1
    while width * 2 <= span:  # smallest hash among 1, 2, 4, ... neighbouring runs
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    return at, runs(at, at + length).view(np.int64), least[at].view(np.int64) if len(at) else np.zeros(0, np.int64)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *parts])))


def _anchors(length: int):
    @F.arrow_udf(ArrayType(LongType()))
    def anchors(text: pa.Array) -> pa.Array:
        out = []
        for b in blocks(text):
            at, _, anchor = _windows(b, length)
            cuts = np.searchsorted(at, b.first[1:-1])
            out += [np.unique(x) for x in np.split(anchor, cuts)]
        return _lists(out)
    return anchors


def _shared_windows(length: int):
    @F.arrow_udf(ArrayType(LongType()))
    def shared_windows(text: pa.Array, anchors: pa.Array) -> pa.Array:
        out = []
        for b in blocks(text):
            at, window, anchor = _windows(b, length)
            cuts = np.searchsorted(at, b.first)
            for k in range(b.n_texts):
                wanted = anchors[len(out)]
                part = slice(cuts[k], cuts[k + 1])
                out.append(np.unique(window[part][np.isin(anchor[part], wanted.values.to_numpy())]) if wanted.is_valid else window[:0])
        return _lists(out)
    return shared_windows


def _without(length: int):
    @F.arrow_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                             StructField("kept_words", StringType())]))
    def without(text: pa.Array, gone: pa.Array) -> pa.Array:
        n_words, n_removed, kept_words = [], [], []
        for b in blocks(text):
            at, window, _ = _windows(b, length)
            cuts = np.searchsorted(at, b.first)
            keep = np.ones(len(b.row) + 1, bool)
            for k in range(b.n_texts):
                if (wanted := gone[len(n_words) + k]).is_valid:
                    part = slice(cuts[k], cuts[k + 1])
                    hits = at[part][np.isin(window[part], wanted.values.to_numpy())]
                    change = np.zeros(b.first[k + 1] - b.first[k] + 1, np.int64)
                    np.add.at(change, hits - b.first[k], 1)
                    np.add.at(change, hits - b.first[k] + length, -1)
                    keep[b.first[k]:b.first[k + 1]] = np.cumsum(change)[:-1] == 0
            data = b.data.tobytes()
            for k in range(b.n_texts):
                words = np.arange(b.first[k], b.first[k + 1])[keep[b.first[k]:b.first[k + 1]]]
                kept_words.append(b" ".join([data[s:e] for s, e in zip(b.start[words].tolist(), b.end[words].tolist())]).decode())
                n_removed.append(b.first[k + 1] - b.first[k] - len(words))
            n_words += np.diff(b.first).tolist()
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_words, pa.string())],
                                          names=["n_words", "n_removed", "kept_words"])
    return without


def remove_repeated_passages(docs: DataFrame, length: int = 50, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept_words``,
    the remaining words joined by single spaces."""
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    body = rows.where("id is not null")
    anchors = body.select("id", F.explode(_anchors(length)("text")).alias("anchor"))
    in_several = anchors.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    shared = anchors.join(in_several.select("anchor"), "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    # all joins of the texts are left joins of the same rows by id, so that Spark moves the texts once
    windows = body.join(shared, "id", "left").select("id", F.explode(_shared_windows(length)("text", "anchors")).alias("window"))
    first = windows.groupBy("window").agg(F.min("id").alias("first"))
    gone = windows.join(first, "window").where("id > first").groupBy("id").agg(F.collect_set("window").alias("gone"))
    return body.join(gone, "id", "left").unionByName(rows.where("id is null"), allowMissingColumns=True).select("id", _without(length)("text", "gone").alias("r")).select(
        F.col("id").alias(id_column), "r.*")
