"""Document quality by weak supervision.

Seven rules look at a document's surface: word length, symbols, repeated lines,
repeated phrases, capitals, exclamation marks and digits. Each votes "good",
votes "bad" or abstains. No rule decides alone. Expectation-maximisation
estimates from all documents how often each rule votes each way on good and on
bad documents, and a document stays when its posterior probability of being
good reaches ``threshold``.

The fit needs only how many documents cast each combination of votes. There are
at most 3**7 combinations, however large the corpus, so the driver reads at
most that many counts.

Null and empty texts have no words; every rule abstains on them, and the
minimum length rejects them. An empty table gives an empty result.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clinicscope.llm.words import Block, RunHasher, blocks

FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclaims", "n_digits"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# name: (measure, good at or below, bad above); between the two the rule abstains
RULES = {
    "symbols": ("n_symbols / n_words", 0.02, 0.10),
    "repeated_lines": ("n_dup_lines * 20 / n_words", 0.05, 0.50),
    "repeated_phrases": ("n_repeat_words / n_words", 0.10, 0.35),
    "capitals": ("n_capitals / word_chars", 0.10, 0.35),
    "exclamations": ("n_exclaims / n_words", 0.05, 0.30),
    "digits": ("n_digits / word_chars", 0.10, 0.30),
    "word_length": ("abs(word_chars / n_words - 5.5)", 2.5, 5.0),
}


def _among(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_SYMBOLS, _CAPITALS, _DIGITS, _EXCLAIM = (
    _among("#*$%&|<>"), _among("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _among("0123456789"), _among("!"))
# every UTF-8 byte but a continuation byte begins a character
_FIRST_BYTES = np.array([(b & 0xC0) != 0x80 for b in range(256)], np.int64)


def _repeated(row: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether (row, h) occurs again, and whether it is a copy
    (all but one of the equal items are)."""
    key = h ^ (row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(key)
    same = np.zeros(len(h) + 1, bool)
    same[1:-1] = key[order[1:]] == key[order[:-1]]
    again, copy = np.zeros(len(h), bool), np.zeros(len(h), bool)
    again[order] = same[1:] | same[:-1]
    copy[order] = same[:-1]
    return again, copy


def _block_features(b: Block) -> list[np.ndarray]:
    def total(chars: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(chars[b.data]), b.offsets))

    n_words = np.diff(b.first)
    letters = np.concatenate([[0], np.cumsum(_FIRST_BYTES[b.data])])
    word_chars = np.bincount(b.row, letters[b.end] - letters[b.start], b.n_texts).astype(np.int64)
    # lines: cut at every line feed and at every text's borders
    breaks = np.flatnonzero(b.data == 0x0A)
    starts = np.union1d(breaks + 1, b.offsets[:-1])
    starts = starts[starts < len(b.data)]
    ends = np.minimum(np.append(starts[1:], len(b.data)), len(b.data))
    ends = ends - ((ends > starts) & (b.data[ends - 1] == 0x0A)) if len(ends) else ends
    worded = np.searchsorted(b.start, starts) < np.searchsorted(b.start, ends)
    starts, ends = starts[worded], ends[worded]
    line_row = np.searchsorted(b.offsets, starts, "right") - 1
    dup_lines = np.bincount(line_row[_repeated(line_row, b.hasher(starts, ends))[1]], minlength=b.n_texts)
    # words inside three-word windows that occur twice or more
    at = b.windows(3)
    again = at[_repeated(b.row[at], RunHasher(b.word_hashes())(at, at + 3))[0]]
    covered = np.zeros(len(b.row), bool)
    for k in range(3):
        covered[again + k] = True
    return [n_words, word_chars, total(_SYMBOLS), dup_lines, np.bincount(b.row[covered], minlength=b.n_texts),
            total(_CAPITALS), total(_EXCLAIM), total(_DIGITS)]


@F.arrow_udf(StructType([StructField(f, LongType()) for f in FEATURES]))
def surface_features(text: pa.Array) -> pa.Array:
    """The counts that the rules look at, for each text."""
    parts = [_block_features(b) for b in blocks(text)]
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(FEATURES)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=FEATURES)


def _votes(features: str) -> list[Column]:
    """Each rule's vote: 0 abstains, 1 good, 2 bad."""
    out = []
    for measure, good, bad in RULES.values():
        value = F.expr(re.sub(r"(n_\w+|word_chars)", rf"{features}.\1", measure))
        out.append(F.when(F.col(f"{features}.n_words") == 0, 0).when(value <= good, 1).when(value > bad, 2).otherwise(0))
    return out


def fit_votes(patterns: np.ndarray, counts: np.ndarray, bad_share: float = 0.1, rounds: int = 50) -> tuple[float, np.ndarray]:
    """Log-odds that a document is good, by expectation-maximisation: the
    starting value, and what each rule's vote (columns 0, 1, 2) adds.

    ``patterns`` has a row per vote combination and a column per rule. Rules are
    taken as independent given the quality. Abstaining says nothing. A "bad" vote
    is at least 100 times as likely on a bad document as on a good one, and a
    "good" vote at most 1.5 times as likely on a good one: bad documents come in
    several kinds, each of which fails one or two rules and passes the others.
    ``bad_share`` is the share of bad documents expected before any vote.
    """
    cast = np.stack([patterns == 1, patterns == 2])  # good and bad votes
    rate = np.array([[0.70, 0.20], [0.90, 0.002]])[:, :, None].repeat(patterns.shape[1], axis=2)
    start = float(np.log(1 / bad_share - 1))
    for _ in range(rounds):
        odds = np.log(rate[1] / rate[0])
        odds = np.stack([np.clip(odds[0], 0, np.log(1.5)), np.minimum(odds[1], -np.log(100))])
        p = 1 / (1 + np.exp(-start - (cast * odds[:, None, :]).sum(axis=(0, 2))))
        weight = np.stack([1 - p, p]) * counts
        rate = (np.einsum("ck,vkr->cvr", weight, cast) + 0.01) / (weight.sum(axis=1)[:, None, None] + 1)
    return start, np.stack([np.zeros(patterns.shape[1]), *odds], axis=1)


def judge(docs: DataFrame, text: str = "text", threshold: float = 0.5, output: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``output``: the counts, ``base_failed``,
    the posterior ``p_good``, and ``kept``.

    A document below ``MIN_WORDS`` words, or with over ``MAX_REPEAT_PERCENT``
    percent of its words in repeated phrases, fails the base and isn't kept.
    """
    f = "_surface_features"
    while f in docs.columns:
        f += "_"
    scored = docs.withColumn(f, surface_features(F.col(f"`{text}`")))
    names = [f"vote{i}" for i in range(len(RULES))]
    votes = _votes(f)
    seen = scored.groupBy(*[v.alias(n) for v, n in zip(votes, names)]).count().collect()
    patterns = np.array([[r[n] for n in names] for r in seen], int).reshape(-1, len(RULES))
    start, weights = fit_votes(patterns, np.array([r["count"] for r in seen], float))
    odds = F.lit(start)
    for vote, w in zip(votes, weights.tolist()):
        odds = odds + F.when(vote == 1, w[1]).when(vote == 2, w[2]).otherwise(w[0])
    n = F.col(f"{f}.n_words")
    failed = (n < MIN_WORDS) | (F.col(f"{f}.n_repeat_words") * 100 > n * MAX_REPEAT_PERCENT)
    p = 1 / (1 + F.exp(-odds))
    return scored.withColumn(output, F.struct(
        *[F.col(f"{f}.{name}").alias(name) for name in FEATURES],
        failed.alias("base_failed"), p.alias("p_good"), (~failed & (p >= threshold)).alias("kept"))).drop(f)
