"""Surface counts against a plain per-word version, and the vote model on made-up votes."""

import random
import re
from collections import Counter

import numpy as np

from clinicscope.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def made_up_texts():
    rng = random.Random(5)
    odd = [None, "", " ", "\n\n", "a", "a a a a", "x\ny\nx\n\nx", "é é #|\t\v\f\r $$", "a b c a b c a b", "no\nno "]
    words = ["ab", "cd", "é", "#x", "zz", "漢字"]
    return odd + ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t"]) for _ in range(rng.randint(1, 300)))
                  for _ in range(80)] + ["long word " * 150_000]


def test_counts_match_a_plain_version(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    got = {r.doc_id: r for r in quality_rules.judge(docs, output="verdict").collect()}
    assert len(got) == len(texts) and got[0].quality == "own"
    for i, t in enumerate(texts):
        v = got[i].verdict
        assert (v.n_words, v.word_chars, v.n_symbols, v.n_dup_lines, v.n_repeat_words) == plain_counts(t), repr(t)[:80]
        assert v.base_failed == (v.n_words < 50 or 100 * v.n_repeat_words > 50 * v.n_words)
        assert not (v.kept and v.base_failed)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.judge(docs).collect() == []


def test_votes_find_bad_documents_of_several_kinds():
    rng = np.random.default_rng(3)
    bad = rng.random(20_000) < 0.12
    votes = np.ones((20_000, 7), int)
    votes[rng.random(votes.shape) < 0.1] = 0
    kind = rng.integers(0, 4, 20_000)  # each kind of bad document fails one rule
    votes[bad, kind[bad]] = 2
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    start, weights = quality_rules.fit_votes(patterns, counts.astype(float))
    odds = start + sum(weights[j, votes[:, j]] for j in range(7))
    assert ((odds < 0) == bad).mean() > 0.999


def test_labelled_documents(spark, data_root):
    """Verdicts agree with the labels, which the rules never see."""
    d = f"{data_root}/sf0.01"
    judged = quality_rules.judge(spark.read.parquet(f"{d}/documents.parquet"))
    rows = judged.join(spark.read.parquet(f"{d}/labels.parquet").select("doc_id", "quality").withColumnRenamed("quality", "label"),
                       "doc_id").where("not quality.base_failed").select("label", "quality.kept").collect()
    assert np.mean([bool(r.label) == r.kept for r in rows]) > 0.97
