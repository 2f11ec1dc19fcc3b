"""The smoothed model is a distribution and tells trusted text from other text."""

import random
from collections import Counter

import numpy as np
import pytest

from clinicscope.llm import language_model as lm


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(15)
    counts = np.zeros(lm.CLASSES ** lm.ORDER, np.int64)
    np.add.at(counts, (rng.random(200_000) ** 6 * len(counts)).astype(int), 1)
    p = lm.kneser_ney(counts)
    assert p.min() > 0 and np.allclose(p.sum(axis=-1), 1)


def test_counts_and_scores_match_a_plain_version(spark):
    rng = random.Random(16)
    texts = [None, "", "abc", "abcd", "é漢😀x" * 3] + ["".join(rng.choices("abcde é\n", k=rng.randint(0, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    classes = lm.character_classes(docs)
    code = lambda t: [int(classes[ord(c)]) if ord(c) < 65535 else 0 for c in t]
    plain = np.zeros((lm.CLASSES,) * 4, np.int64)
    for t in texts:
        c = code(t or "")
        for k in range(len(c) - 3):
            plain[tuple(c[k:k + 4])] += 1
    counts = lm.count_grams(docs, classes)
    assert (counts == plain.ravel()).all()
    p = lm.kneser_ney(counts)
    score = lm.perplexity_of(spark, classes, p)
    for r in docs.select("text", score("text").alias("s")).collect():
        c = code(r.text or "")
        bits = [-np.log2(p[tuple(c[k:k + 4])]) for k in range(len(c) - 3)]
        assert r.s.scored == len(bits)
        assert r.s.perplexity == (pytest.approx(2 ** np.mean(bits), rel=1e-5) if bits else None)


@pytest.mark.parametrize("common", [0, 5, 1000])
def test_word_model_matches_a_plain_version(spark, monkeypatch, common):
    monkeypatch.setattr(lm, "COMMON_PAIRS", common)
    rng = random.Random(17)
    texts = [" ".join(rng.choices(["the", "cat", "été", "sat", ".", "a", "mat", "on"], [9, 5, 4, 3, 2, 2, 1, 1], k=rng.randint(1, 12))) for _ in range(40)]
    pairs = Counter(p for t in texts for p in zip(t.split(), t.split()[1:]))
    words = sorted({w for t in texts for w in t.split()}) + [None]  # and one class for all others

    def discounts(counts):
        n = [max(1, sum(c == k for c in counts)) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        top = [0, 0.9, 1.9, 2.9]
        return [0] + [min(top[k], max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3)]

    different = {w: sum(b == w for _, b in pairs) for w in words}
    d1, d2 = discounts(different.values()), discounts(pairs.values())
    spare = sum(d1[min(c, 3)] for c in different.values()) / len(words)
    own = {w: (c - d1[min(c, 3)] + spare) / len(pairs) for w, c in different.items()}

    def probability(v, w):
        after = {b: n for (a, b), n in pairs.items() if a == v}
        if not after:
            return own[w]
        n = after.get(w, 0)
        return (n - d2[min(n, 3)] + sum(d2[min(k, 3)] for k in after.values()) * own[w]) / sum(after.values())

    asked = texts[:20] + ["mat mat mat on on été", "cat"]
    # an id that occurs twice has a score for each of its texts
    rows = spark.createDataFrame([(k // 2, t, t) for k, t in enumerate(asked)], "id long, language string, text string")
    got = lm.word_perplexity(rows, spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)).collect()
    assert sorted((r.id, r.language) for r in got) == sorted((k // 2, t) for k, t in enumerate(asked))
    for r in got:
        w = r.language.split()
        size = sum(len(x) + 1 for x in w[1:])
        bits = -sum(np.log2(probability(a, b)) for a, b in zip(w, w[1:]))
        assert r.scored == size
        assert r.perplexity == (pytest.approx(2 ** (bits / size)) if size else None)


def test_labelled_documents(spark, data_root):
    """Trained on half of the good documents; the other half and the bad ones are held out."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    got = lm.judge_perplexity(docs, labels.where("quality = 1 and doc_id % 2 = 0")).join(labels, "doc_id").where("doc_id % 2 = 1").collect()
    assert np.mean([r.kept for r in got if r.quality == 1]) > 0.95
    assert np.mean([r.kept for r in got if r.quality == 0]) < 0.6


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert lm.judge_perplexity(docs, docs).collect() == []
