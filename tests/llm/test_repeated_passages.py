"""Removed words against a plain version that compares all windows."""

import random
import re

from clinicscope.llm import repeated_passages


def plain(docs, length):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, _ in docs}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k:k + length]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < i for j in range(length)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_passages_match_a_plain_version(spark):
    rng = random.Random(17)
    words = [f"w{k}é" for k in range(400)]
    passages = [rng.choices(words, k=rng.randint(45, 120)) for _ in range(12)]
    docs = [(0, None, "x"), (1, "", "x"), (2, "a " * 3000, "x"), (3, "a\n" * 70, "x")]
    for i in range(4, 250):
        parts = [rng.choices(words, k=rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            p = list(rng.choice(passages))
            if rng.random() < 0.3:
                p[rng.randrange(len(p))] = "edited"
            parts += [p[rng.randint(0, 5):], rng.choices(words, k=rng.randint(0, 9))]
        docs.append((i, rng.choice([" ", "\n", " \t "]).join(x for p in parts for x in p), "x"))
    docs += [(300 + i, docs[20][1], None) for i in range(5)]
    table = spark.createDataFrame(docs, "doc_id long, text string, anchors string").repartition(5)
    for length in (50, 7):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_words) for r in repeated_passages.remove_repeated_passages(table, length).collect()}
        assert got == plain(docs, length)


def test_empty_table(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_documents_without_an_id_stay_as_they_are(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(None, text), (2, text), (None, text), (3, text)], "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.n_removed) for r in repeated_passages.remove_repeated_passages(docs).collect())
    assert removed == [(0, 0), (0, 0), (2, 0), (3, 60)]
