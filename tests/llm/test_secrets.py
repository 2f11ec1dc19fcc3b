"""Spans against a plain search, and the randomness tests on made-up tokens.
All credentials here are invented for the test."""

import random
import re
import string

from clinicscope.llm import secrets


def plain_base(text):
    spans = []
    for k, (pattern, group, least) in enumerate(secrets.PATTERNS.values()):
        spans += [(m.start(), k, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(spans)


def test_spans_match_a_plain_search(spark):
    rng = random.Random(8)
    parts = ["token", "PassWord", "api_key", "apikey", "=", ": ", " ", '"', "abc", "deadbeef" * 4, "AKIA", "ABCDEFGH1234", "é漢",
             "\n", "secret='hunter2hunter2'", "0" * 31, "token=passwd: abcdefgh1"]
    texts = [None, "", "x" * 200_000, "a" * 40 + " " + "b" * 40] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.base] for r in secrets.find_secrets(docs).collect()}
    assert got == {i: plain_base(t) for i, t in enumerate(texts)}


def test_random_tokens_are_told_from_words(spark):
    rng = random.Random(9)
    syllables = ["tion", "ing", "er", "an", "the", "re", "on", "at", "en", "nd"]
    chars = string.ascii_letters + string.digits + "+/"
    rows = [(i, "see " + "".join(rng.choices(chars, k=rng.randint(32, 60))) + " there") for i in range(300)]
    rows += [(1000 + i, "see " + "".join(rng.choices(syllables, k=16)) + " there") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: len(r.spans) - len(r.base) for r in secrets.find_secrets(docs).collect()}
    assert sum(found[i] for i in range(300)) >= 280
    assert sum(found[1000 + i] for i in range(300)) <= 3


def test_empty_table(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
