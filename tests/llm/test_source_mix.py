"""Block quotas against the plain highest-quotient rule, and what a mix takes."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from clinicscope.llm import source_mix


def plain_apportion(sizes, seats):
    given = [0] * len(sizes)
    for _ in range(seats):
        best = max(range(len(sizes)), key=lambda i: (sizes[i] / (2 * given[i] + 1), -i))
        given[best] += 1
    return given


def test_apportion_follows_highest_quotients(spark):
    for sizes, seats in [([50.0, 30.0, 20.0, 20.0, 20.0, 0.0], 7), ([1.0], 5), ([3.0, 3.0, 3.0], 100), ([9.5, 1.2, 7.7], 57), ([4.0], 0)]:
        table = spark.createDataFrame([(i, t) for i, t in enumerate(sizes)], "rank long, target double")
        got = [r.seats for r in source_mix.apportion(table, seats).orderBy("rank").collect()]
        assert got == plain_apportion(sizes, seats)


def test_mix_reaches_targets_and_repeats_itself(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "c", None]), " ".join("w" for _ in range(rng.choice([0, 5, 400]))), "x")
            for i in range(600)] + [(-1, "empty", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    mixed = source_mix.mix_sources(docs, source_mix.count_words())
    got = mixed.collect()
    assert len(got) == len(rows) and all(r.size == "x" for r in got)
    assert sorted(map(str, got)) == sorted(map(str, source_mix.mix_sources(docs.repartition(5), source_mix.count_words()).collect()))
    taken, total, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.mix.size == (r.text or "").count("w") and 0 <= r.mix.taken <= 2 * r.mix.size
        taken[r.source] += r.mix.taken
        total[r.source] += r.mix.size
        target[r.source] = r.mix.target
    assert abs(sum(target.values()) - 1.5 * sum(total.values())) < 1e-6
    for s in total:
        assert target[s] <= 2 * total[s] and abs(taken[s] - target[s]) <= source_mix.BLOCK_WORDS
    texts = source_mix.mixed_documents(mixed)
    assert texts.columns == docs.columns
    assert texts.agg(F.sum(source_mix.count_words())).first()[0] == sum(taken.values())


def test_tables_without_words(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert source_mix.mix_sources(empty, source_mix.count_words()).collect() == []
    blank = spark.createDataFrame([(1, "a", None), (2, None, " ")], "doc_id long, source string, text string")
    assert [r.mix.taken for r in source_mix.mix_sources(blank, source_mix.count_words()).collect()] == [0, 0]
