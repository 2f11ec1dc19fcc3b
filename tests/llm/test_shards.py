"""Shards are near equal, gapless and repeatable, also with large groups of equal texts."""

import random
from collections import defaultdict

from clinicscope.llm import shards


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(2)
    rows = [(i, "same text " * 5 if i % 3 == 0 else "x" * rng.randint(0, 300) + str(i), "own") for i in range(9000)]
    rows += [(9001, None, "own"), (9002, "", None), (9003, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = shards.shard_documents(docs).collect()
    assert len(got) == len(rows)
    again = shards.shard_documents(docs.repartition(7)).collect()
    assert {r.doc_id: r.place for r in got} == {r.doc_id: r.place for r in again}
    size, slots, of_text = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        assert r.place.size == len(r.text or "") + 1
        size[r.place.shard] += r.place.size
        slots[r.place.shard].append(r.place.slot)
        of_text[r.text].add(r.place.shard)
    mean = sum(size.values()) / 16
    assert set(size) == set(range(16)) and max(size.values()) <= 1.04 * mean and min(size.values()) >= 0.96 * mean
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in of_text.values()) <= 1  # only the group that is larger than a shard


def test_few_documents(spark):
    assert shards.shard_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    one = shards.shard_documents(spark.createDataFrame([(1, "abc"), (1, "abc")], "doc_id long, text string")).collect()
    assert sorted(r.place.slot for r in one) == [0, 1]
