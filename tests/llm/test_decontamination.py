"""Planted benchmark items, exact and edited, and clean documents."""

import random

import numpy as np

from clinicscope.llm import decontamination


def test_planted_items_are_found(spark):
    rng = random.Random(13)
    words = [f"w{k}" for k in range(3000)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(14, 60)))) for k in range(80)] + [(90, None), (91, "of the"), (92, "")]
    docs, truth = [(0, None, 1), (1, "", 1), (2, "w1 " * 100_000, 1)], {}
    for i in range(3, 900):
        text = rng.choices(words, k=rng.randint(0, 400))
        if i % 3 == 0:
            k = rng.randrange(80)
            item = items[k][1].split()
            for _ in range(len(item) // 10 if i % 2 else 0):  # one word in ten is changed, lost or added
                p = rng.randrange(len(item))
                item[p:p + 1] = rng.choice([[], ["new"], [item[p], "new"]])
            at = rng.randint(0, len(text))
            text[at:at] = item
            truth[i] = k
        docs.append((i, " ".join(text).upper() if i % 5 == 0 else "\n".join(text), 1))
    table = spark.createDataFrame(docs, "doc_id long, text string, item long")
    found = {r.doc_id: [x.item for x in r.found_items] for r in decontamination.find_items(
        table, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(found) == len(docs)
    exact = [i for i in truth if i % 2 == 0]
    assert all(truth[i] in found[i] for i in exact)
    assert np.mean([truth[i] in found[i] for i in truth]) > 0.98
    assert not any(found[i] for i in found if i not in truth)


def test_no_item_with_a_fifth_of_its_words_edited_is_missed(spark):
    rng = random.Random(15)
    words = [f"w{k}" for k in range(3000)]
    items = [(k, rng.choices(words, k=(8, 10, 12, 15, 16, 20, 35)[k % 7])) for k in range(700)]
    docs = []
    for k, item in items:
        text = list(item)
        for p in sorted(rng.sample(range(len(item)), len(item) // 5), reverse=True):
            text[p:p + 1] = rng.choice([[], ["new"], [text[p], "new"]])
        docs.append((k, " ".join(rng.choices(words, k=rng.randint(0, 40)) + text + rng.choices(words, k=rng.randint(0, 40)))))
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(k, " ".join(item)) for k, item in items], "item_id long, text string")).collect()
    assert len(found) == 700 and all([x.item for x in r.found_items] == [r.doc_id] for r in found)


def test_short_items_are_found_unchanged_only(spark):
    items = [(1, "Who wrote Faust"), (2, "Paris"), (3, "a b c d e f g"), (4, ""), (5, "a a")]
    docs = [(1, "so who wrote\nfaust then"), (2, "who really wrote faust"), (3, "in Paris"), (4, "a b c x e f g"),
            (5, "x a b c d e f g"), (6, "parish"), (7, "a a a"), (8, "who wrote")]
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: [tuple(x) for x in r.found_items] for r in found} == {
        1: [(1, 1, 0)], 2: [], 3: [(2, 1, 0)], 4: [], 5: [(3, 1, 0)], 6: [], 7: [(5, 0, 0)], 8: []}


def test_distance_is_that_of_the_best_part():
    rng = np.random.default_rng(14)
    for _ in range(200):
        item, window = rng.integers(0, 4, rng.integers(1, 9)), rng.integers(0, 4, rng.integers(0, 9))
        def edits(a, b):
            d = np.arange(len(b) + 1)
            for i, x in enumerate(a, 1):
                previous, d[0] = d[0], i
                for j, y in enumerate(b, 1):
                    previous, d[j] = d[j], min(d[j] + 1, d[j - 1] + 1, previous + (x != y))
            return d[-1]
        best = min(edits(item, window[i:j]) for i in range(len(window) + 1) for j in range(i, len(window) + 1))
        assert decontamination.fitting_distance(item, window)[0] == best


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert decontamination.find_items(docs, none).first().found_items == []
    assert decontamination.find_items(docs.limit(0), none).collect() == []
