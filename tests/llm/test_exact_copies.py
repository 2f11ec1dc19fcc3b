"""Groups of equal texts against a plain version, over several arrivals."""

import random
import re

from pyspark.sql import functions as F

from clinicscope.llm.exact_copies import equal_texts

SCHEMA = "doc_id long, text string, digest string, file string"


def plain(docs):
    groups = {}
    for i, text, *_ in docs:
        groups.setdefault(re.sub("[ \t\n\v\f\r]+", " ", text or ""), []).append(i)
    return sorted((i, min(g), len(g), i == min(g)) for g in groups.values() for i in g)


def found(spark, folder, **more):
    result = equal_texts(spark, f"{folder}/documents", f"{folder}/register", **more)
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in result.collect())


def documents(n):
    rng = random.Random(2)
    texts = ["a b", "a  b", "a\n\tb ", "A b", "", " ", None, "é b", "a b", "long " * 50_000, "same"]
    docs = [(i, rng.choice(texts), "x", "y") for i in range(n)] + [(n + i, "same", "x", "y") for i in range(n)]
    rng.shuffle(docs)
    return docs


def write(spark, docs, folder, files):
    spark.createDataFrame(docs, SCHEMA).repartition(files).write.mode("append").parquet(f"{folder}/documents")


def test_later_arrivals_join_earlier_groups(spark, tmp_path):
    docs = documents(60)
    write(spark, docs[:70], tmp_path, 3)
    assert found(spark, tmp_path, files_per_batch=1) == plain(docs[:70])
    write(spark, docs[70:], tmp_path, 2)
    assert found(spark, tmp_path, files_per_batch=1) == plain(docs)
    assert found(spark, tmp_path) == plain(docs)  # nothing new


def test_different_texts_with_one_digest_are_told_apart(spark, tmp_path):
    docs = documents(30)
    write(spark, docs, tmp_path, 2)
    assert found(spark, tmp_path, digest=lambda text: F.encode((F.length(text) % 2).cast("string"), "UTF-8")) == plain(docs)


def test_repeated_and_missing_ids_keep_one_row(spark, tmp_path):
    docs = [(5, "same", "x", "y"), (5, "same", "x", "y"), (None, "same", "x", "y"), (None, "alone", "x", "y")]
    write(spark, docs, tmp_path, 1)
    rows = equal_texts(spark, f"{tmp_path}/documents", f"{tmp_path}/register").collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 1, True), (0, 5, 3, False), (5, 5, 3, False), (5, 5, 3, True)]


def test_empty_table(spark, tmp_path):
    write(spark, [], tmp_path, 1)
    assert found(spark, tmp_path) == []
