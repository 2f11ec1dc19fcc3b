"""The whole pipeline on small made-up documents, with columns named like its own."""

import random

import corpus_pipeline

CLASHING = ["quality", "found_items", "mix", "pass", "place", "shard", "Slot", "id", "a b"]


def write_tables(spark, folder, n):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "green", "small") for b in ("er", "ing", "s", "ly", "ed", "y")]
    item = " ".join(rng.choices(words, k=30))
    docs = []
    for i in range(n):
        text = ". ".join(" ".join(rng.choices(words, k=9)) for _ in range(12))
        text = {0: docs[0][1] if docs else text, 1: f"{text} {item}", 2: "# $ % " * 60, 3: None}.get(i % 20, text)
        docs.append((i, text, "en", rng.choice(["web", "books", None]), len(text or ""), *("kept",) * len(CLASHING)))
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_columns_of_any_name_pass_through(spark, tmp_path):
    write_tables(spark, tmp_path, 200)
    result = corpus_pipeline.run(spark, str(tmp_path))
    own = ["doc_id", "text", "lang", "source", "n_chars", *(c for c in CLASHING if c.lower() not in ("shard", "slot"))]
    assert result.columns == [*own, "shard", "slot"]
    rows = result.collect()
    assert all(r[c] == "kept" for r in rows for c in own[5:])
    kept = {r.doc_id for r in rows}
    assert not kept & {i for i in range(200) if i % 20 in (1, 2, 3) or i % 20 == 0 and i}
    assert all(r.n_chars == len(r.text) for r in rows)
    # the mix takes more than all of the two sources with the larger weights
    good = spark.read.parquet(f"{tmp_path}/documents.parquet").where("source is not null and (doc_id = 0 or doc_id % 20 > 3)")
    assert {r.doc_id for r in good.collect()} <= kept


def test_empty_table(spark, tmp_path):
    write_tables(spark, tmp_path, 0)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
