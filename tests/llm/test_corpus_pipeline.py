"""The stages on made-up documents: each decision shows in what comes out."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(18)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 9))) for _ in range(4000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    item = text(30)
    rows = [(i, text(rng.randint(60, 200)), "en", f"s{i % 3}", 0) for i in range(200)]
    rows += [(1000, rows[5][1], "en", "s1", 0), (1001, rows[6][1] + " more", "en", "s1", 0)]   # copies
    rows += [(1002, text(50) + " " + item + " " + text(50), "en", "s2", 0)]                      # a leak
    rows += [(1003, " ".join(w + "###" for w in text(90).split()), "en", "s2", 0), (1004, None, None, None, None), (1005, "", "en", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in out}
    assert not ids & set(range(1000, 1006)) and len(ids) > 150
    assert {r.shard for r in out} == set(range(16))
    assert all(r.n_chars == len(r.text) for r in out)
