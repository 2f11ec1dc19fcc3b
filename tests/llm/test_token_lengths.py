"""Histogram answers against sums over the single documents."""

import os
import random

import pytest
from pyspark.sql import functions as F

from clinicscope.llm import token_lengths


def test_every_limit_and_quantile(spark):
    rng = random.Random(4)
    lengths = [rng.choice([0, 1, 1, 7, 1023, 1024, 5000, rng.randint(0, 9000)]) for _ in range(500)]
    docs = spark.createDataFrame([(n,) for n in lengths], "n long")
    h = token_lengths.length_histogram(docs, F.col("n")).cache()
    for r in h.collect():
        assert r.n_docs == lengths.count(r.tokens)
        assert r.docs_within == sum(n <= r.tokens for n in lengths)
        assert r.docs_beyond == sum(n > r.tokens for n in lengths)
        assert r.tokens_beyond == sum(n for n in lengths if n > r.tokens)
        assert r.tokens_kept == sum(min(n, r.tokens) for n in lengths)
    for limit in (0, 3, 1025, 4999, 20_000):
        assert token_lengths.tokens_within(h, limit) == sum(min(n, limit) for n in lengths)
    assert token_lengths.length_quantile(h, 0.5) == sorted(lengths)[249]
    h.unpersist()


def test_empty_table(spark):
    h = token_lengths.length_histogram(spark.createDataFrame([], "n long"), F.col("n"))
    assert h.collect() == [] and token_lengths.tokens_within(h, 5) == 0 and token_lengths.length_quantile(h, 0.5) is None


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary files")
def test_counts_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "Hello  world's 123\n\n", "é漢字 <|endoftext|>", "word " * 50_000]
    count = token_lengths.token_counter(spark, f"{folder}/byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: r.n for r in docs.select("i", count("text").alias("n")).collect()}
    own = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    own.encode_special_tokens = True
    assert got == {i: len(own.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
