"""The corpus jobs with their production settings.

Each function reads the tables of one folder and returns one row per document,
unless it says otherwise. Texts and spans stay in the operators' own results;
the jobs return counts and digests of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicscope.llm import (
    centroid_clusters, decontamination, exact_copies, language_model, line_runs, near_duplicates, quality_rules, repeated_passages,
    secrets, shards, source_mix, token_lengths,
)
from clinicscope.session import new_work_dir


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts, the posterior probability of good quality, and whether the document stays."""
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = quality_rules.judge(read_documents(spark, folder)).select("doc_id", "quality.*")
    return judged.select("doc_id", *first, *[c for c in judged.columns if c not in ("doc_id", *first)])


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of each document, with sources weighted 5, 2, 1 in turn."""
    docs = read_documents(spark, folder).select("doc_id", "source", source_mix.count_words().alias("words"))
    return source_mix.mix_sources(docs, F.col("words")).select("doc_id", "mix.*", "source")


def token_length_histogram(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """One row per distinct document length in tokens, with what a context limit of that length keeps.

    ``vocabulary`` is a rank file; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    count = token_lengths.token_counter(spark, vocabulary or f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return token_lengths.length_histogram(read_documents(spark, folder), count("text"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in 16 shards with nearly equal numbers of bytes."""
    docs = read_documents(spark, folder)
    crc = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    return shards.shard_documents(docs.select("doc_id", "text", crc.alias("text_crc32"))).select(
        "doc_id", "place.size", "text_crc32", F.lit("bytes").alias("law"), "place.shard", F.col("place.slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets by kind, and the positions of all findings."""
    found = secrets.find_secrets(read_documents(spark, folder))

    def number_of(kind: int) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    counts = [number_of(kind).alias(f"n_{name}") for kind, name in enumerate(secrets.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(secrets.spans_text("base"), 256).alias("base_sha256"),
                        secrets.spans_text("spans").alias("spans"))


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many go as later copies of a run, and a digest of the rest."""
    kept = line_runs.remove_repeated_runs(read_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "lines.*", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates (85% of five-word shingles in common); the smallest id stays."""
    found = near_duplicates.near_duplicates(read_documents(spark, folder), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many go because an earlier document has the same 50 words, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark item found in a document."""
    found = decontamination.find_items(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.inline("found_items")).withColumnRenamed("item", "item_id")


def language_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each document under a model of the documents labelled good, and whether it stays."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0")
    return language_model.judge_perplexity(read_documents(spark, folder), trusted)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster of 40, its distance from the centroid, and a digest of the centroid."""
    found = centroid_clusters.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, white space aside; the smallest id stays."""
    found = exact_copies.equal_texts(spark, f"{folder}/documents.parquet", new_work_dir(spark, "exact-copies"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
