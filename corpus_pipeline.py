"""From raw documents to training shards.

Five stages follow one another, each on all that its predecessor kept: quality
rules, near-duplicate removal, benchmark decontamination, mixing of sources, and
sharding. ``run`` writes every stage as Parquet under the shared checkpoint folder
and reads it back, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicscope.functions.expressions import free_name
from clinicscope.llm import decontamination, near_duplicates, quality_rules, shards, source_mix
from clinicscope.session import new_work_dir


def _own(docs: DataFrame, replaced: tuple[str, ...] = ()) -> list[Column]:
    """The columns of ``docs``, but for replaced ones."""
    return [F.col(f"`{c}`") for c in docs.columns if c.lower() not in replaced]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the weighted quality rules reject."""
    quality = free_name(docs.columns, "quality")
    return quality_rules.judge(docs, output=quality).where(F.col(f"{quality}.kept")).select(*_own(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs.select("doc_id", "text"), percent=80)
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*_own(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item, exactly or with few edits."""
    items = free_name(docs.columns, "found_items")
    found = decontamination.find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), output=items)
    return found.where(F.size(items) == 0).select(*_own(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row for every pass over a document, with ``n_chars`` of what is left of a cut one."""
    mix = free_name(docs.columns, "mix")
    mixed = source_mix.mixed_documents(source_mix.mix_sources(docs, source_mix.count_words(), output=mix), output=mix)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*_own(docs))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard, of 16 with nearly equal bytes, and their position in it."""
    place = free_name(docs.columns, "place")
    return shards.shard_documents(docs, output=place).select(*_own(docs, ("shard", "slot")), f"{place}.shard", f"{place}.slot")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the folder's documents."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
