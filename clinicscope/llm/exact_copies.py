"""Exact de-duplication of documents that keep arriving.

Two texts are equal when they are the same after every run of white space has become one
space. Of equal texts, the row with the smallest id stays.

New files are read as a stream, in two steps that both resume where they stopped:

1. Every row is entered in a register: its id, a SHA-256 digest of its text, and where the
   text lies (file and row number).
2. A stateful stream keeps one entry per digest for good: the first row and the number of
   rows. As a copy may arrive at any time, entries don't expire. They live in the RocksDB
   state store, on disk.

A digest that was met before is a hit, not yet a copy. The texts of all hits are fetched
from where they lie and compared in full. Should different texts ever share a digest, they
are told apart and form groups of their own.

A group may hold a third of all rows. Spark counts it inside each task first, and where rows
look up their group, its rows are spread over ``SLICES`` keys.

Everything runs on DataFrame functions. Null texts count as empty, and all empty texts are
equal. Null ids come last. Rows with the same id and text are copies of one another; the one
that lies first in the files stays. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicscope.session import stored

SPACES = r"[\x20\x09-\x0D]+"
SLICES = 64
PLACE = ["file", "row"]
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # each partition has a store of its own; it writes what changed, and reserves no disk in advance
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def one_spaced(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def first_and_number() -> list[Column]:
    """Of a group: the row with the smallest id, and how many rows there are."""
    return [F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", *PLACE)).alias("first"), F.count("*").alias("n")]


def _place() -> list[Column]:
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def register_arrivals(spark: SparkSession, source: str, folder: str, text: str, id_column: str,
                      digest: Callable[[Column], Column], files_per_batch: int | None) -> tuple[DataFrame, DataFrame]:
    """The register and the groups of repeated digests, brought up to date with the files in ``source``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # written as a pattern, the path of a stream may also name a single file
    pattern = f"{source.rstrip('/')[:-1]}[{source.rstrip('/')[-1]}]"
    arrivals = spark.readStream.schema(spark.read.parquet(source).schema).options(**options).parquet(pattern)
    rows = arrivals.select(F.col(f"`{id_column}`").alias("id"), *_place(), digest(one_spaced(F.col(f"`{text}`"))).alias("digest"))
    rows.writeStream.format("parquet").option("path", f"{folder}/rows").option(
        "checkpointLocation", f"{folder}/rows-progress").trigger(availableNow=True).start().awaitTermination()

    entered = spark.readStream.schema(rows.schema).options(**options).parquet(f"{folder}/rows")
    groups = entered.groupBy("digest").agg(*first_and_number())

    def keep(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(f"{folder}/groups")  # a batch that is written again does no harm

    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        groups.writeStream.outputMode("update").foreachBatch(keep).option(
            "checkpointLocation", f"{folder}/groups-progress").trigger(availableNow=True).start().awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    states = spark.read.schema(groups.schema).parquet(f"{folder}/groups")
    # a group only grows, so its last state has the largest number
    last = states.groupBy("digest").agg(F.max(F.struct("n", "first")).alias("last")).select("digest", "last.first", "last.n")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows"), last.where("n > 1")


def look_up(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Left join of rows with the groups of their digests. A large group's rows are spread over many keys."""
    rows = rows.withColumn("slice", F.pmod(F.xxhash64(*PLACE), F.lit(SLICES)))
    slices = rows.select("digest", "slice").distinct().join(groups, "digest")
    return rows.join(slices, ["digest", "slice"], "left").drop("slice")


def equal_texts(spark: SparkSession, source: str, folder: str, text: str = "text", id_column: str = "doc_id",
                digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None) -> DataFrame:
    """One row per document that has arrived in ``source``: its id, ``digest``,
    ``keep_id`` (the id of the row that stays), ``group_size`` and ``kept``.

    ``folder`` keeps the register between runs; a run enters only files that are new.
    """
    rows, groups = register_arrivals(spark, source, folder, text, id_column, digest, files_per_batch)
    hits = look_up(rows, groups).where("n > 1").select("id", *PLACE, "digest")
    texts = spark.read.parquet(source).select(*_place(), F.col(f"`{text}`").alias("text")).join(hits, PLACE).withColumn(
        "text", one_spaced(F.col("text")))
    different = texts.groupBy("digest", "text").agg(*first_and_number()).groupBy("digest").count().where("count > 1")
    different = stored(different.select("digest"), "shared-digests")
    found = look_up(rows, groups)
    if not different.isEmpty():
        texts = texts.join(different, "digest", "left_semi")
        apart = texts.join(texts.groupBy("digest", "text").agg(*first_and_number()), ["digest", "text"]).select(
            *PLACE, F.col("first").alias("own_first"), F.col("n").alias("own_n"))
        found = found.join(apart, PLACE, "left").withColumn("first", F.coalesce("own_first", "first")).withColumn("n", F.coalesce("own_n", "n"))
    return found.select(
        F.col("id").alias(id_column), "digest", F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("n").isNull() | (F.col("first.file") == F.col("file")) & (F.col("first.row") == F.col("row"))).alias("kept"))
