"""Mixing sources to target weights.

``mix_sources`` decides how many words of each document a training mix takes.

1. Sources in code-point order (null last) get the weights in turn. They share
   ``share`` times the corpus. A source stops at ``max_passes`` times its own
   size, and the excess is shared again among the others.
2. The mix is dealt in blocks of ``BLOCK_WORDS`` words. Sainte-Lague
   apportionment gives every block to the source with the highest quotient
   target / (2 * blocks so far + 1). The same result comes from one divisor:
   each source gets target / divisor blocks, rounded; the divisor is searched
   with a few sums over the sources.
3. A source is cut into shards of about ``SHARD_WORDS`` words by a seeded hash
   of the document id, so no task holds a large source. Each shard gets a whole
   number of its source's blocks, and takes them from its documents in seeded
   order, starting again when it has been through all of them.

A document may be cut where the last block of its shard ends. Documents without
words take part with size 0. The same input and seed give the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clinicscope.functions.expressions import free_name
from clinicscope.llm.words import blocks
from clinicscope.operators.customers import global_rank
from clinicscope.session import stored

BLOCK_WORDS = 64
SHARD_WORDS = 1 << 20
WORD = r"[^\\x20\\x09-\\x0D]+"


def count_words(text: str = "text") -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.expr(f"regexp_count(`{text}`, '{WORD}')"), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_passes: float) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size), one row per source."""
    ranked = global_rank(sizes, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = stored(ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_passes)), "sources")
    level, full = 0.0, -1
    while True:
        # the level is what a source of weight 1 gets; sources that it fills stop there
        is_full = F.col("weight") * level >= F.col("most")
        r = ranked.agg(
            F.count(F.when(is_full, 1)).alias("full"), F.count("*").alias("n"),
            (F.sum("source_size") * share - F.sum(F.when(is_full, F.col("most")).otherwise(0.0))).alias("left"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("weights")).first()
        if r["full"] in (full, r["n"]):
            break
        full, level = r["full"], r["left"] / r["weights"]
    target = F.least("most", F.col("weight") * level) if r["full"] < r["n"] else F.col("most")
    return stored(ranked.select("source", "source_size", "rank", target.alias("target")), "targets")


def apportion(parties: DataFrame, seats: int, size: str = "target", order: str = "rank") -> DataFrame:
    """Adds ``seats``: that many seats dealt by highest quotients size / (2k + 1).

    Equal quotients are served in the order of ``order``. Only sums reach the driver.
    """
    def at(divisor: float) -> Column:
        return F.floor(F.col(size) / divisor + 0.5)

    largest = parties.agg(F.max(size)).first()[0] or 0.0
    if seats <= 0 or largest <= 0:
        return parties.withColumn("seats", F.lit(0).cast("long"))
    low, high = largest / (2.0 * seats + 2), largest * 2.5  # too many seats, and none
    for _ in range(12):
        probes = np.geomspace(low, high, 18)[1:-1].tolist()
        given = parties.agg(*[F.sum(at(p)).alias(f"p{i}") for i, p in enumerate(probes)]).first()
        low = max([low, *(p for p, n in zip(probes, given) if n > seats)])
        high = min([high, *(p for p, n in zip(probes, given) if n <= seats)])
        if seats in given or high / low < 1 + 1e-12:
            break
    dealt = parties.withColumn("seats", at(high))
    left = seats - (dealt.agg(F.sum("seats")).first()[0] or 0)
    if left:  # quotients that are equal, or differ by less than rounding
        extra = dealt.where(at(low) > F.col("seats")).orderBy(order).limit(left).select(F.col(order).alias("_more"))
        dealt = dealt.join(extra, F.col(order) == F.col("_more"), "left").withColumn(
            "seats", F.col("seats") + F.col("_more").isNotNull().cast("long")).drop("_more")
    return dealt


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_passes: int = 2, seed: int = 0, id_column: str = "doc_id", source: str = "source",
                output: str = "mix") -> DataFrame:
    """``docs`` with a struct column ``output``: the document's ``size``, its
    source's ``source_size`` and ``target``, and ``taken``, the words that the mix
    takes of it, repeats counted. A column of that name is replaced.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != output]).alias("doc"),
                       F.col(f"`{source}`").alias("source"), size.alias("size"),
                       F.xxhash64(F.lit(seed), F.col(f"`{id_column}`")).alias("draw"))
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_passes)
    seats = math.floor((sources.agg(F.sum("target")).first()[0] or 0) / BLOCK_WORDS + 0.5)
    sources = stored(apportion(sources, seats).withColumnRenamed("source", "of"), "seats")

    shard = F.pmod(F.xxhash64(F.lit(seed + 1), "draw"), 1 + F.floor(F.col("source_size") / SHARD_WORDS)).alias("shard")
    dealt = rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(*rows.columns, *sources.columns, shard)
    by_shard = Window.partitionBy("rank").orderBy("shard")
    until = F.floor(F.col("seats") * (F.sum("shard_size").over(by_shard) / F.col("source_size")))
    quotas = (dealt.groupBy("rank", "shard").agg(F.sum("size").alias("shard_size"), F.first("seats").alias("seats"),
                                                 F.first("source_size").alias("source_size"))
              .where("source_size > 0").withColumn("until", until)
              .select(F.col("rank").alias("r"), F.col("shard").alias("s"), "shard_size",
                      ((F.col("until") - F.lag("until", 1, 0).over(by_shard)) * BLOCK_WORDS).alias("quota"))
              .withColumn("quota", F.least("quota", F.col("shard_size") * max_passes)))
    before = F.sum("size").over(Window.partitionBy("rank", "shard").orderBy("draw", "size")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    rest = F.col("quota") % F.col("shard_size") - F.col("before")
    taken = F.floor(F.col("quota") / F.col("shard_size")) * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return (dealt.withColumn("before", before)
            .join(quotas, (F.col("rank") == F.col("r")) & (F.col("shard") == F.col("s")), "left")
            .select("doc.*", F.struct("size", "source_size", "target",
                                      F.coalesce(taken, F.lit(0)).cast("long").alias("taken")).alias(output)))


@F.arrow_udf(StringType())
def first_words(text: pa.Array, n: pa.Array) -> pa.Array:
    """The text up to the end of its n-th word."""
    out, i = [], 0
    want = n.to_numpy(zero_copy_only=False)
    for b in blocks(text):
        last = b.first[:-1] + want[i:i + b.n_texts] - 1
        out += [bytes(b.data[b.offsets[k]:b.end[w]]).decode() if w >= b.first[k] else "" for k, w in enumerate(last)]
        i += b.n_texts
    return pa.array(out, pa.string())


def mixed_documents(mixed: DataFrame, text: str = "text", output: str = "mix") -> DataFrame:
    """The mix itself: a row for every pass over a document; the last pass may end early."""
    size, taken, turn = F.col(f"{output}.size"), F.col(f"{output}.taken"), free_name(mixed.columns, "pass")
    passes = mixed.where(taken > 0).withColumn(turn, F.explode(F.sequence(F.lit(0), F.ceil(taken / size).cast("int") - 1)))
    part = F.least(size, taken - F.col(turn) * size)
    whole = passes.where(part == size)
    cut = passes.where(part < size).withColumn(text, first_words(F.col(text), part))
    return whole.unionByName(cut).drop(turn, output)
