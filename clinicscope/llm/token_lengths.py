"""Exact histogram of document lengths in tokens.

Every document is encoded once with a byte-pair vocabulary. The corpus is then
only a table of distinct lengths, and running sums over it answer, for any
context limit, how many documents fit, how many tokens a cut at the limit keeps,
and which length a given share of documents stays below.

Null and empty texts have length 0. Strings of special tokens in a text are
ordinary text. An empty table gives an empty histogram.
"""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clinicscope.session import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_VOCABULARY_BYTES = 64 << 20
RANGE = 1024  # lengths that one task sums up
_encodings: dict[str, object] = {}


def token_counter(spark: SparkSession, vocabulary: str):
    """A function of a text column that gives its number of tokens.

    ``vocabulary`` is the path of a rank file (a base64 token and its rank on
    each line) that Spark can read. The file is broadcast, so executors need no copy.
    """
    size, content = spark.read.format("binaryFile").load(vocabulary).select("length", F.when(
        F.col("length") <= MAX_VOCABULARY_BYTES, F.col("content"))).first()
    if content is None:
        raise ValueError(f"{vocabulary} has {size} bytes; a vocabulary has {MAX_VOCABULARY_BYTES} at most")
    shared = spark.sparkContext.broadcast(bytes(content))
    digest = hashlib.sha256(content).hexdigest()

    @F.arrow_udf(LongType())
    def count_tokens(text: pa.Array) -> pa.Array:
        encoding = _encoding(digest, shared)
        return pa.array([len(encoding.encode_ordinary(t.as_py() or "")) for t in text], pa.int64())

    return count_tokens


def _encoding(digest: str, ranks_file: Broadcast):
    """The encoder of a rank file, built once in each Python worker."""
    if digest not in _encodings:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.value.splitlines())}
        _encodings[digest] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encodings[digest]


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """One row per distinct length: ``tokens``, ``n_docs``, and as a context
    limit: ``docs_within`` and ``share_within`` (documents that fit),
    ``docs_beyond`` and ``tokens_beyond`` (those that don't, and their tokens),
    ``tokens_kept`` (all tokens when documents are cut at the limit).
    """
    counts = docs.select(length.alias("tokens")).groupBy("tokens").agg(F.count("*").alias("n_docs"))
    # written once: encoding is the costly part, and the sums read it three times
    counts = stored(counts.withColumn("range", F.floor(F.col("tokens") / RANGE)), "lengths")
    # running sums in two levels, so that no task holds all lengths
    sums = [F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("tokens")).alias("all_tokens")]
    longer = Window.orderBy(F.col("of_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(F.col("range").alias("of_range")).agg(*sums)
    ranges = ranges.select("of_range", *[F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"later_{c}") for c in ("docs", "all_tokens")])
    inside = Window.partitionBy("range").orderBy(F.col("tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    beyond = [F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in (F.col("n_docs"), F.col("n_docs") * F.col("tokens"))]
    total = counts.agg(*sums)
    return (counts.withColumn("beyond", F.struct(beyond[0].alias("docs"), beyond[1].alias("all_tokens")))
            .join(ranges, F.col("range") == F.col("of_range"))
            .select("tokens", "n_docs", (F.col("beyond.docs") + F.col("later_docs")).alias("docs_beyond"),
                    (F.col("beyond.all_tokens") + F.col("later_all_tokens")).alias("tokens_beyond"))
            .crossJoin(F.broadcast(total))  # one row
            .select("tokens", "n_docs", (F.col("docs") - F.col("docs_beyond")).alias("docs_within"),
                    ((F.col("docs") - F.col("docs_beyond")) / F.col("docs")).alias("share_within"), "docs_beyond", "tokens_beyond",
                    (F.col("all_tokens") - F.col("tokens_beyond") + F.col("tokens") * F.col("docs_beyond")).alias("tokens_kept")))


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed."""
    return histogram.where(F.col("share_within") >= share).agg(F.min("tokens")).first()[0]


def tokens_within(histogram: DataFrame, limit: int) -> int:
    """All tokens that stay when every document is cut at ``limit``."""
    below = F.max(F.when(F.col("tokens") <= limit, F.struct("tokens", "tokens_kept", "docs_beyond")))
    r = histogram.agg(below.alias("below"), F.coalesce(F.sum("n_docs"), F.lit(0)).alias("docs")).first()
    if r["below"] is None:
        return limit * r["docs"]
    return r["below"]["tokens_kept"] + (limit - r["below"]["tokens"]) * r["below"]["docs_beyond"]
