"""Streaming de-duplication of journal lines from repeated ledger syncs.

Both ledgers are read as file streams with their own schemas, tagged with the
ledger, unioned by name and de-duplicated on (ledger, journal_line_id). A line
seen again is never emitted twice however late it arrives, so the seen keys
are kept as state without expiry; the RocksDB state store keeps that state on
local disk of each executor and in the checkpoint, not on the heap.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

OUTPUT_COLUMNS = ["ledger", "journal_line_id", "journal_id", "journal_date", "account_code", "net_amount"]


def read_ledger_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                       files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir)


def dedup_journal_stream(streams: Mapping[str, DataFrame]) -> DataFrame:
    """First arrival of every (ledger, journal_line_id) across the ledger streams."""
    tagged = [s.select(F.lit(tag).alias("ledger"), *[c for c in OUTPUT_COLUMNS if c != "ledger"])
              for tag, s in streams.items()]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out.dropDuplicates(["ledger", "journal_line_id"])


def start_journal_dedup(
    spark: SparkSession, sources: Mapping[str, tuple[str, T.StructType]], target_dir: str,
    checkpoint_dir: str, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the de-duplicating stream into a Parquet file sink.

    ``sources`` maps a ledger tag to (folder of its files, its schema).
    """
    streams = {tag: read_ledger_stream(spark, path, schema, files_per_batch)
               for tag, (path, schema) in sources.items()}
    return (dedup_journal_stream(streams).writeStream.format("parquet").option("path", target_dir)
            .option("checkpointLocation", checkpoint_dir).outputMode("append")
            .trigger(availableNow=True).start())
