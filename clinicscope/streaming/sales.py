"""Streaming jobs over arriving sales-line files.

* :func:`ingest_sales` validates each line, appends valid lines once (a line
  seen again, even in a later file, is not written twice) and quarantines the
  rest with their reasons.
* :func:`daily_clinic_sales` keeps per clinic and day totals current; a late
  line updates its day however late it arrives.

Both read files with a declared schema and keep their progress in a
checkpoint folder on shared storage, so a restarted query resumes exactly where
it stopped. Parquet file sinks commit each micro-batch atomically through
their metadata log, and readers of a sink folder only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinicscope import schemas
from clinicscope.functions.expressions import line_total
from clinicscope.operators.warehouse import FACT_COLUMNS

# Keeps large streaming state off the JVM heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def read_sales_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Fact-line files as a stream, with the declared fact schema."""
    reader = spark.readStream.schema(schemas.F_SALES).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir)


def validate_lines(lines: DataFrame, d_date: DataFrame) -> DataFrame:
    """Adds ``reasons``: the load rules each line breaks (empty when valid).

    The calendar keys are a fixed-size static table joined to the stream."""
    keys = d_date.select(F.col("date_tk").alias("_d_ok")).where(F.col("_d_ok").isNotNull()).distinct()
    j = lines.join(F.broadcast(keys), lines.invoice_date_tk == keys._d_ok, "left")
    checks = [
        ("null_sale_id", F.col("sale_id").isNull()),
        ("null_customer", F.col("customer_tk").isNull()),
        ("null_product", F.col("product_tk").isNull()),
        ("null_date", F.col("invoice_date_tk").isNull()),
        ("unknown_date", F.col("invoice_date_tk").isNotNull() & F.col("_d_ok").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return j.select(*FACT_COLUMNS, reasons.alias("reasons"))


def ingest_sales(
    spark: SparkSession, source_dir: str, d_date: DataFrame, target_dir: str, quarantine_dir: str,
    checkpoint_dir: str, files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start the ingest: valid distinct lines to ``target_dir``, invalid lines
    with reasons to ``quarantine_dir``. Returns the two running queries (use
    ``processAllAvailable`` or an availableNow trigger to drain them).

    Lines sharing a sale id are copies of one line, so de-duplication keeps
    one state entry per sale id (in RocksDB), not per full row.
    """
    checked = validate_lines(read_sales_stream(spark, source_dir, files_per_batch), d_date)
    valid = checked.where(F.size("reasons") == 0).drop("reasons").dropDuplicates(["sale_id"])
    invalid = checked.where(F.size("reasons") > 0)
    q1 = (valid.writeStream.format("parquet").option("path", target_dir)
          .option("checkpointLocation", f"{checkpoint_dir}/valid").outputMode("append")
          .trigger(availableNow=True).start())
    q2 = (invalid.writeStream.format("parquet").option("path", quarantine_dir)
          .option("checkpointLocation", f"{checkpoint_dir}/quarantine").outputMode("append")
          .trigger(availableNow=True).start())
    return [q1, q2]


def daily_clinic_sales(
    spark: SparkSession, source_dir: str, d_date: DataFrame, updates_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the per clinic and day aggregation in update mode.

    Every micro-batch writes the new totals of the days it touched to
    ``updates_dir/batch_id=<n>`` (overwriting that folder, so a replayed batch
    writes the same rows again). :func:`current_daily_sales` reads the latest
    total of every day. State holds one row per clinic and day, a number
    bounded by the calendar, so no watermark is needed for late lines.
    """
    cal = d_date.select(F.col("date_tk").alias("_d"), F.col("date_field").alias("day"))
    lines = read_sales_stream(spark, source_dir, files_per_batch)
    dated = lines.join(F.broadcast(cal), lines.invoice_date_tk == cal._d, "inner")
    totals = dated.groupBy("clinic_tk", "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_total("unit_sale", "fixed_sale")).cast("decimal(23,2)").alias("sale"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/batch_id={batch_id}")

    return (totals.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def current_daily_sales(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Latest total of every (clinic, day) from the update batches."""
    u = spark.read.parquet(updates_dir)
    latest = u.groupBy("clinic_tk", "day").agg(F.max(F.struct("batch_id", "lines", "sale")).alias("_l"))
    return latest.select("clinic_tk", "day", F.col("_l.lines").alias("lines"), F.col("_l.sale").alias("sale"))
