"""Streaming jobs end with the same result as their batch counterparts, also
when the stream is stopped and restarted with more files arriving."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from clinicscope import schemas
from clinicscope.operators import insights, warehouse
from clinicscope.operators.reports import daily_clinic_sales
from clinicscope.plans import jobs
from clinicscope.sources.warehouse import read_ledger, read_tables
from clinicscope.streaming import follow_ups, journals, sales

from compare import rows_of


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` files ordered by ``order``; returns the folder."""
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(folder)
    return folder


def _two_phase(spark, source_df, order, start):
    """Deliver the first half of the files, run, deliver the rest, restart."""
    work = tempfile.mkdtemp(prefix="stream-")
    lo, hi = source_df.approxQuantile(order, [0.5], 0.0)[0], None
    first = source_df.where(F.col(order) <= lo)
    second = source_df.where((F.col(order) > lo) | F.col(order).isNull())
    src = f"{work}/source"
    _split(first, f"{src}/part1", 3, order)
    for q in start(src, work):
        q.awaitTermination()
    _split(second, f"{src}/part2", 3, order)
    for q in start(src, work):
        q.awaitTermination()
    return work


def test_sales_ingest_matches_batch(spark, data_root):
    data_dir = f"{data_root}/odd"
    t = read_tables(spark, data_dir, ["f_sales", "d_date"])

    def start(src, work):
        return sales.ingest_sales(spark, f"{src}/*", t["d_date"], f"{work}/valid", f"{work}/quarantine",
                                  f"{work}/ckpt", files_per_batch=1)

    work = _two_phase(spark, t["f_sales"], "sale_id", start)
    got = spark.read.parquet(f"{work}/valid")
    dates = t["d_date"].select("date_tk")
    want = (t["f_sales"].where(F.col("sale_id").isNotNull() & F.col("customer_tk").isNotNull()
                               & F.col("product_tk").isNotNull())
            .join(dates, F.col("invoice_date_tk") == F.col("date_tk"), "left_semi").dropDuplicates())
    assert rows_of(got.select(*want.columns).collect()) == rows_of(want.collect())
    quarantined = spark.read.parquet(f"{work}/quarantine")
    valid_lines = (t["f_sales"].where(F.col("sale_id").isNotNull() & F.col("customer_tk").isNotNull()
                                      & F.col("product_tk").isNotNull())
                   .join(dates, F.col("invoice_date_tk") == F.col("date_tk"), "left_semi").count())
    assert quarantined.count() == t["f_sales"].count() - valid_lines
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_daily_clinic_sales_with_late_lines(spark, data_root):
    data_dir = f"{data_root}/odd"
    t = read_tables(spark, data_dir, ["f_sales", "d_date"])

    def start(src, work):
        return [sales.daily_clinic_sales(spark, f"{src}/*", t["d_date"], f"{work}/updates", f"{work}/ckpt",
                                         files_per_batch=1)]

    work = _two_phase(spark, t["f_sales"], "sale_id", start)
    got = sales.current_daily_sales(spark, f"{work}/updates")
    assert rows_of(got.collect()) == rows_of(daily_clinic_sales(t).collect())


def test_journal_dedup_stream(spark, data_root):
    # the de-duplicating state is kept in RocksDB, as recommended for these streams
    for key, value in sales.STATE_STORE_CONF.items():
        spark.conf.set(key, value)
    data_dir = f"{data_root}/odd"
    a, b = read_ledger(spark, data_dir, "journals_a"), read_ledger(spark, data_dir, "journals_b")
    work = tempfile.mkdtemp(prefix="jstream-")
    for tag, df in (("a", a), ("b", b)):
        _split(df.where(F.col("journal_number") % 2 == 0), f"{work}/{tag}/p1", 2, "journal_line_id")
    sources = {"a": (f"{work}/a/*", a.schema), "b": (f"{work}/b/*", b.schema)}
    journals.start_journal_dedup(spark, sources, f"{work}/out", f"{work}/ckpt", 1).awaitTermination()
    # every line arrives again in the second delivery, together with the rest
    for tag, df in (("a", a), ("b", b)):
        _split(df, f"{work}/{tag}/p2", 2, "journal_line_id")
    journals.start_journal_dedup(spark, sources, f"{work}/out", f"{work}/ckpt", 1).awaitTermination()
    for key in sales.STATE_STORE_CONF:
        spark.conf.unset(key)
    got = spark.read.parquet(f"{work}/out")
    want = journals.dedup_journal_stream({"a": a, "b": b}).select(*journals.OUTPUT_COLUMNS)
    assert rows_of(got.select(*journals.OUTPUT_COLUMNS).collect()) == rows_of(want.collect())


def test_follow_up_alerts_match_batch_insight(spark, data_root):
    data_dir = f"{data_root}/odd"
    t = read_tables(spark, data_dir, jobs.ENRICHED_INPUTS)

    def start(src, work):
        return [follow_ups.start_follow_up_alerts(spark, f"{src}/*", t, f"{work}/alerts", f"{work}/ckpt",
                                                  files_per_batch=1)]

    # late lines: deliver by sale id, so old invoice dates arrive after newer ones
    work = _two_phase(spark, t["f_sales"], "sale_id", start)
    lines = spark.read.schema(schemas.F_SALES).parquet(f"{work}/source/*")
    got = follow_ups.alerted_consult_lines(lines, t, spark.read.parquet(f"{work}/alerts"))
    want = insights.follow_ups(warehouse.enriched_sales(t))
    assert got.columns == want.columns
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_a_line_that_arrives_again_alerts_once(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    # consults over several periods, some 14 and some 15 days apart, and two on one day
    days = [0, 14, 29, 43, 43, 60, 74, 89]
    lines = [(7, i, start + dt.timedelta(days=d)) for i, d in enumerate(days)]
    schema = "customer_tk long, sale_id long, at timestamp_ntz"

    def alerted_after(order):
        for i in order:
            spark.createDataFrame([lines[i]], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")
        arrivals = spark.readStream.schema(schema).option("maxFilesPerTrigger", 5).parquet(f"{tmp_path}/lines")
        events = arrivals.select("customer_tk", F.unix_micros(F.col("at").cast("timestamp")).alias("ts_us"), "sale_id")
        follow_ups.follow_up_alert_stream(events).writeStream.format("parquet").option("path", f"{tmp_path}/alerts").option(
            "checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True).start().awaitTermination()
        return sorted(r.sale_id for r in spark.read.parquet(f"{tmp_path}/alerts").collect())

    assert alerted_after([5, 0, 3, 7, 1, 6, 2, 4]) == [1, 3, 4, 6]
    assert alerted_after([1, 4, 1, 6]) == [1, 3, 4, 6]
    assert alerted_after([0]) == [0, 1, 3, 4, 6]  # a line that comes twice follows itself


def test_neighbouring_customers_share_their_state(spark, tmp_path):
    # made-up consults: each customer comes twice, one in three of them within two weeks
    start = dt.datetime(2024, 1, 1)
    lines = [(c, 10 * c + k, start + dt.timedelta(days=k * (9 if c % 3 == 0 else 20))) for c in range(2000) for k in (0, 1)]
    schema = "customer_tk long, sale_id long, at timestamp_ntz"
    spark.createDataFrame(lines, schema).write.parquet(f"{tmp_path}/lines")
    events = spark.readStream.schema(schema).parquet(f"{tmp_path}/lines").select(
        "customer_tk", F.unix_micros(F.col("at").cast("timestamp")).alias("ts_us"), "sale_id")
    query = follow_ups.follow_up_alert_stream(events).writeStream.format("parquet").option("path", f"{tmp_path}/alerts").option(
        "checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r.sale_id for r in spark.read.parquet(f"{tmp_path}/alerts").collect()) == [10 * c + 1 for c in range(0, 2000, 3)]
    entries = [o["numRowsTotal"] for o in query.recentProgress[0]["stateOperators"] if o["operatorName"] == "applyInPandasWithState"
               or o["operatorName"] == "flatMapGroupsWithState"]
    assert entries and max(entries) < 10
