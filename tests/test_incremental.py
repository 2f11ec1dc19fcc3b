"""Incremental loads: repeated batches and stopped writes leave the target
equal to one clean load."""

import tempfile

from pyspark.sql import functions as F

from clinicscope.operators import warehouse
from clinicscope.plans import incremental, jobs
from clinicscope.sources.warehouse import read_ledger, read_tables

from compare import rows_of


def test_append_is_idempotent_and_resumes(spark, data_root):
    t = read_tables(spark, f"{data_root}/odd", jobs.ENRICHED_INPUTS)
    facts = t["f_sales"]
    target = tempfile.mkdtemp(prefix="append-")
    first, second = facts.where(F.col("sale_id") <= 15000), facts.where(F.col("sale_id") > 15000)
    assert incremental.append_sales_batch(spark, first, t, target) == first.count()
    assert incremental.append_sales_batch(spark, first, t, target) == 0
    # a stopped write: files in the batch folder but no commit marker
    spark.range(5).write.parquet(f"{target}/loaded_to=999999999/_temporary/0")
    spark.range(5).write.mode("overwrite").parquet(f"{target}/loaded_to=888888888")
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark.sparkContext._jsc.hadoopConfiguration()).delete(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/loaded_to=888888888/_SUCCESS"), False)
    incremental.append_sales_batch(spark, second, t, target)
    incremental.append_sales_batch(spark, facts, t, target)
    got = incremental.read_enriched_target(spark, target)
    assert rows_of(got.collect()) == rows_of(warehouse.enriched_sales(t).collect())


def test_a_batch_writes_only_its_own_lines(spark, data_root, tmp_path):
    lines = read_ledger(spark, f"{data_root}/odd", "journals_a").where("journal_line_id is not null")
    want = rows_of(incremental.latest_per_line(lines.select(*incremental.JOURNAL_COLUMNS)).collect())
    incremental.upsert_journal_lines(spark, lines, str(tmp_path), merge_after=3)
    few = lines.limit(5)
    for n in range(4):  # the third folder of changes starts a merge
        path = incremental.upsert_journal_lines(spark, few, str(tmp_path), merge_after=3)
        assert spark.read.parquet(path).count() <= 5
        assert rows_of(incremental.read_journal_target(spark, str(tmp_path)).collect()) == want
    assert [p.name for p in sorted(tmp_path.iterdir()) if p.name.startswith("merged")] == ["merged-00000003"]


def test_upsert_keeps_latest_posting(spark, data_root):
    lines = read_ledger(spark, f"{data_root}/odd", "journals_a")
    target = tempfile.mkdtemp(prefix="upsert-")
    # an earlier posting of each posted line, with a different amount
    older = lines.where(F.col("created_date_utc").isNotNull()).withColumn(
        "net_amount", F.col("net_amount") + 1).withColumn(
        "created_date_utc", F.col("created_date_utc") - F.expr("INTERVAL 1 DAY"))
    incremental.upsert_journal_lines(spark, lines, target)
    incremental.upsert_journal_lines(spark, older, target)    # older postings lose
    incremental.upsert_journal_lines(spark, lines, target)    # a repeat changes nothing
    got = incremental.read_journal_target(spark, target)
    assert got.count() == lines.select("journal_line_id").distinct().count()
    want = incremental.latest_per_line(lines.select(*incremental.JOURNAL_COLUMNS))
    assert rows_of(got.collect()) == rows_of(want.collect())
