"""Insights on a made-up table where one customer holds a third of all lines
and times fall anywhere in the day, checked against brute force."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from clinicscope.operators import insights, warehouse

SCHEMA = "sale_id bigint, customer_tk bigint, clinic_tk bigint, invoice_date timestamp_ntz, product_name string"


def _rows(seed=7, n=3000):
    rnd = random.Random(seed)
    base = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(n):
        cust = 1 if i % 3 == 0 else rnd.randint(2, 60)          # customer 1: a third of all lines
        when = base + dt.timedelta(days=rnd.randint(0, 200), seconds=rnd.randint(0, 86399))
        if rnd.random() < 0.05:
            when = when.replace(hour=0, minute=0, second=0)       # some share a timestamp
        sid = rnd.randint(1, n // 2) if rnd.random() < 0.1 else 10_000 + i   # some repeated ids
        name = rnd.choice(["Consult", "Dental scale", "Dental consult", "Vaccine", None])
        rows.append((sid, cust, rnd.randint(1, 3), when, name))
    rows += rows[:50]                                             # exact copies
    rows.append((None, 1, 1, base, "Consult"))
    return rows


def _brute_follow_ups(pdf, days=14):
    c = pdf[pdf.product_name.str.lower().str.contains("consult", na=False)]
    t = c[c.customer_tk.notna() & c.invoice_date.notna()].copy()
    t["_null_last"] = t.sale_id.isna()
    t = t.sort_values(["customer_tk", "invoice_date", "_null_last", "sale_id"], kind="mergesort")
    prev = t.groupby("customer_tk").invoice_date.shift(1)
    gap = (t.invoice_date - prev).dt.days
    flagged = set(t.sale_id[(gap <= days) & t.sale_id.notna()].astype("int64"))
    out = c[c.sale_id.isin(flagged)]
    return sorted(tuple(r) for r in out[["sale_id", "customer_tk", "invoice_date"]].itertuples(index=False))


def _brute_conversions(pdf, days=14):
    ok = pdf[pdf.customer_tk.notna() & pdf.invoice_date.notna()]
    name = ok.product_name.str.lower()
    cons = ok[name.str.contains("consult", na=False)]
    dent = ok[name.str.contains("dental", na=False)][["clinic_tk", "customer_tk", "invoice_date"]].drop_duplicates()
    out = set()
    for r in dent.itertuples(index=False):
        c = cons[cons.customer_tk == r.customer_tk].invoice_date
        if ((c <= r.invoice_date) & (r.invoice_date <= c + pd.Timedelta(days=days))).any():
            out.add((r.clinic_tk, r.customer_tk, r.invoice_date))
    return sorted(out)


def test_follow_ups_and_conversions_under_skew(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    pdf = pd.DataFrame(rows, columns=["sale_id", "customer_tk", "clinic_tk", "invoice_date", "product_name"])
    got = sorted((r.sale_id, r.customer_tk, r.invoice_date) for r in insights.follow_ups(df).collect())
    assert got == _brute_follow_ups(pdf)
    conv = sorted((r.clinic_tk, r.customer_tk, r.invoice_date) for r in insights.conversions(df).collect())
    assert conv == _brute_conversions(pdf)


def test_gaps_and_episodes_under_skew(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    gaps = insights.consult_gaps(df).toPandas()
    pdf = pd.DataFrame(rows, columns=["sale_id", "customer_tk", "clinic_tk", "invoice_date", "product_name"])
    c = pdf[pdf.product_name.str.lower().str.contains("consult", na=False) & pdf.customer_tk.notna()]
    c = c.assign(_nl=c.sale_id.isna()).sort_values(["customer_tk", "invoice_date", "_nl", "sale_id"], kind="mergesort")
    c["seq"] = c.groupby("customer_tk").cumcount() + 1
    c["gap_days"] = (c.invoice_date - c.groupby("customer_tk").invoice_date.shift(1)).dt.days
    want = sorted((int(r.customer_tk), int(r.seq), None if pd.isna(r.gap_days) else int(r.gap_days))
                  for r in c.itertuples(index=False))
    got = sorted((int(r.customer_tk), int(r.seq), None if pd.isna(r.gap_days) else int(r.gap_days))
                 for r in gaps.itertuples(index=False))
    assert got == want
    episodes = insights.care_episodes(df).toPandas()
    c["new"] = (c.gap_days.isna() | (c.gap_days > 14)).astype(int)
    c["episode_no"] = c.groupby("customer_tk").new.cumsum()
    want_ep = sorted((int(k[0]), int(k[1]), len(g)) for k, g in c.groupby(["customer_tk", "episode_no"]))
    got_ep = sorted((int(r.customer_tk), int(r.episode_no), int(r.consult_lines)) for r in episodes.itertuples())
    assert got_ep == want_ep


def test_walk_in_lines_spread_over_tasks(spark):
    """With a customer table too large to broadcast, no task holds all lines of the walk-in account."""
    sales = spark.range(4000).select(F.col("id").alias("sale_id"), F.col("id").alias("visit_id"),
                                     F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("customer_tk"))
    customers = spark.createDataFrame([(1, "cash"), (1, "cash again"), *((i, f"{i}") for i in range(3, 3000))], "customer_tk long, name string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = warehouse.join_customers(sales, customers, ["name"])
        in_tasks = [r["count"] for r in joined.where("customer_tk = 1").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(in_tasks) == 2 * 2001 and max(in_tasks) < 0.25 * sum(in_tasks)  # two rows each, over eight tasks
    names = {(r.customer_tk, r.name, r._known) for r in joined.where("customer_tk in (1, 5, 3999)").collect()}
    assert names == {(1, "cash", True), (1, "cash again", True), (5, "5", True), (3999, None, False)}
