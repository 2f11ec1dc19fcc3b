"""Customer-level views: purchase months, cohorts, reactivations, lifetime
summaries, inactivity, RFM scores, home clinics, vaccination reminders and
households of customers who share animals.

Per-customer aggregates use partial aggregation, so the walk-in account's many
lines are combined in the map tasks. Per-customer windows run over distinct
purchase months (bounded by the calendar). Scores that rank all customers use a
range-partitioned sort and per-partition offsets, never a window over one
partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicscope.functions.expressions import as_date, contains_keyword, line_total, whole_days
from clinicscope.operators.reports import dated_lines
from clinicscope.session import ensure_checkpoint_dir

DEC23 = "decimal(23,2)"


def customer_months(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct (customer, year, month) with purchases, with line and visit counts."""
    lines = dated_lines(tables["f_sales"].where(F.col("customer_tk").isNotNull()), tables["d_date"],
                        ["customer_tk", "visit_id", "invoice_date_tk"])
    return lines.groupBy("customer_tk", "year", "month").agg(
        (F.first("year") * 12 + F.first("month") - 1).cast("int").alias("month_index"),
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("visit_id").alias("n_visits"),
    ).select("customer_tk", "year", "month", "month_index", "n_lines", "n_visits")


def cohort_retention(months: DataFrame, horizon: int = 24) -> DataFrame:
    """Share of each first-purchase-month cohort buying again k months later.

    ``months`` is customer_months. The cohort of a customer is its earliest
    month; each customer-month is placed relative to its cohort with a
    per-customer window over distinct months.
    """
    cm = months.where(F.col("customer_tk").isNotNull()).select("customer_tk", "month_index")
    cm = cm.withColumn("_cohort", F.min("month_index").over(Window.partitionBy("customer_tk")))
    sizes = cm.where(F.col("month_index") == F.col("_cohort")).groupBy("_cohort").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    active = (cm.withColumn("months_after", (F.col("month_index") - F.col("_cohort")).cast("int"))
              .where(F.col("months_after").between(0, horizon))
              .groupBy("_cohort", "months_after").agg(F.count(F.lit(1)).alias("active")))
    j = active.join(sizes, "_cohort")
    return j.select(
        F.floor(F.col("_cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
        "months_after", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"))


def customer_reactivations(months: DataFrame, min_gap: int = 13) -> DataFrame:
    """Customer months that follow a gap of ``min_gap`` or more months."""
    w = Window.partitionBy("customer_tk").orderBy("month_index")
    cm = months.where(F.col("customer_tk").isNotNull()).select(
        "customer_tk", "year", "month", "month_index",
        F.lag("month_index").over(w).alias("_prev"))
    return cm.where(F.col("month_index") - F.col("_prev") >= min_gap).select(
        "customer_tk", "year", "month",
        F.floor(F.col("_prev") / 12).cast("int").alias("previous_year"),
        (F.col("_prev") % 12 + 1).cast("int").alias("previous_month"),
        (F.col("month_index") - F.col("_prev")).cast("int").alias("gap_months"))


def _unique_customer_attr(d_customer: DataFrame, attr: str, alias: str) -> DataFrame:
    """The attribute of each customer key that has exactly one row, else null."""
    return d_customer.groupBy(F.col("customer_tk").alias("_cu")).agg(
        F.when(F.count(F.lit(1)) == 1, F.first(attr)).alias(alias))


def customer_last_purchase(tables: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    """Per customer: first and last purchase dates, visits, lines, lifetime sales.

    With ``as_of`` only lines dated on or before it count.
    """
    lines = dated_lines(tables["f_sales"].where(F.col("customer_tk").isNotNull()), tables["d_date"],
                        ["customer_tk", "visit_id", "invoice_date_tk", "unit_sale", "fixed_sale"])
    if as_of is not None:
        lines = lines.where(F.col("date_field") <= F.lit(dt.datetime.combine(as_date(as_of), dt.time())))
    g = lines.groupBy("customer_tk").agg(
        F.min("date_field").alias("first_purchase_date"),
        F.max("date_field").alias("last_purchase_date"),
        F.countDistinct("visit_id").alias("visits"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_total("unit_sale", "fixed_sale")).cast(DEC23).alias("lifetime_sale"),
    )
    names = _unique_customer_attr(tables["d_customer"], "name", "name")
    g = g.join(names, g.customer_tk == names._cu, "left")
    return g.select("customer_tk", "name", "first_purchase_date", "last_purchase_date", "visits",
                    "lines", "lifetime_sale")


def inactive_customers(tables: Mapping[str, DataFrame], as_of, months: int = 12) -> DataFrame:
    """Customers (keys of the customer table) whose last purchase on or before
    ``as_of`` is earlier than ``as_of`` minus ``months`` calendar months, or
    who have none."""
    as_of_d = as_date(as_of)
    as_of_ts = F.lit(dt.datetime.combine(as_of_d, dt.time())).cast("timestamp_ntz")
    cutoff = F.add_months(F.lit(as_of_d), -months).cast("timestamp_ntz")
    last = customer_last_purchase(tables, as_of_d).select("customer_tk", "last_purchase_date")
    keys = tables["d_customer"].select("customer_tk").where(F.col("customer_tk").isNotNull()).distinct()
    j = keys.join(last, "customer_tk", "left")
    return j.where(F.col("last_purchase_date").isNull() | (F.col("last_purchase_date") < cutoff)).select(
        "customer_tk", "last_purchase_date", whole_days(as_of_ts, "last_purchase_date").alias("days_since"))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Exact 1-based position of every row in a total order, computed in
    parallel.

    Rows are range-partitioned on the order (so the partitions are sorted
    slices of similar size), numbered within each slice, and offset by the
    sizes of the earlier slices. Only one count per slice reaches the
    driver; no task ever holds all rows. The order must be total
    (end it with a unique key) for the result to be deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    # The slice id depends on sampled range bounds, so the sliced rows are
    # written once (a reliable checkpoint in the shared folder) and both the
    # slice sizes and the numbering read that same copy.
    sliced = df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    # one count per slice (at most n rows) comes to the driver; the offsets go
    # back as a broadcast table of the same size
    sizes = sorted((r["_slice"], r["_n"]) for r in
                   sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], 0
    for slice_id, count in sizes:
        offsets.append((slice_id, running))
        running += count
    offsets_df = df.sparkSession.createDataFrame(offsets or [(0, 0)], "_slice int, _off long")
    numbered = sliced.withColumn("_pos", F.row_number().over(Window.partitionBy("_slice").orderBy(*order)))
    return numbered.join(F.broadcast(offsets_df), "_slice").select(
        *[c for c in df.columns], (F.col("_off") + F.col("_pos")).cast("long").alias(name))


def customer_rfm_scores(tables: Mapping[str, DataFrame], as_of) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1 to 5) of every
    buying customer as of a date.

    score = floor((rank - 1) * 5 / n) + 1, ranking customers ascending by the
    measure with ties broken by customer key; recency ranks descending so that
    recent buyers score 5.
    """
    as_of_d = as_date(as_of)
    as_of_ts = F.lit(dt.datetime.combine(as_of_d, dt.time())).cast("timestamp_ntz")
    base = customer_last_purchase(tables, as_of_d).select(
        "customer_tk",
        whole_days(as_of_ts, "last_purchase_date").alias("recency_days"),
        F.col("visits").alias("frequency"),
        F.coalesce("lifetime_sale", F.lit(0)).cast(DEC23).alias("monetary"),
    ).cache()
    total = base.count()   # one number, read once
    r = global_rank(base, [F.col("recency_days").desc(), F.col("customer_tk").asc()], "_r")
    f = global_rank(base.select("customer_tk", "frequency"),
                    [F.col("frequency").asc(), F.col("customer_tk").asc()], "_f")
    m = global_rank(base.select("customer_tk", "monetary"),
                    [F.col("monetary").asc(), F.col("customer_tk").asc()], "_m")
    j = r.join(f.select("customer_tk", "_f"), "customer_tk").join(m.select("customer_tk", "_m"), "customer_tk")

    def score(c):
        return (F.floor((F.col(c) - 1) * 5 / F.lit(max(total, 1))) + 1).cast("int")

    return j.select("customer_tk", "recency_days", "frequency", "monetary",
                    score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"))


def home_clinic_assignment(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each customer's clinic with the most distinct visits (ties: smallest
    clinic), compared with the clinic on the customer record."""
    lines = tables["f_sales"].where(
        F.col("customer_tk").isNotNull() & F.col("clinic_tk").isNotNull() & F.col("visit_id").isNotNull())
    per_clinic = (lines.select("customer_tk", "clinic_tk", "visit_id").distinct()
                  .groupBy("customer_tk", "clinic_tk").agg(F.count(F.lit(1)).alias("_v")))
    top = per_clinic.groupBy("customer_tk").agg(
        F.max(F.struct(F.col("_v"), (-F.col("clinic_tk")).alias("_neg"))).alias("_best"),
        F.count(F.lit(1)).alias("clinics"))
    totals = lines.groupBy("customer_tk").agg(F.countDistinct("visit_id").alias("total_visits"))
    record = _unique_customer_attr(tables["d_customer"], "clinic_tk", "record_clinic_tk")
    j = top.join(totals, "customer_tk").join(record, F.col("customer_tk") == F.col("_cu"), "left")
    top_clinic = (-F.col("_best._neg")).alias("top_clinic_tk")
    return j.select(
        "customer_tk", top_clinic, F.col("_best._v").alias("top_visits"), "total_visits", "clinics",
        "record_clinic_tk",
        F.coalesce(F.col("record_clinic_tk") == -F.col("_best._neg"), F.lit(False)).alias("matches"))


def vaccination_reminders_due(tables: Mapping[str, DataFrame], as_of, keyword: str = "vacc",
                              interval_days: int = 365) -> DataFrame:
    """Animals whose latest vaccination is more than ``interval_days`` before
    ``as_of``, with the customer on that latest line (ties: smallest key)."""
    as_of_d = as_date(as_of)
    as_of_ts = F.lit(dt.datetime.combine(as_of_d, dt.time())).cast("timestamp_ntz")
    vacc = tables["d_product"].where(contains_keyword("product_name", keyword)).select(
        F.col("product_tk").alias("_pr"))
    lines = dated_lines(tables["f_sales"].where(F.col("patient_tk").isNotNull()), tables["d_date"],
                        ["patient_tk", "customer_tk", "product_tk", "invoice_date_tk"])
    lines = lines.where(F.col("date_field") <= as_of_ts).join(
        vacc.distinct(), F.col("product_tk") == F.col("_pr"), "left_semi")
    # latest date first, then the smallest non-null customer on that date
    last = lines.groupBy("patient_tk").agg(
        F.max(F.struct(F.col("date_field"),
                       F.when(F.col("customer_tk").isNotNull(), -F.col("customer_tk")).alias("_neg"))).alias("_b"))
    last = last.select("patient_tk", F.col("_b.date_field").alias("last_vaccination_date"),
                       (-F.col("_b._neg")).alias("customer_tk"))
    due = last.where(whole_days(as_of_ts, "last_vaccination_date") > interval_days)
    patients = tables["d_patient"].select(F.col("patient_tk").alias("_pa"), "patient_id")
    due = due.join(patients, due.patient_tk == patients._pa, "left")
    return due.select("patient_tk", "patient_id", "customer_tk", "last_vaccination_date",
                      (whole_days(as_of_ts, "last_vaccination_date") - interval_days).alias("days_overdue"))
