"""The four customer insights and the views derived from them.

* follow-ups: consult lines within N days of the same customer's previous consult;
* conversions: dental visits 0 to N days after a consult by the same customer;
* lapsed clients: per monthly anchor, prior-year lines of customers who buy
  nothing in the following twelve months;
* active customers: each month's lines of customers who also bought in the
  preceding N months.

Scale design. Every insight orders a customer's history, and one customer (the
walk-in cash account) can hold a large share of all lines, so no window here
runs over raw lines of a customer. Lines are first reduced with partial
aggregates (combined in each map task before the shuffle) to per-customer
distinct timestamps or months. Orders along a customer's timeline are then
built in two levels (:func:`customer_prefix`): within one customer-day, and
across days over at most one row per calendar day; month-level windows run
over at most one row per calendar month. Every window is therefore bounded by
the calendar or by one customer-day, not by the customer's share of the data.
Results are joined back to the lines on (customer, timestamp) or (customer,
month) keys, which spread a large customer over many partitions; adaptive
execution splits what is still skewed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicscope.functions.expressions import (
    add_days,
    as_date,
    contains_keyword,
    month_index,
    whole_days,
)
from clinicscope.operators.calendars import lapse_bounds, lapse_calendar, month_calendar
from clinicscope.sources.warehouse import require_columns

_BIG = 1 << 30


# --------------------------------------------------------------------------
# Consult timelines (follow-ups, gaps, episodes)
# --------------------------------------------------------------------------

def customer_prefix(stamps: DataFrame, customer: str, ts: str, sums=(), maxes=(),
                    prev: bool = False) -> DataFrame:
    """Running values along each customer's timeline, one row per (customer, ts).

    For every column in ``sums``, ``_before_<col>`` is its total over the
    customer's earlier timestamps; for every column in ``maxes``,
    ``_upto_<col>`` is its maximum over timestamps up to and including this
    one; with ``prev``, ``_prev_ts`` is the previous timestamp.

    No window spans a whole customer: values are first combined within each
    (customer, day) (a window over one customer-day), then across days over a
    per-customer series of at most one row per calendar day, and the two are
    joined back. A customer holding a large share of all lines therefore
    never lands in one task with all of its timestamps.
    """
    unb = Window.unboundedPreceding
    s = stamps.withColumn("_day", F.col(ts).cast("date"))
    in_day = Window.partitionBy(customer, "_day").orderBy(ts)
    adds = {}
    for c in sums:
        adds[f"_d_{c}"] = F.coalesce(F.sum(c).over(in_day.rowsBetween(unb, -1)), F.lit(0))
    for c in maxes:
        adds[f"_d_{c}"] = F.max(c).over(in_day.rowsBetween(unb, 0))
    if prev:
        adds["_d_prev"] = F.lag(ts).over(in_day)
    s = s.withColumns(adds) if adds else s
    # the rows are clustered by (customer, day) after the window: no shuffle here
    day_aggs = [F.sum(c).alias(f"_t_{c}") for c in sums] + [F.max(c).alias(f"_t_{c}") for c in maxes]
    if prev:
        day_aggs.append(F.max(ts).alias("_t_last"))
    days = s.groupBy(customer, "_day").agg(*day_aggs)
    by_day = Window.partitionBy(customer).orderBy("_day").rowsBetween(unb, -1)
    carried = [customer, "_day"]
    carried += [F.coalesce(F.sum(f"_t_{c}").over(by_day), F.lit(0)).alias(f"_p_{c}") for c in sums]
    carried += [F.max(f"_t_{c}").over(by_day).alias(f"_p_{c}") for c in maxes]
    if prev:
        carried.append(F.lag("_t_last").over(Window.partitionBy(customer).orderBy("_day")).alias("_p_prev"))
    j = s.join(days.select(*carried), [customer, "_day"])
    out = [F.col(c) for c in stamps.columns]
    out += [(F.col(f"_p_{c}") + F.col(f"_d_{c}")).alias(f"_before_{c}") for c in sums]
    out += [F.coalesce(F.col(f"_d_{c}"), F.col(f"_p_{c}")).alias(f"_upto_{c}") for c in maxes]
    if prev:
        out.append(F.coalesce(F.col("_d_prev"), F.col("_p_prev")).alias("_prev_ts"))
    return j.select(*out)


def _timeline(rows: DataFrame, customer: str, ts: str, sale_id: str) -> tuple[DataFrame, DataFrame]:
    """Per-customer order of lines by (ts, sale_id nulls last), without a
    window over raw lines.

    Returns ``ids``: one row per (customer, ts, sale_id) with ``_n`` copies and
    ``_before_in_ts`` (lines of the same customer and ts ordered before it),
    and ``stamps``: one row per (customer, ts) with ``_n_ts`` lines,
    ``_before_ts`` (lines at earlier timestamps) and ``_prev_ts`` (the previous
    distinct timestamp).
    """
    ids = rows.groupBy(customer, ts, sale_id).agg(F.count(F.lit(1)).alias("_n"))
    in_ts = Window.partitionBy(customer, ts).orderBy(F.col(sale_id).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    ids = ids.withColumn("_before_in_ts", F.coalesce(F.sum("_n").over(in_ts), F.lit(0)))
    # derived from ids, which the window already clustered by (customer, ts):
    # no second scan of the lines and no extra shuffle
    stamps = ids.groupBy(customer, ts).agg(F.sum("_n").alias("_n_ts"))
    stamps = customer_prefix(stamps, customer, ts, sums=["_n_ts"], prev=True).withColumnRenamed(
        "_before__n_ts", "_before_ts")
    return ids, stamps


def _consult_rows(df: DataFrame, keyword: str) -> DataFrame:
    return df.where(contains_keyword("product_name", keyword))


def follow_up_ids(
    df: DataFrame, keyword: str = "consult", days: int = 14,
    customer: str = "customer_tk", ts: str = "invoice_date", sale_id: str = "sale_id",
) -> DataFrame:
    """Distinct sale ids flagged as follow-ups.

    A consult line is flagged when the whole days (rounded down) since the
    customer's immediately preceding consult line are at most ``days``. Inside
    one timestamp every line but the first has a gap of 0, so a line is
    flagged if it is not first at its timestamp, or if it is first and the
    previous distinct timestamp is close enough.
    """
    consults = _consult_rows(df, keyword).where(
        F.col(customer).isNotNull() & F.col(ts).isNotNull()).select(customer, ts, sale_id)
    # only the first id at each time has to be known, so no window orders the lines of one time
    ids = consults.groupBy(customer, ts, sale_id).agg(F.count(F.lit(1)).alias("_n"))
    stamps = customer_prefix(ids.groupBy(customer, ts).agg(F.min(sale_id).alias("_first_id")), customer, ts, prev=True)
    near = F.col("_prev_ts").isNotNull() & (whole_days(ts, "_prev_ts") <= days)
    flagged = (
        ids.join(stamps, [customer, ts])
        .where(F.col(sale_id).isNotNull() & ((F.col(sale_id) > F.col("_first_id")) | (F.col("_n") > 1) | near))
    )
    return flagged.select(sale_id).distinct()


def follow_ups(df: DataFrame, keyword: str = "consult", days: int = 14,
               customer: str = "customer_tk", ts: str = "invoice_date",
               sale_id: str = "sale_id") -> DataFrame:
    """Consult lines whose sale id is a follow-up, with all input columns.

    Every consult line (any customer, any date) whose non-null sale id was
    flagged is returned; repeated lines stay repeated.
    """
    require_columns(df, [sale_id, customer, ts, "product_name"], "follow_ups")
    consults = _consult_rows(df, keyword)
    return consults.join(
        follow_up_ids(df, keyword, days, customer, ts, sale_id), sale_id, "left_semi").select(*df.columns)


def consult_gaps(df: DataFrame, keyword: str = "consult", customer: str = "customer_tk",
                 ts: str = "invoice_date", sale_id: str = "sale_id") -> DataFrame:
    """For every consult line with a customer and a date: its 1-based position
    ``seq`` in the customer's consult order (time, then sale id, nulls last) and
    ``gap_days``, whole days since the preceding line (null for the first).
    """
    require_columns(df, [sale_id, customer, ts, "product_name"], "consult_gaps")
    consults = _consult_rows(df, keyword).where(
        F.col(customer).isNotNull() & F.col(ts).isNotNull()).select(customer, ts, sale_id)
    ids, stamps = _timeline(consults, customer, ts, sale_id)
    j = ids.join(stamps.select(customer, ts, "_before_ts", "_prev_ts"), [customer, ts])
    # identical lines share (customer, ts, sale_id); emit one row per copy
    j = j.withColumn("_k", F.explode(F.sequence(F.lit(0), (F.col("_n") - 1).cast("int"))))
    first_at_ts = (F.col("_before_in_ts") == 0) & (F.col("_k") == 0)
    return j.select(
        sale_id, customer, ts,
        (F.col("_before_ts") + F.col("_before_in_ts") + F.col("_k") + 1).cast("int").alias("seq"),
        F.when(first_at_ts, whole_days(ts, "_prev_ts")).otherwise(F.lit(0)).cast("int").alias("gap_days"),
    )


def care_episodes(df: DataFrame, keyword: str = "consult", days: int = 14,
                  customer: str = "customer_tk", ts: str = "invoice_date") -> DataFrame:
    """Chains of a customer's consults, each within ``days`` of the previous.

    A new episode starts at the first consult and wherever the gap exceeds
    ``days``. Since lines at one timestamp have gap 0, episode boundaries are
    decided on distinct timestamps only.
    """
    require_columns(df, [customer, ts, "product_name"], "care_episodes")
    stamps = (
        _consult_rows(df, keyword)
        .where(F.col(customer).isNotNull() & F.col(ts).isNotNull())
        .groupBy(customer, ts).agg(F.count(F.lit(1)).alias("_n_ts"))
    )
    stamps = customer_prefix(stamps, customer, ts, prev=True)
    stamps = stamps.withColumn(
        "_new", F.when(F.col("_prev_ts").isNull() | (whole_days(ts, "_prev_ts") > days), 1).otherwise(0))
    stamps = customer_prefix(stamps, customer, ts, sums=["_new"]).withColumn(
        "episode_no", (F.col("_before__new") + F.col("_new")).cast("int"))
    return stamps.groupBy(customer, "episode_no").agg(
        F.min(ts).alias("start_date"), F.max(ts).alias("end_date"),
        F.sum("_n_ts").cast("long").alias("consult_lines"),
    )


# --------------------------------------------------------------------------
# Conversions: dental visits after a consult
# --------------------------------------------------------------------------

def _conversion_timeline(df: DataFrame, after: str, keyword: str, customer: str, ts: str) -> DataFrame:
    """Per (customer, ts) with a dental line: the latest consult time at or
    before it (``_last_consult``), a running max along the customer's
    distinct timestamps.
    """
    rows = df.where(F.col(customer).isNotNull() & F.col(ts).isNotNull()).select(
        customer, ts,
        contains_keyword("product_name", after).cast("int").alias("_c"),
        contains_keyword("product_name", keyword).cast("int").alias("_d"),
    ).where((F.col("_c") == 1) | (F.col("_d") == 1))
    stamps = rows.groupBy(customer, ts).agg(F.max("_c").alias("_c"), F.max("_d").alias("_d"))
    stamps = stamps.withColumn("_ct", F.when(F.col("_c") == 1, F.col(ts)))
    stamps = customer_prefix(stamps, customer, ts, maxes=["_ct"]).withColumnRenamed("_upto__ct", "_last_consult")
    return stamps.where(F.col("_d") == 1)


def conversion_stamps(df: DataFrame, after: str = "consult", keyword: str = "dental", days: int = 14,
                      customer: str = "customer_tk", ts: str = "invoice_date") -> DataFrame:
    """(customer, ts) of dental lines with a consult 0 to ``days`` days before,
    with ``lag_days`` whole days since the latest such consult."""
    t = _conversion_timeline(df, after, keyword, customer, ts)
    return t.where(
        F.col("_last_consult").isNotNull() & (F.col(ts) <= add_days("_last_consult", days))
    ).select(customer, ts, whole_days(ts, "_last_consult").alias("lag_days"))


def dental_visits(df: DataFrame, keyword: str = "dental", clinic: str = "clinic_tk",
                  customer: str = "customer_tk", ts: str = "invoice_date") -> DataFrame:
    """Distinct (clinic, customer, ts) of lines matching ``keyword``, with a
    customer and a date; the clinic may be null."""
    return (
        df.where(contains_keyword("product_name", keyword)
                 & F.col(customer).isNotNull() & F.col(ts).isNotNull())
        .select(clinic, customer, ts).distinct()
    )


def conversions(df: DataFrame, after: str = "consult", keyword: str = "dental", days: int = 14,
                clinic: str = "clinic_tk", customer: str = "customer_tk",
                ts: str = "invoice_date") -> DataFrame:
    """Distinct dental visits (clinic, customer, ts) that came 0 to ``days``
    days (exact interval, no rounding) after a consult by the same customer at
    any clinic.

    Only the latest consult at or before a dental time matters, so this is a
    backward as-of lookup done with a running max over each customer's
    distinct timestamps instead of comparing every consult with every dental
    visit.
    """
    require_columns(df, [clinic, customer, ts, "product_name"], "conversions")
    converted = conversion_stamps(df, after, keyword, days, customer, ts).select(customer, ts)
    return dental_visits(df, keyword, clinic, customer, ts).join(
        converted, [customer, ts], "left_semi").select(clinic, customer, ts)


# --------------------------------------------------------------------------
# Lapsed clients
# --------------------------------------------------------------------------

def _customer_months(df: DataFrame, customer: str, ts: str, lo: int, hi: int,
                     extra_aggs=()) -> DataFrame:
    return (
        df.where(F.col(customer).isNotNull() & F.col(ts).isNotNull())
        .withColumn("_m", month_index(ts))
        .where((F.col("_m") >= lo) & (F.col("_m") <= hi))
        .groupBy(customer, "_m")
        .agg(F.count(F.lit(1)).alias("_lines"), *extra_aggs)
    )


def month_lists(df: DataFrame, customer: str, ts: str, lo: int, hi: int) -> DataFrame:
    """Per customer, the sorted months (indexes ``lo`` to ``hi``) with a line, as ``_months``.

    Months are bits of a few long numbers, so each task reduces a customer's lines to one
    small row before the shuffle, and no window orders them.
    """
    per_word = 62
    words = range(max(0, hi - lo) // per_word + 1)
    rows = df.where(F.col(customer).isNotNull() & F.col(ts).isNotNull()).select(customer, (month_index(ts) - lo).alias("_at")).where(
        F.col("_at").between(0, hi - lo))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_at") % per_word)
    seen = rows.groupBy(customer).agg(*[F.bit_or(F.when(F.floor(F.col("_at") / per_word) == k, bit).otherwise(F.lit(0).cast("bigint"))).alias(f"_w{k}")
                                        for k in words])
    word = F.array(*[F.col(f"_w{k}") for k in words])
    months = F.filter(F.sequence(F.lit(lo), F.lit(hi)),
                      lambda m: F.bit_get(F.get(word, F.floor((m - lo) / per_word).cast("int")), (m - lo) % per_word) == 1)
    return seen.select(customer, months.alias("_months"))


def lapsed_anchors(df: DataFrame, start_year: int = 2018, as_of=None, first_month: int = 8,
                   customer: str = "customer_tk", ts: str = "invoice_date") -> DataFrame:
    """Per customer, its active ``_months`` and the ``_anchors`` at which it is lapsed.

    A customer is lapsed at anchor A exactly when its latest active month q
    before A has its next active month at A + 12 or later, so the lapsed
    anchors are the disjoint ranges [q + 1, min(q + 12, next(q) - 12)],
    clipped to the calendar.
    """
    first, last = lapse_bounds(start_year, as_of, first_month)
    if last < first:
        none = F.array().cast("array<int>")
        return df.select(customer, none.alias("_months"), none.alias("_anchors")).limit(0)

    def anchors(month, i):
        following = F.get("_months", i + 1)
        lo = F.greatest(month + 1, F.lit(first))
        hi = F.least(month + 12, F.coalesce(following - 12, F.lit(_BIG)), F.lit(last))
        return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))

    # months outside [first - 12, last + 11] can neither be reported nor end a lapse
    lists = month_lists(df, customer, ts, first - 12, last + 11)
    return lists.select(customer, "_months", F.flatten(F.transform("_months", anchors)).alias("_anchors"))


def reported_months(lapsed: DataFrame, customer: str = "customer_tk") -> DataFrame:
    """(customer, _m, _reported) of ``lapsed_anchors``: each month with the anchors in the
    twelve months after it at which its customer is lapsed, if there are any."""
    after = F.transform("_months", lambda m: F.struct(
        m.alias("_m"), F.filter("_anchors", lambda a: (a > m) & (a <= m + 12)).alias("_reported")))
    return lapsed.select(customer, F.inline(after)).where(F.size("_reported") > 0)


def lapsed_pairs(df: DataFrame, start_year: int = 2018, as_of=None, first_month: int = 8,
                 customer: str = "customer_tk", ts: str = "invoice_date", extra_aggs=()) -> DataFrame:
    """(customer, _m, _anchor): each anchor at which a customer is lapsed, with its active months in
    the twelve before it, the number of the month's ``_lines`` and further aggregates over them."""
    first, last = lapse_bounds(start_year, as_of, first_month)
    months = _customer_months(df, customer, ts, first - 12, last - 1, extra_aggs)
    reported = reported_months(lapsed_anchors(df, start_year, as_of, first_month, customer, ts), customer)
    return months.join(reported, [customer, "_m"]).withColumn("_anchor", F.explode("_reported")).drop("_reported")


def _null_customer_anchors(df: DataFrame, customer: str, ts: str, first: int, last: int) -> DataFrame:
    """Null-customer lines with each anchor whose prior window holds them:
    such lines always count as lapsed."""
    m = month_index(ts)
    lo = F.greatest(m + 1, F.lit(first))
    hi = F.least(m + 12, F.lit(last))
    rows = df.where(F.col(customer).isNull() & F.col(ts).isNotNull())
    return rows.where(lo <= hi).withColumn("_anchor", F.explode(F.sequence(lo, hi)))


def lapsed_clients(df: DataFrame, start_year: int = 2018, as_of=None, first_month: int = 8,
                   customer: str = "customer_tk", ts: str = "invoice_date") -> DataFrame:
    """For each monthly anchor A (``first_month`` of ``start_year`` to 11 months
    before ``as_of``), every line in months A-12 .. A-1 whose customer has no
    line in months A .. A+11, with ``l_period`` labelling the period.

    Null-customer lines always qualify; null dates fall in no window. A line
    appears once per anchor at which it is reported (up to 12 times).
    """
    require_columns(df, [customer, ts], "lapsed_clients")
    if "l_period" in df.columns:
        raise ValueError("lapsed_clients: input already has a column l_period")
    spark = df.sparkSession
    as_of = as_date(as_of or dt.date.today())
    first, last = lapse_bounds(start_year, as_of, first_month)
    cal = F.broadcast(lapse_calendar(spark, start_year, as_of, first_month).select(
        F.col("anchor").alias("_anchor"), "l_period"))  # one row per month of the span
    keys = reported_months(lapsed_anchors(df, start_year, as_of, first_month, customer, ts), customer)
    # only lines in some prior window can be reported: drop the rest before
    # the shuffle that brings lines and lapsed anchors together
    known = (
        df.where(F.col(customer).isNotNull() & F.col(ts).isNotNull())
        .withColumn("_m", month_index(ts))
        .where((F.col("_m") >= first - 12) & (F.col("_m") <= last - 1))
        .join(keys, [customer, "_m"])
        .withColumn("_anchor", F.explode("_reported"))
        .drop("_m", "_reported")
    )
    unknown = _null_customer_anchors(df, customer, ts, first, last)
    out = known.unionByName(unknown).join(cal, "_anchor")
    return out.select(*df.columns, "l_period")


def lapsed_customer_sets(df: DataFrame, start_year: int = 2018, as_of=None, first_month: int = 8,
                         customer: str = "customer_tk", ts: str = "invoice_date") -> DataFrame:
    """One row per (period, customer) lapsed in that period, with the number
    of the customer's prior-window lines. Null customers form one row per
    period whose prior window holds a null-customer line."""
    require_columns(df, [customer, ts], "lapsed_customer_sets")
    spark = df.sparkSession
    as_of = as_date(as_of or dt.date.today())
    first, last = lapse_bounds(start_year, as_of, first_month)
    cal = F.broadcast(lapse_calendar(spark, start_year, as_of, first_month).select(
        F.col("anchor").alias("_anchor"), "period_no", "l_period"))
    reported = lapsed_pairs(df, start_year, as_of, first_month, customer, ts)
    known = reported.groupBy(customer, "_anchor").agg(F.sum("_lines").alias("prior_lines"))
    unknown = (
        _null_customer_anchors(df.select(customer, ts), customer, ts, first, last)
        .groupBy(customer, "_anchor").agg(F.count(F.lit(1)).alias("prior_lines"))
    )
    return known.unionByName(unknown).join(cal, "_anchor").select(
        "period_no", "l_period", customer, F.col("prior_lines").cast("long").alias("prior_lines"))


def lapsed_revenue_by_period(df: DataFrame, start_year: int = 2018, as_of=None, first_month: int = 8,
                             customer: str = "customer_tk", ts: str = "invoice_date",
                             amount: str = "total_sale") -> DataFrame:
    """Per lapse period: lapsed customers, their prior-year lines and the sum
    of ``amount`` over those lines (null when every amount is null).

    Each line meets the list of anchors that report its customer's month, and lines are
    totalled by that list. The calendar bounds how many lists there are, so no task keeps
    totals per customer, and no line is repeated for each of its anchors.
    """
    spark = df.sparkSession
    as_of = as_date(as_of or dt.date.today())
    first, last = lapse_bounds(start_year, as_of, first_month)
    cal = F.broadcast(lapse_calendar(spark, start_year, as_of, first_month).select(
        F.col("anchor").alias("_anchor"), "period_no", "l_period"))
    lapsed = lapsed_anchors(df, start_year, as_of, first_month, customer, ts)
    customers = lapsed.select(F.explode("_anchors").alias("_anchor")).groupBy("_anchor").agg(
        F.count(F.lit(1)).alias("_customers"), F.lit(0).cast("long").alias("_n"), F.lit(None).alias("_sale"))
    lines = df.where(F.col(customer).isNotNull() & F.col(ts).isNotNull()).select(
        customer, month_index(ts).alias("_m"), amount).where(F.col("_m").between(first - 12, last - 1))
    known = (
        lines.join(reported_months(lapsed, customer), [customer, "_m"])
        .groupBy("_reported").agg(F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_sale"))
        .select(F.explode("_reported").alias("_anchor"), F.lit(0).cast("long").alias("_customers"), "_n", "_sale")
    )
    unknown = (
        _null_customer_anchors(df.select(customer, ts, amount), customer, ts, first, last)
        .groupBy("_anchor").agg(F.lit(0).cast("long").alias("_customers"),
                                F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_sale"))
    )
    both = known.unionByName(customers).unionByName(unknown).groupBy("_anchor").agg(
        F.sum("_customers").alias("lapsed_customers"), F.sum("_n").alias("lapsed_lines"),
        F.sum("_sale").alias("lapsed_sale"))
    return both.join(cal, "_anchor").select(
        "period_no", "l_period", F.col("lapsed_customers").cast("long").alias("lapsed_customers"),
        F.col("lapsed_lines").cast("long").alias("lapsed_lines"),
        F.col("lapsed_sale").cast("decimal(23,2)").alias("lapsed_sale"))


# --------------------------------------------------------------------------
# Active customers
# --------------------------------------------------------------------------

def active_months(df: DataFrame, start_year: int = 2020, months: int = 18, as_of=None,
                  customer: str = "customer_tk", ts: str = "date_field") -> DataFrame:
    """(customer, _m, months_since_previous) for target months in which the
    customer bought and also bought within the ``months`` months before.

    The target-month bounds apply after the look-back, which reaches before
    ``start_year``.
    """
    as_of = as_date(as_of or dt.date.today())
    first, last = start_year * 12, as_of.year * 12 + 11
    lists = month_lists(df, customer, ts, first - max(months, 0), last)
    gaps = F.transform("_months", lambda m, i: F.struct(m.alias("_m"), (m - F.get("_months", i - 1)).alias("months_since_previous")))
    return lists.select(customer, F.inline(gaps)).where(
        (F.col("_m") >= first) & (F.col("months_since_previous") <= months)
    ).select(customer, "_m", "months_since_previous")


def active_customers(df: DataFrame, start_year: int = 2020, months: int = 18, as_of=None,
                     customer: str = "customer_tk", ts: str = "date_field") -> DataFrame:
    """Each target month's lines of customers who also bought in one of the
    ``months`` preceding months (January of ``start_year`` to December of
    ``as_of``'s year). Columns unchanged; repeated lines stay repeated; a
    customer's first month never qualifies.
    """
    require_columns(df, [customer, ts], "active_customers")
    keep = active_months(df, start_year, months, as_of, customer, ts).select(customer, "_m")
    as_of = as_date(as_of or dt.date.today())
    # only lines of target months can qualify: drop the rest before the shuffle
    rows = (df.where(F.col(customer).isNotNull() & F.col(ts).isNotNull()).withColumn("_m", month_index(ts))
            .where((F.col("_m") >= start_year * 12) & (F.col("_m") <= as_of.year * 12 + 11)))
    return rows.join(keep, [customer, "_m"], "left_semi").select(*df.columns)


def active_customer_sets(df: DataFrame, start_year: int = 2020, months: int = 18, as_of=None,
                         customer: str = "customer_tk", ts: str = "date_field") -> DataFrame:
    """One row per (year, month, customer) that counts as active, with the
    months since the customer's previous active month."""
    require_columns(df, [customer, ts], "active_customer_sets")
    a = active_months(df, start_year, months, as_of, customer, ts)
    return a.select(
        F.floor(F.col("_m") / 12).cast("int").alias("year"),
        (F.col("_m") % 12 + 1).cast("int").alias("month"),
        customer, "months_since_previous",
    )


__all__ = [
    "follow_up_ids", "follow_ups", "consult_gaps", "care_episodes", "conversion_stamps",
    "dental_visits", "conversions", "month_lists", "lapsed_anchors", "reported_months", "lapsed_pairs", "lapsed_clients", "lapsed_customer_sets",
    "lapsed_revenue_by_period", "active_months", "active_customers", "active_customer_sets",
    "month_calendar",
]
