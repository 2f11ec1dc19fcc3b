"""Revenue and activity reports over the star schema.

All of these are grouped aggregates. Spark computes them with partial
aggregation (each map task combines its rows before the shuffle), so a large
group such as a busy clinic or the walk-in account never moves as raw rows.
Windows run only over already-aggregated series whose length is bounded by the
calendar (months or days per clinic/product/account) or by a fixed dimension
(products per practice-year).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicscope.functions.expressions import contains_keyword, line_total
from clinicscope.operators.quality import distinct_lines
from clinicscope.operators.warehouse import sales_detail

DEC23 = "decimal(23,2)"

# Service categories in priority order: a product takes the first category
# whose keyword its lower-cased name contains.
SERVICE_CATEGORIES: list[tuple[str, list[str]]] = [
    ("dental", ["dental"]),
    ("consult", ["consult"]),
    ("vaccination", ["vacc"]),
    ("surgery", ["desex", "spey", "castration", "surgical", "anaesthesia"]),
]


def dated_lines(sales: DataFrame, d_date: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fact lines whose invoice date key is in the calendar, with date_field,
    year and month. The calendar is a fixed-size dimension, so the planner
    broadcasts it and the fact table is not shuffled."""
    cal = d_date.select(F.col("date_tk").alias("_d_tk"), "date_field", "year", "month")
    s = sales if columns is None else sales.select(*columns)
    return s.join(cal, s.invoice_date_tk == cal._d_tk, "inner").drop("_d_tk")


def monthly_clinic_revenue(enriched: DataFrame) -> DataFrame:
    """Revenue, cost and margin per practice name, clinic name and month."""
    g = (
        enriched.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("practice_name", "clinic_name", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("customer_tk").alias("customers"),
            F.coalesce(F.sum("total_sale"), F.lit(0)).cast(DEC23).alias("total_sale"),
            F.coalesce(F.sum("total_cost"), F.lit(0)).cast(DEC23).alias("total_cost"),
        )
    )
    return g.select(
        "practice_name", "clinic_name", "year", "month", "lines", "customers", "total_sale",
        "total_cost", (F.col("total_sale") - F.col("total_cost")).cast("decimal(24,2)").alias("margin"))


def category_of(name_col, categories=SERVICE_CATEGORIES):
    """Category of a product name by keyword priority; 'other' when none match."""
    expr = None
    for category, words in categories:
        cond = None
        for w in words:
            c = contains_keyword(name_col, w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise("other")


def category_sales_by_month(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Lines and sales per service category and month.

    The category is decided once per product on the (fixed-size) product
    dimension and broadcast to the fact lines; unknown products or null names
    are 'unknown'.
    """
    products = tables["d_product"].select(
        F.col("product_tk").alias("_pr_tk"),
        F.when(F.col("product_name").isNull(), "unknown")
        .otherwise(category_of(F.col("product_name"))).alias("_cat"),
    )
    lines = dated_lines(tables["f_sales"], tables["d_date"],
                        ["product_tk", "invoice_date_tk", "unit_sale", "fixed_sale"])
    j = lines.join(products, lines.product_tk == products._pr_tk, "left")
    return (
        j.withColumn("category", F.coalesce("_cat", F.lit("unknown")))
        .groupBy("category", "year", "month")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.sum(line_total("unit_sale", "fixed_sale")).cast(DEC23).alias("sale"))
    )


def refunds_by_clinic_month(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Refund lines (negative unit sale) per clinic and month, with their share
    of the group's positive sales."""
    lines = dated_lines(tables["f_sales"], tables["d_date"],
                        ["clinic_tk", "invoice_date_tk", "unit_sale"])
    g = lines.groupBy("clinic_tk", "year", "month").agg(
        F.count(F.when(F.col("unit_sale") < 0, 1)).alias("refund_lines"),
        F.sum(F.when(F.col("unit_sale") < 0, F.col("unit_sale"))).cast("decimal(22,2)").alias("refund_amount"),
        F.sum(F.when(F.col("unit_sale") > 0, F.col("unit_sale"))).cast("decimal(22,2)").alias("gross_sale"),
    ).where(F.col("refund_lines") > 0)
    clinic = tables["d_clinic"].select(F.col("clinic_tk").alias("_c_tk"), "clinic_name")
    g = g.join(clinic, g.clinic_tk == clinic._c_tk, "left")
    share = F.when(F.col("gross_sale") != 0, -F.col("refund_amount").cast("double") / F.col("gross_sale").cast("double"))
    return g.select("clinic_tk", "clinic_name", "year", "month", "refund_lines", "refund_amount",
                    "gross_sale", share.alias("refund_share"))


def rolling_revenue_12m(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Trailing twelve-month sales per clinic at each month, gaps filled.

    Per-clinic month series are generated from the clinic's first to last
    month (a calendar-bounded explode), joined to the monthly sums, and summed
    over a 12-month range frame.
    """
    lines = dated_lines(tables["f_sales"], tables["d_date"],
                        ["clinic_tk", "invoice_date_tk", "unit_sale", "fixed_sale"])
    monthly = lines.groupBy("clinic_tk", (F.col("year") * 12 + F.col("month") - 1).alias("_m")).agg(
        F.sum(line_total("unit_sale", "fixed_sale")).alias("_sale"))
    spans = monthly.groupBy("clinic_tk").agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    grid = spans.select("clinic_tk", F.explode(F.sequence("_lo", "_hi")).alias("_m"))
    # null clinic is its own group: join with null-safe equality
    filled = grid.alias("g").join(
        monthly.alias("m"),
        F.col("g.clinic_tk").eqNullSafe(F.col("m.clinic_tk")) & (F.col("g._m") == F.col("m._m")),
        "left",
    ).select(F.col("g.clinic_tk").alias("clinic_tk"), F.col("g._m").alias("_m"), F.col("m._sale").alias("_sale"))
    w = Window.partitionBy("clinic_tk").orderBy("_m").rangeBetween(-11, 0)
    month_sale = F.coalesce(F.col("_sale"), F.lit(0)).cast(DEC23)
    return filled.select(
        "clinic_tk",
        F.floor(F.col("_m") / 12).cast("int").alias("year"),
        (F.col("_m") % 12 + 1).cast("int").alias("month"),
        month_sale.alias("month_sale"),
        F.sum(month_sale).over(w).cast("decimal(33,2)").alias("rolling_12m_sale"),
        F.count(F.col("_sale")).over(w).cast("int").alias("months_with_sales"),
    )


def practice_yoy_growth(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Yearly sales per practice (the line's own practice key) and growth on
    the previous year."""
    lines = dated_lines(tables["f_sales"], tables["d_date"],
                        ["practice_tk", "invoice_date_tk", "unit_sale", "fixed_sale"])
    yearly = lines.groupBy("practice_tk", "year").agg(
        F.sum(line_total("unit_sale", "fixed_sale")).cast(DEC23).alias("sale"))
    prev = yearly.select(F.col("practice_tk").alias("_p"), (F.col("year") + 1).alias("_y"),
                         F.col("sale").alias("previous_sale"))
    j = yearly.join(prev, yearly.practice_tk.eqNullSafe(prev._p) & (yearly.year == prev._y), "left")
    practice = tables["d_practice"].select(F.col("practice_tk").alias("_pt"), "practice_name")
    j = j.join(practice, j.practice_tk == practice._pt, "left")
    growth = F.when(
        F.col("previous_sale").isNotNull() & (F.col("previous_sale") != 0),
        (F.col("sale") - F.col("previous_sale")).cast("double") / F.col("previous_sale").cast("double"))
    return j.select("practice_tk", "practice_name", "year", "sale", "previous_sale", growth.alias("growth"))


def top_products_by_revenue(enriched: DataFrame, d_product: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by sales per practice (line's own key) and year.

    Ranking runs per (practice, year) over at most one row per product, so
    each window partition is bounded by the product catalogue.
    """
    rev = (
        enriched.where(F.col("year").isNotNull() & F.col("product_tk").isNotNull())
        .groupBy("practice_tk", "year", "product_tk")
        .agg(F.coalesce(F.sum("total_sale"), F.lit(0)).cast(DEC23).alias("revenue"))
    )
    w = Window.partitionBy("practice_tk", "year").orderBy(F.col("revenue").desc(), F.col("product_tk").asc())
    ranked = rev.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    names = d_product.select(F.col("product_tk").alias("_pr"), "product_name")
    ranked = ranked.join(names, ranked.product_tk == names._pr, "left")
    return ranked.select("practice_tk", "year", "rank", "product_tk", "product_name", "revenue")


def clinician_monthly_activity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Visits, lines, consult lines and sales per staff member and month, from
    the detail extract: a line that misses any dimension isn't counted."""
    return sales_detail(tables, also=["user_tk"]).groupBy("user_tk", "user_name", "clinician", "year", "month").agg(
        F.countDistinct("visit_id").alias("visits"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(contains_keyword("product_name", "consult")).alias("consult_lines"),
        F.coalesce(F.sum(F.col("unit_sale") + F.col("fixed_sale")), F.lit(0)).cast(DEC23).alias("sale"),
    )


def visit_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per visit (invoice): distinct lines, parties, dates and totals.

    Only lines whose id repeats are compared as whole rows. The other lines are
    shuffled once, by visit id and with the columns needed. A visit is one invoice of a
    handful of lines, so its sets of customers and clinics are small, and
    cheaper than distinct counts, which expand every line three times.
    """
    cal = tables["d_date"].select(F.col("date_tk").alias("_d_tk"), "date_field")
    lines = distinct_lines(tables["f_sales"].where(F.col("visit_id").isNotNull()))
    j = lines.join(cal, lines.invoice_date_tk == cal._d_tk, "left").select(
        "visit_id", "customer_tk", "clinic_tk", "date_field", line_total("unit_sale", "fixed_sale").alias("_sale"),
        line_total("unit_cost", "fixed_cost").alias("_cost"))
    return j.repartition("visit_id").groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("customer_tk").alias("customer_tk"),
        F.min("clinic_tk").alias("clinic_tk"),
        F.size(F.collect_set("customer_tk")).cast("long").alias("customers"),
        F.size(F.collect_set("clinic_tk")).cast("long").alias("clinics"),
        F.min("date_field").alias("first_date"),
        F.max("date_field").alias("last_date"),
        F.sum("_sale").cast(DEC23).alias("sale"),
        F.sum("_cost").cast(DEC23).alias("cost"),
    )


def product_price_history(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Price periods per product: maximal runs of sale days with one price.

    A day's price is its most frequent positive unit sale (ties: the larger).
    Days are ordered per product (one row per product-day, bounded by the
    calendar) and a new period starts wherever the price changes.
    """
    lines = dated_lines(
        tables["f_sales"].where(F.col("product_tk").isNotNull() & (F.col("unit_sale") > 0)),
        tables["d_date"], ["product_tk", "invoice_date_tk", "unit_sale"])
    per_price = lines.groupBy("product_tk", "date_field", "unit_sale").agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_price.groupBy("product_tk", "date_field").agg(
        F.max(F.struct("_n", "unit_sale")).alias("_best")
    ).select("product_tk", "date_field", F.col("_best.unit_sale").alias("price"))
    w = Window.partitionBy("product_tk").orderBy("date_field")
    prev = F.lag("price").over(w)
    per_day = per_day.withColumn("_new", F.when(prev.isNull() | (prev != F.col("price")), 1).otherwise(0))
    per_day = per_day.withColumn(
        "period_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return per_day.groupBy("product_tk", "period_no").agg(
        F.first("price").alias("price"),
        F.min("date_field").alias("valid_from"),
        F.max("date_field").alias("valid_to"),
        F.count(F.lit(1)).alias("days_with_sales"),
    )


def daily_clinic_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Lines and sales per clinic and calendar day (null clinic its own group)."""
    lines = dated_lines(tables["f_sales"], tables["d_date"],
                        ["clinic_tk", "invoice_date_tk", "unit_sale", "fixed_sale"])
    return lines.groupBy("clinic_tk", F.col("date_field").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_total("unit_sale", "fixed_sale")).cast(DEC23).alias("sale"))


def daily_sales_anomalies(tables: Mapping[str, DataFrame], threshold: float = 3.0,
                          min_days: int = 8) -> DataFrame:
    """Clinic days whose sales are ``threshold`` or more population standard
    deviations from the clinic's mean for that weekday.

    Statistics are windows over (clinic, weekday) daily series, bounded by the
    calendar.
    """
    daily = daily_clinic_sales(tables).where(F.col("clinic_tk").isNotNull())
    w = Window.partitionBy("clinic_tk", F.dayofweek("day"))
    x = F.col("sale").cast("double")
    daily = daily.select("clinic_tk", "day", "sale",
                         F.avg(x).over(w).alias("mean_sale"),
                         F.stddev_pop(x).over(w).alias("_sd"),
                         F.count(F.lit(1)).over(w).alias("_days"))
    z = (F.col("sale").cast("double") - F.col("mean_sale")) / F.col("_sd")
    return daily.where((F.col("_days") >= min_days) & (F.col("_sd") > 0)).select(
        "clinic_tk", "day", "sale", "mean_sale", z.alias("z")).where(F.abs(F.col("z")) >= threshold)


def product_pairs_in_visits(tables: Mapping[str, DataFrame], min_visits: int = 50) -> DataFrame:
    """Pairs of products bought in the same visit in at least ``min_visits``
    visits, with support and confidence.

    Baskets are distinct (visit, product) pairs. A pair can only be frequent if
    both products are, so baskets are first pruned to frequent products (a
    list bounded by the product catalogue, broadcast). Pairs are then formed
    per visit from its distinct frequent products, so a visit contributes at
    most P*(P-1)/2 pairs for P distinct products however many lines it has.
    """
    baskets = (
        tables["f_sales"].where(F.col("visit_id").isNotNull() & F.col("product_tk").isNotNull())
        .select("visit_id", "product_tk").distinct()
    )
    freq = baskets.groupBy("product_tk").agg(F.count(F.lit(1)).alias("visits")).where(
        F.col("visits") >= min_visits)
    kept = baskets.join(freq.select("product_tk"), "product_tk", "left_semi")
    a = kept.select("visit_id", F.col("product_tk").alias("product_a"))
    b = kept.select("visit_id", F.col("product_tk").alias("product_b"))
    pairs = (
        a.join(b, "visit_id").where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("visits_together"))
        .where(F.col("visits_together") >= min_visits)
    )
    support = freq.select(F.col("product_tk").alias("_pa"), F.col("visits").alias("visits_a"))
    names = tables["d_product"].select("product_tk", "product_name")
    na = names.select(F.col("product_tk").alias("_na"), F.col("product_name").alias("name_a"))
    nb = names.select(F.col("product_tk").alias("_nb"), F.col("product_name").alias("name_b"))
    j = (pairs.join(support, pairs.product_a == support._pa)
         .join(na, pairs.product_a == na._na, "left").join(nb, pairs.product_b == nb._nb, "left"))
    return j.select("product_a", "product_b", "name_a", "name_b", "visits_together", "visits_a",
                    (F.col("visits_together") / F.col("visits_a")).alias("confidence_a_to_b"))


def clinic_customer_overlap(tables: Mapping[str, DataFrame], walk_in_customer: int = 1) -> DataFrame:
    """Pairs of clinics sharing customers (the walk-in account excluded), with
    shared counts and Jaccard similarity.

    Pairs are formed per customer from its distinct clinics, a list bounded by
    the clinic dimension, never from its lines.
    """
    cc = (
        tables["f_sales"].where(F.col("clinic_tk").isNotNull() & F.col("customer_tk").isNotNull()
                                & (F.col("customer_tk") != walk_in_customer))
        .select("customer_tk", "clinic_tk").distinct()
    )
    sizes = cc.groupBy("clinic_tk").agg(F.count(F.lit(1)).alias("_n"))
    a = cc.select("customer_tk", F.col("clinic_tk").alias("clinic_a"))
    b = cc.select("customer_tk", F.col("clinic_tk").alias("clinic_b"))
    shared = (a.join(b, "customer_tk").where(F.col("clinic_a") < F.col("clinic_b"))
              .groupBy("clinic_a", "clinic_b").agg(F.count(F.lit(1)).alias("shared_customers")))
    sa = sizes.select(F.col("clinic_tk").alias("_a"), F.col("_n").alias("customers_a"))
    sb = sizes.select(F.col("clinic_tk").alias("_b"), F.col("_n").alias("customers_b"))
    j = shared.join(sa, shared.clinic_a == sa._a).join(sb, shared.clinic_b == sb._b)
    jacc = F.col("shared_customers") / (F.col("customers_a") + F.col("customers_b") - F.col("shared_customers"))
    return j.select("clinic_a", "clinic_b", "shared_customers", "customers_a", "customers_b",
                    jacc.cast("double").alias("jaccard"))


def new_customers_by_month(directory: DataFrame) -> DataFrame:
    """Customers created per practice name and month, from the directory."""
    return (
        directory.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("practice_name", "year", "month")
        .agg(F.countDistinct("customer_tk").alias("new_customers"), F.count(F.lit(1)).alias("rows"))
    )


def clinic_weekday_load(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Visits and lines per clinic, month and weekday (1 = Monday .. 7 =
    Sunday), with the share of the clinic-month's visits that had a line on
    that weekday, for rostering. Non-null clinics with a calendar date only.
    """
    lines = dated_lines(tables["f_sales"].where(F.col("clinic_tk").isNotNull()), tables["d_date"],
                        ["clinic_tk", "visit_id", "invoice_date_tk"])
    lines = lines.withColumn("weekday", ((F.dayofweek("date_field") + 5) % 7 + 1).cast("int"))
    per_day = lines.groupBy("clinic_tk", "year", "month", "weekday").agg(
        F.countDistinct("visit_id").alias("visits"), F.count(F.lit(1)).alias("lines"))
    per_month = lines.groupBy("clinic_tk", "year", "month").agg(F.countDistinct("visit_id").alias("_mv"))
    j = per_day.join(per_month, ["clinic_tk", "year", "month"])
    return j.select("clinic_tk", "year", "month", "weekday", "visits", "lines",
                    F.when(F.col("_mv") > 0, F.col("visits") / F.col("_mv")).cast("double").alias("visit_share"))
