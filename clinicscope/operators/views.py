"""Dashboard views built on the insights: follow-up and dental conversion
rates per clinic and month, the consult-to-dental lag distribution and
monthly counts of returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicscope.functions.expressions import contains_keyword
from clinicscope.operators import insights


def follow_up_rate_by_clinic_month(enriched: DataFrame, keyword: str = "consult", days: int = 14) -> DataFrame:
    """Per clinic and month of invoice date: consult lines, those in the
    follow-up result, and their ratio. A null clinic is its own group.

    Flagged sale ids are a distinct-id table joined once to the consult lines;
    the follow-up lines themselves are never materialised.
    """
    flagged = insights.follow_up_ids(enriched, keyword, days).withColumn("_f", F.lit(1))
    consults = enriched.where(contains_keyword("product_name", keyword) & F.col("invoice_date").isNotNull())
    j = consults.select("sale_id", "clinic_tk", "invoice_date").join(flagged, "sale_id", "left")
    g = j.groupBy("clinic_tk", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("consult_lines"), F.count("_f").alias("follow_up_lines"))
    return g.withColumn("follow_up_rate", (F.col("follow_up_lines") / F.col("consult_lines")).cast("double"))


def dental_conversion_by_clinic_month(enriched: DataFrame, after: str = "consult", keyword: str = "dental",
                                      days: int = 14) -> DataFrame:
    """Per clinic and month: distinct dental visits and those converted from a
    consult within ``days`` days."""
    visits = insights.dental_visits(enriched, keyword)
    converted = insights.conversion_stamps(enriched, after, keyword, days).select(
        "customer_tk", "invoice_date", F.lit(1).alias("_c"))
    j = visits.join(converted, ["customer_tk", "invoice_date"], "left")
    g = j.groupBy("clinic_tk", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("dental_visits"), F.count("_c").alias("converted_visits"))
    return g.withColumn("conversion_rate", (F.col("converted_visits") / F.col("dental_visits")).cast("double"))


def consult_to_dental_lag(enriched: DataFrame, after: str = "consult", keyword: str = "dental",
                          days: int = 14) -> DataFrame:
    """Converted dental visits by whole days since the latest consult, with
    each lag's share of all converted visits."""
    visits = insights.dental_visits(enriched, keyword)
    lags = insights.conversion_stamps(enriched, after, keyword, days)
    j = visits.join(lags, ["customer_tk", "invoice_date"])
    counts = j.groupBy(F.col("lag_days").cast("int").alias("lag_days")).agg(F.count(F.lit(1)).alias("visits"))
    # the grand total is one number, read once
    total = counts.agg(F.sum("visits")).first()[0] or 0
    return counts.select("lag_days", "visits",
                         (F.col("visits") / F.lit(max(total, 1))).cast("double").alias("share"))


def active_customer_counts(active_lines: DataFrame) -> DataFrame:
    """Per month of the active-customer lines: distinct customers, lines and
    sales (a line with a null part adds nothing)."""
    return active_lines.groupBy(F.year("date_field").alias("year"), F.month("date_field").alias("month")).agg(
        F.countDistinct("customer_tk").alias("active_customers"),
        F.count(F.lit(1)).alias("active_lines"),
        F.coalesce(F.sum(F.col("unit_sale") + F.col("fixed_sale")), F.lit(0)).cast("decimal(23,2)").alias("active_sale"),
    )


def lapsed_client_contacts(lapsed_sets: DataFrame, d_customer: DataFrame, period_no: int) -> DataFrame:
    """Customers lapsed in lapse period ``period_no`` (normally the latest),
    with their customer record, for a win-back mailing.

    ``lapsed_sets`` is the output of ``insights.lapsed_customer_sets``; null
    customers are left out. Customer details come from the customer table
    when the key has exactly one row there (else null, as a repeated key is
    ambiguous).
    """
    last = lapsed_sets.where((F.col("period_no") == period_no) & F.col("customer_tk").isNotNull())
    record = d_customer.groupBy(F.col("customer_tk").alias("_cu")).agg(
        F.count(F.lit(1)).alias("_rows"), F.first("customer_id").alias("_id"), F.first("name").alias("_name"),
        F.first("clinic_tk").alias("_clinic"), F.first("active").alias("_active"))
    j = last.join(record, last.customer_tk == record._cu, "left")
    one = F.col("_rows") == 1
    return j.select(
        "period_no", "l_period", "customer_tk",
        F.when(one, F.col("_id")).alias("customer_id"), F.when(one, F.col("_name")).alias("name"),
        F.when(one, F.col("_clinic")).alias("clinic_tk"), F.when(one, F.col("_active")).alias("active"),
        "prior_lines")
