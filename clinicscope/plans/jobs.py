"""Named jobs: each reads the tables it needs under a data folder and returns
its result as a DataFrame (lazy; the caller decides to write, count or show).

Parameters are pinned to fixed values (reporting date 2026-11-15, keywords,
thresholds) so that every run over the same tables gives the same answer.
Callers who want other parameters use the operators directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicscope.operators import (
    approx,
    customers,
    households,
    insights,
    journals,
    linkage,
    models,
    opening,
    quality,
    reports,
    service_paths,
    views,
    warehouse,
)
from clinicscope.operators import tables as tbl
from clinicscope.plans import packs
from clinicscope.plans import refresh as refresh_plan
from clinicscope.operators.calendars import lapse_bounds
from clinicscope.session import checkpoint_root
from clinicscope.sources.warehouse import read_ledger, read_tables

# Pinned reporting date of the scheduled reports.
REPORT_AS_OF = dt.date(2026, 11, 15)

ENRICHED_INPUTS = ["f_sales", "d_practice", "d_clinic", "d_customer", "d_product", "d_date"]
DETAIL_INPUTS = ["f_sales", "d_user", "d_customer", "d_clinic", "d_practice", "d_product",
                 "d_date", "d_patient"]
DIRECTORY_INPUTS = ["d_customer", "d_date", "d_practice", "d_clinic"]
LEDGERS = ["journals_a", "journals_b"]


def _read(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, names)


def enriched_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.enriched_sales(_read(spark, data_dir, ENRICHED_INPUTS))


def detail_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.sales_detail(_read(spark, data_dir, DETAIL_INPUTS))


def ledgers(spark: SparkSession, data_dir: str, names=LEDGERS) -> list[DataFrame]:
    return [read_ledger(spark, data_dir, n) for n in names]


def _months_of_facts(t: dict[str, DataFrame], first_month: int, last_month: int) -> dict[str, DataFrame]:
    """The tables with the fact lines limited to calendar keys of months
    ``first_month`` .. ``last_month`` (month indexes), a superset filter that
    reaches the Parquet scan (see ``tables.date_key_bounds``)."""
    lo = dt.date(first_month // 12, first_month % 12 + 1, 1)
    y, m = divmod(last_month + 1, 12)
    hi = dt.datetime(y, m + 1, 1) - dt.timedelta(microseconds=1)
    bounds = tbl.date_key_bounds(t["d_date"], lo, hi)
    sales = t["f_sales"]
    sales = (sales.where(F.lit(False)) if bounds is None
             else sales.where(F.col("invoice_date_tk").between(bounds[0], bounds[1])))
    return {**t, "f_sales": sales}


def lapse_frame(spark: SparkSession, data_dir: str, start_year: int = 2018, first_month: int = 8) -> DataFrame:
    """Enriched lines of the months a lapse report can look at: from the first
    prior window to the last following window."""
    first, last = lapse_bounds(start_year, REPORT_AS_OF, first_month)
    return warehouse.enriched_sales(_months_of_facts(_read(spark, data_dir, ENRICHED_INPUTS), first - 12, last + 11))


def active_frame(spark: SparkSession, data_dir: str, start_year: int = 2020, months: int = 18) -> DataFrame:
    """Detail lines of the months an active-customer report can look at."""
    last = REPORT_AS_OF.year * 12 + 11
    return warehouse.sales_detail(_months_of_facts(_read(spark, data_dir, DETAIL_INPUTS), start_year * 12 - months, last))


# ---- extracts ---------------------------------------------------------------

def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line with practice, clinic, customer, product and date attributes."""
    return enriched_frame(spark, data_dir)


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers with a creation date, their practice and clinic."""
    return warehouse.customer_directory(_read(spark, data_dir, DIRECTORY_INPUTS))


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines resolved in all seven dimensions."""
    return detail_frame(spark, data_dir)


def combined_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal lines of all ledgers stacked by name, all-null columns dropped."""
    return tbl.stack_tables(ledgers(spark, data_dir), prune_null_columns=True)


# ---- insights ---------------------------------------------------------------

def follow_up_consults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consult lines within 14 days of the customer's previous consult."""
    return insights.follow_ups(enriched_frame(spark, data_dir), "consult", 14)


def dental_after_consult(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dental visits 0 to 14 days after a consult by the same customer."""
    return insights.conversions(enriched_frame(spark, data_dir), "consult", "dental", 14)


def lapsed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior-year lines of customers lapsed at each monthly anchor since August 2018."""
    return insights.lapsed_clients(lapse_frame(spark, data_dir), 2018, REPORT_AS_OF, 8)


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail lines of customers who also bought in the 18 months before, since 2020."""
    return insights.active_customers(active_frame(spark, data_dir), 2020, 18, REPORT_AS_OF)


# ---- insight views ------------------------------------------------------------

def consult_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days since the same customer's previous consult, per consult line."""
    return insights.consult_gaps(enriched_frame(spark, data_dir), "consult")


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of consults each within 14 days of the previous one."""
    return insights.care_episodes(enriched_frame(spark, data_dir), "consult", 14)


def follow_up_rate_by_clinic_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consult lines, follow-up consult lines and their ratio per clinic and month."""
    return views.follow_up_rate_by_clinic_month(enriched_frame(spark, data_dir), "consult", 14)


def dental_conversion_by_clinic_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dental visits and those converted from a consult within 14 days, per clinic and month."""
    return views.dental_conversion_by_clinic_month(enriched_frame(spark, data_dir), "consult", "dental", 14)


def consult_to_dental_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of days from the latest consult to a converted dental visit."""
    return views.consult_to_dental_lag(enriched_frame(spark, data_dir), "consult", "dental", 14)


def lapsed_customer_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lapsed customers per lapse period."""
    return insights.lapsed_customer_sets(lapse_frame(spark, data_dir), 2018, REPORT_AS_OF, 8)


def lapsed_revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lapsed customers and the prior-year sales they took with them, per period."""
    return insights.lapsed_revenue_by_period(lapse_frame(spark, data_dir), 2018, REPORT_AS_OF, 8)


def active_customer_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct returning customers per month."""
    return insights.active_customer_sets(active_frame(spark, data_dir), 2020, 18, REPORT_AS_OF)


def active_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning customers, their lines and sales per month."""
    return views.active_customer_counts(
        insights.active_customers(active_frame(spark, data_dir), 2020, 18, REPORT_AS_OF))


def product_keyword_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines of dental products."""
    return tbl.filter_keyword(enriched_frame(spark, data_dir), "dental").select(
        "sale_id", "product_tk", "product_name")


def sales_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines invoiced in the first quarter of 2024.

    The calendar keys of the range bound the fact scan first (pushed down to
    Parquet); the exact date-time filter then applies to the enriched lines.
    """
    start, end = "2024-01-01", "2024-03-31"
    t = _read(spark, data_dir, ENRICHED_INPUTS)
    bounds = tbl.date_key_bounds(t["d_date"], start, end)
    sales = t["f_sales"]
    sales = (sales.where(F.lit(False)) if bounds is None
             else sales.where(F.col("invoice_date_tk").between(bounds[0], bounds[1])))
    enriched = warehouse.enriched_sales({**t, "f_sales": sales})
    return tbl.filter_dates(enriched, start, end).select("sale_id", "invoice_date")


def category_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct consult visits (clinic, customer, day) with their line counts."""
    return tbl.distinct_visits(enriched_frame(spark, data_dir), "consult")


# ---- reports -------------------------------------------------------------------

def monthly_clinic_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost and margin per practice, clinic and month."""
    return reports.monthly_clinic_revenue(enriched_frame(spark, data_dir))


def category_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lines and sales per service category."""
    return reports.category_sales_by_month(_read(spark, data_dir, ["f_sales", "d_product", "d_date"]))


def refunds_by_clinic_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund lines per clinic and month with their share of positive sales."""
    return reports.refunds_by_clinic_month(_read(spark, data_dir, ["f_sales", "d_clinic", "d_date"]))


def rolling_revenue_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month sales per clinic at each month."""
    return reports.rolling_revenue_12m(_read(spark, data_dir, ["f_sales", "d_date"]))


def practice_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales per practice and growth against the previous year."""
    return reports.practice_yoy_growth(_read(spark, data_dir, ["f_sales", "d_date", "d_practice"]))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-selling products per practice and year."""
    t = _read(spark, data_dir, ENRICHED_INPUTS)
    return reports.top_products_by_revenue(warehouse.enriched_sales(t), t["d_product"], 10)


def clinician_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, lines, consult lines and sales per staff member and month."""
    return reports.clinician_monthly_activity(_read(spark, data_dir, DETAIL_INPUTS))


def visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit with its lines, parties, dates and totals."""
    return reports.visit_summary(_read(spark, data_dir, ["f_sales", "d_date"]))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price periods per product."""
    return reports.product_price_history(_read(spark, data_dir, ["f_sales", "d_date"]))


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinic days at least three standard deviations from the weekday mean."""
    return reports.daily_sales_anomalies(_read(spark, data_dir, ["f_sales", "d_date"]))


def product_pairs_in_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together in at least 50 visits."""
    return reports.product_pairs_in_visits(_read(spark, data_dir, ["f_sales", "d_product"]), 50)


def clinic_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinic pairs sharing customers, the walk-in account excluded."""
    return reports.clinic_customer_overlap(_read(spark, data_dir, ["f_sales"]))


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers created per practice and month."""
    return reports.new_customers_by_month(customer_directory(spark, data_dir))


# ---- customers -------------------------------------------------------------------

def customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer purchase months with line and visit counts."""
    return customers.customer_months(_read(spark, data_dir, ["f_sales", "d_date"]))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-purchase cohort buying again 0 to 24 months later."""
    return customers.cohort_retention(customer_months(spark, data_dir), 24)


def customer_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers returning after more than twelve months without purchases."""
    return customers.customer_reactivations(customer_months(spark, data_dir), 13)


def customer_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase, visits, lines and lifetime sales per customer."""
    return customers.customer_last_purchase(_read(spark, data_dir, ["f_sales", "d_customer", "d_date"]))


def inactive_customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers without a purchase in the twelve months before the reporting date."""
    return customers.inactive_customers(
        _read(spark, data_dir, ["f_sales", "d_customer", "d_date"]), REPORT_AS_OF, 12)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores as of the reporting date."""
    return customers.customer_rfm_scores(
        _read(spark, data_dir, ["f_sales", "d_customer", "d_date"]), REPORT_AS_OF)


def home_clinic_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most visited clinic against the clinic on record."""
    return customers.home_clinic_assignment(_read(spark, data_dir, ["f_sales", "d_customer"]))


def vaccination_reminders_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Animals whose latest vaccination is over a year before the reporting date."""
    return customers.vaccination_reminders_due(
        _read(spark, data_dir, ["f_sales", "d_product", "d_date", "d_patient"]), REPORT_AS_OF)


def household_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped into households by shared animals."""
    return households.household_components(_read(spark, data_dir, ["f_sales"])["f_sales"])


# ---- ledgers ---------------------------------------------------------------------

def _ledger_map(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"a": read_ledger(spark, data_dir, "journals_a"), "b": read_ledger(spark, data_dir, "journals_b")}


def journal_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journals whose distinct lines do not net to zero."""
    return journals.journal_balance_check(_ledger_map(spark, data_dir))


def trial_balance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly movement and closing balance per ledger account."""
    return journals.trial_balance_by_month(_ledger_map(spark, data_dir))


def late_journal_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal lines posted more than 30 days after their journal date."""
    return journals.late_journal_postings(_ledger_map(spark, data_dir), 30)


def duplicate_journal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal lines that arrived more than once."""
    return journals.duplicate_journal_lines(_ledger_map(spark, data_dir))


def profit_and_loss_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss of each ledger and of the group, with the year before."""
    return journals.profit_and_loss_by_month(_ledger_map(spark, data_dir))


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance of each bank account after every line."""
    return journals.account_running_balance(_ledger_map(spark, data_dir), "BANK")


def journal_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journals, lines and amounts per ledger, source type and month."""
    return journals.journal_source_summary(_ledger_map(spark, data_dir), 30)


def sales_vs_ledger_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly warehouse sales against revenue booked in the ledgers."""
    return journals.sales_vs_ledger_revenue(_read(spark, data_dir, ["f_sales", "d_date"]),
                                            _ledger_map(spark, data_dir))


# ---- data quality ----------------------------------------------------------------

ALL_TABLES = ["f_sales", "d_customer", "d_patient", "d_product", "d_user", "d_clinic", "d_practice",
              "d_date", "journals_a", "journals_b"]


def orphan_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact key values with no row in their dimension."""
    return quality.orphan_dimension_keys(_read(spark, data_dir, DETAIL_INPUTS))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys repeated in a dimension table."""
    return quality.dimension_key_conflicts(_read(spark, data_dir, DETAIL_INPUTS[1:]))


def sales_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines with repeated loads removed."""
    return quality.sales_deduplicated(_read(spark, data_dir, ["f_sales"])["f_sales"])


def sales_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact line that breaks a load rule, with the rule."""
    return quality.sales_line_validation(_read(spark, data_dir, DETAIL_INPUTS))


def practice_mismatch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose practice differs from their clinic's practice."""
    return quality.practice_mismatch_sales(_read(spark, data_dir, ["f_sales", "d_clinic", "d_practice"]))


def dropped_by_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the detail extract drops, with the first missing dimension."""
    return warehouse.dropped_by_detail(_read(spark, data_dir, DETAIL_INPUTS))


def all_null_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null counts of every column of every source table."""
    raw = {t: spark.read.parquet(f"{data_dir.rstrip('/')}/{t}.parquet") for t in ALL_TABLES}
    return quality.all_null_columns_report(raw)


# ---- customers across clinics ------------------------------------------------------

def customer_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer record with the person it belongs to, across clinics."""
    return linkage.link_records(_read(spark, data_dir, ["d_customer", "f_sales", "d_date"]))


def clinic_opening_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open days of each clinic and week, for rostering and planning."""
    return opening.clinic_opening_weeks(_read(spark, data_dir, ["clinic_closures", "d_date", "d_clinic"]))


def next_service_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which services follow each service at an animal's next attendance."""
    return service_paths.next_service_paths(_read(spark, data_dir, ["f_sales", "d_product", "d_date"]))


# ---- approximate -----------------------------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying customers per practice and month."""
    return approx.approx_distinct_customers_by_month(_read(spark, data_dir, ["f_sales", "d_date"]))


def approx_sale_quantiles_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile unit sale price per product."""
    return approx.approx_sale_quantiles_by_product(_read(spark, data_dir, ["f_sales"])["f_sales"])


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most sold products per clinic."""
    return approx.approx_top_products(_read(spark, data_dir, ["f_sales"])["f_sales"])


# ---- whole runs ------------------------------------------------------------------

def nightly_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None, limit: int | None = None) -> DataFrame:
    """The whole refresh under ``out_dir`` (by default ``nightly-refresh`` in the
    shared checkpoint root); returns the size summary of the eight written
    datasets. Started again after a stop, it goes on where it stopped."""
    t = _read(spark, data_dir, DETAIL_INPUTS)
    return refresh_plan.refresh(spark, t, ledgers(spark, data_dir),
                                out_dir or f"{checkpoint_root(spark)}/nightly-refresh", REPORT_AS_OF, limit)


def practice_data_packs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver each practice its sales and customers under ``out_dir`` (by default
    ``practice-data-packs`` in the shared checkpoint root); returns the manifest."""
    t = _read(spark, data_dir, ENRICHED_INPUTS)
    datasets = {"enriched_sales": warehouse.enriched_sales(t), "customer_directory": warehouse.customer_directory(t)}
    return packs.deliver_packs(datasets, t["d_practice"], out_dir or f"{checkpoint_root(spark)}/practice-data-packs")


def capped_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development extract: the 100 lowest rows of each source table by its
    first column (a repeatable cap), reported as (table, first value)."""
    sources = {"f_sales": _read(spark, data_dir, ["f_sales"])["f_sales"],
               "d_customer": _read(spark, data_dir, ["d_customer"])["d_customer"],
               "journals_a": spark.read.parquet(f"{data_dir.rstrip('/')}/journals_a.parquet"),
               "journals_b": spark.read.parquet(f"{data_dir.rstrip('/')}/journals_b.parquet")}
    parts = []
    for name, df in sources.items():
        first = df.columns[0]
        capped = tbl.cap_rows(df.select(first), 100, order_by=first)
        parts.append(capped.select(F.lit(name).alias("table_name"), F.col(first).cast("string").alias("first_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lapsed_client_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers lapsed in the latest lapse period with their customer record."""
    sets = insights.lapsed_customer_sets(lapse_frame(spark, data_dir), 2018, REPORT_AS_OF, 8)
    first, last = lapse_bounds(2018, REPORT_AS_OF, 8)
    return views.lapsed_client_contacts(sets, _read(spark, data_dir, ["d_customer"])["d_customer"],
                                        last - first + 1)


# ---- models ----------------------------------------------------------------------

MODEL_INPUTS = ["f_sales", "d_date", "d_product", "d_customer", "d_clinic"]


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five spending and visit-pattern segments of the buying customers."""
    return models.customer_segments(_read(spark, data_dir, MODEL_INPUTS), REPORT_AS_OF, 5, evaluate=False)[0]


def lapse_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active customer's probability of buying nothing in the next twelve months."""
    return models.lapse_risk(_read(spark, data_dir, MODEL_INPUTS), REPORT_AS_OF, 12, evaluate=False)[0]


def visit_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly visits per clinic for the thirteen weeks after the reporting date."""
    return models.visit_demand_forecast(_read(spark, data_dir, MODEL_INPUTS), REPORT_AS_OF, 13)[0]


def clinic_weekday_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and lines per clinic, month and weekday, for rostering."""
    return reports.clinic_weekday_load(_read(spark, data_dir, ["f_sales", "d_date"]))
