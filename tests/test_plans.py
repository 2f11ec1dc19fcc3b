"""Physical plans of the named jobs stay on Spark's own operators: no
row-at-a-time Python, no cartesian or nested-loop join, no window without a
partition, and scans read only the columns they need."""

import re

import pytest

from clinicscope.operators import models, quality
from clinicscope.plans import jobs
from clinicscope.sources.warehouse import read_tables

BATCH_JOBS = [
    "enriched_sales", "customer_directory", "sales_detail", "combined_journals", "follow_up_consults",
    "dental_after_consult", "lapsed_clients", "active_customers", "consult_gaps", "care_episodes",
    "follow_up_rate_by_clinic_month", "dental_conversion_by_clinic_month", "consult_to_dental_lag",
    "lapsed_customer_sets", "lapsed_revenue_by_period", "active_customer_sets", "active_customer_counts",
    "monthly_clinic_revenue", "category_sales_by_month", "refunds_by_clinic_month", "rolling_revenue_12m",
    "practice_yoy_growth", "top_products_by_revenue", "clinician_monthly_activity", "visit_summary",
    "product_price_history", "daily_sales_anomalies", "product_pairs_in_visits", "clinic_customer_overlap",
    "customer_months", "cohort_retention", "customer_reactivations", "customer_last_purchase",
    "inactive_customers_as_of", "home_clinic_assignment", "vaccination_reminders_due",
    "journal_balance_check", "trial_balance_by_month", "late_journal_postings", "duplicate_journal_lines",
    "account_running_balance", "journal_source_summary", "sales_vs_ledger_revenue", "orphan_dimension_keys",
    "dimension_key_conflicts", "sales_deduplicated", "sales_line_validation", "practice_mismatch_sales",
    "dropped_by_detail", "approx_distinct_customers_by_month", "approx_sale_quantiles_by_product",
    "approx_top_products", "customer_rfm_scores", "clinic_weekday_load", "sales_in_date_range",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_uses_spark_operators_only(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name}: {banned}"
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), f"{name}: window without partition: {line}"


def test_fact_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.refunds_by_clinic_month(spark, f"{data_root}/sf0.001"))
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "f_sales" in ln]
    assert scans and all("visit_id" not in ln and "customer_tk" not in ln for ln in scans)


def test_date_range_reaches_the_fact_scan(spark, data_root):
    plan = _plan(jobs.sales_in_date_range(spark, f"{data_root}/sf0.001"))
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "f_sales" in ln]
    assert scans and all("invoice_date_tk" in ln.split("PushedFilters")[1].split("]")[0] for ln in scans)


def test_detail_shuffles_lines_before_names_are_added(spark, data_root):
    plan = jobs.sales_detail(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    joins = [ln for ln in plan.splitlines() if "Join Inner" in ln]
    depth = {key: next(ln.index("Join") for ln in joins if key in ln) for key in ("_pa_tk", "_pr_tk", "_u_tk", "_c_tk")}
    assert depth.pop("_pa_tk") > max(depth.values())


def test_lines_with_an_id_of_their_own_are_not_shuffled(spark, tmp_path):
    # made-up lines, of which every thousandth was loaded twice
    lines = spark.range(20_000).selectExpr("id AS sale_id", "sha2(string(id), 256) AS note")
    lines.union(lines.where("sale_id % 1000 = 0")).write.parquet(f"{tmp_path}/lines")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # the lines are larger, the repeated ids are not
    try:
        result = quality.sales_deduplicated(spark.read.parquet(f"{tmp_path}/lines"))
        plan = _plan(result)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
    assert result.count() == 20_000 and result.distinct().count() == 20_000


def test_visit_summary_does_not_multiply_lines(spark, data_root):
    assert "Expand" not in _plan(jobs.visit_summary(spark, f"{data_root}/sf0.001"))


def test_trial_balance_reads_the_ledgers_once(spark, data_root):
    files = jobs.trial_balance_by_month(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and not any("journals_" in f for f in files)  # all follows from the stored account months


def test_customer_features_do_not_multiply_lines(spark, data_root):
    t = read_tables(spark, f"{data_root}/sf0.001", ["f_sales", "d_date", "d_product"])
    assert "Expand" not in _plan(models.customer_features(t, jobs.REPORT_AS_OF))
