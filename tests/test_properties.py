"""Properties of the insights on the sample tables: independent of
partitioning, monotone in their thresholds, and bounded in how often a line
can appear."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinicscope.operators import insights, warehouse
from clinicscope.plans import jobs
from clinicscope.sources.warehouse import read_tables

from compare import rows_of


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return warehouse.enriched_sales(read_tables(spark, f"{data_root}/odd", jobs.ENRICHED_INPUTS)).cache()


@pytest.fixture(scope="module")
def detail(spark, data_root):
    return warehouse.sales_detail(read_tables(spark, f"{data_root}/odd", jobs.DETAIL_INPUTS)).cache()


def test_results_do_not_depend_on_partitioning(sales):
    shuffled = sales.repartition(13, "sale_id")
    for f in (lambda d: insights.follow_ups(d), lambda d: insights.conversions(d),
              lambda d: insights.lapsed_clients(d, 2018, jobs.REPORT_AS_OF)):
        assert rows_of(f(sales).collect()) == rows_of(f(shuffled).collect())


def test_larger_thresholds_never_remove_rows(sales, detail):
    assert not rows_of(insights.follow_ups(sales, days=14).collect()) - rows_of(
        insights.follow_ups(sales, days=30).collect())
    assert not rows_of(insights.conversions(sales, days=14).collect()) - rows_of(
        insights.conversions(sales, days=30).collect())
    assert not rows_of(insights.active_customers(detail, 2020, 18, jobs.REPORT_AS_OF).collect()) - rows_of(
        insights.active_customers(detail, 2020, 24, jobs.REPORT_AS_OF).collect())


def test_outputs_are_sub_multisets_of_their_input(sales, detail):
    assert not rows_of(insights.follow_ups(sales).collect()) - rows_of(sales.collect())
    active = insights.active_customers(detail, 2020, 18, jobs.REPORT_AS_OF)
    assert not rows_of(active.collect()) - rows_of(detail.collect())


def test_a_line_is_reported_at_most_twelve_times(sales):
    lapsed = insights.lapsed_clients(sales, 2018, jobs.REPORT_AS_OF)
    per_line = Counter(rows_of(lapsed.drop("l_period").collect()))
    copies = rows_of(sales.collect())
    assert all(n <= 12 * copies[row] for row, n in per_line.items())
    periods = lapsed.groupBy("l_period").agg(F.count(F.lit(1))).count()
    assert periods <= (2026 * 12 + 10 - 11) - (2018 * 12 + 7) + 1
