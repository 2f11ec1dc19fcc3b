"""Jobs whose output is not fixed by SQL: checked against brute force and
the stated error bounds on the sample tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clinicscope.plans import jobs


def _union_find_households(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_patient = defaultdict(list)
    for cust, pat in pairs:
        parent.setdefault(cust, cust)
        by_patient[pat].append(cust)
    for custs in by_patient.values():
        for c in custs[1:]:
            a, b = find(custs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_households_match_union_find(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.customer_tk: (r.household_id, r.household_size)
           for r in jobs.household_components(spark, data_dir).collect()}
    sales = spark.read.parquet(f"{data_dir}/f_sales.parquet")
    pairs = [(r.customer_tk, r.patient_tk) for r in sales.where(
        F.col("customer_tk").isNotNull() & F.col("patient_tk").isNotNull()).select(
        "customer_tk", "patient_tk").distinct().collect()]
    assert got == _union_find_households(pairs)


def test_households_chain_needs_several_rounds(spark):
    # customers 1-2-3-4-5 linked in a chain through animals 10..13; 7 alone
    rows = [(1, 10), (2, 10), (2, 11), (3, 11), (3, 12), (4, 12), (4, 13), (5, 13), (7, 20), (None, 10), (6, None)]
    sales = spark.createDataFrame(rows, "customer_tk bigint, patient_tk bigint")
    from clinicscope.operators.households import household_components
    got = {r.customer_tk: (r.household_id, r.household_size) for r in household_components(sales).collect()}
    assert got == {1: (1, 5), 2: (1, 5), 3: (1, 5), 4: (1, 5), 5: (1, 5), 7: (7, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r.practice_tk, r.year, r.month): r.approx_customers
           for r in jobs.approx_distinct_customers_by_month(spark, data_dir).collect()}
    s = spark.read.parquet(f"{data_dir}/f_sales.parquet")
    d = spark.read.parquet(f"{data_dir}/d_date.parquet")
    exact = {(r.practice_tk, r.year, r.month): r.n for r in s.join(d, s.invoice_date_tk == d.date_tk).groupBy(
        "practice_tk", "year", "month").agg(F.countDistinct("customer_tk").alias("n")).collect()}
    assert set(got) == set(exact)
    within = 0
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        assert abs(got[k] - n) <= 0.15 * n, k
        within += abs(got[k] - n) <= 0.05 * n
    assert within >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_are_valid_quantiles(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.product_tk: r for r in jobs.approx_sale_quantiles_by_product(spark, data_dir).collect()}
    s = spark.read.parquet(f"{data_dir}/f_sales.parquet").where(
        F.col("product_tk").isNotNull() & F.col("unit_sale").isNotNull())
    values = defaultdict(list)
    for r in s.select("product_tk", "unit_sale").collect():
        values[r.product_tk].append(r.unit_sale)
    assert set(got) == set(values)
    for p, vs in values.items():
        n = len(vs)
        assert got[p].n_lines == n
        for q, v in ((0.5, got[p].p50), (0.9, got[p].p90)):
            assert v in vs
            below = sum(x < v for x in vs) / n
            at_or_below = sum(x <= v for x in vs) / n
            # v is a q-quantile up to a rank error of 0.01
            assert below <= q + 0.01 and at_or_below >= q - 0.01, (p, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_products_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = defaultdict(dict)
    for r in jobs.approx_top_products(spark, data_dir).collect():
        got[r.clinic_tk][r.product_tk] = r.approx_lines
    s = spark.read.parquet(f"{data_dir}/f_sales.parquet").where(
        F.col("clinic_tk").isNotNull() & F.col("product_tk").isNotNull())
    counts = defaultdict(Counter)
    for r in s.groupBy("clinic_tk", "product_tk").count().collect():
        counts[r.clinic_tk][r.product_tk] = r["count"]
    for clinic, c in counts.items():
        total = sum(c.values())
        out = got.get(clinic, {})
        assert {p for p, n in c.items() if n >= 0.01 * total} <= set(out)
        for p, n in out.items():
            assert c[p] >= 0.005 * total
            assert abs(n - c[p]) <= 0.005 * total
