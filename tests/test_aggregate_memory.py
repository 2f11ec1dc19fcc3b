"""What a task keeps per group while it totals sales lines.

Groups of a customer and a month, or of a customer and a visit, are nearly as many
as the lines, so no totals may be kept for each of them.
"""

import datetime as dt
import re
from decimal import Decimal

from clinicscope.operators import insights, models


def _aggregates(df) -> list[tuple[str, str]]:
    """Grouping columns and results of each aggregate in the optimized plan."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return re.findall(r"Aggregate \[([^\]]*)\], \[(.*)\]", plan)


def test_lapsed_revenue_keeps_no_totals_per_customer(spark):
    day = lambda y, m: dt.datetime(y, m, 3)
    rows = [
        (1, day(2019, 1), Decimal("5.00")), (1, day(2019, 1), None), (1, day(2019, 3), Decimal("-1.50")),
        (2, day(2019, 1), None), (2, day(2020, 6), Decimal("7.00")), (None, day(2019, 2), Decimal("2.25")), (3, None, Decimal("9.00")),
    ]
    df = spark.createDataFrame(rows, "customer_tk long, invoice_date timestamp_ntz, total_sale decimal(13,2)")
    revenue = insights.lapsed_revenue_by_period(df, 2018, dt.date(2021, 6, 1))
    found = _aggregates(revenue)
    assert found and not [a for a in found if "customer_tk" in a[0] and "sum(" in a[1]]
    # the same as the lines reported one by one
    lines = insights.lapsed_clients(df, 2018, dt.date(2021, 6, 1)).collect()
    expected = {}
    for period in {r.l_period for r in lines}:
        of = [r for r in lines if r.l_period == period]
        sales = [r.total_sale for r in of if r.total_sale is not None]
        expected[period] = (len({r.customer_tk for r in of} - {None}), len(of), sum(sales) if sales else None)
    assert len(expected) > 12
    assert {r.l_period: (r.lapsed_customers, r.lapsed_lines, r.lapsed_sale) for r in revenue.collect()} == expected


def test_customer_features_keep_no_totals_per_visit(spark):
    sales = spark.createDataFrame(
        [(1, 10, 5, 1, Decimal("2.00"), None), (2, 10, 5, 1, Decimal("3.00"), Decimal("1.00")), (2, 10, 5, 2, Decimal("4.00"), None),
         (2, 11, 5, 2, None, None), (2, None, 5, 2, Decimal("1.00"), None)],
        "customer_tk long, visit_id long, product_tk long, invoice_date_tk int, unit_sale decimal(12,2), fixed_sale decimal(12,2)")
    dates = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), 2020, 1), (2, dt.datetime(2021, 5, 1), 2021, 5)],
                                  "date_tk int, date_field timestamp_ntz, year int, month int")
    products = spark.createDataFrame([(5, "Consult")], "product_tk long, product_name string")
    features = models.customer_features({"f_sales": sales, "d_date": dates, "d_product": products}, dt.date(2021, 6, 1))
    found = _aggregates(features)
    assert found and not [a for a in found if "visit_id" in a[0] and "sum(" in a[1]]
    (r,) = features.collect()
    assert (r.customer_tk, r.visits, r.lines, r.sale, r.visits_12m, r.sale_12m) == (2, 2, 4, 9.0, 2, 5.0)
    assert (r.recency_days, r.tenure_days) == (31, 517)
