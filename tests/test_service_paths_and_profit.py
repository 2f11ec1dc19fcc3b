"""Hand-worked rows for next services, profit and loss, staff activity and frequent products."""

import datetime as dt
from decimal import Decimal

from clinicscope.operators import approx, journals, reports, service_paths
from test_extracts import _tables

PRODUCTS = [(1, "Consult"), (2, "DENTAL scale"), (3, "Rabies vacc"), (4, "Spey"), (5, "Food"), (6, None)]


def test_next_services(spark):
    lines = [(7, 1, 1), (7, 1, 1), (7, 2, 1), (7, 3, 5), (7, 3, 11), (7, 5, 7), (7, 6, 9), (7, 1, 25),  # animal 7
             (8, 1, 2), (8, 4, 5), (None, 1, 3), (8, 2, 99)]  # no animal, and a day outside the calendar
    t = {"f_sales": spark.createDataFrame(lines, "patient_tk long, product_tk long, invoice_date_tk int"),
         "d_product": spark.createDataFrame(PRODUCTS, "product_tk long, product_name string"),
         "d_date": spark.createDataFrame([(d, dt.datetime(2024, 1, d), 2024, 1) for d in range(1, 32)],
                                         "date_tk int, date_field timestamp_ntz, year int, month int")}
    got = {(r.service, r.next_service): (r.transitions, round(r.share, 4), r.median_days)
           for r in service_paths.next_service_paths(t).collect()}
    # animal 7: consult and dental on day 1, vaccination on 5 and 11, consult on 25; animal 8: consult on 2, surgery on 5
    assert got == {("consult", "vaccination"): (1, 0.3333, 4.0), ("dental", "vaccination"): (1, 1.0, 4.0),
                   ("vaccination", "vaccination"): (1, 0.5, 6.0), ("vaccination", "consult"): (1, 0.5, 14.0),
                   ("consult", None): (1, 0.3333, None), ("consult", "surgery"): (1, 0.3333, 3.0), ("surgery", None): (1, 1.0, None)}


def test_median_between_two_cases(spark):
    lines = [(1, 1, 1), (1, 1, 3), (1, 1, 10), (2, 1, 1), (2, 1, 5), (3, 1, 1), (3, 1, 21)]
    t = {"f_sales": spark.createDataFrame(lines, "patient_tk long, product_tk long, invoice_date_tk int"),
         "d_product": spark.createDataFrame(PRODUCTS, "product_tk long, product_name string"),
         "d_date": spark.createDataFrame([(d, dt.datetime(2024, 1, d), 2024, 1) for d in range(1, 32)],
                                         "date_tk int, date_field timestamp_ntz, year int, month int")}
    got = {r.next_service: (r.transitions, r.median_days) for r in service_paths.next_service_paths(t).collect()}
    assert got == {"consult": (4, 5.5), None: (3, None)}  # gaps of 2, 4, 7 and 20 days


def test_profit_and_loss(spark):
    def ledger(rows):
        rows = [(i, dt.datetime.fromisoformat(d), kind, Decimal(amount)) for i, d, kind, amount in rows]
        return spark.createDataFrame(rows, "journal_line_id string, journal_date timestamp_ntz, account_type string, net_amount decimal(18,2)")

    a = ledger([("1", "2023-03-01", "REVENUE", "-100"), ("1", "2023-03-01", "REVENUE", "-100"), ("2", "2023-03-09", "DIRECTCOSTS", "30"),
                ("3", "2024-03-31", "OTHERINCOME", "-5"), ("4", "2024-03-31", "EXPENSE", "12"), ("5", "2024-04-01", "BANK", "70")])
    b = ledger([("1", "2024-03-02", "REVENUE", "-40"), ("2", "2022-03-02", "revenue", "-40")])
    got = sorted(tuple(r) for r in journals.profit_and_loss_by_month({"a": a, "b": b}).collect())
    expected = [("a", 2023, 3, 100, 30, 70, 0, 0, 70, None), ("a", 2024, 3, 0, 0, 0, 5, 12, -7, 70),
                ("all", 2023, 3, 100, 30, 70, 0, 0, 70, None), ("all", 2024, 3, 40, 0, 40, 5, 12, 33, 70),
                ("b", 2024, 3, 40, 0, 40, 0, 0, 40, None)]
    assert got == expected


def test_staff_activity_counts_only_lines_known_in_all_dimensions(spark):
    (row,) = reports.clinician_monthly_activity(_tables(spark)).collect()  # lines 2 and 3 miss the animal and the date
    assert tuple(row) == (7, "Vet A", 1, 2023, 1, 1, 1, 1, Decimal("12.00"))


def test_no_frequent_product_is_left_out(spark):
    lines = [(1, product) for product in range(50) for _ in range(2)] + [(1, 99)]  # 50 products with 2% each, one with 1%
    found = approx.approx_top_products(spark.createDataFrame(lines * 3, "clinic_tk long, product_tk long"))
    assert found.count() == 51
