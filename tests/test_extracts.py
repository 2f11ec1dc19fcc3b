"""Extract semantics on tiny hand-built star schemas."""

import datetime as dt
from decimal import Decimal

import pytest

from clinicscope import schemas
from clinicscope.operators import warehouse


def _tables(spark):
    d = dt.datetime
    rows = {
        "f_sales": [
            # sale, visit, practice, clinic, customer, product, user, patient, date, costs and sales
            (1, 10, 1, 100, 1000, 5, 7, 50, 20230101, Decimal("1.00"), None, Decimal("10.00"), Decimal("2.00")),
            (2, 10, 2, 100, 1000, 5, 7, 99, 20230101, Decimal("1.00"), Decimal("0.50"), Decimal("10.00"), None),
            (3, 11, 1, 100, 2000, 5, 7, 50, 19000101, Decimal("1.00"), Decimal("0.50"), Decimal("-3.00"), Decimal("0.00")),
        ],
        "d_practice": [(1, "North"), (2, "South")],
        "d_clinic": [(100, "Main St", 1)],
        "d_customer": [
            (1000, 1, "Ann", 1, 20230101, 1, 100),
            (2000, 2, "Bob", 0, 20230101, 2, 100),       # inactive
            (3000, 3, "Cy", 1, None, 1, 100),            # no creation key
            (4000, 4, "Di", 1, 29991231, 2, 100),        # key outside the calendar
            (4000, 4, "Di Ltd", 0, 29991231, 2, 100),    # later edit loaded as a second row
        ],
        "d_product": [(5, "Consult")],
        "d_user": [(7, "Vet A", 1)],
        "d_patient": [(50, 500)],
        "d_date": [(20230101, d(2023, 1, 1), 2023, 1, "January", "Jan")],
    }
    return {name: spark.createDataFrame(r, schemas.WAREHOUSE[name]) for name, r in rows.items()}


def test_enriched_keeps_every_line_and_uses_the_lines_practice(spark):
    out = {r.sale_id: r for r in warehouse.enriched_sales(_tables(spark)).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1].practice_name == "North" and out[2].practice_name == "South"
    assert out[1].total_cost is None and out[2].total_sale is None
    assert out[3].invoice_date is None and out[3].year is None
    assert out[1].total_sale == Decimal("12.00")


def test_detail_drops_unknown_keys_and_uses_the_clinics_practice(spark):
    out = warehouse.sales_detail(_tables(spark)).collect()
    assert [r.sale_id for r in out] == [1]             # 2: unknown animal, 3: unknown date
    assert out[0].practice_name == "North"
    assert out[0].customer_id == 1 and out[0].patient_id == 500
    dropped = {r.sale_id: r.reason for r in warehouse.dropped_by_detail(_tables(spark)).collect()}
    assert dropped == {2: "patient", 3: "date"}


def test_directory_filters_and_repeats(spark):
    out = warehouse.customer_directory(_tables(spark)).collect()
    got = sorted((r.customer_tk, r.name, r.year) for r in out)
    assert got == [(1000, "Ann", 2023), (4000, "Di", None)]


def test_extract_rejects_name_clash(spark):
    t = _tables(spark)
    t["f_sales"] = t["f_sales"].withColumn("total_sale", t["f_sales"].unit_sale)
    with pytest.raises(ValueError):
        warehouse.enriched_sales(t)
