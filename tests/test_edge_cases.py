"""Small hand-built tables that pin down the exact semantics of each insight:
boundaries, rounding, ties, nulls and repeated ids."""

import datetime as dt
from decimal import Decimal

import pytest

from clinicscope.operators import insights, tables
from clinicscope.functions.expressions import to_timestamp_bound


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


SALES_SCHEMA = "sale_id bigint, customer_tk bigint, clinic_tk bigint, invoice_date timestamp_ntz, product_name string"


def test_follow_ups_boundaries(spark):
    rows = [
        (101, 1, 1, "2023-01-01", "Consult"),
        (102, 1, 1, "2023-01-15", "Repeat CONSULTATION"),   # exactly 14 days
        (103, 1, 1, "2023-01-29", "Consult"),               # chains from 102
        (104, 1, 1, "2023-02-13", "Consult"),               # 15 days
        (102, 1, 1, "2023-01-15", "Vaccine"),               # flagged id, not a consult
        (201, 2, 1, "2023-03-01", "Consult"),
        (201, 2, 1, "2023-03-01", "Consult fee"),           # same id, same day
        (301, 3, 1, "2023-03-01", "Consult"),               # lowest id first
        (302, 3, 1, "2023-03-01", "Consult"),
        (401, None, 1, "2023-04-01", "Consult"),
        (402, None, 1, "2023-04-02", "Consult"),
        (103, 5, 1, "2023-06-01", "Consult"),               # shares id with a flagged line
        (105, 1, 1, None, "Consult"),
        (106, 1, 1, "2023-02-14", None),
        (601, 6, 1, "2023-05-01 23:00:00", "Consult"),
        (602, 6, 1, "2023-05-16 01:00:00", "Consult"),      # 14 days 2 hours rounds down
        (None, 7, 1, "2023-07-01", "Consult"),
        (None, 7, 1, "2023-07-02", "Consult"),              # a null id is still a predecessor
        (701, 7, 1, "2023-07-16", "Consult"),
    ]
    df = spark.createDataFrame([(a, b, c, ts(d), e) for a, b, c, d, e in rows], SALES_SCHEMA)
    got = sorted((r.sale_id, r.customer_tk, r.product_name) for r in insights.follow_ups(df).collect())
    assert got == sorted([
        (102, 1, "Repeat CONSULTATION"), (103, 1, "Consult"), (201, 2, "Consult"), (201, 2, "Consult fee"),
        (302, 3, "Consult"), (103, 5, "Consult"), (602, 6, "Consult"), (701, 7, "Consult"),
    ])
    gaps = {(r.customer_tk, r.seq): r.gap_days for r in insights.consult_gaps(df).collect()}
    assert gaps[(1, 1)] is None and gaps[(1, 2)] == 14 and gaps[(1, 4)] == 15
    assert gaps[(6, 2)] == 14 and gaps[(3, 2)] == 0


def test_conversions_exact_interval(spark):
    rows = [
        (1, 1, 1, "2023-01-01", "Consult"), (2, 1, 1, "2023-01-05", "Consult"),
        (3, 1, 2, "2023-01-15", "Dental scale"), (4, 1, 2, "2023-01-15", "DENTAL x-ray"),
        (5, 1, 1, "2023-01-19", "Dental scale"), (6, 1, 1, "2023-01-20", "Dental scale"),
        (7, 2, 1, "2023-02-01", "Dental scale"), (8, 2, 1, "2023-02-02", "Consult"),
        (9, 3, 1, "2023-03-01", "Dental consult"),
        (10, None, 1, "2023-04-01", "Consult"), (11, None, 1, "2023-04-02", "Dental scale"),
        (12, 4, 1, "2023-05-01", "Consult"), (13, 4, None, "2023-05-01", "Dental scale"),
        (14, 5, 1, "2023-06-01", "Consult"), (15, 5, 1, "2023-06-15 01:00:00", "Dental scale"),
    ]
    df = spark.createDataFrame([(a, b, c, ts(d), e) for a, b, c, d, e in rows], SALES_SCHEMA)
    got = sorted(((r.clinic_tk or 0), r.customer_tk, r.invoice_date) for r in insights.conversions(df).collect())
    assert got == sorted([
        (2, 1, ts("2023-01-15")), (1, 1, ts("2023-01-19")), (1, 3, ts("2023-03-01")), (0, 4, ts("2023-05-01")),
    ])


LAPSE_ROWS = [
    (1, 1, "2018-03-10"), (2, 2, "2018-07-31"), (3, 2, "2019-07-31"), (4, 3, "2018-07-31"),
    (5, 3, "2019-08-01"), (6, 4, "2018-01-15"), (7, 4, "2018-10-15"), (8, None, "2017-08-01"),
    (9, None, "2018-08-15"), (10, 5, "2017-07-31"),
]


def _lapse_df(spark, rows):
    return spark.createDataFrame([(a, b, ts(c)) for a, b, c in rows],
                                 "sale_id bigint, customer_tk bigint, invoice_date timestamp_ntz")


def _periods(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.sale_id, []).append(int(r.l_period.split(".")[0]))
    return {k: sorted(v) for k, v in out.items()}


def test_lapsed_clients_periods(spark):
    df = _lapse_df(spark, LAPSE_ROWS)
    res = insights.lapsed_clients(df, 2018, dt.date(2020, 6, 15))
    assert res.count() == 33
    assert _periods(res) == {1: list(range(1, 9)), 4: [1], 6: [4, 5, 6], 7: list(range(4, 13)),
                             8: [1], 9: list(range(2, 13))}
    labels = {r.l_period for r in res.collect()}
    assert "1. 01-Aug-2018 to 31-Jul-2019" in labels and "8. 01-Mar-2019 to 29-Feb-2020" in labels


def test_lapsed_clients_december_and_empty(spark):
    df = _lapse_df(spark, LAPSE_ROWS)
    assert insights.lapsed_clients(df, 2018, dt.date(2020, 12, 15)).count() == 48
    assert insights.lapsed_clients(df, 2020, dt.date(2020, 6, 15)).count() == 0


def test_lapsed_ignores_time_of_day(spark):
    moved = [(a, b, "2019-07-31 10:00:00" if a == 3 else c) for a, b, c in LAPSE_ROWS]
    assert _periods(insights.lapsed_clients(_lapse_df(spark, moved), 2018, dt.date(2020, 6, 15))) == \
        _periods(insights.lapsed_clients(_lapse_df(spark, LAPSE_ROWS), 2018, dt.date(2020, 6, 15)))


ACTIVE_ROWS = [
    (1, 1, "2018-07-01"), (2, 1, "2020-01-31"), (3, 2, "2018-06-30"), (4, 2, "2020-01-01"),
    (5, 3, "2020-05-01"), (6, 3, "2020-05-20"), (7, 3, "2020-06-01"), (8, 3, "2020-06-02"),
    (9, 4, "2021-02-01"), (10, 4, "2021-11-30"), (11, 4, "2022-01-01"), (12, None, "2020-03-01"),
    (13, None, "2020-04-01"), (14, 5, "2019-11-01"), (15, 5, "2019-12-01"), (16, 5, "2020-02-29 10:00:00"),
]


def test_active_customers(spark):
    df = spark.createDataFrame([(a, b, ts(c)) for a, b, c in ACTIVE_ROWS],
                               "sale_id bigint, customer_tk bigint, date_field timestamp_ntz")
    got = sorted(r.sale_id for r in insights.active_customers(df, 2020, 18, dt.date(2021, 3, 15)).collect())
    assert got == [2, 7, 8, 10, 16]
    assert insights.active_customers(df, 2020, 0, dt.date(2021, 3, 15)).count() == 0


def test_empty_inputs_keep_schema(spark):
    empty = spark.createDataFrame([], SALES_SCHEMA)
    assert insights.follow_ups(empty).columns == empty.columns
    assert insights.conversions(empty).columns == ["clinic_tk", "customer_tk", "invoice_date"]
    assert insights.lapsed_clients(empty, 2018, dt.date(2020, 6, 15)).columns == empty.columns + ["l_period"]
    assert insights.follow_ups(empty).count() == 0


def test_stack_tables_and_pruning(spark):
    a = spark.createDataFrame([(1, "200", Decimal("10.00"), None), (2, "400", Decimal("-10.00"), None)],
                              "journal_id int, account string, amount decimal(12,2), memo string")
    b = spark.createDataFrame([(Decimal("5.00"), 1, "200", Decimal("0.50"))] * 2,
                              "amount decimal(12,2), journal_id int, account string, tax decimal(12,2)")
    c = spark.createDataFrame([], "journal_id int, note string")
    stacked = tables.stack_tables([a, b, c])
    assert stacked.columns == ["journal_id", "account", "amount", "memo", "tax", "note"]
    assert stacked.count() == 4
    assert tables.stack_tables([a, b, c], prune_null_columns=True).columns == ["journal_id", "account", "amount", "tax"]
    assert tables.stack_tables([a, b, c], limit=1).count() == 2
    assert tables.stack_tables([a, b, c], limit=0).count() == 0
    with pytest.raises(ValueError):
        tables.stack_tables([])
    with pytest.raises(ValueError):
        tables.stack_tables([a], limit=-1)


def test_stack_tables_widens_conflicting_types(spark):
    a = spark.createDataFrame([(1, 5)], "k int, v int")
    b = spark.createDataFrame([(2, "x")], "k bigint, v string")
    out = tables.stack_tables([a, b])
    assert dict(out.dtypes) == {"k": "bigint", "v": "string"}
    assert sorted(r.k for r in out.collect()) == [1, 2]


def test_keyword_filter_is_literal(spark):
    df = spark.createDataFrame([("A_C",), ("abc",), (None,), ("ＣＯＮＳＵＬＴ",)], "product_name string")
    assert [r.product_name for r in tables.filter_keyword(df, "a_c").collect()] == ["A_C"]
    assert tables.filter_keyword(df, "").count() == 3
    assert tables.filter_keyword(df, "consult").count() == 0


def test_date_filter_bounds(spark):
    df = spark.createDataFrame([(ts("2023-01-01"),), (ts("2023-01-31"),), (ts("2023-01-31 10:00:00"),), (None,)],
                               "invoice_date timestamp_ntz")
    assert tables.filter_dates(df, "2023-01-01", "2023-01-31").count() == 2
    assert tables.filter_dates(df, "2023-02-01", "2023-01-01").count() == 0
    with pytest.raises(ValueError):
        to_timestamp_bound("2023-13-45")


def test_drop_null_columns_counts_nan(spark):
    df = spark.createDataFrame([(None, float("nan"), 1.0), (None, float("nan"), None)],
                               "a string, b double, c double")
    assert tables.drop_null_columns(df).columns == ["c"]
    empty = spark.createDataFrame([], "a string")
    assert tables.drop_null_columns(empty).columns == ["a"]


def test_date_key_bounds_edges(spark):
    cal = spark.createDataFrame(
        [(20240101, ts("2024-01-01")), (20240102, ts("2024-01-02")), (20240103, ts("2024-01-03"))],
        "date_tk int, date_field timestamp_ntz")
    assert tables.date_key_bounds(cal, "2024-01-02", "2024-01-03") == (20240102, 20240103)
    # a start later in the day excludes that day's midnight key
    assert tables.date_key_bounds(cal, "2024-01-01 10:00:00", "2024-01-03") == (20240102, 20240103)
    assert tables.date_key_bounds(cal, "2025-01-01", "2025-12-31") is None
    assert tables.date_key_bounds(cal, "2024-01-03", "2024-01-01") is None


def test_malformed_dates_are_refused():
    from clinicscope.functions.expressions import as_date

    assert str(as_date(" 2024-01-05 23:30:00-02:00 ")) == "2024-01-06"
    for bad in ("2024-01-05x", "2024-01-05 25:00", "2024-13-01"):
        with pytest.raises(ValueError):
            as_date(bad)
