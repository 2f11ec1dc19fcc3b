"""Multiset comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb

from clinicscope.plans import jobs

TABLES = [
    "f_sales", "d_customer", "d_patient", "d_date", "d_practice", "d_clinic", "d_product",
    "d_user", "clinic_closures", "journals_a", "journals_b",
]


# extracts that the SQL of derived jobs reads as tables; test_extracts.py checks them on hand-worked rows
EXTRACTS = ["enriched_sales", "sales_detail", "customer_directory"]
_written: dict[str, str] = {}


def duck(data_dir: str, spark=None, sql: str = "") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    for name in EXTRACTS:
        if name in sql:
            path = _written.get(f"{data_dir}/{name}")
            if path is None:
                path = _written[f"{data_dir}/{name}"] = f"{tempfile.mkdtemp(prefix='extract-')}/{name}"
                getattr(jobs, name)(spark, data_dir).write.parquet(path)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, Decimal)):
        return (2, Decimal(v).normalize() if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, dt.datetime(v.year, v.month, v.day).isoformat())
    return (5, str(v))


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def _exact_part(row):
    """The row with floating values set aside (they are compared with a tolerance)."""
    return tuple((0, "~") if isinstance(v, float) else norm(v) for v in row)


def _floats(row):
    return [v for v in row if isinstance(v, float)]


def _close(a: float, b: float, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))


def assert_same(spark_df, con, sql: str, label: str = "") -> int:
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_cols = rel.columns
    assert got_cols == want_cols, f"{label}: columns differ\n spark {got_cols}\n sql   {want_cols}"
    got_rows, want_rows = spark_df.collect(), rel.fetchall()
    got, want = Counter(map(_exact_part, got_rows)), Counter(map(_exact_part, want_rows))
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected\n"
            f" unexpected {extra}\n missing {missing}")
    # same rows apart from floating values: pair them in a stable order and compare with a tolerance
    def order(r):
        return (_exact_part(r), [round(v, 6) if isinstance(v, float) and not math.isnan(v) else 0 for v in r])
    for g, w in zip(sorted(got_rows, key=order), sorted(want_rows, key=order)):
        assert all(_close(a, b) for a, b in zip(_floats(tuple(g)), _floats(tuple(w)))), f"{label}: {g} vs {w}"
    return len(got_rows)
