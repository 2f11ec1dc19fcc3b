"""Generic table operators: keyword and date filters, all-null column pruning,
stacking tables by column name, distinct visits and per-table caps.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicscope.functions.expressions import contains_keyword, to_timestamp_bound
from clinicscope.sources.warehouse import require_columns


def filter_keyword(df: DataFrame, keyword: str, column: str = "product_name") -> DataFrame:
    """Rows whose ``column`` contains ``keyword`` (literal, case-insensitive)."""
    require_columns(df, [column], "filter_keyword")
    return df.where(contains_keyword(column, keyword))


def filter_dates(df: DataFrame, start, end, column: str = "invoice_date") -> DataFrame:
    """Rows with ``start <= column <= end``, bounds inclusive exactly as given.

    Bounds are dates, datetimes or ISO text (text without a time means
    midnight). A malformed bound raises ValueError before any job runs; null
    times never match and ``start > end`` gives no rows. The predicate is a
    plain range on the column, so it reaches the Parquet scan when the column
    is stored.
    """
    require_columns(df, [column], "filter_dates")
    lo, hi = to_timestamp_bound(start), to_timestamp_bound(end)
    return df.where((F.col(column) >= lo) & (F.col(column) <= hi))


def distinct_visits(
    df: DataFrame,
    keyword: str,
    keys: Sequence[str] = ("clinic_tk", "customer_tk", "invoice_date"),
    column: str = "product_name",
) -> DataFrame:
    """Distinct visits (by default clinic, customer and day) that include a
    product matching ``keyword``, with the number of matching lines.

    Nulls are ordinary group values here. The count is a partial aggregate, so
    each map task combines its rows before the shuffle and a large visit group
    never travels as raw rows.
    """
    require_columns(df, [*keys, column], "distinct_visits")
    return (
        df.where(contains_keyword(column, keyword))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: 1-based position, column name, non-null count.

    A floating NaN counts as null. All counts come from a single aggregation
    pass (one partial aggregate per task, one tiny final merge).
    """
    fields = df.schema.fields
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "position int, column_name string, non_null bigint"
        )
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(~F.isnan(c), c)
        aggs.append(F.count(c).alias(f"c{i}"))
    counts = df.agg(*aggs)
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null (or NaN) in every row, keeping column order.

    Costs one aggregation pass; the column list is a handful of numbers brought
    to the driver, never rows. When no column would survive (for example an
    empty table), the input is returned unchanged so its schema is kept.
    """
    if not df.columns:
        return df
    counts = non_null_counts(df).collect()
    keep = [r["column_name"] for r in sorted(counts, key=lambda r: r["position"]) if r["non_null"] > 0]
    if not keep:
        return df
    return df.select(*[F.col(f"`{c}`") for c in keep])


_NUMERIC_ORDER = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


def _common_type(types: list[T.DataType]) -> T.DataType | None:
    """A type all of ``types`` widen to, or None when only text will do."""
    first = types[0]
    if all(t == first for t in types):
        return first
    if all(isinstance(t, tuple(_NUMERIC_ORDER)) for t in types):
        return max(types, key=lambda t: [isinstance(t, k) for k in _NUMERIC_ORDER].index(True))
    if all(isinstance(t, (T.DecimalType, *_NUMERIC_ORDER)) for t in types):
        scale = max(t.scale if isinstance(t, T.DecimalType) else 0 for t in types)
        whole = max((t.precision - t.scale) if isinstance(t, T.DecimalType) else 20 for t in types)
        return T.DecimalType(min(38, whole + scale), scale)
    if all(isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType, *_NUMERIC_ORDER)) for t in types):
        return T.DoubleType()
    if all(isinstance(t, (T.TimestampNTZType, T.DateType)) for t in types):
        return T.TimestampNTZType()
    return None


def stack_tables(
    tables: Sequence[DataFrame],
    limit: int | None = None,
    order_by: str | None = None,
    prune_null_columns: bool = False,
) -> DataFrame:
    """Stack tables by column name, keeping every row and adding no source column.

    Columns are the union of all names in first-appearance order; a table
    without a column contributes nulls. Where tables disagree on a column's
    type, numbers are widened and other conflicts become text, so the union
    never fails at run time. ``limit`` caps each table before stacking
    (``None`` is no cap, 0 gives no rows); with ``order_by`` the cap takes the
    lowest rows of that column, so it is repeatable. ``prune_null_columns``
    then drops columns that are null in every stacked row.

    The union is one plan over independent scans, so the tables are read in
    parallel.
    """
    if not tables:
        raise ValueError("stack_tables needs at least one table")
    if limit is not None:
        if isinstance(limit, bool) or not isinstance(limit, int) or limit < 0:
            raise ValueError(f"limit must be a non-negative integer or None, got {limit!r}")
        tables = [cap_rows(t, limit, order_by) for t in tables]
    names: list[str] = []
    types: dict[str, list[T.DataType]] = {}
    for t in tables:
        for f in t.schema.fields:
            if f.name not in types:
                names.append(f.name)
                types[f.name] = []
            types[f.name].append(f.dataType)
    target = {n: (_common_type(ts) or T.StringType()) for n, ts in types.items()}
    aligned = []
    for t in tables:
        have = {f.name: f.dataType for f in t.schema.fields}
        cols = []
        for n in names:
            if n in have:
                c = F.col(f"`{n}`")
                cols.append((c if have[n] == target[n] else c.cast(target[n])).alias(n))
            else:
                cols.append(F.lit(None).cast(target[n]).alias(n))
        aligned.append(t.select(*cols))
    stacked = reduce(lambda a, b: a.unionByName(b), aligned)
    return drop_null_columns(stacked) if prune_null_columns else stacked


def cap_rows(df: DataFrame, n: int | None, order_by: str | None = None) -> DataFrame:
    """At most ``n`` rows of ``df`` (``None``: all rows, 0: none).

    Without ``order_by`` any ``n`` rows are taken; with it the ``n`` lowest rows
    of that column, which Spark computes as a distributed top-n (each task keeps
    its own ``n`` lowest before one small merge).
    """
    if n is None:
        return df
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"row cap must be a non-negative integer or None, got {n!r}")
    if order_by:
        return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
    return df.limit(n)


_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*){0,2}$")


def check_identifier(name: str) -> str:
    """Validate a (schema-qualified) table name before it enters SQL text."""
    if not isinstance(name, str) or not _IDENTIFIER.match(name):
        raise ValueError(f"invalid table name {name!r}")
    return name


def date_key_bounds(d_date: DataFrame, start, end, key: str = "date_tk", column: str = "date_field"):
    """Smallest and largest calendar key whose date lies in ``[start, end]``,
    or None when no day does.

    The calendar is a fixed-size dimension, so this is one small aggregate
    read as two numbers. A fact-table filter on that key range keeps every
    line whose date is in the range (a superset filter), and because it is a
    literal range on a stored column it reaches the Parquet scan, where row-group
    statistics and date partitions skip the rest.
    """
    lo, hi = to_timestamp_bound(start), to_timestamp_bound(end)
    row = d_date.where((F.col(column) >= lo) & (F.col(column) <= hi)).agg(
        F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    return None if row["lo"] is None else (row["lo"], row["hi"])
