"""Database readers over Spark's JDBC source.

* :func:`read_query` reads the result of any SQL query in parallel: the
  query becomes a derived table, and a numeric or date column with bounds
  splits it into ``num_partitions`` range scans run by different executors.
* :func:`read_tables` reads several tables (for example the journal tables of
  all ledgers), optionally capped, and stacks them by column name.

Failures raise (a bad URL, credentials or SQL fail when the schema is
fetched), and table names and caps are validated before any SQL is built.
Optionally columns that are null in every row are dropped, once, after the
read and in the source's column order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from clinicscope.operators.tables import check_identifier, drop_null_columns, stack_tables


def _reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None, fetch_size: int,
            driver: str | None):
    r = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    if driver:
        r = r.option("driver", driver)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str] | None = None,
    *,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    driver: str | None = None,
    prune_null_columns: bool = False,
) -> DataFrame:
    """The result of ``query`` as a DataFrame.

    With ``partition_column``, ``lower_bound``, ``upper_bound`` and
    ``num_partitions`` the read is split into that many range scans; the
    bounds only decide the split, rows outside them are still read.
    ``properties`` holds connection options such as ``user`` and ``password``.
    """
    text = query.strip().rstrip(";").strip()
    if not text:
        raise ValueError("empty query")
    r = _reader(spark, url, properties, fetch_size, driver).option("dbtable", f"({text}) q")
    split = (partition_column, lower_bound, upper_bound, num_partitions)
    if any(v is not None for v in split):
        if any(v is None for v in split):
            raise ValueError("a parallel read needs partition_column, lower_bound, upper_bound and num_partitions")
        if not isinstance(num_partitions, int) or num_partitions < 1:
            raise ValueError(f"num_partitions must be a positive integer, got {num_partitions!r}")
        r = (r.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
             .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    df = r.load()
    return drop_null_columns(df) if prune_null_columns else df


def read_tables(
    spark: SparkSession,
    url: str,
    tables: Sequence[str],
    properties: Mapping[str, str] | None = None,
    *,
    limit: int | None = None,
    order_by: str | None = None,
    fetch_size: int = 10_000,
    driver: str | None = None,
    prune_null_columns: bool = False,
) -> DataFrame:
    """Read each table (at most ``limit`` rows of each when given; 0 gives
    none) and stack them by column name; with ``prune_null_columns``, columns
    null in every stacked row are dropped.

    The cap is applied on the DataFrame, where Spark pushes it into the
    database query when the dialect supports it.
    """
    if not tables:
        raise ValueError("no tables to read")
    names = [check_identifier(t) for t in tables]
    frames = [_reader(spark, url, properties, fetch_size, driver).option("dbtable", n).load() for n in names]
    return stack_tables(frames, limit=limit, order_by=order_by, prune_null_columns=prune_null_columns)


