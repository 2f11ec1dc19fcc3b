"""File readers for the warehouse star schema and the ledger journal tables.

Each table is one Parquet (or any Spark file format) dataset named after the
table under a root folder. Reading checks the declared schema: a required column
that is missing raises, and declared columns are cast to their declared types.
Columns are selected lazily, so Catalyst still prunes unused columns and pushes
filters down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicscope import schemas


class SchemaError(ValueError):
    """A table lacks a column an operator needs."""


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, schema: T.StructType, table: str, keep_extra: bool = False) -> DataFrame:
    """Select the declared columns, cast to their declared types.

    Raises SchemaError naming every missing column. With ``keep_extra`` the
    table's other columns follow, unchanged, in their original order.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"{table}: missing required column(s) {missing}")
    current = dict(df.dtypes)
    declared = []
    for field in schema.fields:
        col = F.col(field.name)
        if current[field.name] != field.dataType.simpleString():
            col = col.cast(field.dataType)
        declared.append(col.alias(field.name))
    if not keep_extra:
        return df.select(*declared)
    names = {f.name for f in schema.fields}
    by_name = {f.name: c for f, c in zip(schema.fields, declared)}
    # keep the source order, replacing declared columns by their cast form
    return df.select(*[by_name[c] if c in names else F.col(c) for c in df.columns])


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SchemaError(f"{what}: input lacks column(s) {missing}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one warehouse table and conform it to its declared schema."""
    if name not in schemas.WAREHOUSE:
        raise ValueError(f"unknown warehouse table {name!r}")
    df = spark.read.format(fmt).load(table_path(root, name, fmt))
    return conform(df, schemas.WAREHOUSE[name], name)


def read_tables(
    spark: SparkSession, root: str, names: Iterable[str], fmt: str = "parquet"
) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n, fmt) for n in names}


def read_ledger(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a ledger's journal-line table.

    The common journal columns are required and typed; columns only some ledgers
    carry are kept, so that stacking by name preserves them.
    """
    df = spark.read.format(fmt).load(table_path(root, name, fmt))
    return conform(df, schemas.JOURNAL_LINES, name, keep_extra=True)
