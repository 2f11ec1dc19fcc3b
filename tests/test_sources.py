"""Readers reject bad input before any database or file is touched, and the
warehouse reader checks declared schemas."""

import pytest

from clinicscope.operators.tables import check_identifier
from clinicscope.sources import jdbc
from clinicscope.sources.warehouse import SchemaError, conform, read_table
from clinicscope import schemas


@pytest.mark.parametrize("name", ["journals", "dbo.journals", "db.dbo.journal_lines_2"])
def test_valid_identifiers(name):
    assert check_identifier(name) == name


@pytest.mark.parametrize("name", ["", "a;drop table x", "a b", "1abc", "a.b.c.d", "x--", None])
def test_invalid_identifiers(name):
    with pytest.raises(ValueError):
        check_identifier(name)


def test_read_tables_validates_before_reading(spark):
    with pytest.raises(ValueError):
        jdbc.read_tables(spark, "jdbc:none://nowhere", [])
    with pytest.raises(ValueError):
        jdbc.read_tables(spark, "jdbc:none://nowhere", ["ok", "not ok"])


def test_read_query_needs_a_complete_split(spark):
    with pytest.raises(ValueError):
        jdbc.read_query(spark, "jdbc:none://nowhere", "select 1", partition_column="id")
    with pytest.raises(ValueError):
        jdbc.read_query(spark, "jdbc:none://nowhere", " ; ")


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(1, "x")], "product_tk bigint, other string")
    with pytest.raises(SchemaError):
        conform(df, schemas.D_PRODUCT, "d_product")


def test_declared_types_are_applied(spark, data_root):
    df = read_table(spark, f"{data_root}/sf0.001", "f_sales")
    assert [f.name for f in df.schema.fields] == [f.name for f in schemas.F_SALES.fields]
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in schemas.F_SALES.fields]
    with pytest.raises(ValueError):
        read_table(spark, f"{data_root}/sf0.001", "no_such_table")
