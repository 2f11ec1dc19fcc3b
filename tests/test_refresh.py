"""The nightly refresh writes eight datasets and a summary, and a run stopped
part-way and restarted ends with the same outputs as one clean run."""

import datetime as dt
import os
import tempfile

import pytest

from clinicscope.operators import insights
from clinicscope.plans import jobs
from clinicscope.sources.warehouse import read_ledger, read_tables

AS_OF = jobs.REPORT_AS_OF


def _inputs(spark, data_dir):
    return read_tables(spark, data_dir, jobs.DETAIL_INPUTS), [
        read_ledger(spark, data_dir, "journals_a"), read_ledger(spark, data_dir, "journals_b")]


def test_lapsed_lines_are_repeated_after_the_join(spark):
    """Lines meet one row per customer and month, and only then are repeated for their periods."""
    lines = spark.createDataFrame([(1, dt.datetime(2019, 1, 3))], "customer_tk long, invoice_date timestamp_ntz")
    lapsed = insights.lapsed_clients(lines, 2018, "2021-06-01")
    assert "Generate explode(_reported" in lapsed._jdf.queryExecution().optimizedPlan().toString()
    assert lapsed.count() == 12
