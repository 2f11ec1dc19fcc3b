"""Every named job equals its independent SQL definition, run in DuckDB, on
two sample sizes and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from clinicscope import oracles
from clinicscope.plans import jobs

from compare import assert_same, duck

NAMES = sorted(n for n in oracles.sql_files() if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir)
    sql = oracles.sql_text(name)
    assert_same(got, duck(data_dir, spark, sql), sql, f"{name}@{folder}")
