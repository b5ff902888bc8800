"""Every job with a DuckDB statement returns the same multiset of rows."""

import pytest

from tests.compare import duckdb_rows, normalize
from tickstream.plans.checks import SQL_CHECKED_JOBS


@pytest.mark.parametrize("name", sorted(SQL_CHECKED_JOBS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    job, sql = SQL_CHECKED_JOBS[name]
    data_dir = f"{data_root}/{scale}"
    got = normalize(job(spark, data_dir).collect())
    want = normalize(duckdb_rows(data_dir, sql))
    assert len(got) == len(want)
    assert got == want
