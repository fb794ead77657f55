"""Each query with expected-result SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

import oracle
from starmart import jobs
from starmart.plans.sql import expected_queries

EXPECTED = expected_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_query_matches_expected_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    con = oracle.duck(base)
    got = oracle.rows_of_spark(getattr(jobs, name)(spark, base))
    want = oracle.rows_of_duck(con, EXPECTED[name])
    assert oracle.diff(got, want) == ""
