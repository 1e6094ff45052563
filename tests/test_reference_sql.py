"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from compare import diff, duckdb_rows
from rollwatch.plans import jobs
from rollwatch.plans.oracles import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    cols, expected = duckdb_rows(data_dir, SQL[name])
    result = getattr(jobs, name)(spark, data_dir)
    assert result.columns == cols
    problem = diff([tuple(r) for r in result.collect()], expected)
    assert problem is None, problem
