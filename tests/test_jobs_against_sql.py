"""Every job with a stated result equals its DuckDB query, on the smallest
table set and on the set of odd rows (NULLs, copies, repeated keys)."""

from __future__ import annotations

import pytest

from feedweave import jobs
from feedweave.jobs_sql import BY_JOB
from tests import compare
from tests.conftest import data_dir


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_sql(spark, name, table_set):
    root = f"{data_dir()}/{table_set}"
    got = getattr(jobs, name)(spark, root).collect()
    want = compare.duckdb_rows(root, BY_JOB[name])
    problem = compare.diff(got, want)
    assert not problem, f"{name} on {table_set}:\n{problem}"
