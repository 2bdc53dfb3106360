"""Each job with a reference SQL statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import data_root, duckdb_over, normalized
from pedalstats.plans import jobs
from pedalstats.plans.reference_sql import REFERENCE_SQL

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    result = getattr(jobs, name)(spark, data_dir)
    expected = duckdb_over(data_dir).execute(REFERENCE_SQL[name]).fetchall()
    got = result.collect()
    assert len(result.columns) == len(expected[0]) if expected else True
    assert normalized(got) == normalized(expected)
