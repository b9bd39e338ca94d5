"""Every job that has reference SQL returns the same rows as DuckDB does.

The SQL is written from the job's definition, independently of the Spark
plan, and runs over the same Parquet tables.
"""

from __future__ import annotations

import pytest

from requestlens import jobs
from requestlens.plans import sql
from tests.conftest import assert_same_rows, data_dir, duck

NAMES = [n for n in sql.available() if not n.startswith("stream_")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    df = getattr(jobs, name)(spark, tables)
    expected = duck(tables).sql(sql.reference_sql(name))
    assert df.columns == expected.columns, name
    assert_same_rows(df.collect(), expected.fetchall(), f"{name}@{folder}")
