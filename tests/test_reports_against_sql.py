"""Each report with a SQL statement of its result matches DuckDB on the test tables."""

from __future__ import annotations

import pytest

from tests.compare import diff, duckdb_rows
from tests.conftest import data_dir, scales
from tradeload.plans import reports
from tradeload.plans.sql import oracle_queries

QUERIES = oracle_queries()


@pytest.mark.parametrize("scale", scales())
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(reports, name)(spark, folder)
    got = df.collect()
    expected = duckdb_rows(folder, QUERIES[name])
    assert len(df.columns) == len(expected[0]) if expected else True
    problem = diff(got, expected)
    assert not problem, problem
