"""Each query that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables."""

from __future__ import annotations

import pathlib

import pytest

from tests.compare import duckdb_rows, norm_rows
from ticketyard.plans import changes, checks, load_jobs, report_jobs, reporting

SQL_DIR = pathlib.Path(__file__).resolve().parents[1] / "ticketyard" / "plans" / "sql"
MODULES = [reporting, checks, report_jobs, load_jobs, changes]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("sql_file", sorted(SQL_DIR.glob("*.sql")), ids=lambda p: p.stem)
def test_matches_reference_sql(spark, sf001, sql_file):
    expected = duckdb_rows(sql_file.read_text(), sf001)
    got = job(sql_file.stem)(spark, sf001).collect()
    assert len(got) == len(expected)
    assert norm_rows(got) == norm_rows(expected)
