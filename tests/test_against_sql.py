"""Tests comparing each job's output with its DuckDB reference query, where one exists."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from laurelbeat.cli import discover_jobs
from tests.support import assert_same_rows, run_duckdb


def get_reference_sql(job) -> str | None:
    """Look up a job's SQL by its uppercased name in the sibling ``duckdb_sql`` module. Return None if absent."""
    module_name = job.__module__.replace(".queries", ".duckdb_sql")
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


CASES = [
    pytest.param(sql, marks=pytest.mark.job(name), id=name)
    for name, job in discover_jobs().items()
    if (sql := get_reference_sql(job))
]


@pytest.mark.parametrize("sql", CASES)
def test_job_matches_sql(result, folder, sql):
    assert_same_rows(result, run_duckdb(sql, folder))
