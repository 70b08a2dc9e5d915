"""Each job with a SQL statement gives the same rows as that statement on the medium data set."""

from __future__ import annotations

import os

import pytest

from sellerlake.jobs import history, reports, runs, tables
from sellerlake.plans import sql
from tests.compare import assert_same, duck

JOBS = {}
for module in (tables, reports, runs, history):
    for name in sql.available():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.fixture(scope="module")
def con(medium):
    return duck(medium)


@pytest.fixture(scope="module")
def odd(data_root):
    """The small copy with NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd data set")
    return folder


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, medium, con, name):
    assert_same(JOBS[name](spark, medium), con, sql.statement(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_rows(spark, odd, odd_con, name):
    assert_same(JOBS[name](spark, odd), odd_con, sql.statement(name))


def test_every_statement_has_a_job():
    assert set(sql.available()) <= set(JOBS)
