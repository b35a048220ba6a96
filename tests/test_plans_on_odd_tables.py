"""Test the graph load, update and audit jobs on tables with many nulls, duplicate rows and duplicate keys."""

import os

import pytest

from edgeloom.plans import audits, moves, recovery, store_writes, table_imports
from tests.compare import assert_matches_sql
from tests.test_plans import JOBS_WITH_SQL

MODULES = {
    module.__name__ for module in (audits, moves, recovery, store_writes, table_imports)
}
JOBS = [(job, sql) for job, sql in JOBS_WITH_SQL if job.__module__ in MODULES]


@pytest.fixture(scope="module")
def tables_dir():
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("TEST_DATA_DIR has no folder odd")
    return data_dir


@pytest.mark.parametrize(
    "sql",
    [
        pytest.param(sql, marks=pytest.mark.job(run=job), id=job.__name__)
        for job, sql in JOBS
    ],
)
def test_job_output_matches_reference_sql(result, sql, tables_dir):
    assert_matches_sql(result, sql, tables_dir)
