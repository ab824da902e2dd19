"""Tests for discovery of jobs that have an equivalent SQL statement."""

import pytest

from hustings.cli import find_jobs
from hustings.statements import STATEMENT_PATHS, load_statement

JOBS_WITH_SQL = {
    name: job for name, job in find_jobs().items() if name in STATEMENT_PATHS
}


def test_discovers_jobs_with_sql_statements():
    assert len(JOBS_WITH_SQL) > 50
