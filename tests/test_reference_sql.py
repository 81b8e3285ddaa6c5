"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck
from tillroll import jobs
from tillroll.plans.reference_sql import available, reference_sql

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_folder, name):
    con = duck(small_folder)
    problem = diff(getattr(jobs, name)(spark, small_folder), con, reference_sql(name))
    assert not problem, problem


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_folder, name):
    con = duck(odd_folder)
    problem = diff(getattr(jobs, name)(spark, odd_folder), con, reference_sql(name))
    assert not problem, problem
