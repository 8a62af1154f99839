"""Every job that has reference SQL returns the same rows as the SQL."""

from __future__ import annotations

import pytest

from yardline.plans import evaluation, modeling, quality_jobs, reports, sources_jobs, warehouse
from yardline.plans.oracle import reference_sql
from tests.support import assert_same, duck

MODULES = (warehouse, sources_jobs, quality_jobs, modeling, reports, evaluation)
SQL = reference_sql()


def job(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f):
            return f
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(job(name)(spark, sf001), duck(sf001), SQL[name])
