"""Constraint and audit jobs against DuckDB expected-result SQL."""

import pytest

from tillroll.jobs import constraints as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.constraint_not_null, jobs.CONSTRAINT_NOT_NULL_SQL),
    (jobs.constraint_unique, jobs.CONSTRAINT_UNIQUE_SQL),
    (jobs.constraint_check, jobs.CONSTRAINT_CHECK_SQL),
    (jobs.constraint_foreign_key, jobs.CONSTRAINT_FOREIGN_KEY_SQL),
    (jobs.constraint_width, jobs.CONSTRAINT_WIDTH_SQL),
    (jobs.constraint_summary, jobs.CONSTRAINT_SUMMARY_SQL),
    (jobs.load_audit, jobs.LOAD_AUDIT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_constraint_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), duck(folder), sql)


def test_summary_has_fifteen_rows(spark, sf001):
    assert jobs.constraint_summary(spark, sf001).count() == 15
