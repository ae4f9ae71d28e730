"""Quality-check jobs against DuckDB expected-result SQL."""

import pytest

from tillroll.jobs import quality as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.check_not_empty, jobs.CHECK_NOT_EMPTY_SQL),
    (jobs.check_unique, jobs.CHECK_UNIQUE_SQL),
    (jobs.check_ranges, jobs.CHECK_RANGES_SQL),
    (jobs.check_references, jobs.CHECK_REFERENCES_SQL),
    (jobs.quality_report, jobs.QUALITY_REPORT_SQL),
    (jobs.quality_gate, jobs.QUALITY_GATE_SQL),
    (jobs.email_conflicts, jobs.EMAIL_CONFLICTS_SQL),
    (jobs.cross_scope_references, jobs.CROSS_SCOPE_REFERENCES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), duck(folder), sql)
