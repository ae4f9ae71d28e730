"""Delete jobs against DuckDB expected-result SQL, and the effect on the published store."""

import pytest

from tillroll.jobs import loading as jobs
from tillroll.operators import deletes
from tillroll.sources.tables import read_star, read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.delete_users_cascade, jobs.DELETE_USERS_CASCADE_SQL),
                                     (jobs.delete_products_restrict, jobs.DELETE_PRODUCTS_RESTRICT_SQL)],
                         ids=["users", "products"])
def test_delete_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), duck(folder), sql)


def test_cascade_removes_orders_and_restrict_keeps_ordered_products(spark, sf001):
    star = read_star(spark, sf001)
    outcome, kept = deletes.erase_users(star, read_table(spark, sf001, "user_erasures"))
    gone = {r.user_id for r in outcome.collect() if r.user_id is not None}
    assert gone
    assert kept.users.where(kept.users.user_id.isin(list(gone))).count() == 0
    assert kept.orders.where(kept.orders.user_id.isin(list(gone))).count() == 0
    deleted = sum(r.orders_deleted for r in outcome.dropDuplicates(["user_id"]).collect())
    assert kept.orders.count() == star.orders.count() - deleted
    outcome, kept = deletes.retire_products(star, read_table(spark, sf001, "product_retirements"))
    rows = outcome.collect()
    blocked = {r.product_id for r in rows if r.outcome == "blocked"}
    deleted = {r.product_id for r in rows if r.outcome == "deleted"}
    ids = {r.product_id for r in kept.products.collect()}
    assert blocked <= ids and not (deleted & ids)
