"""Merge jobs (every record applied, nothing refused) against the record-at-a-time model."""

import datetime as dt

import pandas as pd
import pytest

from tillroll.jobs import merging as jobs
from tests import sequential_model
from tests.oracle import assert_same, duck


def _ts(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    _, model = sequential_model.run(folder, gated=False, enforce=False)
    return folder, model


def test_upsert_products(spark, case):
    folder, model = case
    got = {r.source_product_id: (r.product_id, r.product_name, r.category, r.price)
           for r in jobs.upsert_products(spark, folder).collect()}
    assert got == {k: (v["product_id"], v["product_name"], v["category"], v["price"])
                   for k, v in model.products.items()}


def test_upsert_users(spark, case):
    folder, model = case
    got = {r.source_user_id: (r.user_id, r.name, r.email, r.registration_date)
           for r in jobs.upsert_users(spark, folder).collect()}
    assert got == {k: (v["user_id"], v["name"], v["email"], v["registration_date"])
                   for k, v in model.users.items()}


def test_upsert_orders(spark, case):
    folder, model = case
    got = {r.source_order_id: tuple(r)[0:1] + tuple(r)[2:] for r in jobs.upsert_orders(spark, folder).collect()}
    want = {k: (v["order_id"], v["source_user_id"], v["source_product_id"], v["user_id"],
                v["product_id"], _ts(v["order_date"]), v["quantity"]) for k, v in model.orders.items()}
    assert got == want


def test_resolve_and_reject(spark, case):
    folder, model = case
    got = sorted(tuple(r) for r in jobs.resolve_order_keys(spark, folder).collect())
    want = sorted(tuple(_ts(x) for x in r) for r in model.resolved)
    assert got == want
    got_rej = sorted(tuple(r) for r in jobs.rejected_orders(spark, folder).collect())
    assert got_rej == sorted(model.rejected)


def test_assign_surrogate_keys(spark, case):
    folder, model = case
    got = sorted(tuple(r) for r in jobs.assign_surrogate_keys(spark, folder).collect())
    assert got == sorted(model.new_keys)


@pytest.mark.parametrize("job,sql", [(jobs.conform_products, jobs.CONFORM_PRODUCTS_SQL),
                                     (jobs.conform_users, jobs.CONFORM_USERS_SQL),
                                     (jobs.conform_orders, jobs.CONFORM_ORDERS_SQL)])
def test_conform_matches_sql(spark, case, job, sql):
    folder, _ = case
    assert_same(job(spark, folder), duck(folder), sql)


def test_touched_months_counts_every_insert(spark, case):
    folder, model = case
    months = jobs.touched_months(spark, folder).collect()
    inserted = sum(r.inserted for r in months)
    assert inserted == sum(1 for k in model.new_keys if k[0] == "store_orders")
    assert all(r.inserted + r.changed_in + r.changed_out > 0 for r in months)
