"""Revenue at booked prices, and the merging of users who share an email."""

import datetime as dt
import decimal
from collections import defaultdict

import pandas as pd
import pytest

from tests import fixtures, sequential_model
from tests.oracle import assert_same, duck
from tillroll.jobs import upkeep
from tillroll.operators.duplicates import merge_users
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import Star, read_star

D, T = decimal.Decimal, dt.datetime


def booked_one_by_one(folder):
    """Monthly orders and revenue, with each order's price noted as its batch is applied."""
    frame = lambda name: pd.read_parquet(f"{folder}/{name}.parquet")
    model = sequential_model.Model(frame("store_products"), frame("store_users"), frame("store_orders"))
    feeds = [frame(name) for name in ("batch_products", "batch_users", "batch_orders")]
    prices = lambda: {p["product_id"]: p["price"] for p in model.products.values()}
    held = {key: o["product_id"] for key, o in model.orders.items()}
    booked = {key: prices().get(product) for key, product in held.items()}
    for batch in sorted(set().union(*(feed.batch_id for feed in feeds))):
        model.apply(*(sequential_model.records(feed[feed.batch_id == batch]) for feed in feeds))
        now = prices()
        for key, order in model.orders.items():
            if key not in held or held[key] != order["product_id"]:
                held[key], booked[key] = order["product_id"], now.get(order["product_id"])
    months, now = defaultdict(lambda: [0, D("0.00"), D("0.00")]), prices()
    for key, order in model.orders.items():
        if order["order_date"] is not None:
            month, units = months[order["order_date"].date().replace(day=1)], int(order["quantity"] or 0)
            month[0] += 1
            month[1] += units * (booked[key] or 0)
            month[2] += units * (now.get(order["product_id"]) or 0)
    return [(month, *values) for month, values in sorted(months.items())]


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_booked_revenue_equals_prices_noted_batch_by_batch(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert [tuple(r) for r in upkeep.booked_revenue(spark, folder).collect()] == booked_one_by_one(folder)


def test_later_prices_and_quantities_keep_the_booked_price(spark, tmp_path):
    # Made-up batches: the mouse goes from 25 to 30 to 40. Order 1 gets a new quantity, order 2 moves from the mug to the mouse,
    # and order 7 arrives between the two new prices.
    folder = fixtures.report_store(str(tmp_path), {
        "batch_products": [("prod-1", "Mouse", "Electronics", 30.0, 0, 1), ("prod-1", "Mouse", "Electronics", 40.0, 5, 2)],
        "batch_orders": [("order-1", "user-1", "prod-1", T(2025, 11, 5, 10), 3, 1, 1), ("order-2", "user-1", "prod-1", T(2025, 11, 20), 1, 2, 1),
                         ("order-7", "user-1", "prod-1", T(2025, 12, 2), 2, 3, 1), ("order-7", "user-1", "prod-1", T(2025, 12, 3), 2, 6, 2)]})
    found = {r.month: (r.orders, r.revenue_booked, r.revenue_current) for r in upkeep.booked_revenue(spark, folder).collect()}
    assert found == {dt.date(2025, 11, 1): (3, D("180.00"), D("280.00")),  # 3 x 25 + 1 x 30 + 3 x 25
                     dt.date(2025, 12, 1): (2, D("85.00"), D("120.00")),   # 1 x 25 + 2 x 30
                     dt.date(2026, 1, 1): (2, D("25.00"), D("25.00"))}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_merged_users_match_sql_and_lose_no_order(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(upkeep.merge_duplicate_users(spark, folder), duck(folder), upkeep.MERGE_DUPLICATE_USERS_SQL)
    star = read_star(spark, folder)
    merged = merge_users(star)[1]
    assert merged.orders.count() == star.orders.count()
    assert merge_users(merged)[0].isEmpty()


def test_orders_move_to_the_user_who_stays(spark):
    # A made-up store: three accounts of one customer, and four users without a usable email.
    day, noon = dt.date(2025, 1, 1), T(2025, 1, 2, 12)
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    emails = ["a@x.example", "A@x.example", "a@x.example", "a@x.example", None, None, "", " "]
    users = [(n, f"u{n}", "Al", email, day) for n, email in enumerate(emails, 1)]
    orders = [(n, f"o{n}", f"u{user}", "p1", user, 1, noon, 1) for n, user in enumerate([1, 3, 3, 2, 99], 1)]
    removed, star = merge_users(Star(make("store_products", []), make("store_users", users), make("store_orders", orders)))
    assert sorted(map(tuple, removed.collect())) == [(3, "u3", 1, "u1", 2), (4, "u4", 1, "u1", 0)]
    assert sorted(r.user_id for r in star.users.collect()) == [1, 2, 5, 6, 7, 8]
    assert sorted((r.order_id, r.user_id, r.source_user_id) for r in star.orders.collect()) == [
        (1, 1, "u1"), (2, 1, "u1"), (3, 1, "u1"), (4, 2, "u2"), (5, 99, "u99")]
