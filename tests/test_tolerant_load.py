"""Loads that set bad records aside, and orders that wait, against a plain loader that takes one batch at a time."""

import datetime as dt

import pytest

from tests.sequential_model import conform_price
from tillroll.jobs import upkeep
from tillroll.plans.tolerant import load_with_waiting
from tillroll.session import new_work_folder
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.store import VersionedStore
from tillroll.sources.tables import Feeds, empty_star, read_feeds, read_star

RULES = ("invalid", "unknown_reference", "repeated", "email_taken")
NOON = dt.datetime(2025, 6, 2, 12)


def by_batch(frame, *columns):
    found = {}
    for row in frame.select("batch_id", "_seq", *columns).distinct().collect():
        found.setdefault(row[0], []).append(tuple(row[1:]))
    return found


def plain_load(star, feeds):
    """Counts per batch and feed, and what became of orders with an unknown user or product."""
    feeds = {"products": by_batch(feeds.products, "source_product_id", "name", "category", "price"),
             "users": by_batch(feeds.users, "source_user_id", "name", "email", "reg_date"),
             "orders": by_batch(feeds.orders, "source_order_id", "source_user_id", "source_product_id", "order_date", "quantity")}
    held = {"products": {r.source_product_id: (r.product_name, r.category, r.price) for r in star.products.collect()},
            "users": {r.source_user_id: (r.name, r.email, r.registration_date) for r in star.users.collect()},
            "orders": {r.source_order_id: (r.source_user_id, r.source_product_id, r.order_date, r.quantity) for r in star.orders.collect()}}
    counts, waits, stored_seq = {}, {}, {}
    for batch in sorted({b for feed in feeds.values() for b in feed}):
        for feed, batches in feeds.items():
            if batch not in batches:
                continue
            rules = dict.fromkeys(RULES, 0)
            left = []
            for seq, key, *values in batches[batch]:
                if feed == "products":
                    values[2] = conform_price(values[2])
                bad = None in (key, *values)
                if not bad:
                    bad = ((feed == "products" and (values[2] < 0 or len(values[0]) > 255 or len(values[1]) > 100))
                           or (feed == "users" and max(len(values[0]), len(values[1])) > 255) or (feed == "orders" and values[3] <= 0))
                lacks = [] if bad or feed != "orders" else [
                    n for n, table, ref in (("user", "users", values[0]), ("product", "products", values[1])) if ref not in held[table]]
                if bad:
                    rules["invalid"] += 1
                elif lacks:
                    rules["unknown_reference"] += 1
                    waits[seq] = [batch, key, "both" if len(lacks) == 2 else lacks[0], "waiting", None, values[0], values[1]]
                else:
                    left.append((seq, key, tuple(values)))
            newest = {key: seq for seq, key, _ in sorted(left)}
            rules["repeated"] = sum(newest[key] != seq for seq, key, _ in left)
            left = [r for r in left if newest[r[1]] == r[0]]
            if feed == "users":
                owners = {}
                for user, values in held["users"].items():
                    owners.setdefault(values[1], set()).add(user)
                last = {values[1]: seq for seq, _, values in sorted(left)}
                free = [r for r in left if last[r[2][1]] == r[0] and not owners.get(r[2][1], set()) - {r[1]}]
                rules["email_taken"], left = len(left) - len(free), free
            inserted = sum(key not in held[feed] for _, key, _ in left)
            changed = sum(key in held[feed] and held[feed][key] != values for _, key, values in left)
            held[feed].update({key: values for _, key, values in left})
            counts[batch, feed] = (len(batches[batch]), *rules.values(), inserted, changed)
            if feed == "orders":
                stored_seq.update({key: seq for seq, key, _ in left})
        ready = {seq: w for seq, w in waits.items() if w[3] == "waiting" and w[5] in held["users"] and w[6] in held["products"]}
        for seq, wait in sorted(ready.items(), reverse=True):
            wait[3], wait[4] = ("superseded" if stored_seq.get(wait[1], -1) > seq else "stored"), batch
            stored_seq[wait[1]] = max(seq, stored_seq.get(wait[1], -1))
    return counts, {seq: tuple(w[:5]) for seq, w in waits.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_tolerant_loads_equal_a_plain_loader(spark, request, folder):
    folder = request.getfixturevalue(folder)
    counts, waits = plain_load(read_star(spark, folder), read_feeds(spark, folder))
    got = {(r[0], r[1]): tuple(r[2:]) for r in upkeep.quarantine_and_load(spark, folder).collect()}
    assert got == counts
    assert {r[0]: tuple(r[1:]) for r in upkeep.load_waiting_orders(spark, folder).collect()} == waits


def made_up_feeds(spark, products=(), users=(), orders=()):
    def feed(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])
    return Feeds(feed("batch_products", products), feed("batch_users", users), feed("batch_orders", orders))


def test_orders_wait_for_a_later_run(spark):
    columns = {name: SCHEMAS[f"batch_{name}"].fieldNames() for name in ("products", "users", "orders")}

    def row(feed, /, **values):
        return tuple(values[c] for c in columns[feed])

    def order(seq, batch, key, user, quantity=1):
        return row("orders", _seq=seq, batch_id=batch, source_order_id=key, source_user_id=user, source_product_id="p",
                   order_date=NOON, quantity=quantity)

    def user(seq, batch, key):
        return row("users", _seq=seq, batch_id=batch, source_user_id=key, name=key, email=f"{key}@example.com", reg_date=NOON.date())

    store = VersionedStore(spark, new_work_folder(spark, "test"))
    product = row("products", _seq=1, batch_id=1, source_product_id="p", name="pen", category="desk", price=2.0)
    # "a" waits for user v; of "b", an early record waits while a later one, by a known user, is stored.
    first = made_up_feeds(spark, [product], [user(1, 1, "u")], [order(1, 1, "a", "v"), order(2, 1, "b", "v"), order(3, 1, "b", "u", 5)])
    result = load_with_waiting(spark, store, empty_star(spark), first)
    assert sorted(tuple(r) for r in result.collect()) == [(1, 1, "a", "user", "waiting", None), (2, 1, "b", "user", "waiting", None)]
    second = load_with_waiting(spark, store, empty_star(spark), made_up_feeds(spark, users=[user(2, 2, "v")]))
    assert sorted(tuple(r) for r in second.collect()) == [(1, 1, "a", "user", "stored", 2), (2, 1, "b", "user", "superseded", 2)]
    assert sorted((r.source_order_id, r.source_user_id, r.quantity) for r in store.read().orders.collect()) == [("a", "v", 1), ("b", "u", 5)]
