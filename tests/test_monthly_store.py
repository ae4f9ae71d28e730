"""A store that writes only altered months, against a loader that applies records one at a time."""

import datetime as dt
import decimal
from collections import Counter

import pandas as pd
import pytest

from tests import sequential_model
from tillroll.operators.deletes import erase_users, retire_products
from tillroll.plans import monthly
from tillroll.session import new_work_folder
from tillroll.sources.monthly_store import MonthlyStore
from tillroll.sources.schemas import SCHEMAS, STORE_TABLES
from tillroll.sources.store import store_marks
from tillroll.sources.tables import Feeds, Star, read_feeds, read_star, read_table

T, DAY = dt.datetime, dt.date(2025, 1, 1)


def begun(spark, star):
    store = MonthlyStore(spark, new_work_folder(spark, "test-monthly"))
    store.begin(star, store_marks(star))
    return store


def by_part(products, users, orders):
    """Rows of each part, as plain tuples in the order of the declared columns."""
    parts = {}
    for name, rows in (("store_products", products), ("store_users", users), ("store_orders", orders)):
        for row in rows:
            values = tuple(row[c] for c in SCHEMAS[name].fieldNames())
            values = tuple(v.to_pydatetime() if isinstance(v, pd.Timestamp) else v for v in values)
            date = row["order_date"] if name == "store_orders" else None
            parts.setdefault((name, date and dt.date(date.year, date.month, 1)), Counter())[values] += 1
    return parts


def of_star(star):
    return by_part(*([r.asDict() for r in star.table(t).collect()] for t in ("store_products", "store_users", "store_orders")))


def differing(before, after):
    return {part: sum(after.get(part, Counter()).values()) for part in before.keys() | after.keys() if before.get(part) != after.get(part)}


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_each_batch_writes_the_parts_it_alters(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    frame = lambda name: pd.read_parquet(f"{folder}/{name}.parquet")
    model = sequential_model.Model(frame("store_products"), frame("store_users"), frame("store_orders"))
    feeds = [frame(name) for name in ("batch_products", "batch_users", "batch_orders")]
    state = lambda: by_part(model.products.values(), model.users.values(), model.orders.values())
    expected, whole = [], [state()]
    for batch in sorted(set().union(*(feed.batch_id for feed in feeds))):
        model.apply(*(sequential_model.records(feed[feed.batch_id == batch]) for feed in feeds))
        if changed := differing(whole[-1], state()):
            whole.append(state())
            expected += [(len(whole) - 1, batch, name, month, rows) for (name, month), rows in changed.items()]
    store = begun(spark, read_star(spark, folder))
    monthly.load_by_month(spark, store, read_feeds(spark, folder))
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(monthly.written_parts(spark, store).collect()) == order(expected)
    for version, parts in enumerate(whole):
        assert of_star(store.read(version)) == parts
    assert store.marks() == {"store_products": model.marks["p"], "store_users": model.marks["u"], "store_orders": model.marks["o"]}

    for delete, name in ((erase_users, "user_erasures"), (retire_products, "product_retirements")):
        before, version = store.read(), store.versions()[-1]
        requests = read_table(spark, folder, name)
        kept = of_star(delete(before, requests)[1])
        changed = differing(of_star(before), kept)
        monthly.delete_by_month(store, delete, requests)
        assert of_star(store.read()) == kept
        made = monthly.written_parts(spark, store).where(f"version > {version}").collect()
        assert {(r.table_name, r.month): r.part_rows for r in made} == changed


@pytest.fixture
def small(spark):
    """A made-up store with orders in two months and one without a date."""
    orders = [(1, "o1", "u1", "p1", 1, 1, T(2025, 1, 31, 23), 1), (2, "o2", "u1", "p1", 1, 1, T(2025, 2, 1), 2),
              (3, "o3", "u2", "p1", 2, 1, None, 1)]
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    return begun(spark, Star(make("store_products", [(1, "p1", "Mug", "Home", decimal.Decimal("2.00")), (2, "p2", "Mat", "Home", decimal.Decimal("3.00"))]),
                             make("store_users", [(1, "u1", "Al", "a@x.example", DAY), (2, "u2", "Bo", "b@x.example", DAY)]),
                             make("store_orders", orders)))


def feeds_of(spark, *orders):
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    return Feeds(make("batch_products", []), make("batch_users", []), make("batch_orders", list(orders)))


def places(spark, store):
    return sorted(((r.version, r.batch_id, r.table_name, r.month, r.part_rows) for r in monthly.written_parts(spark, store).collect()), key=repr)


def test_a_moved_order_alters_both_months(spark, small):
    monthly.load_by_month(spark, small, feeds_of(spark, ("o1", "u1", "p1", T(2025, 3, 5), 1, 1, 7), ("o2", "u1", "p1", T(2025, 2, 1), 2, 2, 8),
                                                 ("o4", "u2", "p1", T(2025, 2, 9), 1, 3, 9)))
    # Batch 8 sends a row as it is stored, so it makes no version.
    assert places(spark, small) == [(1, 7, "store_orders", dt.date(2025, 1, 1), 0), (1, 7, "store_orders", dt.date(2025, 3, 1), 1),
                                    (2, 9, "store_orders", dt.date(2025, 2, 1), 2)]
    assert [small.read(v).orders.count() for v in small.versions()] == [3, 3, 4]
    assert [r.order_id for r in small.read(since=dt.date(2025, 3, 1)).orders.collect()] == [1]


def test_a_retired_product_writes_no_orders_and_its_key_stays_used(spark, small):
    asked = spark.createDataFrame([(1, "p2", T(2025, 5, 1), None), (2, "p1", T(2025, 5, 1), None)], SCHEMAS["product_retirements"])
    outcome = monthly.delete_by_month(small, retire_products, asked)
    assert {r.source_product_id: r.outcome for r in outcome.collect()} == {"p2": "deleted", "p1": "blocked"}
    assert places(spark, small) == [(1, None, "store_products", None, 1)]
    assert small.marks()["store_products"] == 2


def test_a_version_without_its_marker_is_not_read(spark, small):
    left_behind = small.read().users.selectExpr("*", "1L AS version", "'whole' AS part")
    left_behind.write.mode("append").partitionBy("version", "part").parquet(f"{small.root}/store_users")
    assert small.versions() == [0] and small.read().users.count() == 2
    monthly.load_by_month(spark, small, feeds_of(spark, ("o1", "u1", "p1", T(2025, 1, 5), 1, 1, 7)))
    assert small.versions() == [0, 2] and all(small.read().table(t).count() == n for t, n in zip(STORE_TABLES, (2, 2, 3), strict=True))


def test_a_version_holds_only_the_rows_it_alters(spark, small):
    monthly.load_by_month(spark, small, feeds_of(spark, ("o4", "u2", "p1", T(2025, 2, 9), 1, 1, 7), ("o1", "u1", "p1", T(2025, 3, 5), 1, 2, 8)))
    held = spark.read.option("basePath", f"{small.root}/store_orders").parquet(*small.folders("store_orders")).where("since > 0")
    assert sorted((r.since, r.source_order_id, str(r.part), r.gone) for r in held.collect()) == [
        (1, "o4", "2025-02-01", False), (2, "o1", "2025-01-01", True), (2, "o1", "2025-03-01", False)]
