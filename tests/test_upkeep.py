"""Change sets, cleaning, erasure, restatement, reload and replay on hand-made stores with results worked out by hand."""

import copy
import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tests import fixtures, sequential_model
from tillroll.jobs import loading, upkeep
from tillroll.operators.changes import apply_changes, change_set
from tillroll.operators.cleaning import split_star
from tillroll.operators.constraints import constraint_summary
from tillroll.plans import erasure, pipeline
from tillroll.plans.load import load_batches
from tillroll.session import new_work_folder
from tillroll.sources.schemas import SCHEMAS, STORE_TABLES
from tillroll.sources.store import VersionedStore, store_marks
from tillroll.sources.tables import Feeds, Star, read_feeds, read_star

D, T = decimal.Decimal, dt.datetime
DAY, NOON = dt.date(2025, 6, 1), dt.datetime(2025, 6, 2, 12)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def new_store(spark, star=None):
    store = VersionedStore(spark, new_work_folder(spark, "test"))
    if star is not None:
        store.write(star, store_marks(star))
    return store


@pytest.fixture(scope="module")
def changing(tmp_path_factory):
    return fixtures.report_store(str(tmp_path_factory.mktemp("changing")), fixtures.CHANGING_BATCH)


def test_store_changes_lists_new_and_differing_rows(spark, changing):
    assert rows(upkeep.store_changes(spark, changing)) == sorted([
        ("store_products", 1, "updated", ["price"]),
        ("store_users", 4, "updated", ["name"]), ("store_users", 5, "inserted", []),
        ("store_orders", 6, "updated", ["order_date", "quantity"]),
        ("store_orders", 7, "inserted", []), ("store_orders", 8, "inserted", [])], key=repr)


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_a_second_store_follows_by_its_changes(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    star, feeds = read_star(spark, folder), read_feeds(spark, folder)
    after = load_batches(spark, star, feeds, gated=False).star
    followed = apply_changes(star, change_set(star, after))
    for name in STORE_TABLES:
        columns = SCHEMAS[name].fieldNames()
        assert rows(followed.table(name).select(*columns)) == rows(after.table(name).select(*columns))


def dirty_star(spark):
    """A made-up store in which every constraint is broken, some of them only through other rows that go."""
    users = [(1, "u1", "Al", "a@x.example", DAY), (2, "u2", "Bo", "a@x.example", DAY), (3, "u3", None, "c@x.example", DAY),
             (4, "u4", "Di", "c@x.example", DAY), (5, "u5", "x" * 256, None, DAY), (6, "u6", "Fe", "A@x.example", DAY)]
    products = [(1, "p1", "Lamp", "Home", D("-1.00")), (2, "p2", "Mug", "Home", D("0.00")), (3, "p3", "Mat", "h" * 101, D("2.00"))]
    orders = [(1, "o1", "u1", "p2", 1, 2, NOON, 1), (2, "o2", "u2", "p2", 2, 2, NOON, 1), (3, "o3", "u1", "p1", 1, 1, NOON, 0),
              (4, "o1", "u4", "p2", 4, 2, NOON, 3), (5, "o2", "u4", "p2", 4, 2, NOON, 1), (6, "o6", "u1", "p2", None, 2, NOON, 1),
              (7, "o7", "u9", "p2", 99, 2, NOON, 1), (8, "o8", "u1", "p2", 1, 2, None, 1)]
    make = lambda name, values: spark.createDataFrame(values, SCHEMAS[name])
    return Star(make("store_products", products), make("store_users", users), make("store_orders", orders))


def test_clean_store_keeps_what_breaks_nothing(spark):
    star = dirty_star(spark)
    kept, broken = split_star(star)
    found = {(name, r[0], *r.broken) for name, table in broken.items() for r in table.collect()}
    assert found == {
        ("store_users", 2, "unique"), ("store_users", 3, "not_null"), ("store_users", 5, "not_null", "width"),
        ("store_products", 1, "check"), ("store_products", 3, "width"),
        ("store_orders", 2, "foreign_key"), ("store_orders", 3, "check", "foreign_key"), ("store_orders", 4, "unique"),
        ("store_orders", 6, "not_null"), ("store_orders", 7, "foreign_key"), ("store_orders", 8, "not_null")}
    assert {r.violations for r in constraint_summary(kept).collect()} == {0}
    for name in STORE_TABLES:
        assert rows(kept.table(name).unionByName(broken[name].drop("broken"))) == rows(star.table(name).select(*kept.table(name).columns))


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_cleaned_tables_break_no_constraint(spark, request, folder_name):
    star = read_star(spark, request.getfixturevalue(folder_name))
    kept, broken = split_star(star)
    assert {r.violations for r in constraint_summary(kept).collect()} == {0}
    for name in STORE_TABLES:
        assert kept.table(name).count() + broken[name].count() == star.table(name).count()


def test_erased_users_stay_away(spark, tmp_path):
    # Made-up batches: the first sends an erased user again, the second holds nothing but that user.
    batches = {
        "batch_products": [("prod-1", "Mouse", "Electronics", 25.0, 0, 1)],
        "batch_users": [("user-4", "Di", "u4@example.com", DAY, 1, 1), ("user-9", "Flo", "u9@example.com", DAY, 2, 1),
                        (" user-4", "Di2", "u42@example.com", DAY, 3, 1), ("user-4", "Di", "u4@example.com", DAY, 9, 2)],
        "batch_orders": [("order-20", "user-4", "prod-1", NOON, 1, 4, 1), ("order-21", "user-9", "prod-1", NOON, 1, 5, 1),
                         ("order-22", "user-4", "prod-1", NOON, 1, 10, 2), ("order-22", "user-4", "prod-1", NOON, 1, 10, 2)]}
    folder = fixtures.report_store(str(tmp_path), batches)
    ask = lambda *ids: spark.createDataFrame([(i, u, NOON, None) for i, u in enumerate(ids)], SCHEMAS["user_erasures"])
    store, star, feeds = new_store(spark), read_star(spark, folder), read_feeds(spark, folder)
    empty = ["users_not_empty", "valid_batch_sizes", "products_not_empty", "orders_not_empty"]
    assert rows(erasure.erase_and_load(spark, store, star, ask("user-4", "user-77"), feeds)) == [
        (1, 1, 1, True, True, [], 2, 0, 1, 0), (2, 1, 2, False, False, empty, 0, 0, 0, 0)]
    after = store.read()
    # User 4 and the orders 5 and 6 are gone, and nobody gets these keys again.
    assert sorted((r.user_id, r.source_user_id) for r in after.users.collect()) == [
        (1, "user-1"), (2, "user-2"), (3, "user-3"), (5, "user-9"), (6, " user-4")]
    assert sorted(r.order_id for r in after.orders.collect()) == [1, 2, 3, 4, 7]
    # A later load of the same store still knows whom it must not take.
    assert rows(erasure.erase_and_load(spark, store, star, ask(), feeds))[0][1:3] == (1, 1)
    assert "user-4" not in {r.source_user_id for r in store.read().users.collect()}


def test_revenue_restatement_adds_up(spark, changing):
    money = lambda *values: tuple(D(v).quantize(D("0.01")) for v in values)
    # The mouse costs 30 instead of 25, and order 6 moves from December to February with one unit more.
    assert rows(upkeep.revenue_restatement(spark, changing)) == [
        (dt.date(2025, 11, 1), *money("137.5", "162.5", 0, 25, 0)), (dt.date(2025, 12, 1), *money(25, 0, 0, 5, -30)),
        (dt.date(2026, 1, 1), *money(25, 25, 0, 0, 0)), (dt.date(2026, 2, 1), *money(0, 140, 80, 0, 60))]


def test_reload_reports_on_the_new_store_alone(spark, tmp_path):
    folder = fixtures.report_store(str(tmp_path), fixtures.cascade_batches())
    found = {(r.report, r.item, r.measure): r.value for r in upkeep.reload_and_report(spark, folder).collect()}
    quality = {k: v for k, v in found.items() if k[0] == "quality"}
    assert len(quality) == 44
    assert {k[1:] for k, v in quality.items() if v == "FAIL"} == {("2", "valid_prices"), ("4", "valid_user_refs")}
    # Batches 1 and 3 are applied: one lamp for 10 and two chairs for 20 each.
    assert {k: v for k, v in found.items() if k[0] != "quality"} == {
        ("sales", "all", "total_orders"): "2", ("sales", "all", "active_customers"): "2",
        ("sales", "all", "total_revenue"): "50.00", ("sales", "all", "average_order_value"): "25.00",
        **{("ltv", user, measure): value for user, values in {
            "1": ("Al", "a@x.example", "1", "1", "10.00", "2"), "2": ("Cai", "b@x.example", "1", "2", "40.00", "1")}.items()
           for measure, value in zip(("name", "email", "total_orders", "total_items_bought", "lifetime_value_ltv", "customer_rank"), values)},
        ("cohort", "2025-06-01/0", "cohort_size"): "2", ("cohort", "2025-06-01/0", "active_users"): "2",
        ("cohort", "2025-06-01/0", "retention_rate_pct"): "100.00",
        ("category", "Home", "units_sold"): "3", ("category", "Home", "revenue"): "50.00"}


def test_a_failed_reload_leaves_the_store_as_it_was(spark, tmp_path):
    folder = fixtures.report_store(str(tmp_path), fixtures.cascade_batches())
    star, feeds = read_star(spark, folder), read_feeds(spark, folder)
    store = new_store(spark, star)
    with pytest.raises(KeyError, match="no report named profit"):
        pipeline.reload_and_report(spark, store, feeds, ["sales", "profit"])
    # A made-up fault: the dates of all orders can't be read.
    faulty = feeds.orders.withColumn("order_date", F.raise_error(F.concat(F.lit("bad date "), "source_order_id")).cast("timestamp_ntz"))
    with pytest.raises(Exception, match="bad date"):
        pipeline.reload_and_report(spark, store, Feeds(feeds.products, feeds.users, faulty))
    assert store.versions() == [1] and rows(store.read().orders) == rows(star.orders)


# Made-up batches: the second gives the lamp a new price and Al a new email, and the third gives Al's old email to Bea.
REPLAYED = {
    "batch_products": [("prod-A", "Lamp", "Home", 10.0, 0, 1), ("prod-A", "Lamp", "Home", 12.0, 1, 2), ("prod-A", "Lamp", "Home", 12.0, 2, 3),
                       ("prod-A", "Lamp", "Home", 15.0, 3, 4)],
    "batch_users": [("user-A", "Al", "a@x.example", DAY, 0, 1), ("user-A", "Al", "new@x.example", DAY, 1, 2),
                    ("user-B", "Bea", "a@x.example", DAY, 2, 3), ("user-B", "Bea", "a@x.example", DAY, 3, 4)],
    "batch_orders": [("o-1", "user-A", "prod-A", NOON, 1, 0, 1), ("o-1", "user-A", "prod-A", NOON, 2, 1, 2),
                     ("o-3", "user-B", "prod-A", NOON, 1, 2, 3), ("o-1", "user-B", "prod-A", NOON, 5, 3, 4)]}


def replays_one_by_one(folder):
    """Each applied batch again on a copy of the final store, record at a time."""
    results, model = sequential_model.run(folder, gated=True)
    read = lambda name: sequential_model.pd.read_parquet(f"{folder}/{name}.parquet")
    feeds = [read(name) for name in ("batch_products", "batch_users", "batch_orders")]
    out = []
    for batch in (r[0] for r in results if r[2]):
        again = copy.deepcopy(model)
        again.apply(*(sequential_model.records(feed[feed.batch_id == batch]) for feed in feeds))
        for name, before, after in (("store_products", model.products, again.products), ("store_users", model.users, again.users),
                                    ("store_orders", model.orders, again.orders)):
            changed = sum(before[key] != after[key] for key in before)
            out.append((batch, name, len(before), len(after), len(after) - len(before), changed))
    return sorted(out, key=repr)


def test_replays_restore_old_values_unless_that_breaks_a_constraint(spark, tmp_path):
    folder = fixtures.write(str(tmp_path), REPLAYED)
    found = rows(loading.replay_batch_load(spark, folder))
    assert found == replays_one_by_one(folder)
    changed = {(r[0], r[1]): r[5] for r in found}
    assert [changed[b, "store_products"] for b in (1, 2, 3, 4)] == [0, 1, 1, 0]  # batch 1 is refused: Bea has Al's old email


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_replays_equal_those_of_single_batches(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert rows(loading.replay_batch_load(spark, folder)) == replays_one_by_one(folder)


def test_reset_preview_tells_what_a_rebuild_loses(spark, tmp_path):
    # Made-up batch: it knows the mouse at its price and Ann under another name, and brings one user, product and order.
    batches = {"batch_products": [("prod-1", "Mouse", "Electronics", 25.0, 0, 1), ("prod-9", "Pan", "Kitchen", 9.0, 1, 1)],
               "batch_users": [("user-1", "Anna", "u1@example.com", dt.date(2025, 11, 5), 2, 1), ("user-9", "Flo", "u9@example.com", DAY, 3, 1)],
               "batch_orders": [("order-1", "user-1", "prod-1", T(2025, 11, 5, 10), 2, 4, 1), ("order-4", "user-1", "prod-1", NOON, 3, 5, 1),
                                ("order-9", "user-9", "prod-9", NOON, 1, 6, 1)]}
    folder = fixtures.report_store(str(tmp_path), batches)
    # table_name, rows_now, rows_reloaded, lost, altered, same, added
    assert rows(upkeep.reset_preview(spark, folder)) == [
        ("store_orders", 6, 3, 4, 1, 1, 1), ("store_products", 3, 2, 2, 0, 1, 1), ("store_users", 4, 2, 3, 1, 0, 1)]
