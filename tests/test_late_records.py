"""Loads that are stopped, resumed or fed late, on small made-up batches."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from tests.fixtures import SCHEMAS
from tillroll.jobs import loading
from tillroll.plans import store_jobs
from tillroll.sources.store import VersionedStore
from tillroll.sources.tables import Feeds, Star, empty_star, read_feeds
from tillroll.streaming.load import run_stream_load

WHEN = dt.datetime(2025, 3, 1, 10, 0, 0, 123456)
FEEDS = {
    "batch_products": [("prod-1", "Mug", "Kitchen", 5.0, 0, 1), ("prod-2", "Mat", "Sports", 7.0, 1, 2)],
    "batch_users": [("user-1", "Ann", "a@example.com", dt.date(2025, 1, 1), 0, 1), ("user-2", "Bo", "b@example.com", dt.date(2025, 1, 2), 1, 2)],
    "batch_orders": [("order-1", "user-1", "prod-1", WHEN, 1, 0, 1), ("order-2", "user-1", "prod-1", WHEN, 2, 1, 1),
                     ("order-3", "user-2", "prod-2", WHEN, 3, 2, 2)],
}


def put(folder, name, part, rows):
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    schema = SCHEMAS[name]
    table = pa.Table.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
    pq.write_table(table, f"{folder}/{name}.parquet/part-{part}.parquet")


def test_a_batch_waits_for_its_late_record(spark, tmp_path):
    folder, root = str(tmp_path / "feeds"), str(tmp_path / "out")
    for name, rows in FEEDS.items():
        put(folder, name, 0, [r for r in rows if r[0] != "order-2"])
    early = run_stream_load(spark, folder, root, empty_star(spark), gated=False, ended=False)
    assert early.decided() == {}
    put(folder, "batch_orders", 1, FEEDS["batch_orders"][1:2])
    late = run_stream_load(spark, folder, root, empty_star(spark), gated=False, ended=True)
    orders = {r.source_order_id: r.order_date for r in late.store.read().orders.collect()}
    assert orders == {"order-1": WHEN, "order-2": WHEN, "order-3": WHEN}


def test_resuming_keeps_erased_users_erased(spark, tmp_path):
    folder = str(tmp_path / "feeds")
    for name, rows in FEEDS.items():
        put(folder, name, 0, rows)
    feeds = read_feeds(spark, folder)
    first = Feeds(*(f.where("batch_id = 1") for f in (feeds.products, feeds.users, feeds.orders)))
    store = VersionedStore(spark, str(tmp_path / "store"))
    store_jobs.resume_load(spark, store, empty_star(spark), first)
    star, marks = store.read(), store.marks()
    store.write(Star(star.products, star.users.where("false"), star.orders.where("false")), marks)
    results = store_jobs.resume_load(spark, store, empty_star(spark), feeds)
    assert sorted(r.batch_id for r in results.collect()) == [1, 2]
    users = store.read().users.collect()
    assert [(u.source_user_id, u.user_id) for u in users] == [("user-2", 2)]


def test_missing_tables_are_created_empty(spark, sf0001, tmp_path):
    for name in ("store_users", "store_orders"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    counts = {r.table_name: r.row_count for r in loading.init_store(spark, str(tmp_path)).collect()}
    assert counts["store_products"] == 0 and counts["store_users"] > 0 and counts["store_orders"] > 0
    assert {r.row_count for r in loading.init_store_reset(spark, sf0001).collect()} == {0}
