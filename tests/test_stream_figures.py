"""Batches that are complete together: one pass, yet a version and sales figures for each."""

import datetime as dt
from decimal import Decimal

from tillroll.operators.dashboard import monthly_trend
from tillroll.operators.reports import sales_kpis
from tillroll.operators.running import figures_by_month, monthly_trend_over_time, sales_kpis_over_time
from tillroll.plans.load import load_batches
from tillroll.plans.monthly import publish_batches, written_states
from tillroll.session import new_work_folder
from tillroll.sources.monthly_store import MonthlyStore
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.store import store_marks
from tillroll.sources.tables import Feeds, Star, empty_star, read_star
from tillroll.streaming import load as streaming

T, DAY = dt.datetime, dt.date(2025, 1, 1)


def assert_figures(spark, store, applied, kpis, trend):
    kpis, trend = kpis.collect(), trend.collect()
    assert len(store.versions()) == len(applied) + 1
    for version, batch in enumerate(applied, 1):
        star = store.read(version)
        assert [tuple(r)[1:] for r in kpis if r.batch_id == batch] == [tuple(r) for r in sales_kpis(star.orders, star.products).collect()]
        assert sorted(tuple(r)[1:] for r in trend if r.batch_id == batch) == [tuple(r) for r in monthly_trend(star.orders, star.products).collect()]


def test_batches_of_a_stream_are_loaded_together(spark, sf001, tmp_path, monkeypatch):
    loads, load_batches = [], streaming.load_batches
    monkeypatch.setattr(streaming, "load_batches", lambda *args, **more: loads.append(1) or load_batches(*args, **more))
    loader = streaming.run_stream_load(spark, sf001, str(tmp_path / "stream"), read_star(spark, sf001), gated=False)
    applied = sorted(b for b, row in loader.decided().items() if row[2])
    assert len(loads) < len(loader.decided()) and applied
    assert_figures(spark, loader.store, applied, *(spark.read.parquet(*loader.store.folders(name)) for name in ("sales_kpis", "monthly_trend")))


def test_a_backlog_is_loaded_once_with_its_last_batch(spark, tmp_path, monkeypatch):
    """Made-up feeds of two batches that have all arrived: the second is complete only because the feeds have ended."""
    rows = {"batch_products": [("p1", "Mug", "Home", 5.0, 0, 1), ("p2", "Mat", "Home", 3.0, 1, 2)],
            "batch_users": [("u1", "Al", "a@x.example", DAY, 0, 1), ("u2", "Bo", "b@x.example", DAY, 1, 2)],
            "batch_orders": [("o1", "u1", "p1", T(2025, 3, 5), 4, 0, 1), ("o2", "u2", "p2", T(2025, 3, 6), 1, 1, 2)]}
    for name, records in rows.items():
        spark.createDataFrame(records, SCHEMAS[name]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    loads, load_batches = [], streaming.load_batches
    monkeypatch.setattr(streaming, "load_batches", lambda *args, **more: loads.append(1) or load_batches(*args, **more))
    loader = streaming.run_stream_load(spark, str(tmp_path), str(tmp_path / "stream"), empty_star(spark), gated=True)
    assert sorted(b for b, row in loader.decided().items() if row[2]) == [1, 2] and len(loader.store.versions()) == 3
    assert len(loads) == 1


def test_figures_when_orders_move_and_prices_change(spark):
    """A made-up store with an undated order, one of a missing product and one without a price."""
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    star = Star(make("store_products", [(1, "p1", "Mug", "Home", Decimal("2.00")), (2, "p2", "Mat", "Home", None)]),
                make("store_users", [(1, "u1", "Al", "a@x.example", DAY), (2, "u2", "Bo", "b@x.example", DAY)]),
                make("store_orders", [(1, "o1", "u1", "p1", 1, 1, T(2025, 1, 31), 1), (2, "o2", "u2", "p2", 2, 2, T(2025, 2, 1), 2),
                                      (3, "o3", "u2", "p1", 2, 1, None, 1), (4, "o4", "u1", "p9", 1, 9, T(2025, 4, 1), 1)]))
    feeds = Feeds(make("batch_products", [("p1", "Mug", "Home", 5.0, 0, 2), ("p2", "Mat", "Home", 3.0, 1, 4)]), make("batch_users", []),
                  make("batch_orders", [("o1", "u2", "p1", T(2025, 3, 5), 4, 0, 1), ("o3", "u1", "p1", T(2025, 3, 6), 1, 1, 3),
                                        ("o3", "u1", "p1", T(2025, 3, 6), 1, 2, 5)]))
    store = MonthlyStore(spark, new_work_folder(spark, "test-figures"))
    store.begin(star, store_marks(star))
    loaded = load_batches(spark, star, feeds, gated=False)
    assert loaded.applied == [1, 2, 3, 4, 5]
    states = written_states(star, feeds, loaded)
    publish_batches(store, loaded.marks, states, loaded.applied)
    figures = figures_by_month(star, states, spark.createDataFrame([(b,) for b in loaded.applied], "batch_id bigint"))
    assert_figures(spark, store, loaded.applied, sales_kpis_over_time(figures), monthly_trend_over_time(figures))
