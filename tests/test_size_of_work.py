"""Merges and constraint checks whose joins are too large to broadcast, and how much they group and judge."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.jobs import constraints, merging
from tillroll.operators.merge import USER_VALUES, upsert
from tillroll.plans.load import load_and_publish
from tillroll.plans.refusals import judge, refusal_inputs
from tillroll.session import new_work_folder
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.store import VersionedStore
from tillroll.sources.tables import Feeds, empty_star


@pytest.fixture
def large_joins(spark):
    """Settings under which small tables are joined and their partitions coalesced as large ones are."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_touched_months_of_tables_too_large_to_broadcast(spark, sf001, large_joins):
    stored = spark.read.parquet(f"{sf001}/store_orders.parquet").count()
    months = merging.touched_months(spark, sf001).collect()
    assert sum(r.inserted for r in months) == merging.upsert_orders(spark, sf001).count() - stored
    assert sum(r.changed_in for r in months) == sum(r.changed_out for r in months) > 0


def test_repeated_values_are_grouped_in_their_own_type(spark, sf001):
    plan = constraints.constraint_unique(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [order_id" in plan and "Aggregate [column_name" not in plan


def test_only_orders_with_a_bad_value_are_judged(spark):
    """A made-up feed: o1 is good, o2 is bad in batch 2, after a good record in batch 1."""
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    day = dt.datetime(2025, 1, 5)
    feeds = Feeds(make("batch_products", [("p1", "Mug", "Home", 2.0, 1, 1)]), make("batch_users", [("u1", "Al", "a@x.example", dt.date(2025, 1, 1), 1, 1)]),
                  make("batch_orders", [("o1", "u1", "p1", day, 1, 1, 1), ("o2", "u1", "p1", day, 1, 2, 1), ("o2", "u1", "p1", day, 0, 3, 2)]))
    inputs = refusal_inputs(empty_star(spark), feeds, F.lit(True))
    assert {r.source_order_id for r in inputs.orders.collect()} == {"o2"}
    assert [r.batch_id for r in judge(inputs, [1, 2]).collect()] == [2]


def test_a_merge_joins_stored_rows_with_their_updates_only(spark):
    """Made-up users: many new ones arrive with one that is stored already."""
    day = dt.date(2025, 1, 1)
    stored = spark.createDataFrame([(n, f"u{n}", "Al", f"{n}@x.example", day) for n in range(1, 4)], SCHEMAS["store_users"])
    newest = spark.createDataFrame([(f"u{n}", "Bo", f"{n}@x.example", day, n, 1) for n in range(3, 200)],
                                   "source_user_id string, name string, email string, registration_date date, first_seq bigint, _since bigint")
    merged = upsert(stored, newest, "user_id", "source_user_id", USER_VALUES)
    assert merged.table.count() == 199 and merged.table.where("name = 'Al'").count() == 2
    updates = [f for f in merged.table.inputFiles() if "tillroll-updates" in f]
    assert spark.read.parquet(*updates).count() == 1


def test_a_merge_does_not_shuffle_orders_to_find_copies(spark):
    """A made-up feed with a copy of its only good order and of one whose user is unknown."""
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    day = dt.datetime(2025, 1, 5)
    orders = [("o1", "u1", "p1", day, 1, 1, 1), ("o2", "u9", "p1", day, 1, 2, 1)]
    feeds = Feeds(make("batch_products", [("p1", "Mug", "Home", 2.0, 1, 1)]), make("batch_users", [("u1", "Al", "a@x.example", dt.date(2025, 1, 1), 1, 1)]),
                  make("batch_orders", orders * 2))
    store = VersionedStore(spark, new_work_folder(spark, "test-copies"))
    loaded = load_and_publish(spark, empty_star(spark), feeds, store, gated=False)
    assert loaded.merge.resolved.count() == 4
    assert [tuple(r)[4:] for r in loaded.batches.collect()] == [(1, 1, 1, 1)]
    assert store.read().orders.count() == 1 and store.side_output("rejected_orders").count() == 1
