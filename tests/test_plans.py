"""Generator, gate, resume, reset and streaming behaviour."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators.quality import QualityGateError, batch_verdicts, quality_gate
from tillroll.plans import pipeline, store_jobs
from tillroll.plans.load import load_batches
from tillroll.sources.generate import generate_batch, generate_orders, generate_users
from tillroll.sources.store import VersionedStore
from tillroll.sources.tables import empty_star, read_feeds, read_star
from tillroll.streaming.load import run_stream_load
from tests import fixtures


def test_generator_is_deterministic_and_partition_independent(spark):
    a = sorted(tuple(r) for r in generate_orders(spark, 10, 20, 7, partitions=1).collect())
    b = sorted(tuple(r) for r in generate_orders(spark, 10, 20, 7, partitions=5).collect())
    assert a == b
    users = {r.source_user_id: r.reg_date for r in generate_users(spark, 10, 7).collect()}
    for r in generate_orders(spark, 10, 20, 7).collect():
        delta = r.order_date - __import__("datetime").datetime.combine(users[r.source_user_id],
                                                                        __import__("datetime").time())
        assert 0 <= delta.days <= 60 and 1 <= r.quantity <= 4


def test_generated_batch_passes_the_gate(spark):
    v = batch_verdicts(generate_batch(spark, 20, 50, 1)).collect()
    assert [(r.passed_gate, list(r.failed_checks)) for r in v] == [(True, [])]


def test_generate_and_load_twice_and_new_seed(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    star = empty_star(spark)
    first = pipeline.generate_and_load(spark, store, star, 10, 25, 11).first()
    assert (first.applied, first.new_users, first.new_products, first.new_orders) == (True, 10, 10, 25)
    again = pipeline.generate_and_load(spark, store, star, 10, 25, 11).first()
    assert (again.applied, again.new_users, again.new_products, again.new_orders) == (True, 0, 0, 0)
    other = pipeline.generate_and_load(spark, store, star, 10, 25, 12).first()
    assert (other.new_users, other.new_orders) == (10, 25)
    s = store.read()
    assert (s.users.count(), s.orders.count(), s.products.count()) == (20, 50, 10)


def test_gate_raises_naming_failed_checks(spark, sf0001):
    feeds = read_feeds(spark, sf0001)
    with pytest.raises(QualityGateError) as err:
        quality_gate(feeds, 1001)
    assert "unique_order_ids" in str(err.value)
    assert quality_gate(feeds, 1000).count() == 3


def test_resume_ignores_unmarked_output_and_does_not_reapply(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    store = VersionedStore(spark, root)
    star, feeds = read_star(spark, sf0001), read_feeds(spark, sf0001)
    # A stopped attempt left a version folder without its completion marker.
    star.products.limit(1).write.parquet(f"{root}/v000001/store_products")
    assert store.latest() is None
    first = sorted(tuple(r) for r in store_jobs.resume_load(spark, store, star, feeds).collect())
    assert store.versions() == [2]
    again = sorted(tuple(r) for r in store_jobs.resume_load(spark, store, star, feeds).collect())
    assert first == again and store.versions() == [2]
    plain = sorted(tuple(r) for r in load_batches(spark, star, feeds, gated=True).batches.collect())
    assert first == plain


def test_reset_numbers_keys_from_one(spark, sf0001, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    out = store_jobs.reset_and_reload(spark, store, read_feeds(spark, sf0001))
    s = store.read()
    assert s.users.agg(F.min("user_id")).first()[0] == 1
    assert s.users.count() == sum(r.new_users for r in out.batches.collect())


def test_stream_load_equals_batch_load(spark, tmp_path):
    folder = fixtures.write(str(tmp_path / "in"), fixtures.cascade_batches())
    star, feeds = read_star(spark, folder), read_feeds(spark, folder)
    loader = run_stream_load(spark, folder, str(tmp_path / "stream"), star, gated=False)
    got = sorted(tuple(r) for r in loader.results().collect())
    want = sorted(tuple(r) for r in load_batches(spark, star, feeds, gated=False).batches.collect())
    assert got == want
    # Running again on the same root neither repeats nor skips a batch.
    versions = loader.store.versions()
    again = run_stream_load(spark, folder, str(tmp_path / "stream"), star, gated=False)
    assert sorted(tuple(r) for r in again.results().collect()) == got
    assert again.store.versions() == versions
