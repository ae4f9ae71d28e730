"""Load, delete and store jobs.

Each job takes the stored star found in ``folder`` as the current store and
writes its results as a new store version under a fresh folder of
``spark.checkpoint.dir``; the given folder is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import deletes, reports
from tillroll.operators.dashboard import ALL, monthly_trend
from tillroll.plans import store_jobs
from tillroll.plans.load import as_direct, load_and_publish
from tillroll.session import new_work_folder
from tillroll.sources.schemas import STORE_TABLES
from tillroll.sources.store import VersionedStore, has_table, store_marks
from tillroll.sources.tables import read_feeds, read_star, read_table


def _store(spark: SparkSession, purpose: str) -> VersionedStore:
    return VersionedStore(spark, new_work_folder(spark, purpose))


def _gated(spark: SparkSession, folder: str):
    store = _store(spark, "gated-load")
    return store, load_and_publish(spark, read_star(spark, folder), read_feeds(spark, folder),
                                   store, gated=True)


def gated_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch in order, gated by the quality checks and refused on constraint breaks."""
    return _gated(spark, folder)[1].batches


def direct_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch in order with the loader alone: refused only on constraint breaks."""
    store = _store(spark, "direct-load")
    out = load_and_publish(spark, read_star(spark, folder), read_feeds(spark, folder), store,
                           gated=False)
    return as_direct(out.batches)


def resume_batch_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """A restartable gated load: re-running it on the same store location finishes the load
    exactly once, ignoring folders a stopped attempt left without a completion marker.

    ``root`` is that location; without one, the load starts in a new folder."""
    store = VersionedStore(spark, root) if root else _store(spark, "resumable-load")
    return store_jobs.resume_load(spark, store, read_star(spark, folder), read_feeds(spark, folder))


def reset_and_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current store, then replace it by a gated load into empty tables."""
    store = _store(spark, "reset-load")
    current = read_star(spark, folder)
    store.write(current, store_marks(current))
    return store_jobs.reset_and_reload(spark, store, read_feeds(spark, folder)).batches


def replay_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every batch that the gated load applied once more, each by itself, to the store it left."""
    store, out = _gated(spark, folder)
    return store_jobs.replay_each_batch(spark, store, read_feeds(spark, folder), out.applied)


def merged_sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    star = _gated(spark, folder)[1].star
    return reports.sales_kpis(star.orders, star.products)


def merged_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    star = _gated(spark, folder)[1].star
    return monthly_trend(star.orders, star.products, ALL)


def merged_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    star = _gated(spark, folder)[1].star
    return reports.cohort_retention(star.users, star.orders)


def init_store(spark: SparkSession, folder: str) -> DataFrame:
    """Create the store from the tables in ``folder``, keeping their rows; missing tables become empty ones."""
    existing = {name: read_table(spark, folder, name) for name in STORE_TABLES if has_table(spark, folder, name)}
    return store_jobs.init_store(spark, _store(spark, "init"), existing, reset=False)


def init_store_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Initialise the store with reset: all three tables become empty."""
    star = read_star(spark, folder)
    store = _store(spark, "init-reset")
    store.write(star, store_marks(star))
    return store_jobs.init_store(spark, store, {}, reset=True)


def store_write_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return store_jobs.write_roundtrip(spark, read_star(spark, folder), _store(spark, "roundtrip"))


def delete_users_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Erase requested users and their orders; the reduced store is published."""
    star = read_star(spark, folder)
    outcome, kept = deletes.erase_users(star, read_table(spark, folder, "user_erasures"))
    store = _store(spark, "erasure")
    store.write(kept, store_marks(star), {"requests": outcome})
    return store.side_output("requests")


def delete_products_restrict(spark: SparkSession, folder: str) -> DataFrame:
    """Retire requested products that have no orders; the reduced store is published."""
    star = read_star(spark, folder)
    outcome, kept = deletes.retire_products(star, read_table(spark, folder, "product_retirements"))
    store = _store(spark, "retirement")
    store.write(kept, store_marks(star), {"requests": outcome})
    return store.side_output("requests")


# Expected-result SQL for the delete jobs (DuckDB, tables as views).

DELETE_USERS_CASCADE_SQL = """
SELECT r.request_id, r.source_user_id, u.user_id,
       CAST(coalesce((SELECT count(*) FROM store_orders o WHERE o.user_id = u.user_id), 0) AS BIGINT)
         AS orders_deleted
FROM user_erasures r LEFT JOIN store_users u ON r.source_user_id = u.source_user_id
"""

DELETE_PRODUCTS_RESTRICT_SQL = """
WITH m AS (
  SELECT r.request_id, r.source_product_id, p.product_id,
         CAST(coalesce((SELECT count(*) FROM store_orders o WHERE o.product_id = p.product_id), 0)
              AS BIGINT) AS order_count
  FROM product_retirements r LEFT JOIN store_products p ON r.source_product_id = p.source_product_id)
SELECT *, CASE WHEN product_id IS NULL THEN 'unknown' WHEN order_count > 0 THEN 'blocked'
               ELSE 'deleted' END AS outcome
FROM m
"""
