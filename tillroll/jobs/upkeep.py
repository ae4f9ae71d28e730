"""Jobs that keep stores clean, lawful and in step, over the tables found in a folder.

Like the load jobs, they write under a fresh folder of ``spark.checkpoint.dir``
and only read the given one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.booking import booked_in, prices_over_time, revenue_as_booked
from tillroll.operators.changes import change_set, listed, preview_counts, rebuild_differences
from tillroll.operators.cleaning import split_star
from tillroll.operators.deletes import erase_users, retire_products
from tillroll.operators.duplicates import merge_users
from tillroll.operators.restatement import revenue_restatement as restate
from tillroll.plans import erasure, monthly, pipeline, tolerant
from tillroll.plans.load import LoadOutcome, load_batches, states_of
from tillroll.session import new_work_folder, written
from tillroll.sources.monthly_store import MonthlyStore
from tillroll.sources.schemas import STORE_KEYS
from tillroll.sources.store import VersionedStore, store_marks
from tillroll.sources.tables import Feeds, Star, empty_star, read_feeds, read_star, read_table


def _loaded(spark: SparkSession, folder: str) -> tuple[Star, Feeds, LoadOutcome]:
    """The stored star, the feeds, and the star after every batch, as far as constraints allow."""
    star, feeds = read_star(spark, folder), read_feeds(spark, folder)
    return star, feeds, load_batches(spark, star, feeds, gated=False)


def store_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows that loading all batches adds or changes; each is also written whole, per table."""
    star, feeds, after = _loaded(spark, folder)
    applied = F.col("batch_id").isin(after.applied)
    touched = {name: records.where(applied).select(STORE_KEYS[name][1]).distinct()
               for name, records in (("store_products", feeds.products), ("store_users", feeds.users), ("store_orders", feeds.orders))}
    changes = change_set(star, after.star, touched)
    return listed({name: written(rows, f"changed-{name}") for name, rows in changes.items()})


def clean_store(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored rows that keep every constraint; the others are written per table and listed with what they break."""
    star = read_star(spark, folder)
    kept, broken = split_star(star)
    store = VersionedStore(spark, new_work_folder(spark, "clean-store"))
    store.write(kept, store_marks(star), {f"quarantined_{name}": rows for name, rows in broken.items()})
    return reduce(DataFrame.unionByName, (
        store.side_output(f"quarantined_{name}").select(F.lit(name).alias("table_name"), F.col(STORE_KEYS[name][0]).alias("row_key"), "broken")
        for name in broken))


def erase_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Erase users on request, then load every batch without letting its records bring one back."""
    store = VersionedStore(spark, new_work_folder(spark, "erase-and-load"))
    return erasure.erase_and_load(spark, store, read_star(spark, folder), read_table(spark, folder, "user_erasures"),
                                  read_feeds(spark, folder))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How loading all batches changes each month's reported revenue, and why."""
    star, _, after = _loaded(spark, folder)
    # New orders are numbered after the largest key that the store had.
    return restate(star, after.star, F.col("order_id") > after.marks["store_orders"])


def reload_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """The full run with reset: quality report, fresh load of every passing batch, and all four named reports."""
    store = VersionedStore(spark, new_work_folder(spark, "reload"))
    return pipeline.reload_and_report(spark, store, read_feeds(spark, folder))


def reset_preview(spark: SparkSession, folder: str) -> DataFrame:
    """What rebuilding the store from the batches at hand would lose, add or alter; the store stays as it is."""
    rebuilt = load_batches(spark, empty_star(spark), read_feeds(spark, folder), marks=dict.fromkeys(STORE_KEYS, 0)).star
    compared = rebuild_differences(read_star(spark, folder), rebuilt)
    return preview_counts({name: written(rows, f"preview-{name}") for name, rows in compared.items()})


def monthwise_store_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Load all batches, then erase users and retire products; list the order months and tables that each store version wrote."""
    star = read_star(spark, folder)
    store = MonthlyStore(spark, new_work_folder(spark, "monthly"))
    store.begin(star, store_marks(star))
    monthly.load_by_month(spark, store, read_feeds(spark, folder))
    monthly.delete_by_month(store, erase_users, read_table(spark, folder, "user_erasures"))
    monthly.delete_by_month(store, retire_products, read_table(spark, folder, "product_retirements"))
    return monthly.written_parts(spark, store)


def booked_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Load all batches; report each month's revenue at the prices orders were booked at, and at current prices.

    The price history is written with the new store version.
    """
    star, feeds, after = _loaded(spark, folder)
    store = VersionedStore(spark, new_work_folder(spark, "booked"))
    if after.applied:
        prices = prices_over_time(star.products, states_of("store_products", star, feeds, after))
        booked = booked_in(states_of("store_orders", star, feeds, after))
    else:
        prices, booked = prices_over_time(star.products), None
    store.write(after.star, after.marks, {"price_history": prices})
    return revenue_as_booked(store.read(), store.side_output("price_history"), booked)


def merge_duplicate_users(spark: SparkSession, folder: str) -> DataFrame:
    """Merge stored users who share an email and move their orders to the one who stays; list the removed ones.

    The new store version also says which source id now stands for each removed one.
    """
    star = read_star(spark, folder)
    removed, merged = merge_users(star)
    store = VersionedStore(spark, new_work_folder(spark, "merged-users"))
    store.write(merged, store_marks(star), {"merged_users": removed})
    return store.side_output("merged_users").select("user_id", "kept_user_id", "orders_moved")


MERGE_DUPLICATE_USERS_SQL = """
WITH shared AS (
  SELECT user_id, min(user_id) OVER (PARTITION BY email) AS kept_user_id
  FROM store_users WHERE email IS NOT NULL AND trim(email, ' ') <> '')
SELECT s.user_id, s.kept_user_id, (SELECT count(*) FROM store_orders o WHERE o.user_id = s.user_id) AS orders_moved
FROM shared s WHERE s.user_id <> s.kept_user_id
"""


def quarantine_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every batch; bad records are set aside with the rule that they break, and the rest is stored."""
    store = VersionedStore(spark, new_work_folder(spark, "quarantine"))
    return tolerant.load_with_quarantine(store, read_star(spark, folder), read_feeds(spark, folder))


def load_waiting_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load every batch, and let orders wait until their user and product are stored."""
    store = VersionedStore(spark, new_work_folder(spark, "waiting"))
    return tolerant.load_with_waiting(spark, store, read_star(spark, folder), read_feeds(spark, folder))
