"""Erase users for good: remove them, and keep later batches from bringing them back.

A store remembers the source ids of erased users in ``suppressed_users``, a
table beside each of its versions.  Records of these users are withheld from
every later load, and keys that their rows had are never given out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.deletes import erase_users
from tillroll.operators.quality import batch_ids
from tillroll.plans.load import load_and_publish
from tillroll.session import written
from tillroll.sources.store import VersionedStore, store_marks
from tillroll.sources.tables import Feeds, Star

SUPPRESSED = "suppressed_users"


def withhold(feeds: Feeds, suppressed: DataFrame) -> tuple[Feeds, DataFrame]:
    """The records of ``feeds`` that are not of ``suppressed`` users, and per batch of any feed how many are.

    Ids compare as exact text.  Columns of the counts: batch_id, withheld_users, withheld_orders.
    """
    def count(records: DataFrame, name: str) -> DataFrame:
        return (records.join(suppressed, "source_user_id", "left_semi").groupBy("batch_id")
                .agg(F.count("*").cast("bigint").alias(name)))

    names = ("withheld_users", "withheld_orders")
    counts = batch_ids(feeds)
    for records, name in zip((feeds.users, feeds.orders), names, strict=True):
        counts = counts.join(count(records, name), "batch_id", "left")
    users, orders = (records.join(suppressed, "source_user_id", "left_anti").select(*records.columns)
                     for records in (feeds.users, feeds.orders))
    return Feeds(feeds.products, users, orders), counts.select("batch_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in names))


def erase_and_load(spark: SparkSession, store: VersionedStore, initial: Star, requests: DataFrame, feeds: Feeds) -> DataFrame:
    """Apply erasure ``requests``, then load ``feeds`` without the records of any user erased so far.

    Works on the newest version of ``store``, or on ``initial`` while it has
    none.  Two versions are written, that without the erased users first.
    Returns the rows of a gated load with withheld_users and withheld_orders; a
    batch with no record left counts as an empty one.
    """
    begun = store.latest() is not None
    star, marks = (store.read(), store.marks()) if begun else (initial, store_marks(initial))
    suppressed = requests.select("source_user_id")
    if begun and store.has_side_output(SUPPRESSED, store.latest()):
        suppressed = suppressed.union(store.side_output(SUPPRESSED))
    suppressed = written(suppressed.where(F.col("source_user_id").isNotNull()).distinct(), "suppressed")
    outcome, kept = erase_users(star, requests)
    store.write(kept, marks, {"requests": outcome, SUPPRESSED: suppressed})
    left, counts = withhold(feeds, suppressed)
    loaded = load_and_publish(spark, store.read(), left, store, gated=True, marks=store.marks(), expected=batch_ids(feeds),
                              side_outputs={SUPPRESSED: suppressed}).batches
    return loaded.join(counts, "batch_id").select("batch_id", "withheld_users", "withheld_orders",
                                                  *(c for c in loaded.columns if c != "batch_id"))
