"""Loading batches without losing them to a few bad records.

Bad records are set aside with the rule that they break, and the rest of their
batch is stored.  Orders that came before their user or product can wait for it
instead: they are stored once a later batch, in the same run or a later one,
brings what they lack.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.history import BEFORE_ALL, row_states
from tillroll.operators.merge import (ORDER_VALUES, PRODUCT_VALUES, USER_VALUES, Upserted, conform_orders, conform_products,
                                      conform_users, newest_per_key, resolve_orders, upsert)
from tillroll.operators.quarantine import RULES, email_taken, invalid, repeated
from tillroll.session import written
from tillroll.sources.store import VersionedStore, store_marks
from tillroll.sources.tables import Feeds, Star

WAITING = "waiting_orders"


@dataclass(frozen=True)
class Sorted:
    """All records with the rule that each breaks, and the dimensions after the rest of them."""

    products: DataFrame
    users: DataFrame
    orders: DataFrame
    merged_products: Upserted
    merged_users: Upserted


def sort_records(star: Star, feeds: Feeds, marks: dict[str, int]) -> Sorted:
    """Judge the records of all batches, taken in batch_id order."""
    products = written(repeated(invalid(conform_products(feeds.products), (F.col("price") < 0) | (F.length("product_name") > 255)
                                        | (F.length("category") > 100)), "source_product_id"), "judged-products")
    users = repeated(invalid(conform_users(feeds.users), (F.length("name") > 255) | (F.length("email") > 255)), "source_user_id")
    users = written(email_taken(written(users, "judged-users"), star.users), "judged-users")
    merged_products = upsert(star.products, newest_per_key(products.where("rule is null"), "source_product_id", PRODUCT_VALUES),
                             "product_id", "source_product_id", PRODUCT_VALUES, marks["store_products"])
    merged_users = upsert(star.users, newest_per_key(users.where("rule is null"), "source_user_id", USER_VALUES),
                          "user_id", "source_user_id", USER_VALUES, marks["store_users"])
    orders = resolve_orders(invalid(conform_orders(feeds.orders), F.col("quantity") <= 0), merged_users.keys, merged_products.keys)
    orders = orders.withColumn("rule", F.coalesce("rule", F.when(~F.col("resolved"), "unknown_reference")))
    return Sorted(products, users, written(repeated(orders, "source_order_id"), "judged-orders"), merged_products, merged_users)


def _publish(store: VersionedStore, star: Star, found: Sorted, arrived: DataFrame, marks: dict[str, int],
             side_outputs: dict[str, DataFrame]) -> Upserted:
    """Store the ``arrived`` orders beside the merged dimensions as a new version, with all records set aside."""
    orders = upsert(star.orders, newest_per_key(arrived, "source_order_id", ORDER_VALUES), "order_id", "source_order_id",
                    ORDER_VALUES, marks["store_orders"])
    aside = {f"set_aside_{name}": getattr(found, name).where("rule is not null") for name in ("products", "users", "orders")}
    store.write(Star(found.merged_products.table, found.merged_users.table, orders.table), marks, aside | side_outputs)
    return orders


def load_with_quarantine(store: VersionedStore, star: Star, feeds: Feeds) -> DataFrame:
    """Store what can be stored of every batch, and set the rest aside in the same new version.

    One row per batch and feed with records: how many there were, how many each
    rule set aside, and how many rows the others inserted and changed.
    """
    marks = store_marks(star)
    found = sort_records(star, feeds, marks)
    arrived = found.orders.where("rule is null")
    orders = _publish(store, star, found, arrived, marks, {})

    def counts(feed: str, records: DataFrame, stored: DataFrame, new_keys: DataFrame, surrogate: str, values: list[str]) -> DataFrame:
        key = f"source_{surrogate}"
        states = row_states(stored, records.where("rule is null").select("batch_id", key, *values), new_keys, surrogate, key, values)
        written_rows = states.where(F.col("batch_id") != BEFORE_ALL).groupBy("batch_id").agg(
            F.count_if(F.col("before").isNull()).alias("inserted"), F.count_if(F.col("before").isNotNull()).alias("changed"))
        judged = records.groupBy("batch_id").agg(F.count("*").alias("records"), *(F.count_if(F.col("rule") == r).alias(r) for r in RULES))
        return judged.join(written_rows, "batch_id", "left").select(
            "batch_id", F.lit(feed).alias("feed"), "records", *RULES, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("inserted", "changed")))

    return reduce(DataFrame.unionByName, (
        counts("products", found.products, star.products, found.merged_products.new_keys, "product_id", PRODUCT_VALUES),
        counts("users", found.users, star.users, found.merged_users.new_keys, "user_id", USER_VALUES),
        counts("orders", found.orders, star.orders, orders.new_keys, "order_id", ORDER_VALUES)))


def load_with_waiting(spark: SparkSession, store: VersionedStore, initial: Star, feeds: Feeds) -> DataFrame:
    """Load as :func:`load_with_quarantine` does, but let orders wait for an unknown user or product.

    Works on the newest version of ``store`` and the orders that wait there, or
    on ``initial`` while it has none.  An order that stops waiting is stored
    unless a later record of it already is.  One row per order record that waited.
    """
    begun = store.latest() is not None
    star, marks = (store.read(), store.marks()) if begun else (initial, store_marks(initial))
    found = sort_records(star, feeds, marks)
    missing = F.when(F.col("_user_ok"), "product").when(F.col("_product_ok"), "user").otherwise("both")
    columns = ["_seq", "batch_id", "source_order_id", "source_user_id", "source_product_id", "order_date", "quantity"]
    waiting = found.orders.where("rule = 'unknown_reference'").select(*columns, missing.alias("missing"), F.lit(False).alias("outdated"))
    if begun and store.has_side_output(WAITING, store.latest()):
        waiting = waiting.unionByName(store.side_output(WAITING))

    users = found.merged_users.keys.select("source_user_id", "user_id", F.col("_since").alias("_user_since"))
    products = found.merged_products.keys.select("source_product_id", "product_id", F.col("_since").alias("_product_since"))
    now = found.orders.agg(F.min("batch_id")).first()[0]  # for references that another load stored in the meantime
    resolved_by = F.when(F.col("user_id").isNotNull() & F.col("product_id").isNotNull(),
                         F.coalesce(F.greatest("_user_since", "_product_since"), F.lit(now), F.col("batch_id")))
    waiting = written(waiting.join(users, "source_user_id", "left").join(products, "source_product_id", "left")
                      .withColumn("resolved_by", resolved_by.cast("bigint")), "waiting")

    values = ["_seq", "batch_id", "source_order_id", *ORDER_VALUES]
    arriving = (found.orders.where("rule is null").select(*values, F.col("batch_id").alias("stored_in"), F.lit(False).alias("outdated"))
                .unionByName(waiting.select(*values, F.col("resolved_by").alias("stored_in"), "outdated")))
    by_then = Window.partitionBy("source_order_id").orderBy(F.asc_nulls_last("stored_in")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.max(F.when(F.col("stored_in").isNotNull(), F.col("_seq"))).over(by_then)
    arriving = written(arriving.withColumn("outdated", F.col("outdated") | F.coalesce(newest > F.col("_seq"), F.lit(False))), "arriving")

    outdated = arriving.select("_seq", F.col("outdated").alias("_outdated"))
    outcomes = waiting.join(outdated, "_seq").withColumn("outdated", F.col("_outdated")).drop("_outdated")
    still = outcomes.where("resolved_by is null").select(*columns, "missing", "outdated")
    _publish(store, star, found, arriving.where("stored_in is not null and not outdated"), marks, {WAITING: still})
    outcome = F.when(F.col("resolved_by").isNull(), "waiting").when(F.col("outdated"), "superseded").otherwise("stored")
    return outcomes.select("_seq", "batch_id", "source_order_id", "missing", outcome.alias("outcome"), "resolved_by")
