"""Merge jobs: every batch record applied to the stored star, no gate and nothing refused."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import merge as m
from tillroll.session import written
from tillroll.sources.tables import Feeds, Star, read_feeds, read_star, read_table


def conform_products(spark: SparkSession, folder: str) -> DataFrame:
    return m.conform_products(read_table(spark, folder, "batch_products"))


def conform_users(spark: SparkSession, folder: str) -> DataFrame:
    return m.conform_users(read_table(spark, folder, "batch_users"))


def conform_orders(spark: SparkSession, folder: str) -> DataFrame:
    return m.conform_orders(read_table(spark, folder, "batch_orders"))


def _merged(spark: SparkSession, folder: str, merge: Callable[[Star, Feeds], m.Upserted]) -> DataFrame:
    records = m.applied_records(read_feeds(spark, folder), None)
    return merge(read_star(spark, folder), records).table.drop("_since")


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder, m.merge_products)


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder, m.merge_users)


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    star, records = read_star(spark, folder), m.applied_records(read_feeds(spark, folder), None)
    return m.resolve_orders(records.orders, m.merge_users(star, records).keys, m.merge_products(star, records).keys)


def resolve_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    return (_resolved(spark, folder).where(F.col("resolved"))
            .select("_seq", "batch_id", "source_order_id", "source_user_id", "source_product_id",
                    "user_id", "product_id", "order_date", "quantity"))


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    return m.rejected_orders(_resolved(spark, folder))


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    return m.merge_batches(read_star(spark, folder), read_feeds(spark, folder)).star.orders


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    r = m.merge_batches(read_star(spark, folder), read_feeds(spark, folder))
    frames = [keys.select(F.lit(table).alias("table_name"), F.col(src).alias("source_id"),
                          "first_seq", F.col(sur).alias("surrogate_key"))
              for table, keys, src, sur in (
                  ("store_products", r.new_products, "source_product_id", "product_id"),
                  ("store_users", r.new_users, "source_user_id", "user_id"),
                  ("store_orders", r.new_orders, "source_order_id", "order_id"))]
    return reduce(DataFrame.unionByName, frames)


def touched_months(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    merged = m.merge_batches(star, read_feeds(spark, folder))
    # Written first, since Spark may fail to join a union of joins whose partitions it has coalesced.
    return m.touched_months(star.orders, written(merged.star.orders, "merged-orders"))


# Expected-result SQL for the conform jobs (DuckDB, feeds as views).  The price is
# read through its shortest decimal text, as the Spark cast does.

CONFORM_PRODUCTS_SQL = """
SELECT source_product_id, name AS product_name, category,
       CASE WHEN price IS NULL OR isnan(price) OR isinf(price) THEN NULL
            ELSE try_cast(CAST(price AS VARCHAR) AS DECIMAL(12,2)) END AS price,
       _seq, batch_id
FROM batch_products
"""

CONFORM_USERS_SQL = """
SELECT source_user_id, name, email, reg_date AS registration_date, _seq, batch_id FROM batch_users
"""

CONFORM_ORDERS_SQL = """
SELECT source_order_id, source_user_id, source_product_id, order_date, quantity, _seq, batch_id
FROM batch_orders
"""
