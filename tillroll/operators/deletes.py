"""Deletion requests: user erasure with cascade to orders, product retirement with restrict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import Star


def _orders_per_key(orders: DataFrame, keys: DataFrame, key: str, name: str) -> DataFrame:
    """Stored order count per matched key; orders are reduced to the matched keys first."""
    return (orders.select(key).join(keys, key, "left_semi")
            .groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias(name)))


def erase_users(star: Star, requests: DataFrame) -> tuple[DataFrame, Star]:
    """Apply user erasure requests: (per-request outcome, star without the users and their orders).

    A request matches the user whose source_user_id equals its own exactly.
    Outcome columns: request_id, source_user_id, user_id (NULL when unmatched),
    orders_deleted.  Orders whose user_id matches no stored user are never deleted.
    """
    users = star.users.select("source_user_id", "user_id")
    matched = requests.select("request_id", "source_user_id").join(users, "source_user_id", "left")
    gone = matched.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    counts = _orders_per_key(star.orders, gone, "user_id", "orders_deleted")
    outcome = (matched.join(counts, "user_id", "left")
               .select("request_id", "source_user_id", "user_id",
                       F.coalesce(F.col("orders_deleted"), F.lit(0)).cast("bigint")
                       .alias("orders_deleted")))
    kept = Star(star.products, star.users.join(gone, "user_id", "left_anti"),
                star.orders.join(gone, "user_id", "left_anti"))
    return outcome, kept


def retire_products(star: Star, requests: DataFrame) -> tuple[DataFrame, Star]:
    """Apply product retirement requests: delete matched products that have no orders.

    Outcome columns: request_id, source_product_id, product_id (NULL when
    unmatched), order_count, outcome ('deleted', 'blocked' or 'unknown').
    """
    products = star.products.select("source_product_id", "product_id")
    matched = requests.select("request_id", "source_product_id").join(
        products, "source_product_id", "left")
    asked = matched.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    counts = _orders_per_key(star.orders, asked, "product_id", "order_count")
    outcome = matched.join(counts, "product_id", "left").select(
        "request_id", "source_product_id", "product_id",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"))
    outcome = outcome.withColumn(
        "outcome", F.when(F.col("product_id").isNull(), F.lit("unknown"))
        .when(F.col("order_count") > 0, F.lit("blocked")).otherwise(F.lit("deleted")))
    deleted = outcome.where(F.col("outcome") == "deleted").select("product_id").distinct()
    kept = Star(star.products.join(deleted, "product_id", "left_anti"), star.users, star.orders)
    return outcome, kept
