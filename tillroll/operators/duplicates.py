"""One account for each customer: users who share an email are merged, and their orders move."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import written
from tillroll.sources.tables import Star


def merge_users(star: Star) -> tuple[DataFrame, Star]:
    """The removed users, and the star without them.

    Of the users with the same email, as exact text, that with the smallest
    ``user_id`` stays as it is.  Null emails, and those that are empty or all
    spaces, are shared by nobody.  Columns of the removed: user_id,
    source_user_id, kept_user_id, kept_source_user_id, orders_moved.
    """
    known = star.users.where(F.trim("email") != "")
    shared = (known.groupBy("email").agg(F.count("*").alias("users"), F.min_by(F.struct("user_id", "source_user_id"), "user_id").alias("kept"))
              .where(F.col("users") > 1).select("email", F.col("kept.user_id").alias("kept_user_id"), F.col("kept.source_user_id").alias("kept_source_user_id")))
    # Repeated emails are few next to all users and orders: written out, their size is known to the joins below.
    gone = written(known.join(written(shared, "shared-emails"), "email").where(F.col("user_id") != F.col("kept_user_id"))
                   .select("user_id", "source_user_id", "kept_user_id", "kept_source_user_id"), "removed-users")
    moved = star.orders.join(gone.select("user_id"), "user_id").groupBy("user_id").agg(F.count("*").alias("orders_moved"))
    stays = F.col("kept_user_id").isNull()
    orders = (star.orders.join(gone.select("user_id", "kept_user_id", "kept_source_user_id"), "user_id", "left")
              .withColumns({"user_id": F.when(stays, F.col("user_id")).otherwise(F.col("kept_user_id")),
                            "source_user_id": F.when(stays, F.col("source_user_id")).otherwise(F.col("kept_source_user_id"))})
              .select(*star.orders.columns))
    removed = gone.join(moved, "user_id", "left").withColumn("orders_moved", F.coalesce("orders_moved", F.lit(0).cast("bigint")))
    return removed, Star(star.products, star.users.join(gone.select("user_id"), "user_id", "left_anti").select(*star.users.columns), orders)
