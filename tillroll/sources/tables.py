"""Reading the star and the batch feeds with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import SCHEMAS, STORE_ORDERS, STORE_PRODUCTS, STORE_USERS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    An explicit schema keeps Spark from inferring types from file footers,
    so a zoneless timestamp stays ``timestamp_ntz`` and prices stay exact.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Star:
    """The three stored tables."""

    products: DataFrame
    users: DataFrame
    orders: DataFrame

    def table(self, name: str) -> DataFrame:
        return {"store_products": self.products, "store_users": self.users,
                "store_orders": self.orders}[name]


@dataclass(frozen=True)
class Feeds:
    """The three batch feeds: raw records of incoming load batches."""

    products: DataFrame
    users: DataFrame
    orders: DataFrame


def read_star(spark: SparkSession, folder: str) -> Star:
    return Star(read_table(spark, folder, "store_products"),
                read_table(spark, folder, "store_users"),
                read_table(spark, folder, "store_orders"))


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(read_table(spark, folder, "batch_products"),
                 read_table(spark, folder, "batch_users"),
                 read_table(spark, folder, "batch_orders"))


def empty_star(spark: SparkSession) -> Star:
    """Empty tables with the declared stored schemas."""
    return Star(spark.createDataFrame([], STORE_PRODUCTS),
                spark.createDataFrame([], STORE_USERS),
                spark.createDataFrame([], STORE_ORDERS))
