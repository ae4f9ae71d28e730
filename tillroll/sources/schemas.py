"""Declared schemas of the stored star, the incoming batch feeds and the deletion requests."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 2)

STORE_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("source_user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("registration_date", T.DateType()),
])

STORE_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("source_product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", PRICE),
])

STORE_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("source_order_id", T.StringType()),
    T.StructField("source_user_id", T.StringType()),
    T.StructField("source_product_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("quantity", T.IntegerType()),
])

BATCH_PRODUCTS = T.StructType([
    T.StructField("source_product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("_seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

BATCH_USERS = T.StructType([
    T.StructField("source_user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("reg_date", T.DateType()),
    T.StructField("_seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

BATCH_ORDERS = T.StructType([
    T.StructField("source_order_id", T.StringType()),
    T.StructField("source_user_id", T.StringType()),
    T.StructField("source_product_id", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("_seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

USER_ERASURES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("source_user_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
])

PRODUCT_RETIREMENTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("source_product_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

SCHEMAS = {
    "store_users": STORE_USERS,
    "store_products": STORE_PRODUCTS,
    "store_orders": STORE_ORDERS,
    "batch_products": BATCH_PRODUCTS,
    "batch_users": BATCH_USERS,
    "batch_orders": BATCH_ORDERS,
    "user_erasures": USER_ERASURES,
    "product_retirements": PRODUCT_RETIREMENTS,
}

# Stored table name -> (surrogate key, merge key).
STORE_KEYS = {
    "store_products": ("product_id", "source_product_id"),
    "store_users": ("user_id", "source_user_id"),
    "store_orders": ("order_id", "source_order_id"),
}

STORE_TABLES = ("store_products", "store_users", "store_orders")
