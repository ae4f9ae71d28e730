"""Reproducible generation of a batch of products, users and orders.

Every random choice is a hash of ``"<seed>:<tag>:<index>"``, so the output is
the same at any partitioning and on any cluster, and each row is computed
independently from ``spark.range``.  An order's timestamp depends on its
buyer's registration date, which is recomputed from the buyer's index rather
than joined in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import BATCH_PRODUCTS
from tillroll.sources.tables import Feeds

# The fixed product catalogue every generated batch carries:
# (source_product_id, name, category, price).
PRODUCT_CATALOGUE = [
    ("prod-001", "Wireless Mouse", "Electronics", 25.0),
    ("prod-002", "Mechanical Keyboard", "Electronics", 85.0),
    ("prod-003", "Gaming Monitor 24'", "Electronics", 180.0),
    ("prod-004", "Leather Office Chair", "Furniture", 220.0),
    ("prod-005", "Standing Desk", "Furniture", 350.0),
    ("prod-006", "Coffee Mug", "Kitchen", 12.5),
    ("prod-007", "Stainless Steel Water Bottle", "Kitchen", 24.0),
    ("prod-008", "Running Shoes", "Apparel", 95.0),
    ("prod-009", "Cotton Hoodie", "Apparel", 45.0),
    ("prod-010", "Yoga Mat", "Sports", 30.0),
]

FIRST_NAMES = ["Ada", "Bruno", "Chiara", "Dmitri", "Elif", "Farah", "Goran", "Hana", "Ivo",
               "Jun", "Kaia", "Luca", "Mina", "Nils", "Olga", "Pavel", "Quinn", "Rosa",
               "Sven", "Tomo"]
LAST_NAMES = ["Abbott", "Berg", "Costa", "Dahl", "Eklund", "Frey", "Gallo", "Horvat", "Ito",
              "Jansen", "Kovac", "Lind", "Moreau", "Novak", "Ortiz", "Park", "Quist", "Rossi",
              "Silva", "Tan"]

REGISTRATION_START = "2025-01-01"
REGISTRATION_DAYS = 501   # registration falls 0..500 days after the start
ORDER_DAYS = 61           # an order follows registration by 0..60 days
ORDER_HOURS = 24          # ... and 0..23 hours
MAX_QUANTITY = 4


def uniform(seed: int, tag: str, index: Column, n: int) -> Column:
    """A uniform integer in [0, n) from the hash of ``seed:tag:index``."""
    key = F.concat(F.lit(f"{seed}:{tag}:"), index.cast("string"))
    h = F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(n))


def generate_products(spark: SparkSession, batch_id: int = 0) -> DataFrame:
    rows = [(sid, name, cat, price, i, batch_id)
            for i, (sid, name, cat, price) in enumerate(PRODUCT_CATALOGUE)]
    return spark.createDataFrame(rows, BATCH_PRODUCTS)


def _registration(seed: int, user_number: Column) -> Column:
    return F.date_add(F.lit(REGISTRATION_START).cast("date"),
                      uniform(seed, "reg", user_number, REGISTRATION_DAYS).cast("int"))


def generate_users(spark: SparkSession, n: int, seed: int, batch_id: int | None = None,
                   partitions: int | None = None) -> DataFrame:
    """``n`` users ``user-<seed>-<i>`` (i from 1) with a name, a unique email and a registration date."""
    batch_id = seed if batch_id is None else batch_id
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    i = F.col("id") + 1
    first = F.element_at(F.array(*[F.lit(x) for x in FIRST_NAMES]),
                         (uniform(seed, "first", i, len(FIRST_NAMES)) + 1).cast("int"))
    last = F.element_at(F.array(*[F.lit(x) for x in LAST_NAMES]),
                        (uniform(seed, "last", i, len(LAST_NAMES)) + 1).cast("int"))
    return ids.select(
        F.format_string(f"user-{seed}-%05d", i).alias("source_user_id"),
        F.concat_ws(" ", first, last).alias("name"),
        # Seed and index make the address unique across batches and seeds.
        F.lower(F.format_string(f"%s.%s.{seed}.%d@generated.example", first, last, i)).alias("email"),
        _registration(seed, i).alias("reg_date"),
        F.col("id").alias("_seq"),
        F.lit(batch_id).cast("bigint").alias("batch_id"))


def generate_orders(spark: SparkSession, n: int, m: int, seed: int, batch_id: int | None = None,
                    partitions: int | None = None) -> DataFrame:
    """``m`` orders ``order-<seed>-<i>`` over ``n`` users and the catalogue.

    The buyer and product are uniform; the time is the buyer's registration
    midnight plus 0..60 days and 0..23 hours; the quantity is 1..4.
    """
    if n <= 0 and m > 0:
        raise ValueError("orders need at least one user")
    batch_id = seed if batch_id is None else batch_id
    ids = spark.range(0, m, numPartitions=partitions) if partitions else spark.range(0, m)
    i = F.col("id") + 1
    buyer = uniform(seed, "user", i, max(n, 1)) + 1
    product = uniform(seed, "product", i, len(PRODUCT_CATALOGUE)) + 1
    midnight = _registration(seed, buyer).cast("timestamp_ntz")
    when = (midnight + F.make_dt_interval(uniform(seed, "day", i, ORDER_DAYS).cast("int"),
                                          uniform(seed, "hour", i, ORDER_HOURS).cast("int")))
    return ids.select(
        F.format_string(f"order-{seed}-%06d", i).alias("source_order_id"),
        F.format_string(f"user-{seed}-%05d", buyer).alias("source_user_id"),
        F.format_string("prod-%03d", product).alias("source_product_id"),
        when.cast("timestamp_ntz").alias("order_date"),
        (uniform(seed, "qty", i, MAX_QUANTITY) + 1).cast("int").alias("quantity"),
        F.col("id").alias("_seq"),
        F.lit(batch_id).cast("bigint").alias("batch_id"))


def generate_batch(spark: SparkSession, n: int, m: int, seed: int,
                   partitions: int | None = None) -> Feeds:
    """One batch (batch_id = seed) of the catalogue, ``n`` users and ``m`` orders."""
    return Feeds(generate_products(spark, seed),
                 generate_users(spark, n, seed, partitions=partitions),
                 generate_orders(spark, n, m, seed, partitions=partitions))
