"""Revenue at the prices that orders were booked at.

Orders store no price, so reports value past orders at today's prices.  Here
every product keeps its prices with the batches that set them, and an order
counts at the price that held right after the batch that brought it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.decimals import MONEY
from tillroll.operators.history import BEFORE_ALL, whole_history
from tillroll.sources.tables import Star


def prices_over_time(products: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Every price of every product: product_id, price, set_by and until.

    ``states`` are the states of the rows that batches wrote (none: no batch
    was applied).  ``set_by`` is the batch that set the price, ``BEFORE_ALL`` for
    one stored before; ``until`` is the batch that ended it, null for the current one.
    """
    if states is None:
        return products.select("product_id", "price", F.lit(BEFORE_ALL).cast("bigint").alias("set_by"), F.lit(None).cast("bigint").alias("until"))
    changes = states.where(F.col("before").isNull() | ~F.col("price").eqNullSafe(F.col("before.price")))
    in_order = Window.partitionBy("product_id").orderBy("batch_id")
    return (whole_history(products, changes.withColumn("until", F.lead("batch_id").over(in_order)), "product_id")
            .select("product_id", "price", F.col("batch_id").alias("set_by"), "until"))


def booked_in(states: DataFrame) -> DataFrame:
    """The batch that each order was booked in: the one that inserted it or last gave it another product.

    Orders stored before, whose product never changed, are left out.
    """
    booking = F.col("before").isNull() | ~F.col("product_id").eqNullSafe(F.col("before.product_id"))
    return (states.where((F.col("batch_id") != BEFORE_ALL) & booking)
            .groupBy("order_id").agg(F.max("batch_id").alias("booked_in")))


def revenue_as_booked(star: Star, prices: DataFrame, booked: DataFrame | None = None) -> DataFrame:
    """Per month with orders: month, orders, revenue_booked and revenue_current.

    ``prices`` come from :func:`prices_over_time`, ``booked`` from
    :func:`booked_in`; other orders were booked before all batches.  A missing
    product, price or quantity counts as 0, and orders without a date are left out.
    Orders are reduced to units per month, product and batch before they meet prices.
    """
    dated = star.orders.where(F.col("order_date").isNotNull()).select("order_id", "product_id", "quantity", month_start(F.col("order_date")).alias("month"))
    early = F.lit(BEFORE_ALL).cast("bigint")
    dated = dated.withColumn("booked_in", early) if booked is None else dated.join(booked, "order_id", "left").withColumn("booked_in", F.coalesce("booked_in", early))
    units = (dated.groupBy("month", "product_id", "booked_in")
             .agg(F.count("*").alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    then = prices.select(F.col("product_id").alias("priced"), F.col("price").alias("booked_price"), "set_by", "until")
    held = ((F.col("product_id") == F.col("priced")) & (F.col("set_by") <= F.col("booked_in"))
            & (F.col("until").isNull() | (F.col("until") > F.col("booked_in"))))
    now = star.products.select("product_id", F.col("price").alias("current_price"))

    def revenue(price: str) -> Column:
        return F.sum((F.col("units") * F.coalesce(price, F.lit(0).cast("decimal(12,2)"))).cast(MONEY)).cast(MONEY)

    return (units.join(then, held, "left").join(now, "product_id", "left").groupBy("month")
            .agg(F.sum("orders").alias("orders"), revenue("booked_price").alias("revenue_booked"), revenue("current_price").alias("revenue_current"))
            .orderBy("month"))
